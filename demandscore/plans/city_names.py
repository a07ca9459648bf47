"""One name for all spellings of a city in the files, pages and responses."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandscore.functions.keys import city_key


def city_name(key: Column | str) -> Column:
    """The name behind a key: without footnote marks and what follows a '(', white space made single spaces.

    'new  york[3] (city)' gives 'new york'. Tabs and no-break spaces are white
    space too; accents and other letters stay.
    """
    unmarked = F.regexp_replace(key, r"\[[0-9]+\]", "")
    return F.trim(F.regexp_replace(F.substring_index(unmarked, "(", 1), r"(?U)\s+", " "))


def city_master(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(city, keys, tables): each distinct name, its keys in order, and how many tables hold it.

    Every table has a column ``city``. Rows are first reduced to one for each key,
    so a city with very many responses costs a task no more than others.
    """
    seen = [table.select(city_key("city").alias("key"), F.lit(1 << i).alias("table")) for i, table in enumerate(tables.values())]
    keys = reduce(DataFrame.union, seen).where("key IS NOT NULL").groupBy("key").agg(F.bit_or("table").alias("table"))
    named = keys.withColumn("city", city_name("key")).where("city <> ''").groupBy("city")
    return named.agg(F.array_sort(F.collect_list("key")).alias("keys"), F.bit_count(F.bit_or("table")).cast("int").alias("tables"))
