"""Rows of a corpus told apart by id and text, where ids may be null or repeated.

The key is a 64-bit hash: among ten billion rows about three pairs share one by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def keyed_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """The texts of docs, and other columns, with row keys in place of ids."""
    return docs.select(row_key().alias("doc_id"), "text", *columns)


def without_rows(docs: DataFrame, found: DataFrame) -> DataFrame:
    """docs without the rows whose keys are in column doc_id of found."""
    keys = found.select(F.col("doc_id").alias("found_key")).distinct().hint("shuffle_hash")
    return docs.join(keys, row_key() == keys["found_key"], "left_anti")
