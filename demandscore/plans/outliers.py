"""Figures in the signal files that are far too high for the size of their city.

Every score is a share of a total, so one figure typed with too many digits lowers
the score of all other cities.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandscore.functions.keys import city_key, has_city_key
from demandscore.operators.ranking import rank_within_groups
from demandscore.operators.shares import exact_sum
from demandscore.sources.catalog import store

# Columns whose figures grow with the number of residents.
JUDGED_COLUMNS: dict[str, tuple[str, ...]] = {
    "tourism_cities": ("tourists_count_cr",),
    "movements": ("flights_per_day", "trains_per_day"),
    "poi_counts": ("office_count", "pg_count", "col_uni_count", "malls_count"),
    "third_parties": ("revenue_delivery_apps", "revenue_ride_sharing"),
}
# For cities whose population is unknown.
DEFAULT_RESIDENTS = 1_500_000


def _figures(name: str, table: DataFrame) -> DataFrame:
    """One row per judged figure of a table that is a finite number above 0."""
    each = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in JUDGED_COLUMNS[name]]
    rows = table.select(F.lit(name).alias("table_name"), "city", "loaded_at", F.inline(F.array(*each)))
    return rows.where((F.col("value") > 0) & (F.col("value") < float("inf")))


def signal_outliers(tables: Mapping[str, DataFrame], population: DataFrame, factor: float = 50) -> DataFrame:
    """(table_name, column_name, city, loaded_at, value, expected, share) per figure above ``factor`` times the expected one.

    Expected is the median of figure per resident over the whole column, times the
    city's residents; share is the figure's percentage of the column's total.
    The median is exact: it is read off the ranks of all rows, which many tasks
    share. Repeated rows count, and are reported, each time.
    """
    residents = population.where(has_city_key("city")).groupBy(city_key("city").alias("key")).agg(F.max("population").alias("population"))
    figures = reduce(DataFrame.union, [_figures(name, tables[name]) for name in JUDGED_COLUMNS]).withColumn("key", city_key("city"))
    known = F.coalesce(F.nullif("population", F.lit(0)), F.lit(DEFAULT_RESIDENTS)).cast("double")
    # The row number parts equal figures, so that they don't all sort into one task.
    figures = store(figures.join(residents, "key", "left").select("*", known.alias("residents"), F.monotonically_increasing_id().alias("row")))

    per_resident = figures.select("column_name", (F.col("value") / F.col("residents")).alias("ratio"), "row")
    ranked = rank_within_groups(per_resident, ["column_name"], [F.col("ratio").asc(), F.col("row").asc()])
    # One row for each judged column, so a broadcast is safe.
    totals = F.broadcast(figures.groupBy("column_name").agg(F.count("*").alias("n"), exact_sum("value").alias("total")))
    middle = ranked.join(totals, "column_name").where("rank BETWEEN (n + 1) DIV 2 AND n DIV 2 + 1")
    typical = F.broadcast(middle.groupBy("column_name", "total").agg(F.avg("ratio").alias("typical")))
    judged = figures.join(typical, "column_name").withColumn("expected", F.col("typical") * F.col("residents"))
    share = F.lit(100) * F.col("value") / F.col("total")
    outliers = judged.where(F.col("value") > F.lit(float(factor)) * F.col("expected"))
    return outliers.select("table_name", "column_name", "city", "loaded_at", "value", "expected", share.alias("share"))
