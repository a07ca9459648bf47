"""Current tables kept up to date by merging new loads by key.

Each merge keeps, per key, the greatest row by a fixed order (latest load
time first, then values), so merging is order-free and idempotent: loads
applied in any order, or twice, give the same table. The merge itself is one
keyed aggregate over the current table and the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandscore.functions.keys import city_key, has_city_key
from demandscore.operators.keyed import best_per_key, latest_per_key
from demandscore.plans import weather as weather_plans
from demandscore.sources.catalog import merge_into_table


def _keyed(batch: DataFrame, columns: list[str]) -> DataFrame:
    return batch.where(has_city_key("city")).select(city_key("city").alias("city"), *columns)


def current_tourism(rows: DataFrame) -> DataFrame:
    """Per key the row of the latest load; ties by most tourists, NULL last."""
    order = [F.col("loaded_at"), F.col("tourists_count_cr")]
    return best_per_key(rows, ["city"], order, ["tourists_count_cr", "loaded_at"])


def current_third_parties(rows: DataFrame) -> DataFrame:
    """Per key the row of the latest load; ties by delivery, then ride revenue, NULLs last."""
    order = [F.col("loaded_at"), F.col("revenue_delivery_apps"), F.col("revenue_ride_sharing")]
    return best_per_key(rows, ["city"], order, ["revenue_delivery_apps", "revenue_ride_sharing", "loaded_at"])


def current_weather(rows: DataFrame) -> DataFrame:
    """Per key the observation requested last, then with the highest id."""
    payload = ["response_id", "requested_at", *weather_plans.MARK_COLUMNS]
    return latest_per_key(rows, ["city"], "requested_at", "response_id", payload)


def current_population(rows: DataFrame) -> DataFrame:
    """Per key the row of the newest fetch (then highest page id)."""
    order = [F.col("fetched_at"), F.col("page_id")]
    return best_per_key(rows, ["city"], order, ["population", "page_id", "fetched_at"])


def tourism_batch(tourism_cities: DataFrame) -> DataFrame:
    return _keyed(tourism_cities, ["tourists_count_cr", "loaded_at"])


def third_parties_batch(third_parties: DataFrame) -> DataFrame:
    return _keyed(third_parties, ["revenue_delivery_apps", "revenue_ride_sharing", "loaded_at"])


def weather_batch(weather_responses: DataFrame) -> DataFrame:
    """The latest usable observation per key among the responses that arrived.

    Timed-out responses never arrive. The batch is reduced to one row per key
    before the merge (the merge keeps a maximum, so reducing first gives the
    same table), so the merge shuffles one row per key, not every response.
    """
    arrived = weather_responses.where(F.col("received_at").isNotNull())
    marked = weather_plans.add_marks(weather_plans.classified_responses(arrived)).withColumn("key", city_key("city"))
    latest = weather_plans.latest_usable_per_key(marked)
    return latest.select(F.col("key").alias("city"), "response_id", "requested_at", *weather_plans.MARK_COLUMNS)


def merge_tourism(spark: SparkSession, table: str, tourism_cities: DataFrame) -> DataFrame:
    return merge_into_table(spark, table, tourism_batch(tourism_cities), current_tourism)


def merge_third_parties(spark: SparkSession, table: str, third_parties: DataFrame) -> DataFrame:
    return merge_into_table(spark, table, third_parties_batch(third_parties), current_third_parties)


def merge_weather(spark: SparkSession, table: str, weather_responses: DataFrame) -> DataFrame:
    return merge_into_table(spark, table, weather_batch(weather_responses), current_weather)


def merge_population(spark: SparkSession, table: str, latest_rows: DataFrame) -> DataFrame:
    """Merge per-key population rows (city, population, page_id, fetched_at)."""
    return merge_into_table(spark, table, latest_rows, current_population)


# DuckDB reference SQL: the current row per key after merging every load.
TOURISM_UPSERT_SQL = """
SELECT city, tourists_count_cr, loaded_at FROM (
  SELECT trim(lower(city), ' ') AS city, tourists_count_cr, loaded_at,
         row_number() OVER (PARTITION BY trim(lower(city), ' ')
                            ORDER BY loaded_at DESC, tourists_count_cr DESC NULLS LAST) AS rn
  FROM tourism_cities WHERE city IS NOT NULL AND trim(lower(city), ' ') <> '')
WHERE rn = 1
"""

THIRD_PARTIES_UPSERT_SQL = """
SELECT city, revenue_delivery_apps, revenue_ride_sharing, loaded_at FROM (
  SELECT trim(lower(city), ' ') AS city, revenue_delivery_apps, revenue_ride_sharing, loaded_at,
         row_number() OVER (PARTITION BY trim(lower(city), ' ')
                            ORDER BY loaded_at DESC, revenue_delivery_apps DESC NULLS LAST,
                                     revenue_ride_sharing DESC NULLS LAST) AS rn
  FROM third_parties WHERE city IS NOT NULL AND trim(lower(city), ' ') <> '')
WHERE rn = 1
"""
