"""Raw signals of the signal files and their shares.

Each file row gets a raw value and a score: the row's percentage of the total
raw value over the whole file, repeats and unlisted cities included (they are
part of the market the shares divide). City names are left as typed here;
keys are cleaned only when scores are joined onto cities.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandscore import config
from demandscore.operators.shares import linear_combination, share_of_total


def revenue_value() -> Column:
    """Delivery-app plus ride-sharing revenue."""
    return linear_combination([("revenue_delivery_apps", None), ("revenue_ride_sharing", None)])


def flight_passengers() -> Column:
    return F.col("flights_per_day") * F.lit(config.PASSENGERS_PER_FLIGHT)


def rail_passengers() -> Column:
    return F.col("trains_per_day") * F.lit(config.PASSENGERS_PER_TRAIN)


def transport_value() -> Column:
    """Daily passengers by air and rail, in 64-bit integers."""
    return flight_passengers() + rail_passengers()


def poi_value() -> Column:
    """Offices, paying-guest houses, colleges and malls."""
    return linear_combination([(c, None) for c in ("office_count", "pg_count", "col_uni_count", "malls_count")])


def safety_value() -> Column:
    """(safety_index - crime_rate + 100) / 2: rises with safety, falls with crime."""
    return (F.col("safety_index") - F.col("crime_rate") + F.lit(100)) / F.lit(2)


@dataclass(frozen=True)
class Signal:
    name: str
    table: str
    value: Callable[[], Column]
    score: str


SIGNALS: dict[str, Signal] = {
    "revenue": Signal("revenue", "third_parties", revenue_value, "revenue_score"),
    "transport": Signal("transport", "movements", transport_value, "transport_score"),
    "poi": Signal("poi", "poi_counts", poi_value, "poi_score"),
    "safety": Signal("safety", "city_safety", safety_value, "safety_score"),
}


def signal_score(rows: DataFrame, signal: str, places: int | None = 2) -> DataFrame:
    """(city, <signal>_score): one row per input row, city as typed."""
    spec = SIGNALS[signal]
    valued = rows.select("city", spec.value().alias("value"))
    return share_of_total(valued, "value", spec.score, places).select("city", spec.score)


def revenue_score(third_parties: DataFrame, places: int | None = 2) -> DataFrame:
    return signal_score(third_parties, "revenue", places)


def transport_score(movements: DataFrame, places: int | None = 2) -> DataFrame:
    return signal_score(movements, "transport", places)


def poi_score(poi_counts: DataFrame, places: int | None = 2) -> DataFrame:
    return signal_score(poi_counts, "poi", places)


def safety_score(city_safety: DataFrame, places: int | None = 2) -> DataFrame:
    return signal_score(city_safety, "safety", places)


def transport_volume(movements: DataFrame) -> DataFrame:
    """Movement rows with daily passengers by air (flight_pop) and rail (rail_pop)."""
    return movements.select(
        "city",
        "airport_count",
        "rail_count",
        "flights_per_day",
        "trains_per_day",
        flight_passengers().alias("flight_pop"),
        rail_passengers().alias("rail_pop"),
    )


def poi_rows(poi_counts: DataFrame) -> DataFrame:
    """The points-of-interest file as scored: counts unchanged, load time dropped."""
    return poi_counts.select("city", "office_count", "pg_count", "col_uni_count", "malls_count")


def signal_totals(tables: dict[str, DataFrame]) -> DataFrame:
    """Per signal: rows, rows with a value, and the total every share divides by."""
    parts = []
    for name, spec in SIGNALS.items():
        valued = tables[spec.table].select(spec.value().alias("value"))
        parts.append(
            valued.agg(
                F.count(F.lit(1)).alias("rows"),
                F.count("value").alias("counted"),
                F.sum("value").cast("double").alias("total"),
            ).select(F.lit(name).alias("signal"), "rows", "counted", "total")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# DuckDB reference SQL over the raw tables. round_half_up(x) is written as
# round(x::VARCHAR::DECIMAL(38,20), 2)::DOUBLE so that DuckDB rounds the
# shortest decimal form of the double, as Spark's round does.
REVENUE_SCORE_SQL = """
WITH v AS (SELECT city, revenue_delivery_apps + revenue_ride_sharing AS v FROM third_parties),
     t AS (SELECT sum(v) AS t FROM v)
SELECT city,
       round(CAST(CAST(100 * v / NULLIF(t, 0) AS VARCHAR) AS DECIMAL(38,20)), 2)::DOUBLE AS revenue_score
FROM v, t
"""

TRANSPORT_SCORE_SQL = """
WITH v AS (SELECT city, flights_per_day * 200 + trains_per_day * 1500 AS v FROM movements),
     t AS (SELECT sum(v) AS t FROM v)
SELECT city,
       round(CAST(CAST(100 * v / NULLIF(t, 0) AS VARCHAR) AS DECIMAL(38,20)), 2)::DOUBLE AS transport_score
FROM v, t
"""

POI_SCORE_SQL = """
WITH v AS (SELECT city, office_count + pg_count + col_uni_count + malls_count AS v FROM poi_counts),
     t AS (SELECT sum(v) AS t FROM v)
SELECT city,
       round(CAST(CAST(100 * v / NULLIF(t, 0) AS VARCHAR) AS DECIMAL(38,20)), 2)::DOUBLE AS poi_score
FROM v, t
"""

SAFETY_SCORE_SQL = """
WITH v AS (SELECT city, (safety_index - crime_rate + 100) / 2.0::DOUBLE AS v FROM city_safety),
     t AS (SELECT sum(v) AS t FROM v)
SELECT city,
       round(CAST(CAST(100 * v / NULLIF(t, 0) AS VARCHAR) AS DECIMAL(38,20)), 2)::DOUBLE AS safety_score
FROM v, t
"""

TRANSPORT_VOLUME_SQL = """
SELECT city, airport_count, rail_count, flights_per_day, trains_per_day,
       flights_per_day * 200 AS flight_pop, trains_per_day * 1500 AS rail_pop
FROM movements
"""

POI_ROWS_SQL = """
SELECT city, office_count, pg_count, col_uni_count, malls_count FROM poi_counts
"""

SIGNAL_TOTALS_SQL = """
SELECT 'revenue' AS signal, count(*) AS rows, count(v) AS counted, sum(v)::DOUBLE AS total
FROM (SELECT revenue_delivery_apps + revenue_ride_sharing AS v FROM third_parties)
UNION ALL
SELECT 'transport', count(*), count(v), sum(v)::DOUBLE
FROM (SELECT flights_per_day * 200 + trains_per_day * 1500 AS v FROM movements)
UNION ALL
SELECT 'poi', count(*), count(v), sum(v)::DOUBLE
FROM (SELECT office_count + pg_count + col_uni_count + malls_count AS v FROM poi_counts)
UNION ALL
SELECT 'safety', count(*), count(v), sum(v)::DOUBLE
FROM (SELECT (safety_index - crime_rate + 100) / 2.0::DOUBLE AS v FROM city_safety)
"""
