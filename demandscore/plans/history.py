"""How the demand of every known city developed, from only what was known at each moment.

All moments are scored in one plan. Every figure a score needs is either a running
extreme of a city or a running total of a table, so each input row is read once and
counts from the first moment that knows it. A city's changes are then spread over
the moments up to its next change, which gives the rows of the result and no more.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandscore.config import DEFAULT_CONFIG, DemandConfig
from demandscore.functions.keys import city_key
from demandscore.functions.timefns import utc_day
from demandscore.operators.keyed import packed_order
from demandscore.operators.shares import exact_sum, percent_of, round_to
from demandscore.plans import model, signals, weather
from demandscore.schemas import SIGNAL_TABLES
from demandscore.sources.catalog import store

_DAY_US = 86_400_000_000
_NOON_US = _DAY_US // 2
HISTORY_SCHEMA = "as_of timestamp, city string, expected_demand double"


def history_moments(tables: Mapping[str, DataFrame]) -> list[dt.datetime]:
    """Noon (UTC) of the day after each day on which a signal row was loaded: at most one for each day."""
    days = reduce(DataFrame.union, [tables[name].select(utc_day("loaded_at").alias("day")) for name in SIGNAL_TABLES])
    noon = dt.time(12, tzinfo=dt.timezone.utc)
    loaded = days.where("day IS NOT NULL").distinct().orderBy("day").collect()
    return [dt.datetime.combine(row.day + dt.timedelta(days=1), noon) for row in loaded]


def first_moment(time: Column | str, moments: list[dt.datetime]) -> Column:
    """The number, from 0, of the first moment at or after a time; NULL if there is none.

    Moments lie at noon, so a time needs only to be rounded up to a noon and
    looked up in a list with an entry for each day.
    """
    days = [(int(moment.timestamp()) * 1_000_000 - _NOON_US) // _DAY_US for moment in moments]
    following, number = [], 0
    for day in range(days[0], days[-1] + 1):
        number += day > days[number]
        following.append(number)
    micros = F.unix_micros(F.col(time) if isinstance(time, str) else time)
    day = F.floor((micros + (_DAY_US - _NOON_US - 1)) / F.lit(_DAY_US).cast("decimal(20,0)")).cast("long")
    at = F.when(day > days[0], day - days[0]).when(day.isNotNull(), 0)
    return F.get(F.array(*map(F.lit, following)), at.cast("int"))


def _changes(tables: Mapping[str, DataFrame], population: DataFrame, responses: DataFrame, moments: list[dt.datetime]) -> DataFrame:
    """(key, moment) with the extremes of what became known of a city at a moment."""

    def rows(table: DataFrame, time: str, **figures: Column) -> DataFrame:
        return table.select(city_key("city").alias("key"), first_moment(time, moments).alias("moment"), *[c.alias(n) for n, c in figures.items()])

    known = F.lit(True)
    parts = [rows(tables[spec.table], "loaded_at", known=known, **{name: spec.value()}) for name, spec in signals.SIGNALS.items()]
    parts.append(rows(tables["tourism_cities"], "loaded_at", known=known, tourists=F.col("tourists_count_cr")))
    parts.append(rows(population, "fetched_at", population=F.col("population")))
    marked = weather.add_marks(weather.classified_responses(responses))
    # The latest usable response is the greatest by time and id; others give NULL.
    at = F.when(F.col("reason").isNull(), packed_order("requested_at", "response_id"))
    parts.append(rows(marked, "received_at", at=at, marks=F.col("temp_marks") + F.col("rain_marks")))
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    largest = [F.max(c).alias(c) for c in ("known", "tourists", "population", "at", *signals.SIGNALS)]
    smallest = [F.min(name).alias(f"least_{name}") for name in signals.SIGNALS]
    named = stacked.where("key IS NOT NULL AND key <> '' AND moment IS NOT NULL")
    # Time and marks are aggregated apart, as plain numbers: a struct would have every task sort its rows.
    found = named.groupBy("key", "moment").agg(*largest, *smallest, F.max_by("marks", "at").alias("marks"))
    return found.withColumn("weather", F.when(F.col("at").isNotNull(), F.struct("at", "marks"))).drop("at", "marks")


def _spread(changes: DataFrame, last: int) -> DataFrame:
    """A row for each moment from a city's first signal on, with all that was known of it by then."""
    by_time = Window.partitionBy("key").orderBy("moment")
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    figures = [(F.min(c) if c.startswith("least_") else F.max(c)).over(so_far).alias(c) for c in changes.columns[2:]]
    until = F.coalesce(F.lead("moment").over(by_time) - 1, F.lit(last))
    steps = changes.select("key", "moment", until.alias("until"), *figures).where("known")
    return steps.withColumn("moment", F.explode(F.sequence("moment", "until"))).drop("until", "known")


def _table_totals(tables: Mapping[str, DataFrame], moments: list[dt.datetime]) -> DataFrame:
    """(moment, total_<signal>...): what each signal's rows known at a moment add up to."""
    every = F.explode(F.sequence(F.lit(0), F.lit(len(moments) - 1))).alias("moment")
    parts = []
    for name, spec in signals.SIGNALS.items():
        value = spec.value().cast("decimal(38,2)").alias("value")
        new = tables[spec.table].select(first_moment("loaded_at", moments).alias("moment"), value).where("moment IS NOT NULL")
        none = tables[spec.table].sparkSession.range(1).select(every, F.lit(0).cast("decimal(38,2)").alias("value"))
        parts.append(new.union(none).groupBy("moment").agg(F.sum("value").alias("value")).withColumn("signal", F.lit(name)))
    so_far = Window.partitionBy("signal").orderBy("moment").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = reduce(DataFrame.union, parts).withColumn("total", F.sum("value").over(so_far).cast("double"))
    return running.groupBy("moment").agg(*[F.max(F.when(F.col("signal") == name, F.col("total"))).alias(f"total_{name}") for name in signals.SIGNALS])


def demand_history(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    population: DataFrame,
    weather_responses: DataFrame,
    time_scores: DataFrame,
    cfg: DemandConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """(as_of, city, expected_demand) of every moment and every city known by then.

    Each moment equals a scoring of all cities as of that moment over the signal
    rows loaded, pages fetched and responses received by then. ``population`` has
    (city, population, fetched_at). Later rows change no earlier moment.
    """
    moments = history_moments(tables)
    if not moments:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    cities = _spread(_changes(tables, population, weather_responses, moments), len(moments) - 1)
    lakhs = F.coalesce(F.floor(F.col("population") / F.lit(100000)).cast("bigint"), F.lit(cfg.default_population_l))
    cities = cities.withColumns({"population": lakhs, "tourists": F.coalesce("tourists", F.lit(cfg.default_tourists_cr)), "weather": F.col("weather.marks")})
    cities = store(cities)

    totals = cities.groupBy("moment").agg(
        exact_sum("population").alias("total_population"), exact_sum("tourists").alias("total_tourists"), F.sum("weather").alias("total_weather")
    )
    hours = spark.createDataFrame([(i, at, model.hour_of(at, cfg.tz)) for i, at in enumerate(moments)], "moment int, as_of timestamp, hour long")
    # One row for each moment, so for each day at most.
    totals = totals.join(_table_totals(tables, moments), "moment").join(hours, "moment").join(time_scores, "hour")
    scored = cities.join(F.broadcast(totals), "moment")

    scores = {"weather_score": percent_of(F.col("weather"), F.col("total_weather"), cfg.places)}
    for name, spec in signals.SIGNALS.items():
        total = F.col(f"total_{name}")
        # The highest share comes from the largest value, or from the smallest if the total is negative.
        scores[spec.score] = percent_of(F.when(total < 0, F.col(f"least_{name}")).otherwise(F.col(name)), total, cfg.places)
    shares = [F.try_divide(F.lit(100) * F.col(c), F.col(f"total_{c}")) for c in ("population", "tourists")]
    scores["city_score"] = round_to((shares[0] + shares[1]) / F.lit(2), cfg.places)
    filled = scored.select("as_of", F.col("key").alias("city"), "time_score", *[F.coalesce(c, F.lit(0.0)).alias(n) for n, c in scores.items()])
    return filled.select("as_of", "city", model.demand_expr(F.col("time_score"), cfg).alias("expected_demand"))
