"""The demand model: scores per city, the score matrix, demand and allocation.

Rounding happens at three points, each stage using the rounded output of the
one before: every score, then expected demand, then contribution. Scores are
combined in double precision in the fixed order of the weights.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandscore import config
from demandscore.config import DEFAULT_CONFIG, DemandConfig
from demandscore.functions.bands import hour_value
from demandscore.functions.keys import city_key
from demandscore.operators.keyed import restrict_to_keys
from demandscore.operators.ranking import rank_bounded
from demandscore.operators.shares import exact_sum, mean_of_shares, percent_of, round_to, share_of_total
from demandscore.operators.tables import fill_numeric, with_constant

# Column order of the score matrix.
MATRIX_SCORES = ["city_score", "revenue_score", "weather_score", "transport_score", "poi_score", "safety_score"]
# Column order of the scorecard.
SCORECARD_SCORES = ["city_score", "transport_score", "poi_score", "revenue_score", "weather_score", "safety_score"]


def hour_profile(spark: SparkSession) -> DataFrame:
    """(hour, time_value) for hours 0 to 23."""
    hours = spark.range(24).select(F.col("id").alias("hour"))
    return hours.select("hour", hour_value("hour").alias("time_value"))


def time_score(profile: DataFrame, places: int | None = 2) -> DataFrame:
    """(hour, time_score): each hour's share of the whole day's scaled demand."""
    scaled = profile.select("hour", (F.col("time_value") * F.lit(config.TIME_VALUE_FACTOR)).alias("value"))
    return share_of_total(scaled, "value", "time_score", places).select("hour", "time_score")


def city_score(profile: DataFrame, places: int | None = 2) -> DataFrame:
    """(city, city_score): mean of the population share and the tourism share."""
    scored = mean_of_shares(profile, ["population_L", "tourists_count_cr"], "city_score", places)
    return scored.select("city", "city_score")


def weather_score(weather: DataFrame, places: int | None = 2) -> DataFrame:
    """(city, weather_score): each row's share of all temperature plus rain marks."""
    valued = weather.select("city", (F.col("temp_marks") + F.col("rain_marks")).alias("value"))
    return share_of_total(valued, "value", "weather_score", places).select("city", "weather_score")


def score_matrix(
    city_scores: DataFrame,
    other_scores: Mapping[str, DataFrame],
    bound: int | None = None,
) -> DataFrame:
    """One row per city key of ``city_scores`` with every score, missing ones 0.

    ``other_scores`` maps a score column to a frame (city, <score>). Keys are
    cleaned; a repeated key keeps its highest score. All scores are stacked
    into one long frame and pivoted with a single keyed aggregate, so the
    matrix costs one shuffle whatever the number of signals. When the spine is
    bounded (``bound`` rows, a shortlist), every input is first cut to the
    spine's keys with a broadcast semi join.
    """
    spine = city_scores.select(city_key("city").alias("key")).where(F.col("key").isNotNull()).distinct()
    stacked = city_scores.select(city_key("city").alias("key"), F.lit("city_score").alias("signal"), F.col("city_score").alias("score"))
    for name, frame in other_scores.items():
        part = frame.select(city_key("city").alias("key"), F.lit(name).alias("signal"), F.col(name).alias("score"))
        if bound is not None:
            part = restrict_to_keys(part, "key", spine, "key", bound)
        stacked = stacked.unionByName(part)
    pivot = stacked.groupBy("key").agg(
        F.max(F.when(F.col("signal") == "city_score", F.lit(True))).alias("_spine"),
        *[F.max(F.when(F.col("signal") == s, F.col("score"))).alias(s) for s in MATRIX_SCORES],
    )
    matrix = pivot.where(F.col("_spine") & F.col("key").isNotNull())
    return matrix.select(
        F.col("key").alias("city"), *[F.coalesce(F.col(s), F.lit(0.0)).alias(s) for s in MATRIX_SCORES]
    )


def hour_of(as_of: dt.datetime | str | None, tz: str) -> int:
    """Hour of ``as_of`` (None: now; without a zone: UTC) on the wall clock of ``tz``."""
    moment = dt.datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of or dt.datetime.now(dt.timezone.utc)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    return moment.astimezone(ZoneInfo(tz)).hour


def time_score_at(time_scores: DataFrame, as_of: dt.datetime | str, tz: str) -> Column:
    """The time score of the hour of ``as_of`` in ``tz``, as a scalar subquery."""
    return time_scores.where(F.col("hour") == hour_of(as_of, tz)).agg(F.max("time_score")).scalar()


def demand_expr(t: Column, cfg: DemandConfig = DEFAULT_CONFIG) -> Column:
    """round(sum of score * weight, places) in the weights' order; t is the time score."""
    expr = None
    for name, weight in cfg.weights:
        term = (t if name == "time_score" else F.col(name)) * F.lit(weight)
        expr = term if expr is None else expr + term
    return round_to(expr, cfg.places)


def with_demand(matrix: DataFrame, t: Column, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """The matrix with missing scores as 0, the time score t on every row, and demand."""
    filled = fill_numeric(matrix, 0.0, [s for s in MATRIX_SCORES if s in matrix.columns])
    timed = with_constant(filled, "time_score", t)
    return timed.withColumn("expected_demand", demand_expr(F.col("time_score"), cfg))


def expected_demand(
    matrix: DataFrame, time_scores: DataFrame, cfg: DemandConfig = DEFAULT_CONFIG
) -> DataFrame:
    """(city, expected_demand, rank) per matrix row; rank by demand, then city.

    The rank window spans the whole (shortlist-sized) matrix; for every known
    city use ``top_demand`` instead, which ranks only the first k.
    """
    t = time_score_at(time_scores, cfg.as_of, cfg.tz)
    scored = with_demand(matrix, t, cfg)
    ranked = rank_bounded(scored, [F.col("expected_demand").desc(), F.col("city").asc()])
    return ranked.select("city", "expected_demand", "rank")


def scorecard(matrix: DataFrame, time_scores: DataFrame, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every score, the time score of the hour of as_of and expected demand, per city."""
    t = time_score_at(time_scores, cfg.as_of, cfg.tz)
    scored = with_demand(matrix, t, cfg)
    return scored.select("city", *SCORECARD_SCORES, "time_score", "expected_demand")


def demand_contribution(demand: DataFrame, places: int | None = 2) -> DataFrame:
    """(city, contribution): each city's percentage of the summed (rounded) demand.

    The total is an exact decimal sum, so it does not depend on partitioning.
    Nothing corrects rounding: contributions need not add up to 100.
    """
    total = demand.agg(exact_sum("expected_demand").alias("total")).scalar()
    return demand.select("city", percent_of(F.col("expected_demand"), total, places).alias("contribution"))


def demand_by_hour(matrix: DataFrame, time_scores: DataFrame, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """(city, hour, expected_demand) for each matrix row and each hour of the day.

    Hours are generated per row and joined to the 24-row time profile on the
    hour (a broadcast equi-join of a fixed-size table).
    """
    hours = matrix.withColumn("hour", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(23).cast("bigint"))))
    joined = hours.join(F.broadcast(time_scores.select("hour", "time_score")), "hour", "inner")
    scored = joined.withColumn("expected_demand", demand_expr(F.col("time_score"), cfg))
    return scored.select("city", "hour", "expected_demand")
