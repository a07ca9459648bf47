"""Scoring every known city, not only the shortlist.

The spine is every city key found in the five signal files. Nothing here is
bounded by a shortlist, so nothing is broadcast on faith: per-key aggregates
are hash-partitioned on the key, the score matrix is one keyed aggregate over
all stacked scores, and only the top-k report sorts (k rows per task).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandscore.config import DEFAULT_CONFIG, DemandConfig
from demandscore.functions.keys import city_key, has_city_key
from demandscore.operators.ranking import top_k
from demandscore.plans import model, signals, weather
from demandscore.plans.shortlist import city_profile_all
from demandscore.schemas import SIGNAL_TABLES


def known_city_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(city): every distinct non-empty city key over the five signal files."""
    keys = None
    for name in SIGNAL_TABLES:
        part = tables[name].where(has_city_key("city")).select(city_key("city").alias("city"))
        keys = part if keys is None else keys.unionByName(part)
    return keys.distinct()


def all_city_matrix(
    tables: Mapping[str, DataFrame],
    population_rows: DataFrame,
    weather_responses: DataFrame,
    cfg: DemandConfig = DEFAULT_CONFIG,
    spine: DataFrame | None = None,
) -> DataFrame:
    """Score matrix over every known city key.

    The spine and the parsed population rows are each used by several parts
    of the plan (the profile, its share totals, the weather cut, the matrix);
    pass them written and read back, so pages are parsed and keys found once.
    """
    spine = known_city_keys(tables) if spine is None else spine
    profile = city_profile_all(spine, population_rows, tables["tourism_cities"], cfg)
    city_scores = model.city_score(profile, cfg.places)
    latest = weather.weather_latest_per_city(weather_responses).join(spine, "city", "left_semi")
    weather_scores = model.weather_score(latest, cfg.places)
    others = {"weather_score": weather_scores}
    for name, spec in signals.SIGNALS.items():
        others[spec.score] = signals.signal_score(tables[spec.table], name, cfg.places)
    return model.score_matrix(city_scores, others, bound=None)


def scorecard_all_cities(matrix: DataFrame, time_scores: DataFrame, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    return model.scorecard(matrix, time_scores, cfg)


def demand_all_cities(matrix: DataFrame, time_scores: DataFrame, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    t = model.time_score_at(time_scores, cfg.as_of, cfg.tz)
    return model.with_demand(matrix, t, cfg).select("city", "expected_demand")


def contribution_all_cities(demand: DataFrame, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    return model.demand_contribution(demand, cfg.places)


def top_demand_cities(demand: DataFrame, k: int = 10) -> DataFrame:
    """(rank, city, expected_demand) of the k cities with the highest demand, ties by city."""
    ranked = top_k(demand, [F.col("expected_demand").desc(), F.col("city").asc()], k)
    return ranked.select("rank", "city", "expected_demand")
