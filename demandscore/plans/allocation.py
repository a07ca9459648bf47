"""What the ranking of all cities is used for: dealing out scooters, and how firm it is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandscore.config import DEFAULT_CONFIG, DemandConfig
from demandscore.operators.ranking import rank_within_groups
from demandscore.plans.model import SCORECARD_SCORES, demand_expr

WHOLE = "decimal(38,0)"
# The ranking in which every signal counts.
ALL_SIGNALS = "all"


def scooter_allocation(demand: DataFrame, fleet: int, places: int = 6) -> DataFrame:
    """(city, expected_demand, scooters): whole scooters in proportion to demand that add up to ``fleet``.

    Each city gets its exact quota rounded down; those left over go one each to
    the cities with the largest fractions cut off, ties by city. Demand counts as
    a whole number of its last decimal place, so every comparison is exact.
    Negative demand counts as none; without any demand nobody gets a scooter.
    """
    if fleet < 0:
        raise ValueError("fleet must not be negative")
    weight = F.greatest(F.coalesce(F.col("expected_demand"), F.lit(0.0)).cast(f"decimal(28,{places})"), F.lit(0)) * F.lit(10**places)
    weighed = demand.select("city", "expected_demand", weight.cast("decimal(19,0)").alias("weight"))
    total = F.nullif(weighed.agg(F.sum("weight").cast("decimal(19,0)")).scalar(), F.lit(0))
    claim = (F.lit(fleet).cast("decimal(18,0)") * F.col("weight")).cast(WHOLE)
    quotas = weighed.select("city", "expected_demand", claim.alias("claim"), total.alias("total")).select(
        "city",
        "expected_demand",
        F.coalesce(F.expr("claim div total"), F.lit(0)).alias("quota"),
        F.coalesce(F.expr("claim % total"), F.lit(0)).cast(WHOLE).alias("cut_off"),
        F.lit(fleet).cast("long").alias("fleet"),
    )
    ranked = rank_within_groups(quotas, ["fleet"], [F.col("cut_off").desc(), F.col("city").asc()])
    dealt = ranked.agg(F.sum("quota")).scalar()
    extra = ((F.col("cut_off") > 0) & (F.col("rank") <= F.col("fleet") - dealt)).cast("long")
    return ranked.select("city", "expected_demand", (F.col("quota") + extra).alias("scooters"))


def weight_sensitivity(scores: DataFrame, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """(city, signal, rank_full, rank_without, places_lost) per city and signal.

    ``scores`` holds the six scores of each city. All cities are ranked by their
    weighted sum, then again without each signal in turn. The time score, equal
    for all cities, is left out. The seven rankings are made as one.
    """
    signals = {name.removesuffix("_score"): name for name in SCORECARD_SCORES}

    def without(signal: str) -> F.Column:
        own = tuple((name, 0.0 if name == signals.get(signal) else weight) for name, weight in cfg.weights if name != "time_score")
        total = demand_expr(F.lit(0.0), DemandConfig(weights=own, places=cfg.places))
        return F.struct(F.lit(signal).alias("signal"), total.alias("total"))

    sums = scores.select("city", F.inline(F.array(*map(without, [ALL_SIGNALS, *signals]))))
    ranked = rank_within_groups(sums, ["signal"], [F.col("total").desc(), F.col("city").asc()])
    ranks = ranked.groupBy("city").agg(F.map_from_entries(F.collect_list(F.struct("signal", "rank"))).alias("ranks"))
    each = ranks.select("city", F.col("ranks")[ALL_SIGNALS].alias("rank_full"), F.explode("ranks").alias("signal", "rank_without"))
    lost = F.col("rank_without") - F.col("rank_full")
    return each.where(F.col("signal") != ALL_SIGNALS).select("city", "signal", "rank_full", "rank_without", lost.alias("places_lost"))
