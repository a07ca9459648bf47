"""Revenue of cities that have none on file, estimated from their other signals.

A linear regression of the logarithm of revenue on the logarithms of the other
figures. All that it needs of the cities are sums of products, which Spark adds up
exactly, so the estimates don't depend on how rows are partitioned; the driver
solves for a few dozen weights.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandscore.functions.keys import city_key
from demandscore.schemas import SIGNAL_TABLES

# One city in five is kept from learning, by its name alone.
HELD_OUT_SHARE = 5
_SUM = "decimal(38,12)"
# Keeps the weights finite where figures say the same or are always missing.
_RIDGE = 1e-3


def _latest(table: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """The latest known value of each column per city key."""
    known = [F.max_by(c, F.when(F.col(c).isNotNull(), F.col("loaded_at"))).cast("double").alias(c) for c in columns]
    return table.groupBy(city_key("city").alias("city")).agg(*known)


def _features(columns: list[str]) -> list[Column]:
    """1, then for each figure its logarithm (0 if missing) and whether it is missing."""
    features = [F.lit(1.0)]
    for c in columns:
        known = F.col(c).isNotNull() & (F.col(c) >= 0) & (F.col(c) < float("inf"))
        features += [F.when(known, F.log1p(c)).otherwise(0.0), F.when(known, 0.0).otherwise(1.0)]
    return features


def revenue_estimates(profile: DataFrame, revenue: DataFrame, tables: Mapping[str, DataFrame], population: DataFrame) -> DataFrame:
    """(city, revenue, held_out, estimate) for each city of ``profile``.

    ``revenue`` is the current table of both revenues by city key; a sum that is
    missing or below 1 counts as unknown. Estimates are learned from the known
    cities that are not held out, and stay within what those earn. Without any,
    they are 0.
    """
    others = {name: columns for name, columns in SIGNAL_TABLES.items() if name != "third_parties"}
    parts = [_latest(tables[name], columns) for name, columns in others.items()]
    parts.append(population.groupBy(city_key("city").alias("city")).agg(F.max("population").cast("double").alias("population")))
    total = F.col("revenue_delivery_apps") + F.col("revenue_ride_sharing")
    known = revenue.select("city", F.when(total >= 1, total).alias("revenue"))
    cities = reduce(lambda left, right: left.join(right, "city", "left"), [known, *parts], profile.select("city"))

    names = [c for columns in others.values() for c in columns] + ["population"]
    held_out = F.col("revenue").isNotNull() & (F.crc32(F.encode("city", "utf-8")) % HELD_OUT_SHARE == 0)
    rows = cities.select("city", "revenue", held_out.alias("held_out"), F.array(*_features(names)).alias("x"), F.log("revenue").alias("y"))

    n = 2 * len(names) + 1
    term = lambda i: F.col("y") if i == n else F.col("x")[i]
    pairs = [(i, j) for i in range(n + 1) for j in range(i, n + 1)]
    sums = [F.sum((term(i) * term(j)).cast(_SUM)).cast("double").alias(f"s{i}_{j}") for i, j in pairs]
    learned = rows.where("revenue IS NOT NULL AND NOT held_out").agg(*sums, F.min("y").alias("low"), F.max("y").alias("high")).first()
    if learned["low"] is None:
        return rows.select("city", "revenue", "held_out", F.lit(0.0).alias("estimate"))
    products = np.zeros((n + 1, n + 1))
    for i, j in pairs:
        products[i, j] = products[j, i] = learned[f"s{i}_{j}"]
    penalty = np.diag([0.0, *[_RIDGE * products[0, 0]] * (n - 1)])
    weights = np.linalg.solve(products[:n, :n] + penalty, products[:n, n])

    guess = reduce(lambda a, b: a + b, [F.col("x")[i] * float(w) for i, w in enumerate(weights)])
    bounded = F.least(F.greatest(guess, F.lit(learned["low"])), F.lit(learned["high"]))
    return rows.select("city", "revenue", "held_out", F.exp(bounded).alias("estimate"))
