"""Top-k, ranks and ordered unions.

Most ranked outputs are bounded: ``top_k`` is a TakeOrderedAndProject (each
task keeps k rows, the driver merges at most k per task) and a rank column is
computed only over those k rows. ``rank_within_groups`` ranks all rows of a table
of any size, from range partitions and their counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandscore.sources.catalog import store


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows by ``order`` with a 1-based INT rank."""
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def rank_bounded(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Rank a frame whose size is bounded by construction (e.g. a shortlist)."""
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def rank_within_groups(df: DataFrame, groups: Sequence[str], order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Add each row's exact 1-based place in its group by ``order``, without gaps or repeats.

    Rows are sorted into range partitions over groups and order, so a group of any
    size is shared by many tasks. A row's rank is its place in its partition plus
    the number of rows that the group has in earlier partitions. That needs the
    partitions to stay as they are, so the sorted rows are written once.
    """
    by = [*map(F.col, groups), *order]
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    rows = df.repartitionByRange(*by).sortWithinPartitions(*by)
    rows = store(rows.select("*", F.spark_partition_id().alias("_part"), place.alias("_place")))
    counts = rows.groupBy(*groups, "_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_place").alias("_first"))
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(*groups, "_part", "_first", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    rank = F.col("_before") + F.col("_place") - F.col("_first") + 1
    return rows.join(before, [*groups, "_part"]).select(*df.columns, rank.alias(rank_col))


def priority_union(tiers: Sequence[DataFrame], key: str, limit: int, rank_col: str = "rank") -> DataFrame:
    """Order-preserving distinct union of ranked lists, cut at ``limit`` keys.

    Each tier has columns (key, pos). A key keeps its first place: lowest tier,
    then lowest pos. Tiers must be bounded (each is a top-k), so the final sort
    runs over at most sum(k) rows.
    """
    tagged = None
    for tier_no, tier in enumerate(tiers):
        part = tier.select(F.col(key), F.struct(F.lit(tier_no).alias("tier"), F.col("pos").alias("pos")).alias("_p"))
        tagged = part if tagged is None else tagged.unionByName(part)
    first = tagged.groupBy(key).agg(F.min("_p").alias("_p"))
    order = [F.col("_p.tier"), F.col("_p.pos")]
    return top_k(first, order, limit, rank_col).select(rank_col, key)
