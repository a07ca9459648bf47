"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandscore.llm.scratch import Scratch


def components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """The smallest reachable id for every id on an edge, as (id, component).

    edges has two id columns, in any order and with repeats; null ends and
    loops are ignored. Each pass links the neighbours of every id to the
    smallest of them, first the larger ones, then the smaller ones, until every
    component is a star around its smallest id. Passes exchange edges alone,
    and minima are taken inside tasks before rows move, so an id with very many
    neighbours costs no single task its whole neighbourhood.
    """
    a, b = edges.columns
    links = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct()
    links = scratch.keep(links)
    state = None
    while True:
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        links = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = links.groupBy("u").agg(F.min("v").alias("m"))
        hung = links.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = scratch.keep(hung.union(least.select("u", F.col("m").alias("v"))).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("id"), F.col("v").alias("component")).union(roots)
