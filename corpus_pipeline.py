"""Turning raw documents into a sharded training corpus.

Each stage takes the documents that the one before it left and decides about
all of them: quality rules, near-duplicates, benchmark passages, the mix of
sources, and the shard of each document. Its result is written before the next
begins, so that a lost executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandscore.llm.contamination import drop_contaminated
from demandscore.llm.mixing import repeat_by_mix
from demandscore.llm.near_duplicates import keep_one_of_each_group
from demandscore.llm.quality_rules import drop_rejected
from demandscore.llm.scratch import Scratch, read_table
from demandscore.llm.sharding import place_on_shards

STAGES = [
    ("quality rules", drop_rejected),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", repeat_by_mix),
    ("shards", place_on_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of data_dir after all stages, with the shard of each."""
    scratch = Scratch(spark)
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, data_dir))
    return docs
