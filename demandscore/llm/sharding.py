"""Placing documents on shards with a table that shards fill in turns.

Each shard prefers the slots of a prime-sized table in an order of its own, and
shards take turns to claim their next free slot. All get nearly the same number
of slots, and when a shard comes or goes, most slots keep their owner.
"""

from __future__ import annotations

from collections.abc import Sequence
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandscore.llm.scratch import read_table

SHARDS = tuple(f"shard-{i:03d}" for i in range(64))
# A prime far above 100 slots a shard keeps shards within 1 % of each other.
SLOTS = 65_537


def fill_slots(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The index of the shard that owns each slot; slots must be prime."""
    if not 0 < len(shards) <= slots:
        raise ValueError(f"{len(shards)} shards for {slots} slots")
    place = [crc32(f"place {name}".encode()) % slots for name in shards]
    step = [crc32(f"step {name}".encode()) % (slots - 1) + 1 for name in shards]
    owner = [-1] * slots
    for claimed in range(slots):
        shard = claimed % len(shards)
        while owner[place[shard]] >= 0:
            place[shard] = (place[shard] + step[shard]) % slots
        owner[place[shard]] = shard
    return owner


def assign_shards(docs: DataFrame, shards: Sequence[str] = SHARDS, slots: int = SLOTS, id_column: str = "doc_id") -> DataFrame:
    """Add the column shard, the name of each document's shard.

    The table has `slots` rows whatever the documents, so it is broadcast and
    no document moves. Rows of one id share a shard; rows without an id are
    placed by their other columns. A column that is already called shard is
    replaced.
    """
    docs = docs.drop("shard")
    owners = F.split(F.lit(",".join(map(str, fill_slots(shards, slots)))), ",")
    names = F.array(*[F.lit(name) for name in shards])
    table = docs.sparkSession.range(1).select(F.posexplode(owners).alias("__slot", "owner"))
    table = table.select("__slot", F.element_at(names, F.col("owner").cast("int") + 1).alias("shard"))
    key = F.when(F.col(id_column).isNull(), F.xxhash64(*docs.columns)).otherwise(F.xxhash64(id_column))
    placed = docs.withColumn("__slot", F.pmod(key, F.lit(slots)).cast("int")).join(F.broadcast(table), "__slot")
    return placed.select(*docs.columns, "shard")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document."""
    return assign_shards(read_table(spark, data_dir, "documents").select("doc_id"))


def place_on_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with the shard of each."""
    return assign_shards(docs)
