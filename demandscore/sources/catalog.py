"""Catalog tables that a rerun replaces and that merges update by key.

Each write goes to a new version folder under the table's folder and then the
catalog entry is pointed at it. That makes replacing a table safe even when
the new contents are computed from the table itself (a merge), readers never
see a half-written table, and a failed write leaves the previous version in
place. Earlier versions stay on storage as history.
"""

from __future__ import annotations

from collections.abc import Callable
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandscore.session import output_path, run_id
from demandscore.sources.tables import path_exists


def store(df: DataFrame) -> DataFrame:
    """The rows of ``df``, written once to the shared output root and read back.

    Later steps then read the files: nothing is computed twice, and a lost
    executor repeats its own step only.
    """
    spark = df.sparkSession
    path = output_path(spark, "steps", run_id())
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def overwrite_table(df: DataFrame, name: str, fmt: str = "parquet", location: str | None = None) -> DataFrame:
    """Replace table ``name`` (data and schema) with ``df``; returns the table.

    A table whose columns stay the same is only pointed at its new contents, so
    readers find it at any time; with other columns it is made anew.
    """
    spark = df.sparkSession
    base = location or output_path(spark, "tables", name)
    version = f"{base.rstrip('/')}/v-{run_id()}"
    df.write.format(fmt).mode("errorifexists").save(version)
    if table_exists(spark, name) and spark.table(name).schema == spark.read.format(fmt).load(version).schema:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{version}'")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=version, source=fmt)
    return spark.table(name)


def append_to_table(df: DataFrame, name: str, fmt: str = "parquet", location: str | None = None, load: str | None = None) -> DataFrame:
    """Add the rows of ``df`` to table ``name``, made if absent; returns the added rows as stored.

    Every load is a partition of its own (column ``load``), so earlier loads are never rewritten.
    A load that is given a name is added once; adding it again returns what was stored.
    """
    spark = df.sparkSession
    stored = f"{location or output_path(spark, 'tables', name)}/load={load}"
    if load and path_exists(spark, stored):
        return spark.read.format(fmt).schema(df.schema).load(stored)
    load = load or run_id()
    writer = df.withColumn("load", F.lit(load)).write.format(fmt).mode("append").partitionBy("load")
    writer.option("path", location or output_path(spark, "tables", name)).saveAsTable(name)
    return spark.table(name).where(F.col("load") == load).drop("load")


def merge_into_table(
    spark: SparkSession,
    name: str,
    batch: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    fmt: str = "parquet",
    location: str | None = None,
) -> DataFrame:
    """Merge a batch into table ``name``: new contents = combine(current ∪ batch).

    ``combine`` must pick one row per key (for example ``best_per_key``); when
    it is a maximum over an order, merging is order-free and idempotent:
    loads applied in any order, or twice, give the same table.
    """
    if table_exists(spark, name):
        current = spark.table(name)
        rows = current.unionByName(batch.select(*current.columns))
    else:
        rows = batch
    return overwrite_table(combine(rows), name, fmt, location)


def table_of(base: str, data_dir: str) -> str:
    """A table name for the loads of one data folder, so that folders do not mix."""
    return f"{base}_{crc32(data_dir.rstrip('/').encode()):08x}"
