"""Session settings and the shared locations jobs write to.

Jobs write tables and exported files under one output root on shared storage.
The root comes from the session, never from a machine-local default:

* ``spark.demandscore.outputDir`` when set, otherwise
* ``<spark.checkpoint.dir>/demandscore``, the shared folder the cluster names
  for reliable checkpoints, otherwise
* ``<spark.sql.warehouse.dir>/demandscore``.

Jobs cut lineage by writing each layer as a table under that root and reading
it back, so a lost executor repeats one stage, not the whole job.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.demandscore.outputDir"

# Settings a scoring job wants on any cluster. Adaptive execution re-plans
# joins and coalesces small shuffles at run time and splits skewed partitions.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # HTML pages reach a few hundred KB; keep Arrow batches to a bounded size.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "512",
}


def build_session(master: str | None = None, app_name: str = "demandscore", **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]])


def output_root(spark: SparkSession) -> str:
    """Shared folder for tables and exports of this library."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    # The configured folder, not the per-application subfolder Spark makes
    # inside it, so a later run replaces the files of the last one.
    shared = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if shared:
        return _join(shared, "demandscore")
    return _join(spark.conf.get("spark.sql.warehouse.dir"), "demandscore")


def output_path(spark: SparkSession, *parts: str) -> str:
    return _join(output_root(spark), *parts)


def run_id() -> str:
    """A fresh name for folders a single run creates."""
    return uuid.uuid4().hex
