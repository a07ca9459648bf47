"""Spreading CPU-heavy row work over the cluster.

Parsing HTML pages or JSON bodies costs far more per row than reading them. A
small input stored as one large row group arrives as one or two partitions,
which would leave every other core idle. For such inputs set
``spark.demandscore.parsePartitions``: the rows are then dealt out to that many
partitions before they are parsed. Leave it unset for large tables, which
arrive in many partitions as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

PARSE_PARTITIONS_CONF = "spark.demandscore.parsePartitions"


def spread(df: DataFrame) -> DataFrame:
    partitions = df.sparkSession.conf.get(PARSE_PARTITIONS_CONF, None)
    return df if df.isStreaming or not partitions else df.repartition(int(partitions))
