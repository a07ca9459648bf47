"""The tables jobs read, and those they write between steps in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandscore.session import output_path, run_id


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Scratch:
    """One run's folder for intermediate tables.

    A written table cuts the lineage: when an executor is lost, Spark repeats
    the unfinished step from the files, never the steps before it.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = output_path(spark, "llm", run_id())
        self.written = 0

    def keep(self, df: DataFrame, *split_by: str) -> DataFrame:
        """df as written, in a folder for each value of the columns split_by."""
        self.written += 1
        path = f"{self.folder}/{self.written}"
        df.write.partitionBy(*split_by).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
