"""Publishing small results as single, named, headered CSV files.

Spark writes a folder of part files. A published export is one file with a
fixed name, so the writer sends the rows to one task, writes into a fresh
staging folder it creates, renames the part file over the target (replacing
the previous export) and removes its own staging folder.

One task writes the whole file, so this is for small, bounded results (city
lists, score files); large tables are written as partitioned tables instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from demandscore.session import run_id
from demandscore.sources.tables import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS

# A quoted empty field and a missing one both read back as NULL in Spark's CSV
# reader; reading quoted empties as this marker first keeps '' apart from NULL.
_EMPTY_MARK = "\u0000"


def _hadoop(spark: SparkSession):
    jvm = spark._jvm
    return jvm, jvm.org.apache.hadoop.fs.Path, spark._jsc.hadoopConfiguration()


def write_single_csv(
    df: DataFrame,
    path: str,
    order_by: Sequence[Column | str] | None = None,
    columns: Sequence[str] | None = None,
) -> str:
    """Write ``df`` as one headered CSV file at ``path``, replacing a previous one.

    Rows are written in ``order_by`` order; ``columns`` picks the columns
    written (the order may use columns that are not written).
    """
    spark = df.sparkSession
    jvm, Path, conf = _hadoop(spark)
    staging = f"{path.rstrip('/')}.staging-{run_id()}"
    one = df.repartition(1)
    if order_by:
        one = one.sortWithinPartitions(*order_by)
    if columns:
        one = one.select(*columns)
    one.write.options(**CSV_WRITE_OPTIONS).mode("errorifexists").csv(staging)

    staging_path = Path(staging)
    fs = staging_path.getFileSystem(conf)
    parts = [s.getPath() for s in fs.globStatus(Path(f"{staging}/part-*"))]
    target = Path(path)
    if parts:
        fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf)
        rename = jvm.org.apache.hadoop.fs.Options.Rename
        overwrite = spark.sparkContext._gateway.new_array(rename, 1)
        overwrite[0] = rename.OVERWRITE
        fc.rename(parts[0], target, overwrite)
    else:
        # An empty result still publishes its header.
        out = fs.create(target, True)
        out.write(bytearray((",".join(one.columns) + "\n").encode("utf-8")))
        out.close()
    fs.delete(staging_path, True)
    return path


def read_single_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read an export back with its declared schema, checking its header.

    Keeps '' apart from NULL and whitespace at both ends of every value.
    """
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    df = spark.read.options(**CSV_READ_OPTIONS).option("emptyValue", _EMPTY_MARK).schema(schema).csv(path)
    fixed = [
        (F.when(F.col(f.name) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(f.name)).alias(f.name))
        if isinstance(f.dataType, T.StringType)
        else F.col(f.name)
        for f in schema.fields
    ]
    return df.select(*fixed)
