"""Reading raw inputs with declared schemas.

Parquet columns bind by name; CSV columns bind by position, so a CSV whose
header is in another order would load with swapped values. Both readers here
check the stored column names and order against the declared schema first and
raise on any difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from demandscore.schemas import INPUTS

# CSV settings that keep every value as written: whitespace at both ends,
# microsecond timestamps, quoted fields spanning lines.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CSV_WRITE_OPTIONS: dict[str, str] = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
    "escape": '"',
    "emptyValue": '""',
}
CSV_READ_OPTIONS: dict[str, str] = {
    "header": "true",
    "enforceSchema": "false",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
    "escape": '"',
    "mode": "FAILFAST",
}


class SchemaMismatch(ValueError):
    """A stored file's columns differ from the declared schema."""


def check_columns(found: list[str], declared: T.StructType, source: str) -> None:
    expected = declared.fieldNames()
    if found != expected:
        raise SchemaMismatch(f"{source}: columns {found} differ from declared {expected}")


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parquet with a declared schema; the stored names and order must match."""
    stored = spark.read.parquet(path).schema.fieldNames()
    check_columns(stored, schema, path)
    return spark.read.schema(schema).parquet(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Headered CSV; with a schema, Spark checks every file's header against it.

    Without a schema the types are inferred, at the cost of an extra pass.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    return reader.schema(schema).csv(path)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw input of the model from ``data_dir``: ``name``.parquet or ``name``.csv."""
    schema = INPUTS[name]
    base = f"{data_dir.rstrip('/')}/{name}"
    if not path_exists(spark, f"{base}.parquet") and path_exists(spark, f"{base}.csv"):
        return read_csv(spark, f"{base}.csv", schema)
    return read_parquet(spark, f"{base}.parquet", schema)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm_path))
