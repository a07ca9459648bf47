"""Weather responses as a stream.

Two continuous jobs over a stream of stored responses (any streaming source
with the weather_responses schema, for example a folder that response files
land in):

* ``start_marks_stream``: stores the marks of every usable response once,
  however late it arrives and however often it is repeated; ``window_counts``
  counts stored ones by hour, telling late ones apart (``window_stream`` does so
  while they arrive);
* ``start_latest_stream``: keeps one current observation per city key, where
  a late row never replaces a newer observation.

Each micro-batch writes a folder of its own, ``batch=<id>``, which a repeated batch
replaces. So both restart from their checkpoint folder without loss or repeats.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from demandscore.functions.keys import city_key
from demandscore.operators.keyed import latest_per_key
from demandscore.plans import weather as weather_plans
from demandscore.sources.tables import path_exists

MARK_OUTPUT = ["response_id", "city", "temperature", "temp_marks", "rainfall_mm", "rain_marks"]
LATEST_OUTPUT = ["city", "response_id", "requested_at", *weather_plans.MARK_COLUMNS]
WINDOW_OUTPUT = ["window_start", "temp_marks", "responses", "late_dropped"]
MARK_STORE_SCHEMA = (
    "response_id bigint, city string, temperature double, temp_marks bigint, rainfall_mm double, rain_marks bigint, "
    "requested_at timestamp, received_at timestamp, batch bigint"
)
LATEST_STORE_SCHEMA = (
    "city string, response_id bigint, requested_at timestamp, temperature double, temp_marks bigint, "
    "rainfall_mm double, rain_marks bigint, batch bigint"
)


@contextmanager
def _state_partitions(spark: SparkSession, partitions: int | None):
    """Start a query with ``partitions`` state partitions.

    A streaming query fixes the number of partitions of its state at its first
    start, from spark.sql.shuffle.partitions (restarts keep the stored value).
    Size it to the state, not to the batch: few for a bounded set of keys,
    many for de-duplication state at high volume.
    """
    if partitions is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _start(writer, spark: SparkSession, available_now: bool, partitions: int | None) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with _state_partitions(spark, partitions):
        return writer.start()


def classified_marks(responses: DataFrame) -> DataFrame:
    """Every response with its reject reason (NULL when usable), readings and marks.

    Works on a batch or a stream. Each body is parsed once; filter on
    ``reason`` only after a stateful step, so the filter is not pushed below
    the parse.
    """
    return weather_plans.add_marks(weather_plans.classified_responses(responses).drop("body", "reject_code"))


# --- marks ------------------------------------------------------------------------------


def _stored(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)


def _store(rows: DataFrame, folder: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")


def stored_marks(spark: SparkSession, output_dir: str) -> DataFrame:
    """What the marks stream has stored so far."""
    return _stored(spark, output_dir, MARK_STORE_SCHEMA)


def append_marks(batch: DataFrame, batch_id: int, output_dir: str) -> int | None:
    """Store the marks of the usable responses of a batch that no earlier batch has stored.

    Copies of a response share its request time, so only stored ids from the batch's
    own span of request times are compared; the others are skipped by the files'
    statistics. Returns the last arrival in the batch, in microseconds.
    """
    asked, arrived = F.unix_micros("requested_at"), F.unix_micros("received_at")
    first, last, latest = batch.agg(F.min(asked), F.max(asked), F.max(arrived)).first()
    in_span = F.col("requested_at").between(*[F.timestamp_micros(F.lit(t).cast("long")) for t in (first, last)])
    known = stored_marks(batch.sparkSession, output_dir).where(in_span & (F.col("batch") < batch_id)).select("response_id")
    usable = weather_plans.distinct_responses(batch).where(F.col("reason").isNull())
    fresh = weather_plans.add_marks(usable).join(known, "response_id", "left_anti")
    _store(fresh.select(*MARK_OUTPUT, "requested_at", "received_at"), output_dir, batch_id)
    return latest


def start_batches(responses: DataFrame, each: Callable[[DataFrame, int], object], checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    writer = responses.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(each)
    return _start(writer, responses.sparkSession, available_now, None)


def start_marks_stream(responses: DataFrame, output_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Add the marks of each usable response to a folder, once.

    No response is too late, and no state is kept besides the folder.
    """
    return start_batches(responses, lambda batch, batch_id: append_marks(batch, batch_id, output_dir), checkpoint_dir, available_now)


def window_counts(marks: DataFrame, lateness: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Stored responses per UTC hour of request and temperature marks, on time and late.

    A response is on time if it arrived no later than the end of its hour plus
    ``lateness``. Only its own times decide, so late ones are counted whenever
    they come.
    """
    hour = F.window("requested_at", "1 hour")
    deadline_us = F.unix_micros(F.col("w.end")) + F.lit(int(lateness.total_seconds() * 1_000_000))
    on_time = F.coalesce(F.unix_micros(F.col("received_at")) <= deadline_us, F.lit(False))
    counts = marks.withColumn("w", hour).withColumn("on_time", on_time).groupBy("w", "temp_marks")
    counts = counts.agg(F.count_if("on_time").alias("responses"), F.count_if(~F.col("on_time")).alias("late_dropped"))
    return counts.select(F.col("w.start").alias("window_start"), "temp_marks", "responses", "late_dropped")


# --- latest observation per city --------------------------------------------------------


def latest_stream(responses: DataFrame) -> DataFrame:
    """Per city key, the usable observation with the latest request time (then id).

    A streaming aggregate of ``max_by`` over the packed (request time, id)
    order of usable rows: its state holds one fixed-width row per key, and in
    update mode each batch emits the keys whose best row changed.
    """
    keyed = classified_marks(responses).withColumn("key", city_key("city"))
    best = weather_plans.latest_usable_per_key(keyed)
    return best.select(F.col("key").alias("city"), *LATEST_OUTPUT[1:])


def stored_latest(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current observation of each city key, from what all batches have changed."""
    changes = _stored(spark, table_dir, LATEST_STORE_SCHEMA)
    return latest_per_key(changes, ["city"], "requested_at", "response_id", LATEST_OUTPUT[1:]).select(*LATEST_OUTPUT)


def start_latest_stream(
    responses: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Store the keys whose current observation each batch changes; ``stored_latest`` reads the table."""
    writer = latest_stream(responses).writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
    changed = writer.foreachBatch(lambda batch, batch_id: _store(batch, table_dir, batch_id))
    return _start(changed, responses.sparkSession, available_now, state_partitions)
