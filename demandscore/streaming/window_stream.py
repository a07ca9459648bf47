"""Usable observations per hour and temperature band, given out while responses still arrive.

An hour's count is final once arrivals have passed its end plus the allowed lateness.
The stream then emits it, in the micro-batch that passed that time; responses that
come later are added to it as dropped ones. ``finish_windows`` emits the hours still
open when the stream ends. Each micro-batch writes a folder of its own, which a
repeated batch replaces, so a restart neither loses nor repeats a count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from demandscore.sources.tables import path_exists
from demandscore.streaming.weather_stream import append_marks, start_batches, stored_marks, window_counts

ONE_HOUR = dt.timedelta(hours=1)
# Arrivals up to ``clock`` had been read after the batch; a row without window holds the clock alone.
EMITTED_SCHEMA = "window_start timestamp, temp_marks bigint, responses bigint, late_dropped bigint, clock bigint, batch bigint"
_HOUR_US = 3_600_000_000
# The clock before the first arrival and after the last.
_NEVER, _ENDED = -(1 << 62), 1 << 62


def emitted(spark: SparkSession, output_dir: str) -> DataFrame:
    """What each batch gave out: counts of windows that became final, and late drops of earlier ones."""
    folder = f"{output_dir}/windows"
    if not path_exists(spark, folder):
        return spark.createDataFrame([], EMITTED_SCHEMA)
    return spark.read.schema(EMITTED_SCHEMA).parquet(folder)


def emitted_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """(window_start, temp_marks, responses, late_dropped) of all windows given out so far."""
    rows = emitted(spark, output_dir).where("window_start IS NOT NULL").groupBy("window_start", "temp_marks")
    return rows.agg(F.sum("responses").alias("responses"), F.sum("late_dropped").alias("late_dropped"))


def _deadline(lateness: dt.timedelta) -> Column:
    """When the window of a row is final, in microseconds."""
    requested = F.unix_micros("requested_at")
    return requested - F.pmod(requested, F.lit(_HOUR_US)) + _HOUR_US + int(lateness.total_seconds() * 1_000_000)


def _emit(spark: SparkSession, output_dir: str, batch_id: int, before: int, clock: int, lateness: dt.timedelta) -> None:
    marks, deadline = stored_marks(spark, output_dir + "/marks"), _deadline(lateness)
    # Only marks of the windows that close now are read again, and what the batch itself brought.
    edge = F.timestamp_micros(F.lit(max(before, 0) - int(lateness.total_seconds() * 1_000_000) - _HOUR_US))
    closing = marks.where((F.col("requested_at") >= edge) | F.lit(before == _NEVER)).where((deadline >= before) & (deadline < clock))
    late = marks.where((F.col("batch") == batch_id) & (deadline < before))
    counts = window_counts(closing.union(late), lateness).withColumn("clock", F.lit(clock))
    marker = spark.range(1).select(*[F.lit(None).cast(t).alias(c) for c, t in counts.dtypes[:-1]], F.lit(clock).alias("clock"))
    counts.union(marker).coalesce(1).write.mode("overwrite").parquet(f"{output_dir}/windows/batch={batch_id}")


def _clock(spark: SparkSession, output_dir: str, batch_id: int) -> int:
    passed = emitted(spark, output_dir).where(F.col("batch") < batch_id).agg(F.max("clock")).first()[0]
    return _NEVER if passed is None else passed


def start_window_stream(
    responses: DataFrame, output_dir: str, checkpoint_dir: str, lateness: dt.timedelta = ONE_HOUR, available_now: bool = True
) -> StreamingQuery:
    """Count a stream of responses that comes in the order of received_at; timed-out ones may come at any point."""
    spark = responses.sparkSession

    def count(batch: DataFrame, batch_id: int) -> None:
        latest = append_marks(batch, batch_id, output_dir + "/marks")
        before = _clock(spark, output_dir, batch_id)
        _emit(spark, output_dir, batch_id, before, max(before, _NEVER if latest is None else latest), lateness)

    return start_batches(responses, count, checkpoint_dir, available_now)


def finish_windows(spark: SparkSession, output_dir: str, lateness: dt.timedelta = ONE_HOUR) -> None:
    """Emit the windows still open, once the stream has ended.

    They take the place of the next batch, so a stream that goes on after all replaces them.
    """
    last = emitted(spark, output_dir).agg(F.max("batch")).first()[0]
    if last is not None:
        before = _clock(spark, output_dir, last + 1)
        if before < _ENDED:
            _emit(spark, output_dir, last + 1, before, _ENDED, lateness)
