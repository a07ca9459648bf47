"""Weather streams on files that land in arrival order, with a stop and restart in between."""

import datetime as dt
import json
import os
import tempfile

import pytest
from helpers import assert_rows_equal

from demandscore.plans import weather
from demandscore.schemas import WEATHER_RESPONSES
from demandscore.streaming import weather_stream as ws
from demandscore.streaming.window_stream import emitted, emitted_counts, finish_windows, start_window_stream

H = dt.timedelta(hours=1)
T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _body(temp, rain=None):
    doc = {"main": {"temp": temp}}
    if rain is not None:
        doc["rain"] = {"1h": rain}
    return json.dumps(doc)


# Made-up responses: copies, a late arrival with an older request, a time-out,
# an error body and an arrival just past the counting deadline.
ARRIVALS = [
    [
        (1, "agra", T0, T0 + 10 * 60 * dt.timedelta(seconds=1), 200, _body(25)),
        (2, "delhi", T0 + H, T0 + H, 200, _body(31, 3)),
        (2, "delhi", T0 + H, T0 + H, 200, _body(31, 3)),
        (3, "agra", T0 + 2 * H, None, None, None),
    ],
    [
        (4, "Agra ", T0 + 3 * H, T0 + 3 * H, 200, _body(18)),
        (5, "delhi", T0 + 2 * H, T0 + 4 * H + dt.timedelta(seconds=1), 200, _body(22, 0)),
        (6, "agra", T0 + 3 * H, T0 + 3 * H, 401, '{"cod":401}'),
    ],
    [
        (7, "agra", T0 + 2 * H, T0 + 500 * H, 200, _body(40)),
        (2, "delhi", T0 + H, T0 + H, 200, _body(31, 3)),
        (8, "delhi", T0 + 5 * H, T0 + 5 * H, 200, _body(20.0, 12)),
    ],
]


def _land(spark, landing, batches):
    for i, rows in batches:
        tmp = f"{landing}/_tmp{i}"
        spark.createDataFrame(rows, WEATHER_RESPONSES).coalesce(1).write.parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        os.rename(f"{tmp}/{part}", f"{landing}/arrival-{i:03d}.parquet")


def _stream(spark, landing):
    return spark.readStream.schema(WEATHER_RESPONSES).option("maxFilesPerTrigger", 1).parquet(landing)


def _all_rows(spark):
    return spark.createDataFrame([r for batch in ARRIVALS for r in batch], WEATHER_RESPONSES)


@pytest.mark.parametrize("kind", ["marks", "latest", "windows"])
def test_stream_with_restart_equals_batch(spark, kind):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, out, checkpoint = f"{base}/landing", f"{base}/out", f"{base}/checkpoint"
    os.makedirs(landing)
    start = {
        "marks": lambda: ws.start_marks_stream(_stream(spark, landing), out, checkpoint),
        "latest": lambda: ws.start_latest_stream(_stream(spark, landing), out, checkpoint),
        "windows": lambda: start_window_stream(_stream(spark, landing), out, checkpoint),
    }[kind]
    _land(spark, landing, [(0, ARRIVALS[0]), (1, ARRIVALS[1])])
    start().awaitTermination()
    _land(spark, landing, [(2, ARRIVALS[2])])
    start().awaitTermination()
    # A restart with nothing new changes nothing.
    start().awaitTermination()

    if kind == "marks":
        got = ws.stored_marks(spark, out).select(*ws.MARK_OUTPUT)
        want = weather.weather_marks(_all_rows(spark)).select(*ws.MARK_OUTPUT)
    elif kind == "latest":
        got = ws.stored_latest(spark, out)
        want = weather.weather_latest_per_city(_all_rows(spark))
    else:
        finish_windows(spark, out)
        finish_windows(spark, out)
        got = emitted_counts(spark, out)
        want = spark.createDataFrame(
            [
                (T0, 50, 1, 0),
                (T0 + H, 10, 1, 0),
                (T0 + 2 * H, 50, 0, 1),
                (T0 + 2 * H, 10, 0, 1),
                (T0 + 3 * H, 25, 1, 0),
                (T0 + 5 * H, 50, 1, 0),
            ],
            "window_start timestamp, temp_marks bigint, responses bigint, late_dropped bigint",
        )
    assert_rows_equal([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
    if kind == "latest":
        latest = {r.city: r.response_id for r in got.collect()}
        # Response 7 (requested 02:00, arrived twenty days late) must not replace response 4 (03:00).
        assert latest == {"agra": 4, "delhi": 8}


def test_windows_are_emitted_once_final(spark):
    """The third batch makes the hours up to 03:00 final and brings a late row; 05:00 is open at the end."""
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{base}/landing")
    ordered = [ARRIVALS[0], ARRIVALS[1], [(9, "agra", T0 + 5 * H, T0 + 5 * H, 200, _body(21))], [(10, "delhi", T0, T0 + 5 * H, 200, _body(22)), ARRIVALS[0][0]]]
    _land(spark, f"{base}/landing", list(enumerate(ordered[:3])))
    start = lambda: start_window_stream(_stream(spark, f"{base}/landing"), f"{base}/out", f"{base}/checkpoint").awaitTermination()
    seen = lambda: {
        (r.batch, (r.window_start - T0.replace(tzinfo=None)) // H, r.temp_marks, r.responses, r.late_dropped)
        for r in emitted(spark, f"{base}/out").where("window_start IS NOT NULL").collect()
    }
    start()
    # Hour 0 ends at 01:00 and is final after 02:00; arrivals reach 04:00:01 in the second batch and 05:00 in the third.
    early = {(1, 0, 50, 1, 0), (1, 1, 10, 1, 0), (1, 2, 50, 0, 1)}
    assert seen() == early
    finish_windows(spark, f"{base}/out")
    assert seen() == early | {(3, 3, 25, 1, 0), (3, 5, 50, 1, 0)}
    # The stream goes on after all: its next batch replaces the end.
    _land(spark, f"{base}/landing", [(3, ordered[3])])
    start()
    assert seen() == early | {(3, 0, 50, 0, 1)}
