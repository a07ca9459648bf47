"""Requests kept one by one: stops, repeated runs, headers and failures, with an invented service."""

import json
import os

import pytest

from demandscore import jobs
from demandscore.sources.request_log import ask_once


def counting_service(calls: str, stop_after: int | None = None):
    """Answers by address; writes down each answered call, and ends its process after some."""

    def answer(request):
        if stop_after is not None and len(os.listdir(calls)) >= stop_after:
            os._exit(1)
        if request.url.endswith("error"):
            raise ValueError(f"no route with key-123 to {request.url}")
        with open(f"{calls}/{len(os.listdir(calls)):05}-{os.getpid()}", "w") as file:
            json.dump([request.url, request.attempt, dict(request.headers)], file)
        if request.url.endswith("timeout"):
            return None, None
        return (200, json.dumps({"main": {"temp": 20}})) if request.attempt > len(request.url) % 3 else (503, "busy")

    return answer


def sent(calls):
    return [json.loads((calls / name).read_text()) for name in sorted(os.listdir(calls))]


def test_outcomes_are_kept_and_secrets_are_not(spark, tmp_path):
    calls = tmp_path / "calls"
    calls.mkdir()
    urls = spark.createDataFrame([("x://abc", 1), ("x://error", 2), ("x://timeout", 3)], "url string, number int")
    for _ in range(2):
        found = ask_once(urls, str(tmp_path / "answers"), counting_service(str(calls)), 3, {"User-Agent": "test"}, 2, 0.0, "key-123").collect()
        rows = {r.number: (r.http_status, r.body, r.error, r.received_at is None) for r in found}
        assert rows[1] == (200, '{"main": {"temp": 20}}', None, False)
        assert rows[2] == (None, None, "ValueError: no route with *** to x://error", True)
        assert rows[3] == (None, None, None, True)
    assert sorted(sent(calls)) == [["x://abc", 3, {"User-Agent": "test"}], ["x://timeout", 3, {"User-Agent": "test"}]]


@pytest.mark.parametrize("stops", [[0, 1], [3, 7, 12]])
def test_a_stopped_refresh_goes_on_with_the_next_request(spark, tmp_path, stops):
    signals = spark.createDataFrame([(name * (i + 1), None) for i in range(6) for name in ("ab", "c")], "city string, loaded_at timestamp")
    folder = tmp_path / "inputs"
    for name, schema in jobs.INPUTS.items():
        cities = signals if name == "tourism_cities" else signals.limit(0)
        cities.select(*[(cities[f.name] if f.name in cities.columns else jobs.F.lit(None)).cast(f.dataType).alias(f.name) for f in schema]).write.parquet(str(folder / f"{name}.parquet"))

    def refresh(calls, table, stop_after=None):
        service = counting_service(str(calls), stop_after)
        rows = jobs.weather_refresh(spark, str(folder), service=service, template="x://{city}", table=table, min_interval_s=0.0)
        return sorted((r.city, r.attempt, r.request_url, r.http_status, r.body) for r in rows.collect())

    whole, parts = tmp_path / "whole", tmp_path / "parts"
    whole.mkdir()
    parts.mkdir()
    name = f"refresh_{len(stops)}"
    expected = refresh(whole, f"{name}_whole")
    for stop in stops:
        with pytest.raises(Exception, match="Python worker"):
            refresh(parts, f"{name}_parts", stop)
    assert refresh(parts, f"{name}_parts") == expected
    assert sorted(call[:2] for call in sent(parts)) == sorted(call[:2] for call in sent(whole))
    assert len(sent(parts)) == len(expected) > max(stops)
