"""Throttled fetching with an in-process fake service (no network)."""

import datetime as dt
import io
import tempfile
import time
import urllib.request

from demandscore import jobs
from demandscore.functions.text import fill_template
from demandscore.plans import population
from demandscore.schemas import INPUTS
from demandscore.sources.fetch import fetch_by_key, http_fetcher


def test_fetch_by_key_throttles_stores_and_redacts(spark):
    cities = spark.createDataFrame([("agra",), ("delhi",), ("agra",), ("bad city",)], "city string")
    keys = cities.select("city", fill_template("https://w.example/q={city}", "city").alias("url"))
    secret = "made-up-key-123"

    # A fake service, made up for the test: one city fails with an error that
    # quotes the access key.
    def fake_fetcher(url):
        if "bad%20city" in url:
            raise RuntimeError(f"connection refused for {url}&appid={secret}")
        return 200, '{"main":{"temp":21}}'

    start = time.monotonic()
    rows = {r.city: r for r in fetch_by_key(keys, "city", "url", fake_fetcher, 1, 0.2, secret).collect()}
    elapsed = time.monotonic() - start
    assert set(rows) == {"agra", "delhi", "bad city"}
    assert rows["agra"].http_status == 200 and rows["agra"].body == '{"main":{"temp":21}}'
    assert rows["bad city"].http_status is None and rows["bad city"].received_at is None
    assert secret not in rows["bad city"].error and "***" in rows["bad city"].error
    assert elapsed >= 0.6


def test_weather_fetch_keeps_every_outcome_in_response_layout(spark):
    from demandscore.plans.weather import weather_fetch

    shortlist = spark.createDataFrame([(1, "agra"), (2, "new delhi"), (3, "kota")], "rank int, city string")

    # A fake service, made up for the test: one city times out, one is unknown.
    def fake_fetcher(url):
        if "kota" in url:
            raise TimeoutError("timed out")
        if "new%20delhi" in url:
            return 404, '{"cod":"404","message":"city not found"}'
        return 200, '{"main":{"temp":30.5}}'

    rows = {r.city: r for r in weather_fetch(shortlist, "https://w.example/q={city}", fake_fetcher, 2, 0.05).collect()}
    assert set(rows) == {"agra", "new delhi", "kota"}
    assert rows["agra"].http_status == 200 and rows["agra"].error is None
    assert rows["new delhi"].http_status == 404 and rows["new delhi"].url == "https://w.example/q=new%20delhi"
    assert rows["kota"].http_status is None and rows["kota"].received_at is None and "timed out" in rows["kota"].error
    assert len({r.response_id for r in rows.values()}) == 3


# A shortlist of invented cities; the calls of a fake service are noted in a file.
def test_restart_asks_pending_cities_only_and_keeps_earlier_answers(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = {name: [] for name in ("tourism_cities", "city_pages", "weather_responses")}
    rows["tourism_cities"] = [("Agra", 3.0, at), ("Delhi", 2.0, at), ("Kota", 1.0, at)]
    rows["weather_responses"] = [(1, " AGRA", at, at, 200, '{"main":{"temp":20}}'), (2, "kota", at, None, None, None)]
    for name, some in rows.items():
        spark.createDataFrame(some, INPUTS[name]).write.parquet(f"{folder}/{name}.parquet")

    def service(log, down):
        def fetch(url):
            city = url.split("q=")[1].split("&")[0]
            with open(f"{folder}/{log}", "a") as f:
                f.write(f"{city}\n")
            if city == down:
                raise TimeoutError("timed out")
            return 200, '{"main":{"temp":30}}'

        return fetch

    def pending():
        return jobs.weather_fetch_pending(spark, folder, run_start=at, table="restarted")

    def asked(log):
        with open(f"{folder}/{log}") as f:
            return sorted(f.read().split())

    assert {r.city for r in pending().collect()} == {"delhi", "kota"}
    jobs.weather_fetch(spark, folder, service("first", "kota"), min_interval_s=0, cities=pending(), table="restarted")
    assert asked("first") == ["delhi", "kota"]
    again = jobs.weather_fetch(spark, folder, service("second", None), min_interval_s=0, cities=pending(), table="restarted")
    assert asked("second") == ["kota"] and [r.city for r in again.collect()] == ["kota"]
    assert sorted(r.city for r in spark.table("restarted").collect()) == ["delhi", "kota", "kota"]
    assert pending().count() == 0


def test_headers_and_access_key_are_sent(monkeypatch):
    sent = []

    class Answer(io.BytesIO):
        status = 200

    def open_url(request, timeout):
        sent.append((request.full_url, dict(request.header_items())))
        return Answer(b"page")

    monkeypatch.setattr(urllib.request, "urlopen", open_url)
    fetch = http_fetcher(api_key="made-up-key", headers={"User-agent": "city lists"})
    assert fetch("https://w.example/list?q=a") == (200, "page")
    assert sent == [("https://w.example/list?q=a&appid=made-up-key", {"User-agent": "city lists"})]


def test_fetched_pages_are_stored_as_city_pages(spark):
    """Two addresses of a fake service, made up for the test; one fails."""
    html = '<table class="wikitable"><tr><th>City</th></tr><tr><td>1<td>Alder<td>N<td>52,600<td>1</table>'

    def fetch(url):
        if url.endswith("gone"):
            raise ConnectionError("refused")
        return 200, html

    urls = ["https://w.example/list", "https://w.example/gone", "https://w.example/list"]
    pages = jobs.city_pages_fetch(spark, urls, fetch, min_interval_s=0)
    assert [(f.name, f.dataType) for f in pages.schema] == [(f.name, f.dataType) for f in INPUTS["city_pages"]]
    assert {(r.url, r.http_status) for r in pages.collect()} == {(urls[0], 200), (urls[1], None)}
    assert [(r.city, r.population) for r in population.population_rows(pages).collect()] == [("alder", 52_600)]
