"""The model on small invented inputs, with values worked out by hand from the formulas."""

import datetime as dt
import tempfile

import pytest

from demandscore import jobs
from demandscore.config import DemandConfig
from demandscore.plans import model, signals
from demandscore.plans.pipeline import DemandRun
from demandscore.schemas import INPUTS

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)

# Invented cities. Elm has only movements; Dogwood's weather call failed.
PAGE = (
    '<html><body><table class="wikitable sortable">'
    "<tr><th>Rank</th><th>City</th><th>State</th><th>Population (2026)</th><th>Population (2016)</th></tr>"
    "<tr><td>1</td><td><a href='/wiki/Alder'>Alder</a> (Old Town)</td><td>North</td><td>52,60,000</td><td>1</td></tr>"
    "<tr><td>2</td><td>Birch</td><td>South &amp; East</td><td>3,199,999</td><td>1</td></tr>"
    "<tr><td colspan='5'>Figures are provisional.</td></tr>"
    "<tr><td>3</td><td>\n Dogwood \n</td><td>West</td><td>12.00.000</td><td>1</td></tr>"
    "</table></body></html>"
)


def _body(temp, rain=None):
    rain_part = "" if rain is None else f',"rain":{{"1h":{rain}}}'
    return f'{{"coord":{{"lon":1,"lat":2}},"main":{{"temp":{temp},"humidity":40}}{rain_part},"cod":200}}'


INPUT_ROWS = {
    "tourism_cities": [("Alder", 4.0, T0), ("CEDAR", 9.0, T0)],
    "movements": [
        ("Alder", 1, 5, 100, 40, T0),
        ("Birch", 1, 5, 50, 20, T0),
        ("Cedar", 1, 5, 10, 12, T0),
        ("Elm", 1, 5, 20, 4, T0),
    ],
    "poi_counts": [
        ("Alder", 100, 250, 30, 20, T0),
        (" Birch ", 60, 160, 20, 10, T0),
        ("CEDAR", 20, 70, 5, 5, T0),
        ("Dogwood", 10, 35, 3, 2, T0),
    ],
    "third_parties": [("Alder", 700, 900, T0), ("Birch", 400, 500, T0), ("Cedar", 100, 200, T0), ("Dogwood", 80, 120, T0)],
    "city_safety": [("Alder", 40, 55, T0), ("Birch", 60, 30, T0), ("Cedar", 80, 15, T0), ("Dogwood", 70, 30, T0)],
    "city_pages": [(1, "https://pages.example/list", T0, 200, PAGE), (1, "https://pages.example/list", T0, 200, PAGE)],
    "weather_responses": [
        (1, "alder", T0, T0, 200, _body(30)),
        (2, "birch", T0, T0, 200, _body(19.9, 2)),
        (3, "cedar", T0, T0, 200, _body(30.1, 10)),
        (4, "dogwood", T0, T0, 404, '{"cod":"404","message":"city not found"}'),
        (3, "cedar", T0, T0, 200, _body(30.1, 10)),
    ],
}

EXPECTED_SCORES = {
    # city: city, transport, poi, revenue, weather, safety
    "alder": (36.97, 53.33, 50.00, 53.33, 54.05, 16.35),
    "birch": (17.42, 26.67, 31.25, 30.00, 35.14, 25.00),
    "cedar": (36.82, 13.33, 12.50, 10.00, 10.81, 31.73),
    "dogwood": (8.79, 0.00, 6.25, 6.67, 0.00, 26.92),
}
# hour -> city -> (expected_demand, contribution); 09:00 and 03:00 in India.
EXPECTED_DEMAND = {
    dt.datetime(2026, 7, 1, 3, 30, tzinfo=dt.timezone.utc): {
        "alder": (41.43, 45.04), "birch": (24.85, 27.01), "cedar": (18.49, 20.10), "dogwood": (7.22, 7.85),
    },
    dt.datetime(2026, 6, 30, 21, 30, tzinfo=dt.timezone.utc): {
        "alder": (40.60, 45.79), "birch": (24.02, 27.09), "cedar": (17.66, 19.92), "dogwood": (6.39, 7.21),
    },
}


@pytest.fixture(scope="module")
def invented_dir(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, rows in INPUT_ROWS.items():
        spark.createDataFrame(rows, INPUTS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("as_of", sorted(EXPECTED_DEMAND))
def test_whole_job_on_invented_cities(spark, invented_dir, as_of):
    cfg = DemandConfig(as_of=as_of)
    run = DemandRun(spark, invented_dir, cfg)
    shortlist = [tuple(r) for r in run.shortlist.orderBy("rank").collect()]
    assert shortlist == [(1, "cedar"), (2, "alder"), (3, "birch"), (4, "dogwood")]
    profile = {r.city: r.population_L for r in run.profile.collect()}
    assert profile == {"cedar": 15, "alder": 52, "birch": 31, "dogwood": 12}

    card = {r.city: r for r in run.scorecard_with_contribution().collect()}
    assert set(card) == set(EXPECTED_SCORES)
    for city, scores in EXPECTED_SCORES.items():
        row = card[city]
        got = (row.city_score, row.transport_score, row.poi_score, row.revenue_score, row.weather_score, row.safety_score)
        assert got == pytest.approx(scores, abs=1e-9), city
        assert (row.expected_demand, row.contribution) == pytest.approx(EXPECTED_DEMAND[as_of][city], abs=1e-9)
    ranks = {r.city: r.rank for r in run.demand.collect()}
    assert ranks == {"alder": 1, "birch": 2, "cedar": 3, "dogwood": 4}
    missing = spark.read.option("header", True).csv(run.file_path("weather_missing.csv")).collect()
    assert [r.city for r in missing] == ["dogwood"]


def test_rerun_replaces_tables_and_files(spark, invented_dir):
    first = DemandRun(spark, invented_dir)
    first.scorecard_with_contribution()
    smaller = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, rows in INPUT_ROWS.items():
        kept = [r for r in rows if "Dogwood" not in str(r) and "dogwood" not in str(r)]
        if name == "city_pages":
            kept = [(1, r[1], r[2], r[3], r[4].replace("12.00.000", "n/a")) for r in rows]
        spark.createDataFrame(kept, INPUTS[name]).coalesce(1).write.parquet(f"{smaller}/{name}.parquet")
    second = DemandRun(spark, smaller)
    second.scorecard_with_contribution()
    assert {r.city for r in spark.table("silver_all_scores").collect()} == {"alder", "birch", "cedar"}
    assert {r.city for r in spark.table("final_city_list").collect()} == {"alder", "birch", "cedar"}
    files = spark.read.option("header", True).csv(second.file_path("gold_contribution.csv")).collect()
    assert {r.city for r in files} == {"alder", "birch", "cedar"}


def test_share_rules(spark):
    df = spark.createDataFrame([("a", 1, 0), ("b", 1, 0), ("c", 1, 0)], "city string, revenue_delivery_apps bigint, revenue_ride_sharing bigint")
    assert [r.revenue_score for r in signals.revenue_score(df).collect()] == [33.33, 33.33, 33.33]
    df = spark.createDataFrame([("a", 1, 0), ("b", None, 0), ("c", 3, 0)], "city string, revenue_delivery_apps bigint, revenue_ride_sharing bigint")
    assert [r.revenue_score for r in signals.revenue_score(df).collect()] == [25.0, None, 75.0]
    df = spark.createDataFrame([("a", 0, 0), ("b", 0, 0)], "city string, revenue_delivery_apps bigint, revenue_ride_sharing bigint")
    assert [r.revenue_score for r in signals.revenue_score(df).collect()] == [None, None]


def test_transport_in_64_bits(spark):
    df = spark.createDataFrame([("a", 1, 1, 1, 2_000_000)], INPUTS["movements"].fieldNames()[:5])
    row = signals.transport_volume(df).first()
    assert row.rail_pop == 3_000_000_000 and row.flight_pop == 200


def test_matrix_keeps_highest_score_per_key(spark):
    city = spark.createDataFrame([("a", 50.0), ("b", 50.0)], "city string, city_score double")
    poi = spark.createDataFrame([("A", 10.0), (" a", 30.0), ("a", None), ("zz", 99.0)], "city string, poi_score double")
    rows = {r.city: r for r in model.score_matrix(city, {"poi_score": poi}, bound=10).collect()}
    assert rows["a"].poi_score == 30.0 and rows["b"].poi_score == 0.0 and set(rows) == {"a", "b"}


def test_time_scores(spark):
    scores = {r.hour: r.time_score for r in model.time_score(model.hour_profile(spark)).collect()}
    assert scores[9] == 8.33 and scores[3] == 0.0 and scores[6] == 1.67 and scores[18] == 6.67


def test_safety_does_not_need_index_and_crime_to_total_100(spark):
    """Invented cities: (index - crime + 100) / 2 is 60, 90, 30 and 20."""
    rows = [("fir", 70, 50), ("gum", 90, 10), ("hazel", 10, 50), ("ivy", 0, 60)]
    df = spark.createDataFrame(rows, "city string, safety_index bigint, crime_rate bigint")
    assert {r.city: r.safety_score for r in signals.safety_score(df).collect()} == {"fir": 30.0, "gum": 45.0, "hazel": 15.0, "ivy": 10.0}


def test_hour_when_other_clocks_go_back():
    night = dt.datetime(2026, 11, 1, 6, 30, tzinfo=dt.timezone.utc)
    assert model.hour_of(night, "Asia/Kolkata") == 12
    assert model.hour_of("2026-07-01T03:30:00", "Asia/Kolkata") == 9
    assert model.hour_of(None, "UTC") in {dt.datetime.now(dt.timezone.utc).hour, (dt.datetime.now(dt.timezone.utc).hour - 1) % 24}


def test_demand_by_hour_agrees_with_single_hours(spark, invented_dir):
    rows = {(r.city, r.hour): r.expected_demand for r in jobs.demand_by_hour(spark, invented_dir).collect()}
    assert len(rows) == 4 * 24
    for hour, expected in zip((9, 3), EXPECTED_DEMAND.values()):
        assert {c: rows[c, hour] for c in expected} == pytest.approx({c: demand for c, (demand, _) in expected.items()})


def test_all_known_cities_are_scored_and_ranked(spark, invented_dir):
    scores = {r.city: r for r in jobs.scorecard_all_cities(spark, invented_dir).collect()}
    assert set(scores) == {"alder", "birch", "cedar", "dogwood", "elm"}
    assert scores["elm"].poi_score == 0.0 and scores["alder"].poi_score == 50.0
    demand = {r.city: r.expected_demand for r in jobs.demand_all_cities(spark, invented_dir).collect()}
    assert demand == {c: r.expected_demand for c, r in scores.items()}
    shares = {r.city: r[1] for r in jobs.contribution_all_cities(spark, invented_dir).collect()}
    assert shares == pytest.approx({c: 100 * d / sum(demand.values()) for c, d in demand.items()}, abs=0.006)
    top = [r.city for r in jobs.top_demand_cities(spark, invented_dir, k=2).collect()]
    assert top == sorted(demand, key=lambda c: (-demand[c], c))[:2]


def test_profile_addresses_and_coverage_of_invented_cities(spark, invented_dir):
    profile = {tuple(r) for r in jobs.city_profile_all(spark, invented_dir).collect()}
    assert profile == {("alder", 4.0, 52), ("birch", 1.0, 31), ("cedar", 9.0, 15), ("dogwood", 1.0, 12), ("elm", 1.0, 15)}
    coverage = {r.city: "".join("x" if has else "-" for has in r[1:]) for r in jobs.signal_coverage(spark, invented_dir).collect()}
    # tourism, movements, points of interest, revenue, safety, population, weather
    assert coverage == {"alder": "xxxxxxx", "birch": "-xxxxxx", "cedar": "xxxxx-x", "dogwood": "--xxxx-", "elm": "-x-----"}
    totals = {r.score: tuple(r)[1:] for r in jobs.share_totals_check(spark, invented_dir).collect()}
    assert totals["poi"] == (4, 0, 100.0) and totals["time"][0] == 24 and len(totals) == 7
    assert all(abs(total - 100) <= 0.005 * (rows - empty) + 1e-9 for rows, empty, total in totals.values())
    addresses = " ".join(str(tuple(r)) for r in jobs.weather_request_urls(spark, invented_dir).collect()).lower()
    assert all(f"q={city}&" in addresses for city in ("alder", "birch", "cedar", "dogwood"))
    counts = {tuple(r)[0]: tuple(r)[1:] for r in jobs.approx_distinct_cities(spark, invented_dir).collect()}
    assert sorted(counts["movements"]) == [4, 4]
