"""Revenue estimates by their error on held-out cities, city names against plain Python, and runs at the present hour."""

import datetime as dt
import re
import unicodedata
from statistics import median
from zoneinfo import ZoneInfo

import pytest
from helpers import data_dir
from pyspark.sql import functions as F

from demandscore import jobs
from demandscore.config import DEFAULT_TZ
from demandscore.plans import all_cities, city_names, estimates, population, upserts
from demandscore.schemas import SIGNAL_TABLES
from demandscore.sources.tables import read_input


def test_estimates_beat_a_constant_by_a_third(spark):
    rows = jobs.revenue_estimates(spark, data_dir("sf0.1")).collect()
    known = [r for r in rows if r.revenue is not None]
    held_out = [r for r in known if r.held_out]
    assert len(held_out) >= 100 and 0.1 <= len(held_out) / len(known) <= 0.3
    constant = median(r.revenue for r in known if not r.held_out)
    error = median(abs(r.estimate - r.revenue) / r.revenue for r in held_out)
    assert error <= 2 / 3 * median(abs(constant - r.revenue) / r.revenue for r in held_out)
    assert all(r.estimate >= 0 for r in rows) and not any(r.held_out for r in rows if r.revenue is None)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_revenue_of_held_out_cities_changes_no_estimate(spark, scale):
    folder = data_dir(scale)
    tables = {name: read_input(spark, folder, name) for name in SIGNAL_TABLES}
    pages = population.population_rows(read_input(spark, folder, "city_pages"))
    revenue = upserts.current_third_parties(upserts.third_parties_batch(tables["third_parties"]))
    spine = all_cities.known_city_keys(tables)
    before = {r.city: r for r in estimates.revenue_estimates(spine, revenue, tables, pages).collect()}
    held_out = [city for city, r in before.items() if r.held_out]
    changed = revenue.withColumn("revenue_ride_sharing", F.when(F.col("city").isin(held_out), 7 + F.col("revenue_ride_sharing") * 9).otherwise(F.col("revenue_ride_sharing")))
    after = estimates.revenue_estimates(spine.repartition(5), changed.repartition(3), tables, pages).collect()
    assert held_out and {r.city: r.estimate for r in after} == {city: r.estimate for city, r in before.items()}
    nothing = estimates.revenue_estimates(spine, revenue.limit(0), tables, pages).collect()
    assert len(nothing) == len(before) and all((r.revenue, r.held_out, r.estimate) == (None, False, 0.0) for r in nothing)


def name_by_hand(key):
    text = re.sub(r"\[[0-9]+\]", "", key).split("(")[0]
    return " ".join(re.split(r"[\s\x85]+", re.sub("[\x1c-\x1f]", "_", text))).strip().replace("_", "")


def test_spellings_meet_under_one_name(spark):
    """Spellings invented for the test."""
    spellings = ["New  York", "new york[3]", " NEW YORK\t", "new york (state)[1]", "new[a] york", "Néw York", "", None, "(none)", "[12]", " x　", "X"]
    tables = {"a": spark.createDataFrame([(s,) for s in spellings], "city string"), "b": spark.createDataFrame([("new york",), ("x",), ("x",)], "city string")}
    found = {r.city: (r["keys"], r.tables) for r in city_names.city_master(tables).collect()}
    expected = {}
    for i, table in enumerate((spellings, ["new york", "x"])):
        for key in {s.lower().strip(" ") for s in table if s is not None}:
            if name_by_hand(key):
                expected.setdefault(name_by_hand(key), [set(), set()])
                expected[name_by_hand(key)][0].add(key)
                expected[name_by_hand(key)][1].add(i)
    assert found == {name: (sorted(keys), len(tables)) for name, (keys, tables) in expected.items()}
    assert len(found["new york"][0]) == 5 and unicodedata.normalize("NFC", "néw york") in found


def test_each_key_has_one_city(spark):
    master = jobs.city_master(spark, data_dir("odd")).collect()
    keys = [key for r in master for key in r["keys"]]
    assert len(keys) == len(set(keys)) == spark.table("city_names").count() and len({r.city for r in master}) == len(master)
    assert all(1 <= r.tables <= 7 for r in master)


def test_runs_at_the_present_hour_are_logged(spark):
    folder = data_dir("sf0.001")
    first = jobs.demand_now(spark, folder, table="runs_of_the_test").collect()
    second = jobs.demand_now(spark, folder, table="runs_of_the_test").collect()
    logged = spark.table("runs_of_the_test").drop("load").collect()
    assert sorted(first + second) == sorted(logged) and len({r.run_at for r in logged}) == 2
    at = second[0].run_at.replace(tzinfo=dt.timezone.utc)
    hour = at.astimezone(ZoneInfo(DEFAULT_TZ)).hour
    profile = {r.hour: r.time_score for r in jobs.model.time_score(jobs.model.hour_profile(spark)).collect()}
    assert {r.time_score for r in second} == {profile[hour]}
