"""Demand over time against separate runs on cut inputs; scooters and ranks against plain Python."""

import datetime as dt
import random
from dataclasses import replace
from fractions import Fraction

import pytest
from helpers import data_dir
from pyspark.sql import functions as F

from demandscore import jobs
from demandscore.config import DEFAULT_CONFIG
from demandscore.functions.timefns import timestamp_literal
from demandscore.plans import allocation, history, population
from demandscore.schemas import INPUTS, SIGNAL_TABLES
from demandscore.sources.tables import read_input

ARRIVAL = {"city_pages": "fetched_at", "weather_responses": "received_at"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_each_moment_equals_a_run_on_what_was_known_then(spark, scale, tmp_path):
    folder = data_dir(scale)
    rows = jobs.demand_history(spark, folder)
    found = {}
    for r in rows.select(F.unix_seconds("as_of").alias("at"), "city", "expected_demand").collect():
        found.setdefault(r.at, {})[r.city] = r.expected_demand
    moments = history.history_moments({name: read_input(spark, folder, name) for name in SIGNAL_TABLES})
    assert {int(m.timestamp()) for m in moments} >= found.keys()
    for moment in (moments[0], moments[len(moments) // 2], moments[-1]):
        cut = tmp_path / f"{moment:%Y%m%d}"
        for name in INPUTS:
            known = F.col(ARRIVAL.get(name, "loaded_at")) <= timestamp_literal(moment)
            read_input(spark, folder, name).where(known).write.parquet(str(cut / f"{name}.parquet"))
        expected = jobs.demand_all_cities(spark, str(cut), replace(DEFAULT_CONFIG, as_of=moment))
        assert found.get(int(moment.timestamp()), {}) == {r.city: r.expected_demand for r in expected.collect()}


def test_a_time_belongs_to_the_first_noon_that_knows_it(spark):
    utc = dt.timezone.utc
    moments = [dt.datetime(2026, 1, day, 12, tzinfo=utc) for day in (3, 4, 8)]
    times = [dt.datetime(2025, 1, 1, tzinfo=utc), moments[0], moments[0] + dt.timedelta(microseconds=1), moments[1], dt.datetime(2026, 1, 5, tzinfo=utc), moments[2], moments[2] + dt.timedelta(microseconds=1), None]
    table = spark.createDataFrame(list(enumerate(times)), "i int, t timestamp")
    got = [r.m for r in table.select("i", history.first_moment("t", moments).alias("m")).orderBy("i").collect()]
    assert got == [0, 0, 1, 1, 2, 2, None, None]


def test_changes_are_found_without_sorting_every_response(spark):
    tables = {name: read_input(spark, data_dir("sf0.001"), name) for name in INPUTS}
    pages = population.dated_population(tables["city_pages"])
    changes = history._changes(tables, pages, tables["weather_responses"], history.history_moments(tables))
    plan = changes._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def divide_by_hand(demand, fleet):
    total = sum(demand.values())
    if not total:
        return dict.fromkeys(demand, 0)
    quota = {city: Fraction(fleet) * d / total for city, d in demand.items()}
    dealt = {city: int(q) for city, q in quota.items()}
    rest = sorted(quota, key=lambda city: (dealt[city] - quota[city], city))
    return dealt | {city: dealt[city] + 1 for city in rest[: fleet - sum(dealt.values())]}


@pytest.mark.parametrize("fleet,values", [(7, [1.0] * 10), (100_000, None), (3, [0.0, -1.0]), (0, [1.0, 2.0]), (1000, [1e-6, 99.999999, 0.333333, 0.333333])])
def test_scooters_add_up_to_the_fleet(spark, fleet, values):
    draw = random.Random(1)
    values = values or [round(draw.random() ** 9, draw.randrange(1, 7)) for _ in range(3000)]
    rows = [(f"city {i:04}", value) for i, value in enumerate(values)]
    frame = spark.createDataFrame(rows, "city string, expected_demand double").repartition(7)
    got = {r.city: r.scooters for r in allocation.scooter_allocation(frame, fleet).collect()}
    assert got == divide_by_hand({city: Fraction(str(max(value, 0))) for city, value in rows}, fleet)


def test_ranks_without_each_signal(spark):
    cfg = jobs.FINE_CONFIG
    card = jobs.scorecard_all_cities(spark, data_dir("sf0.001"), cfg).collect()
    names = [name for name, _ in cfg.weights if name != "time_score"]

    def ranks(left_out=None):
        def total(r):
            value = None
            for name in names:
                term = r[name] * (0.0 if name == left_out else dict(cfg.weights)[name])
                value = term if value is None else value + term
            return int(Fraction(repr(value)) * 10**6 + Fraction(1, 2))

        order = sorted(card, key=lambda r: (-total(r), r.city))
        return {r.city: i for i, r in enumerate(order, 1)}

    full = ranks()
    expected = {(r.city, name.removesuffix("_score")): (full[r.city], ranks_without[r.city]) for name in names for ranks_without in [ranks(name)] for r in card}
    rows = jobs.weight_sensitivity(spark, data_dir("sf0.001")).collect()
    assert {(r.city, r.signal): (r.rank_full, r.rank_without) for r in rows} == expected
    assert all(r.places_lost == r.rank_without - r.rank_full for r in rows) and len(rows) == 6 * len(card)


def test_exact_ranks_need_no_window_over_all_rows(spark):
    frame = spark.range(1000).select(F.col("id").cast("string").alias("city"), F.rand(1).alias("expected_demand"))
    plan = allocation.scooter_allocation(frame, 10)._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "Exchange SinglePartition" not in plan.split("Subquery")[0]
