"""Outliers against plain Python, and forecasts by their error on the week that came."""

import datetime as dt
import math
from collections import defaultdict
from statistics import mean, median

import pytest
from helpers import data_dir
from pyspark.sql import functions as F

from demandscore import jobs
from demandscore.plans import forecast, outliers, population
from demandscore.plans.weather import weather_marks
from demandscore.schemas import INPUTS
from demandscore.sources.tables import read_input


@pytest.mark.parametrize("scale,factor", [("sf0.01", 50), ("odd", 50), ("odd", 2)])
def test_outliers_equal_those_found_by_hand(spark, scale, factor):
    folder = data_dir(scale)
    key = lambda city: city.lower().strip(" ") if city else None
    residents = defaultdict(int)
    for r in population.population_rows(read_input(spark, folder, "city_pages")).collect():
        residents[key(r.city)] = max(residents[key(r.city)], r.population or 0)
    expected = []
    for name, columns in outliers.JUDGED_COLUMNS.items():
        rows = read_input(spark, folder, name).collect()
        for c in columns:
            own = [(r.city, r.loaded_at, float(r[c]), (key(r.city) and residents.get(key(r.city))) or 1_500_000) for r in rows if r[c] is not None and 0 < r[c] < math.inf]
            typical = median(value / people for *_, value, people in own)
            total = sum(value for _, _, value, _ in own)
            expected += [(name, c, city, at, value, typical * n, 100 * value / total) for city, at, value, n in own if value > factor * typical * n]
    found = list(map(tuple, jobs.signal_outliers(spark, folder, factor).collect()))
    assert found and len(found) == len(expected)
    for a, b in zip(sorted(found, key=repr), sorted(expected, key=repr)):
        assert a[:5] == b[:5] and a[5:] == pytest.approx(b[5:])


def test_empty_tables_have_no_outliers(spark):
    tables = {name: spark.createDataFrame([], INPUTS[name]) for name in outliers.JUDGED_COLUMNS}
    assert outliers.signal_outliers(tables, spark.createDataFrame([], "city string, population long")).count() == 0


def test_forecasts_beat_one_value_for_all_cities(spark):
    folder = data_dir("sf0.1")
    found = {r.city: r for r in jobs.weather_forecast(spark, folder).collect()}
    marks = weather_marks(read_input(spark, folder, "weather_responses")).select(F.trim(F.lower("city")).alias("city"), "requested_at", "temperature", (F.col("temp_marks") + F.col("rain_marks")).alias("marks")).collect()
    start = max(r.requested_at for r in marks) - dt.timedelta(days=7)
    known = [r for r in marks if r.requested_at < start]
    came = [r for r in marks if r.requested_at >= start and r.city in found]
    assert len(came) >= 200
    usual, usual_marks = median(r.temperature for r in known), mean(r.marks for r in known)
    assert mean(abs(found[r.city].temperature - r.temperature) for r in came) <= 0.8 * mean(abs(usual - r.temperature) for r in came)
    assert mean((found[r.city].marks - r.marks) ** 2 for r in came) < mean((usual_marks - r.marks) ** 2 for r in came)


def test_later_and_repeated_responses_change_no_forecast(spark):
    responses = read_input(spark, data_dir("odd"), "weather_responses")
    as_of = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
    known = responses.where("requested_at < '2026-04-01' AND received_at < '2026-04-01'")
    every = {tuple(r) for r in forecast.weather_forecast(responses, as_of).collect()}
    assert every == {tuple(r) for r in forecast.weather_forecast(known.union(known).repartition(5), as_of).collect()}
    assert every and all(0 <= marks <= 100 and math.isfinite(temperature) for _, temperature, marks in every)
    assert forecast.weather_forecast(responses.limit(0)).count() == 0
    one = forecast.weather_forecast(known.where("body LIKE '%temp%'").limit(1), as_of).collect()
    assert len(one) <= 1 and all(r.temperature is not None and r.marks is not None for r in one)
