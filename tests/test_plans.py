"""Physical plans: pruning, one parse per body, no whole-table windows, bounded broadcasts."""

import re

from helpers import data_dir

from demandscore import jobs
from demandscore.config import DEFAULT_CONFIG
from demandscore.plans import all_cities, model, population, quality, signals
from demandscore.sources.tables import read_input


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_share_reads_only_needed_columns_and_uses_a_subquery(spark):
    plan = _plan(jobs.revenue_score(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<city:string,revenue_delivery_apps:bigint,revenue_ride_sharing:bigint>" in plan
    assert "loaded_at" not in plan
    assert "Subquery" in plan and "partial_sum" in plan
    assert "Window" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_weather_bodies_are_parsed_once(spark):
    plan = _plan(jobs.weather_observations(spark, data_dir("sf0.01")))
    assert len(re.findall(r"parseJson", plan)) == 1, plan
    assert "MapInPandas" not in plan and "Python" not in plan


def test_pending_check_cuts_to_the_shortlist_before_parsing(spark):
    plan = _plan(jobs.weather_fetch_pending(spark, data_dir("sf0.01")))
    # A plan prints its last step first.
    assert 0 < plan.index("parseJson") < plan.index("LeftSemi"), plan


def test_copies_are_removed_by_a_hash_aggregate_without_bodies(spark):
    for job in [jobs.weather_rejects, jobs.weather_observations, jobs.html_table_rows, jobs.population_rows]:
        plan = _plan(job(spark, data_dir("sf0.01")))
        shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
        assert shuffles, job.__name__
        assert not any("body" in line or "html" in line for line in shuffles), job.__name__
        assert "SortAggregate" not in plan, job.__name__


def test_no_whole_table_window_over_signal_rows(spark):
    folder = data_dir("sf0.01")
    for job in [jobs.transport_score, jobs.poi_score, jobs.safety_score, jobs.key_variant_report, jobs.duplicate_key_report]:
        plan = _plan(job(spark, folder))
        assert "Window" not in plan, job.__name__


def test_page_parsing_is_the_only_python_step(spark):
    plan = _plan(jobs.population_rows(spark, data_dir("sf0.01")))
    assert plan.count("MapInPandas") == 1
    assert "BatchEvalPython" not in plan


def test_shortlist_matrix_broadcasts_only_the_bounded_spine(spark):
    folder = data_dir("sf0.01")
    matrix = model.score_matrix(
        spark.createDataFrame([("a", 1.0)], "city string, city_score double"),
        {"poi_score": signals.poi_score(read_input(spark, folder, "poi_counts"))},
        bound=10,
    )
    plan = _plan(matrix)
    assert "BroadcastExchange" in plan and "LeftSemi" in plan


def test_all_city_matrix_is_one_keyed_aggregate(spark):
    folder = data_dir("sf0.01")
    tables = {name: read_input(spark, folder, name) for name in quality.SIGNAL_TABLES}
    pages = population.population_rows(read_input(spark, folder, "city_pages"))
    spine = all_cities.known_city_keys(tables)
    plan = _plan(all_cities.all_city_matrix(tables, pages, read_input(spark, folder, "weather_responses"), DEFAULT_CONFIG, spine))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
