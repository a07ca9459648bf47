"""Sources and sinks: header checks, single-file exports, exact CSV round trips, table versions, merges."""

import datetime as dt
import itertools
import os
import tempfile

import pytest
from helpers import assert_rows_equal, data_dir

from demandscore import jobs
from demandscore.plans import upserts, weather
from demandscore.schemas import POI, TOURISM, WEATHER_RESPONSES
from demandscore.sources.catalog import merge_into_table, overwrite_table
from demandscore.sources.files import read_single_csv, write_single_csv
from demandscore.sources.tables import SchemaMismatch, read_csv, read_input, read_parquet

T = dt.datetime


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_swapped_csv_header_is_an_error(spark):
    folder = _scratch()
    path = f"{folder}/poi_counts.csv"
    with open(path, "w") as f:
        f.write("city,pg_count,office_count,col_uni_count,malls_count,loaded_at\nAgra,1,2,3,4,2026-01-01T00:00:00.000000Z\n")
    with pytest.raises(Exception, match="(?i)header|schema"):
        read_csv(spark, path, POI).collect()
    with pytest.raises(Exception, match="(?i)header|schema"):
        read_input(spark, folder, "poi_counts").collect()


def test_parquet_columns_must_match(spark):
    folder = _scratch()
    spark.createDataFrame([("a", 1.0)], "city string, tourists double").write.parquet(f"{folder}/t.parquet")
    with pytest.raises(SchemaMismatch):
        read_parquet(spark, f"{folder}/t.parquet", TOURISM)


# Made-up rows with the whitespace, empty and NULL values a round trip must keep.
ODD_ROWS = [
    (" Agra\t", 1.1, T(2026, 1, 2, 3, 4, 5, 123456)),
    ("", None, T(2026, 1, 1)),
    (None, 0.1 + 0.2, T(2026, 1, 2, 3, 4, 5, 1)),
    ('Qu"oted, city\nline', 1e-300, T(2026, 6, 30, 23, 59, 59, 999999)),
    (" Ambrika Vihar  ", float("nan"), T(2026, 2, 2)),
    ("AGRA", -0.0, T(2026, 2, 2)),
]


def test_single_csv_round_trip_is_exact(spark):
    df = spark.createDataFrame(ODD_ROWS, TOURISM)
    path = write_single_csv(df, f"{_scratch()}/tourism.csv")
    assert os.path.isfile(path)
    back = read_single_csv(spark, path, TOURISM)
    assert_rows_equal([tuple(r) for r in back.collect()], ODD_ROWS)


def test_export_replaces_previous_file_and_keeps_order(spark):
    path = f"{_scratch()}/ranked.csv"
    write_single_csv(spark.createDataFrame([(i, f"c{i}") for i in range(50)], "rank int, city string"), path, ["rank"])
    write_single_csv(spark.createDataFrame([(3, "x"), (1, "y"), (2, "z")], "rank int, city string"), path, ["rank"], ["city"])
    with open(path) as f:
        assert f.read().splitlines() == ["city", "y", "z", "x"]
    assert not [f for f in os.listdir(os.path.dirname(path)) if ".staging-" in f]
    write_single_csv(spark.createDataFrame([], "rank int, city string"), path)
    with open(path) as f:
        assert f.read().splitlines() == ["rank,city"]


def test_overwrite_table_replaces_contents_and_schema(spark):
    overwrite_table(spark.range(5), "replaced_twice")
    overwrite_table(spark.createDataFrame([("a",)], "name string"), "replaced_twice")
    assert [tuple(r) for r in spark.table("replaced_twice").collect()] == [("a",)]
    # A table can be rebuilt from itself.
    table = spark.table("replaced_twice")
    overwrite_table(table.unionByName(table), "replaced_twice")
    assert spark.table("replaced_twice").count() == 2


# Made-up tourism loads: a re-load with a later time, a tie on time, NULLs.
LOADS = [
    [("Agra", 2.0, T(2026, 1, 1)), ("Delhi", 5.0, T(2026, 1, 1)), (None, 9.0, T(2026, 1, 1))],
    [(" agra ", 3.0, T(2026, 2, 1)), ("DELHI", None, T(2026, 2, 1)), ("", 1.0, T(2026, 2, 1))],
    [("AGRA", 1.0, T(2026, 1, 15)), ("delhi", 4.0, T(2026, 2, 1)), ("agra\t", 7.0, T(2026, 1, 1))],
]
CURRENT = {("agra", 3.0, T(2026, 2, 1)), ("delhi", 4.0, T(2026, 2, 1)), ("agra\t", 7.0, T(2026, 1, 1))}


@pytest.mark.parametrize("order", list(itertools.permutations(range(3))))
def test_merges_are_order_free_and_idempotent(spark, order):
    name = "tourism_merge_test"
    schema = TOURISM
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    for i in [*order, order[0]]:
        upserts.merge_tourism(spark, name, spark.createDataFrame(LOADS[i], schema))
    assert {tuple(r) for r in spark.table(name).collect()} == CURRENT


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_upsert_jobs_keep_earlier_loads(spark, order):
    """Two folders of invented loads, merged into one table by the jobs."""
    table = f"tourism_jobs_{order[0]}"
    for i in order:
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        rows = [[("Agra", 2.0, T(2026, 1, 1))], [("Delhi", 5.0, T(2026, 1, 1)), ("agra", 1.0, T(2025, 1, 1))]][i]
        spark.createDataFrame(rows, TOURISM).write.parquet(f"{folder}/tourism_cities.parquet")
        current = jobs.tourism_upsert(spark, folder, table)
    assert {(r.city, r.tourists_count_cr) for r in current.collect()} == {("agra", 2.0), ("delhi", 5.0)}


def test_validation_passes_on_what_it_does_not_reject(spark):
    folder = data_dir("odd")
    rejected = jobs.signal_validation(spark, folder).groupBy("table_name").count().collect()
    for name, n in map(tuple, rejected):
        assert spark.table(f"{name}_valid").count() + n == spark.read.parquet(f"{folder}/{name}.parquet").count()


def test_merge_into_new_table(spark):
    name = "fresh_merge_test"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    batch = upserts.tourism_batch(spark.createDataFrame(LOADS[0], TOURISM))
    merged = merge_into_table(spark, name, batch, upserts.current_tourism)
    assert {r.city for r in merged.collect()} == {"agra", "delhi"}


def test_output_root_prefers_the_configured_folder(spark):
    from demandscore.session import OUTPUT_DIR_CONF, output_root

    configured = spark.conf.get(OUTPUT_DIR_CONF)
    assert output_root(spark) == configured.rstrip("/")
    spark.conf.unset(OUTPUT_DIR_CONF)
    try:
        shared = spark.sparkContext.getConf().get("spark.checkpoint.dir")
        assert shared and output_root(spark) == shared.rstrip("/") + "/demandscore"
    finally:
        spark.conf.set(OUTPUT_DIR_CONF, configured)


def test_a_table_with_the_same_columns_is_never_missing(spark, monkeypatch):
    overwrite_table(spark.range(3), "steady")
    old = spark.table("steady")
    statements = []
    plain = type(spark).sql
    monkeypatch.setattr(type(spark), "sql", lambda self, text, *rest, **more: statements.append(text) or plain(self, text, *rest, **more))
    assert overwrite_table(spark.range(5), "steady").count() == 5 == spark.table("steady").count()
    assert not any("DROP" in text for text in statements)
    assert old.count() in (3, 5)
    assert overwrite_table(spark.range(2).selectExpr("id as number"), "steady").columns == ["number"]


def test_the_newest_fetch_gives_a_citys_population(spark):
    folder = data_dir("sf0.001")
    fetched = {r.page_id: r.fetched_at for r in read_input(spark, folder, "city_pages").select("page_id", "fetched_at").collect()}
    best = {}
    for r in jobs.population_rows(spark, folder).collect():
        found = ((fetched[r.page_id], r.page_id, -r.row_pos), r.population)
        key = r.city.lower().strip(" ")
        best[key] = max(best.get(key, found), found)
    rows = jobs.population_latest(spark, folder, table="population_of_the_test").collect()
    assert {r.city: (r.fetched_at, r.page_id, r.population) for r in rows} == {key: (*order[:2], value) for key, (order, value) in best.items()}


def test_bodies_may_repeat_a_key_in_any_session(spark):
    """An invented body."""
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    row = (1, "a", None, None, 200, '{"main":{"temp":1,"temp":2}}')
    table = spark.createDataFrame([row], WEATHER_RESPONSES)
    assert [r.temperature for r in weather.weather_observations(table).collect()] == [2.0]
