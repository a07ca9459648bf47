"""HTML table extraction: parser rules on small pages, and the Spark job on invented ones."""

import datetime as dt
import re

import pyarrow as pa
from helpers import assert_rows_equal, data_dir

from demandscore import jobs
from demandscore.plans import population
from demandscore.schemas import INPUTS
from demandscore.sources.html_tables import PAGES_AT_ONCE, _parse_batches, first_table, parse_first_tables

HEADER = "<tr><th>Rank</th><th>City</th><th>State</th><th>Population (2026)</th><th>Population (2016)</th></tr>"


def test_closed_rows_and_header():
    html = f'<table class="wikitable sortable">{HEADER}<tr><td>1</td><td>A</td><td>S</td><td>1,234</td><td>9</td></tr></table>'
    found, rows = first_table(html)
    assert found and rows == [[], ["1", "A", "S", "1,234", "9"]]


def test_unclosed_cells_end_at_next_cell_row_or_table():
    html = (
        '<table class="wikitable">' + HEADER + "<tr><td>1<td><a href='x'>Alder</a> (Old)<td>S &amp; T<td>5,26,000<td>1"
        "<tr><td>2<td>\n Birch \n<td>S<td>3.199.999<td>2</table><p>after</p>"
    )
    found, rows = first_table(html)
    assert found
    assert rows[1:] == [["1", "Alder (Old)", "S & T", "5,26,000", "1"], ["2", "Birch", "S", "3.199.999", "2"]]


def test_th_cells_are_not_collected():
    html = '<table class="wikitable">' + HEADER + "<tr><th>12</th><td>City</td><td>S</td><td>90,196</td><td>7</td></tr></table>"
    assert first_table(html)[1][1] == ["City", "S", "90,196", "7"]


def test_tags_mean_the_same_however_they_are_written():
    plain = f'<table class="wikitable">{HEADER}<tr><td>1</td><td><a>A</a></td></tr><tr><th>2</th><td>B</td></tr></table>'
    script = "<script>'<tr><td>no</td></tr>'</script>"
    spaced = plain.replace("<td>", "<td >").replace("</td>", "</td >").replace("<tr>", "<tr id=x>").replace("</tr>", "</tr\n>")
    for html in (plain, plain.upper().replace("WIKITABLE", "wikitable"), spaced, plain.replace("<table", script + "<table")):
        assert first_table(html) == (True, [[], ["1", "A"], ["B"]])
    assert first_table(plain.replace("<a>A</a>", f"A{script}"))[1][1] == ["1", "A'<tr><td>no</td></tr>'"]


def test_first_matching_table_only():
    html = (
        '<table class="infobox"><tr><td>Region</td><td>X</td></tr></table>'
        '<table class="wikitable-like"><tr><td>no</td></tr></table>'
        '<table class="sortable wikitable">' + HEADER + "<tr><td>1</td><td>A</td></tr></table>"
        '<table class="wikitable"><tr><td>second</td></tr></table>'
    )
    assert first_table(html) == (True, [[], ["1", "A"]])


def test_nested_tables_are_not_read():
    html = (
        '<table class="wikitable">' + HEADER + "<tr><td>1</td><td>A<table><tr><td>inner</td></tr></table></td>"
        "<td>S</td></tr><tr><td>2</td></tr></table>"
    )
    assert first_table(html)[1][1:] == [["1", "A", "S"], ["2"]]


def test_pages_without_a_table():
    assert first_table("<html><body><p>Cities (disambiguation)</p></body></html>") == (False, [])
    assert first_table(None) == (False, [])
    assert first_table('<table class="wikitable">') == (True, [])


# Invented pages: usable rows in every grouping, a note, a short row, spoiled figures and a page without a table.
PAGES = {
    1: "<tr><td>1</td><td>Alder (Old Town)</td><td>N</td><td>52,60,000</td><td>1</td></tr>"
    "<tr><td colspan='5'>A note</td></tr>"
    "<tr><td>2</td><td> BIRCH </td><td>S</td><td>3.199.999</td><td>1</td></tr>"
    "<tr><td>3</td><td>Cedar</td><td>S</td><td>202,142[3]</td><td>1</td></tr>",
    2: "<tr><th>1</th><td>Dogwood</td><td>N</td><td>70</td></tr><tr><td>2<td>Elm<td>W<td>70<td>1",
    3: None,
}
POPULATION_ROWS = [(1, 1, "alder", 5_260_000), (1, 3, "birch", 3_199_999), (2, 2, "elm", 70)]


def test_population_rows_of_invented_pages(spark):
    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    html = {i: f'<table class="wikitable">{HEADER}{rows}</table>' if rows else "<p>gone</p>" for i, rows in PAGES.items()}
    pages = [(i, "https://pages.example/list", at, 200, text) for i, text in [*html.items(), (1, html[1])]]
    frame = spark.createDataFrame(pages, INPUTS["city_pages"])
    assert_rows_equal([tuple(r) for r in population.population_rows(frame).collect()], POPULATION_ROWS)
    cells = {(r.page_id, r.row_pos): r.cells for r in population.html_table_rows(frame).collect()}
    assert cells[2, 1] == ["Dogwood", "N", "70"] and cells[1, 2] == ["A note"]


def test_rows_of_a_large_batch_are_handed_on_after_a_few_pages():
    html = [f'<table class="wikitable">{HEADER}<tr><td>{i}</td></tr></table>' if i % 7 else None for i in range(1000)]
    batch = pa.RecordBatch.from_pydict({"page_id": range(1000), "html": html})
    parsed = [*_parse_batches(iter([batch]), "html", "wikitable", 1)]
    assert max(part.num_rows for part in parsed) <= PAGES_AT_ONCE
    rows = [row for part in parsed for row in part.to_pylist()]
    cells = [[{"row_pos": 1, "cells": [str(i)]}] if i % 7 else [] for i in range(1000)]
    assert rows == [{"page_id": i, "has_table": bool(own), "rows": own} for i, own in enumerate(cells)]


def test_html_goes_to_the_workers_as_bytes(spark):
    cells = ["Łódź", "東京", "🛴 &amp; more"]
    html = f'<table class="wikitable">{HEADER}<tr><td>{"<td>".join(cells)}</table>'
    parsed = parse_first_tables(spark.createDataFrame([(1, html), (2, None)], "page_id long, html string"))
    found = {r.page_id: (r.has_table, [row.cells for row in r.rows]) for r in parsed.collect()}
    assert found == {1: (True, [["Łódź", "東京", "🛴 & more"]]), 2: (False, [])}
    assert re.search(r"cast\(html#\d+ as binary\)", parsed._jdf.queryExecution().analyzed().toString())


def test_pages_keep_their_time_when_clocks_go_back(spark):
    # Half past one, twice in one night in New York.
    times = [dt.datetime(2026, 11, 1, hour, 30, tzinfo=dt.timezone.utc) for hour in (5, 6)]
    frame = spark.createDataFrame([(i, at, None) for i, at in enumerate(times)], "page_id long, fetched_at timestamp, html string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = parse_first_tables(frame).selectExpr("page_id", "unix_seconds(fetched_at) at").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert {r.page_id: r["at"] for r in found} == {i: int(at.timestamp()) for i, at in enumerate(times)}


def test_page_quality_adds_up(spark):
    rows = jobs.page_quality(spark, data_dir("odd")).collect()
    assert len({r.page_id for r in rows}) == len(rows)
    for r in rows:
        assert r.table_rows == r.valid_rows + r.short_rows + r.bad_population
        if not r.has_table:
            assert r.table_rows == 0


def test_population_ingest_keeps_first_fifteen_per_page(spark):
    folder = data_dir("sf0.01")
    ingest = jobs.population_ingest(spark, folder).collect()
    rows = jobs.population_rows(spark, folder).collect()
    by_page = {}
    for r in rows:
        by_page.setdefault(r.page_id, []).append(r)
    expected = []
    for page_id, page_rows in by_page.items():
        for rank, r in enumerate(sorted(page_rows, key=lambda x: x.row_pos)[:15], start=1):
            expected.append((page_id, rank, r.city, r.population))
    assert_rows_equal([tuple(r) for r in ingest], expected)
