"""City populations from fetched list pages.

Pages are parsed in place (see ``sources.html_tables``); rows that repeat a
page_id are copies, so copies are removed after parsing, on the small parsed
rows rather than on the HTML, with one hash aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandscore.config import DEFAULT_CONFIG, DemandConfig
from demandscore.functions.keys import city_key
from demandscore.functions.text import clean_label, is_grouped_int, parse_grouped_int
from demandscore.operators.keyed import best_per_key, drop_copies
from demandscore.operators.partitioning import spread
from demandscore.sources.fetch import Fetcher, fetch_by_key
from demandscore.sources.html_tables import parse_first_tables


def fetch_pages(urls: DataFrame, fetcher: Fetcher, partitions: int = 1, min_interval_s: float = 1.0) -> DataFrame:
    """Request each distinct ``url`` once, throttled; rows in the layout of stored pages.

    A call that failed leaves a row without status and HTML. Write the result
    before reading it twice, or the pages are requested again.
    """
    fetched = fetch_by_key(urls.select(F.col("url").alias("page"), "url"), "page", "url", fetcher, partitions, min_interval_s)
    return fetched.select(
        F.xxhash64("url", "requested_at").alias("page_id"),
        "url",
        F.coalesce("received_at", "requested_at").alias("fetched_at"),
        "http_status",
        F.col("body").alias("html"),
    )


def parsed_pages(city_pages: DataFrame, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every fetch with ``has_table`` and the table's data rows (header skipped)."""
    pages = spread(city_pages.select("page_id", "url", "fetched_at", "http_status", "html"))
    return parse_first_tables(pages, "html", cfg.table_class, skip_rows=1)


def html_table_rows(city_pages: DataFrame, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """(page_id, row_pos, cells) for every row after the first of each page's first table.

    Copies of a page give equal rows, removed with one hash aggregate.
    """
    exploded = parsed_pages(city_pages, cfg).select("page_id", F.inline("rows"))
    return drop_copies(exploded)


def row_is_valid(cells: Column, cfg: DemandConfig = DEFAULT_CONFIG) -> Column:
    """Enough cells, and the population cell is a grouped whole number."""
    return (F.size(cells) >= cfg.min_cells) & is_grouped_int(F.get(cells, cfg.population_cell))


def row_city(cells: Column, cfg: DemandConfig = DEFAULT_CONFIG) -> Column:
    return clean_label(F.get(cells, cfg.city_cell))


def row_population(cells: Column, cfg: DemandConfig = DEFAULT_CONFIG) -> Column:
    return parse_grouped_int(F.get(cells, cfg.population_cell))


def _valid_rows(parsed: DataFrame, cfg: DemandConfig) -> DataFrame:
    """Valid rows of each fetch with their 1-based rank among the page's valid rows.

    The rank comes from the position in the page's filtered row array, so no
    window or extra shuffle is needed; copies of a page are removed after.
    """
    valid = parsed.select(
        "page_id",
        "fetched_at",
        F.posexplode(F.filter(F.col("rows"), lambda r: row_is_valid(r["cells"], cfg))).alias("pos", "row"),
    )
    rows = valid.select(
        "page_id",
        "fetched_at",
        F.col("row.row_pos").alias("row_pos"),
        (F.col("pos") + 1).cast("bigint").alias("source_rank"),
        row_city(F.col("row.cells"), cfg).alias("city"),
        row_population(F.col("row.cells"), cfg).alias("population"),
    )
    return drop_copies(rows)


def population_rows(city_pages: DataFrame, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every valid (city, population) row of every page, without a row cut."""
    rows = _valid_rows(parsed_pages(city_pages, cfg), cfg)
    return rows.select("page_id", "row_pos", "city", "population")


def dated_population(city_pages: DataFrame, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """(city, population, fetched_at) of every valid row of every page."""
    return _valid_rows(parsed_pages(city_pages, cfg), cfg).select("city", "population", "fetched_at")


def population_ingest(city_pages: DataFrame, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """The first ``population_rows_per_page`` valid rows of each page, ranked from 1."""
    rows = _valid_rows(parsed_pages(city_pages, cfg), cfg)
    kept = rows.where(F.col("source_rank") <= cfg.population_rows_per_page)
    return kept.select("page_id", "source_rank", "city", "population")


def page_quality(city_pages: DataFrame, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per distinct page: whether it holds a city table and how its rows split.

    Counts come from higher-order functions over the parsed row array, so each
    page stays one row; only those small rows are de-duplicated.
    """
    parsed = parsed_pages(city_pages, cfg)
    rows = F.col("rows")
    short = F.size(F.filter(rows, lambda r: F.size(r["cells"]) < cfg.min_cells))
    valid = F.size(F.filter(rows, lambda r: row_is_valid(r["cells"], cfg)))
    counted = parsed.select(
        "page_id",
        "url",
        "http_status",
        F.col("has_table"),
        F.size(rows).cast("int").alias("table_rows"),
        valid.cast("int").alias("valid_rows"),
        short.cast("int").alias("short_rows"),
    ).withColumn("bad_population", (F.col("table_rows") - F.col("valid_rows") - F.col("short_rows")).cast("int"))
    return drop_copies(counted)


def population_latest(city_pages: DataFrame, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per city key, the population from the newest fetch that lists it.

    Newest means latest fetched_at, then highest page_id, then the row nearest
    the top of the table.
    """
    rows = _valid_rows(parsed_pages(city_pages, cfg), cfg).withColumn("key", city_key("city"))
    order = [F.col("fetched_at"), F.col("page_id"), -F.col("row_pos")]
    best = best_per_key(rows, ["key"], order, ["population", "page_id", "fetched_at"])
    return best.select(F.col("key").alias("city"), "population", "page_id", "fetched_at")
