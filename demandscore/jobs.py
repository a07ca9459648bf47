"""Runnable jobs: each takes a session and the folder holding the raw inputs.

A job reads the inputs it needs with their declared schemas, runs one plan of
the model, performs the writes that belong to it (catalog tables, and files
under the session's output root, see ``demandscore.session``) and returns the
result as a DataFrame. Parameters that a job needs beyond its inputs (the
moment of scoring, k, templates) default to the values in
``demandscore.config`` and can be passed as keywords.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandscore.config import DEFAULT_CONFIG, DemandConfig
from demandscore.plans import all_cities, allocation, city_names, estimates, forecast, history, model, outliers, population, quality, refresh, shortlist, signals, upserts, weather
from demandscore.functions.timefns import timestamp_literal
from demandscore.plans.pipeline import DemandRun
from demandscore.schemas import INPUTS, SIGNAL_TABLES
from demandscore.session import output_path, run_id
from demandscore.sources.catalog import append_to_table, overwrite_table, store, table_exists, table_of
from demandscore.sources.fetch import Fetcher, http_fetcher
from demandscore.sources.request_log import Service, http_service
from demandscore.sources.files import read_single_csv, write_single_csv
from demandscore.sources.tables import read_input

# Default start of the last weather fetch run, for listing what is still pending.
DEFAULT_FETCH_RUN_START = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def _signal_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_input(spark, data_dir, name) for name in SIGNAL_TABLES}


# --- ingest ---------------------------------------------------------------------------


def population_ingest(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """First fifteen valid rows of each list page; writes table most_pop_cities."""
    return DemandRun(spark, data_dir, cfg).population


def tourism_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tourism file with lower-cased cities; writes table tourism_city."""
    return DemandRun(spark, data_dir).tourism


def city_shortlist(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Up to ten cities to score; writes table final_city_list."""
    return DemandRun(spark, data_dir, cfg).shortlist


def city_profile(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Population in lakhs and tourists per shortlisted city; writes table cities and cities.csv."""
    return DemandRun(spark, data_dir, cfg).profile


def weather_ingest(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Latest usable weather per shortlisted city; writes weather.csv and weather_missing.csv."""
    return DemandRun(spark, data_dir, cfg).weather


def transport_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily passengers by air and rail per movements row; writes transport.csv."""
    return DemandRun(spark, data_dir).transport


def poi_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The points-of-interest file, read with its declared schema and header check."""
    return signals.poi_rows(read_input(spark, data_dir, "poi_counts"))


# --- per-row signal scores ------------------------------------------------------------


def revenue_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each revenue row's share of all delivery-app and ride-sharing revenue."""
    return signals.revenue_score(read_input(spark, data_dir, "third_parties"))


def transport_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movements row's share of all daily passengers by air and rail."""
    return signals.transport_score(read_input(spark, data_dir, "movements"))


def poi_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each points-of-interest row's share of all counted places."""
    return signals.poi_score(read_input(spark, data_dir, "poi_counts"))


def safety_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each safety row's share of total safety."""
    return signals.safety_score(read_input(spark, data_dir, "city_safety"))


def signal_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The totals every signal share divides by, with row counts."""
    return signals.signal_totals(_signal_tables(spark, data_dir))


# --- pages ----------------------------------------------------------------------------


def html_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and cell texts of the first wikitable of every fetched page."""
    return population.html_table_rows(read_input(spark, data_dir, "city_pages"))


def population_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid city and population row of every page."""
    return population.population_rows(read_input(spark, data_dir, "city_pages"))


def page_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: whether it holds a city table and how many rows are usable."""
    return population.page_quality(read_input(spark, data_dir, "city_pages"))


def population_latest(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Current population per city, newer fetches replacing older, merged into ``table``.

    Like all current tables it keeps what earlier loads brought; by default
    each data folder has its own.
    """
    rows = population.population_latest(read_input(spark, data_dir, "city_pages"))
    return upserts.merge_population(spark, table or table_of("population_current", data_dir), rows)


def city_pages_fetch(
    spark: SparkSession,
    urls: Sequence[str],
    fetcher: Fetcher | None = None,
    headers: Mapping[str, str] | None = None,
    partitions: int = 1,
    min_interval_s: float = 1.0,
    table: str = "city_pages_fetched",
) -> DataFrame:
    """Fetch list pages, with ``headers`` on each request, and add them to ``table`` as stored pages."""
    pages = spark.createDataFrame([(url,) for url in urls], "url string")
    fetched = population.fetch_pages(pages, fetcher or http_fetcher(headers=headers), partitions, min_interval_s)
    return append_to_table(fetched, table)


# --- tourism --------------------------------------------------------------------------


def tourism_top_k(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k tourism rows with most tourists."""
    return shortlist.tourism_top_k(read_input(spark, data_dir, "tourism_cities"), k)


def tourism_upsert(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Current tourism per city key: the file's loads merged into ``table``."""
    table = table or table_of("tourism_current", data_dir)
    return upserts.merge_tourism(spark, table, read_input(spark, data_dir, "tourism_cities"))


def third_parties_upsert(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Current revenue per city key: the file's loads merged into ``table``."""
    table = table or table_of("third_parties_current", data_dir)
    return upserts.merge_third_parties(spark, table, read_input(spark, data_dir, "third_parties"))


# --- weather --------------------------------------------------------------------------


def weather_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature and one-hour rain of every distinct usable response."""
    return weather.weather_observations(read_input(spark, data_dir, "weather_responses"))


def weather_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable observation with temperature and rain marks."""
    marks = weather.weather_marks(read_input(spark, data_dir, "weather_responses"))
    return marks.select("response_id", "city", *weather.MARK_COLUMNS)


def weather_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct unusable response with the first reason it fails."""
    return weather.weather_rejects(read_input(spark, data_dir, "weather_responses"))


def weather_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable observations per pair of temperature and rain bands."""
    return weather.weather_band_counts(read_input(spark, data_dir, "weather_responses"))


def weather_latest_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest usable observation per city key across all stored responses."""
    return weather.weather_latest_per_city(read_input(spark, data_dir, "weather_responses"))


def response_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stored responses by HTTP status and usability."""
    return weather.response_status_counts(read_input(spark, data_dir, "weather_responses"))


def late_response_report(
    spark: SparkSession, data_dir: str, lateness: dt.timedelta = dt.timedelta(hours=1)
) -> DataFrame:
    """Per UTC day: responses, late ones, timed-out ones and the longest delay."""
    return weather.late_response_report(read_input(spark, data_dir, "weather_responses"), lateness)


def weather_forecast(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Per city, the mean temperature and weather marks to expect in the seven days from ``as_of``."""
    return forecast.weather_forecast(read_input(spark, data_dir, "weather_responses"), as_of)


def weather_request_urls(spark: SparkSession, data_dir: str, template: str | None = None) -> DataFrame:
    """Request address per shortlisted city."""
    run = DemandRun(spark, data_dir)
    return weather.weather_request_urls(run.shortlist, template or run.cfg.url_template)


def weather_fetch(
    spark: SparkSession,
    data_dir: str,
    fetcher: Fetcher | None = None,
    api_key: str | None = None,
    partitions: int = 1,
    min_interval_s: float = 1.0,
    cities: DataFrame | None = None,
    table: str | None = None,
) -> DataFrame:
    """Fetch current weather for each shortlisted city and store every response.

    To restart a stopped fetch, pass what ``weather_fetch_pending`` lists as
    ``cities``: only these are asked. Without ``fetcher`` the live service of
    the configured template is called with ``api_key``. At most
    ``partitions / min_interval_s`` requests per second are sent. The responses
    are added to ``table``, next to those of earlier fetches, before they are
    returned, so reading them again repeats no request.
    """
    fetched = weather.weather_fetch(
        DemandRun(spark, data_dir).shortlist if cities is None else cities,
        DEFAULT_CONFIG.url_template,
        fetcher or http_fetcher(api_key),
        partitions,
        min_interval_s,
        secret=api_key,
    )
    return append_to_table(fetched, table or table_of("weather_fetched", data_dir))


def weather_fetch_pending(
    spark: SparkSession, data_dir: str, run_start: dt.datetime = DEFAULT_FETCH_RUN_START, table: str | None = None
) -> DataFrame:
    """Shortlisted cities still without a usable response requested since ``run_start``.

    Responses that ``weather_fetch`` added to ``table`` count like those among the inputs.
    """
    run, table = DemandRun(spark, data_dir), table or table_of("weather_fetched", data_dir)
    responses = run.raw("weather_responses")
    if table_exists(spark, table):
        responses = responses.unionByName(spark.table(table).select(*responses.columns))
    return weather.weather_fetch_pending(run.shortlist, responses, run_start, run.cfg)


def weather_refresh(
    spark: SparkSession,
    data_dir: str,
    run_start: dt.datetime = DEFAULT_FETCH_RUN_START,
    rounds: int = 3,
    service: Service | None = None,
    template: str = DEFAULT_CONFIG.url_template,
    contexts: DataFrame | None = None,
    table: str | None = None,
    **limits: object,
) -> DataFrame:
    """Request the weather of every known city without a usable response since ``run_start``.

    Each answer is kept as soon as it has come. A run that was stopped is started
    again with the same ``run_start`` and goes on with the first request that has
    no answer; the answers then join the earlier ones in ``table``. Returns a row
    for each request of the run. ``limits`` are those of ``request_log.ask_once``.
    """
    table, run = table or table_of("weather_refreshed", data_dir), f"{run_start:%Y%m%dT%H%M%S%f}"
    responses = read_input(spark, data_dir, "weather_responses")
    if table_exists(spark, table):
        responses = responses.unionByName(spark.table(table).where(F.col("load") != run).select(*responses.columns))
    cities = all_cities.known_city_keys(_signal_tables(spark, data_dir))
    folder = output_path(spark, "requests", table, run)
    sent = refresh.refresh_weather(cities, responses, run_start, rounds, template, service or http_service(), folder, contexts, **limits)
    return append_to_table(sent, table, load=run).select("city", "attempt", "request_url", "http_status", "body")


def page_fetch(
    spark: SparkSession,
    data_dir: str,
    user_agent: str = "Mozilla/5.0",
    service: Service | None = None,
    contexts: DataFrame | None = None,
    table: str | None = None,
    run: str | None = None,
    **limits: object,
) -> DataFrame:
    """Request every known list page anew and add it to ``table``, which holds the input's pages from the start.

    Returns the new pages. Name the ``run`` to be able to start it again after a stop.
    """
    table, run = table or table_of("city_pages_all", data_dir), run or run_id()
    pages = read_input(spark, data_dir, "city_pages")
    append_to_table(pages, table, load="input")
    stored = spark.table(table).select(*pages.columns) if table_exists(spark, table) else pages
    folder, headers = output_path(spark, "requests", table, run), {"User-Agent": user_agent}
    fetched = refresh.fetch_every_page(stored, service or http_service(), folder, contexts, headers=headers, **limits)
    return append_to_table(fetched, table, load=run)


def weather_current_merge(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Current weather per city key: arrived responses merged into ``table``."""
    table = table or table_of("weather_current", data_dir)
    return upserts.merge_weather(spark, table, read_input(spark, data_dir, "weather_responses"))


# --- the shortlisted model ------------------------------------------------------------


def city_score(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mean of population share and tourism share per shortlisted city."""
    return DemandRun(spark, data_dir, cfg).city_score


def weather_score(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Share of all weather marks per shortlisted city with a usable response."""
    return DemandRun(spark, data_dir, cfg).weather_score


def score_matrix(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Six scores per shortlisted city; writes every score file and the matrix file."""
    run = DemandRun(spark, data_dir, cfg)
    run.score_layers()
    return run.matrix


def expected_demand(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Ranked expected demand per shortlisted city; writes final_expected_demand.csv."""
    return DemandRun(spark, data_dir, cfg).demand


def demand_now(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG, table: str | None = None) -> DataFrame:
    """Expected demand of the shortlisted cities at the present hour, added to a log of all runs in ``table``.

    The moment is taken once, at the start, so a run that passes the full hour scores one hour.
    """
    run = DemandRun(spark, data_dir, replace(cfg, as_of=None))
    time_score = model.time_score_at(run.time_score, run.cfg.as_of, run.cfg.tz)
    rows = run.demand.select(timestamp_literal(run.cfg.as_of).alias("run_at"), "city", time_score.alias("time_score"), "expected_demand")
    return append_to_table(rows, table or table_of("demand_runs", data_dir))


def scorecard(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Scores, time score and demand per shortlisted city; writes table silver_all_scores."""
    return DemandRun(spark, data_dir, cfg).scorecard


def demand_contribution(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each shortlisted city's percentage of total demand; writes gold_contribution.csv."""
    return DemandRun(spark, data_dir, cfg).contribution


def demand_run(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """The whole job, writing every layer; scorecard columns plus contribution."""
    return DemandRun(spark, data_dir, cfg).scorecard_with_contribution()


def demand_by_hour(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Expected demand of each shortlisted city at every hour of the day."""
    run = DemandRun(spark, data_dir, cfg)
    return model.demand_by_hour(run.matrix, run.time_score, cfg)


# --- every known city -----------------------------------------------------------------


def city_profile_all(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Population in lakhs and tourists for every known city key."""
    tables = _signal_tables(spark, data_dir)
    pop = population.population_rows(read_input(spark, data_dir, "city_pages"), cfg)
    return shortlist.city_profile_all(all_cities.known_city_keys(tables), pop, tables["tourism_cities"], cfg)


def _all_city_scores(spark: SparkSession, data_dir: str, cfg: DemandConfig) -> DataFrame:
    """The all-city scorecard, written once as table scorecard_all_cities and read back.

    The parsed population rows and the key spine are written first (tables
    population_rows and known_city_keys), since several parts of the plan
    read them.
    """
    tables = _signal_tables(spark, data_dir)
    pop = overwrite_table(population.population_rows(read_input(spark, data_dir, "city_pages"), cfg), "population_rows")
    spine = overwrite_table(all_cities.known_city_keys(tables), "known_city_keys")
    responses = read_input(spark, data_dir, "weather_responses")
    matrix = all_cities.all_city_matrix(tables, pop, responses, cfg, spine)
    times = model.time_score(model.hour_profile(spark), cfg.places)
    return overwrite_table(all_cities.scorecard_all_cities(matrix, times, cfg), "scorecard_all_cities")


def scorecard_all_cities(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every known city's scores and demand; writes table scorecard_all_cities."""
    return _all_city_scores(spark, data_dir, cfg)


def demand_all_cities(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Expected demand for every known city at the configured moment."""
    return _all_city_scores(spark, data_dir, cfg).select("city", "expected_demand")


def contribution_all_cities(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every known city's percentage of the total expected demand of all cities."""
    demand = _all_city_scores(spark, data_dir, cfg).select("city", "expected_demand")
    return all_cities.contribution_all_cities(demand, cfg)


def top_demand_cities(
    spark: SparkSession, data_dir: str, k: int = 10, cfg: DemandConfig = DEFAULT_CONFIG
) -> DataFrame:
    """The k cities with the highest expected demand among all known cities."""
    demand = _all_city_scores(spark, data_dir, cfg).select("city", "expected_demand")
    return all_cities.top_demand_cities(demand, k)


def demand_history(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Demand of every known city after each day of file loads; writes table demand_history."""
    rows = history.demand_history(
        spark,
        _signal_tables(spark, data_dir),
        population.dated_population(read_input(spark, data_dir, "city_pages"), cfg),
        read_input(spark, data_dir, "weather_responses"),
        model.time_score(model.hour_profile(spark), cfg.places),
        cfg,
    )
    return overwrite_table(rows, "demand_history")


# Scores of tens of thousands of cities need more than two decimal places to tell them apart.
FINE_CONFIG = replace(DEFAULT_CONFIG, places=6)


def scooter_allocation(spark: SparkSession, data_dir: str, fleet: int = 100_000, cfg: DemandConfig = FINE_CONFIG) -> DataFrame:
    """The fleet dealt out among all known cities by demand, in whole scooters."""
    return allocation.scooter_allocation(_all_city_scores(spark, data_dir, cfg), fleet, cfg.places)


def weight_sensitivity(spark: SparkSession, data_dir: str, cfg: DemandConfig = FINE_CONFIG) -> DataFrame:
    """Every known city's rank, and its rank without each signal in turn."""
    return allocation.weight_sensitivity(_all_city_scores(spark, data_dir, cfg), cfg)


def revenue_estimates(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every known city's revenue, and what its other signals let expect."""
    tables = _signal_tables(spark, data_dir)
    pages = store(population.population_rows(read_input(spark, data_dir, "city_pages"), cfg))
    revenue = upserts.current_third_parties(upserts.third_parties_batch(tables["third_parties"]))
    return estimates.revenue_estimates(all_cities.known_city_keys(tables), revenue, tables, pages)


def city_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per city with all its spellings; writes the mapping from key to city as table city_names."""
    tables = _signal_tables(spark, data_dir) | {"weather_responses": read_input(spark, data_dir, "weather_responses")}
    tables["city_pages"] = population.population_rows(read_input(spark, data_dir, "city_pages"))
    master = store(city_names.city_master(tables))
    overwrite_table(master.select(F.explode("keys").alias("key"), "city"), "city_names")
    return master


# --- quality reports ------------------------------------------------------------------


def signal_validation(spark: SparkSession, data_dir: str, quarantine: str = "signal_quarantine") -> DataFrame:
    """Signal rows that cannot be scored as they stand; writes them to table ``quarantine``.

    The other rows of each signal go on unchanged, to table ``<signal>_valid``.
    """
    passed, failed = quality.validate_signals(_signal_tables(spark, data_dir))
    for name, rows in passed.items():
        overwrite_table(rows, f"{name}_valid")
    return overwrite_table(failed, quarantine)


def signal_outliers(spark: SparkSession, data_dir: str, factor: float = 50) -> DataFrame:
    """Figures more than ``factor`` times as high as the city's population lets expect."""
    pages = store(population.population_rows(read_input(spark, data_dir, "city_pages")))
    return outliers.signal_outliers(_signal_tables(spark, data_dir), pages, factor)


def signal_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which signals exist for every known city key."""
    tables = _signal_tables(spark, data_dir)
    pop = population.population_rows(read_input(spark, data_dir, "city_pages"))
    obs = weather.weather_observations(read_input(spark, data_dir, "weather_responses"))
    return quality.signal_coverage(all_cities.known_city_keys(tables), tables, pop, obs)


def key_variant_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw spellings, rows and files per city key."""
    return quality.key_variant_report(_signal_tables(spark, data_dir))


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys occurring more than once per signal file: exact repeats vs conflicting values."""
    return quality.duplicate_key_report(_signal_tables(spark, data_dir))


def share_totals_check(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """How far each set of rounded scores drifts from 100."""
    run = DemandRun(spark, data_dir, cfg)
    scores = {
        "revenue": signals.revenue_score(run.raw("third_parties"), cfg.places),
        "transport": signals.transport_score(run.raw("movements"), cfg.places),
        "poi": signals.poi_score(run.raw("poi_counts"), cfg.places),
        "safety": signals.safety_score(run.raw("city_safety"), cfg.places),
        "city": run.city_score,
        "weather": run.weather_score,
        "time": run.time_score,
    }
    return quality.share_totals_check(scores)


def approx_distinct_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct city keys per input table, with exact row counts."""
    names = [*SIGNAL_TABLES, "weather_responses"]
    return quality.approx_distinct_cities({name: read_input(spark, data_dir, name) for name in names})


def approx_hot_cities(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """City keys drawing at least ``min_share`` of all weather requests."""
    return quality.approx_hot_cities(read_input(spark, data_dir, "weather_responses"), min_share)


def signal_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each signal file as one CSV, read it back with its schema, count differences."""
    one = spark.range(1)
    parts = []
    for name in SIGNAL_TABLES:
        table = read_input(spark, data_dir, name)
        path = write_single_csv(table, output_path(spark, "files", f"{name}.csv"))
        back = read_single_csv(spark, path, INPUTS[name])
        parts.append(
            one.select(
                F.lit(name).alias("table_name"),
                table.agg(F.count(F.lit(1))).scalar().alias("rows_written"),
                back.agg(F.count(F.lit(1))).scalar().alias("rows_read"),
                table.exceptAll(back).agg(F.count(F.lit(1))).scalar().alias("rows_differing"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
