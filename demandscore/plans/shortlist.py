"""Which cities to score: the tourism leaders, filled up with the most populous.

Both lists are bounded top-k results, so the shortlist is at most
``shortlist_size`` rows by construction; that bound is what lets later jobs
broadcast it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandscore.config import DEFAULT_CONFIG, DemandConfig
from demandscore.functions.keys import city_key, lower_city
from demandscore.operators.keyed import restrict_to_keys
from demandscore.operators.tables import exclude_keys, fill_defaults, left_join_all
from demandscore.operators.ranking import priority_union, top_k


def tourism_ingest(tourism_cities: DataFrame) -> DataFrame:
    """The tourism file with lower-cased cities (whitespace kept), load time dropped."""
    return tourism_cities.select(lower_city("city").alias("city"), "tourists_count_cr")


def tourism_rows(tourism_cities: DataFrame) -> DataFrame:
    """Tourism rows that name a city: lower-cased, NULL and empty names left out."""
    rows = tourism_ingest(tourism_cities)
    return rows.where(F.col("city").isNotNull() & (F.col("city") != F.lit("")))


def _tourism_order():
    return [F.col("tourists_count_cr").desc_nulls_last(), F.col("city").asc()]


def tourism_top_k(tourism_cities: DataFrame, k: int = 5) -> DataFrame:
    """(rank, city, tourists_count_cr) of the k rows with most tourists; repeats each take a place."""
    ranked = top_k(tourism_rows(tourism_cities), _tourism_order(), k)
    return ranked.select("rank", "city", "tourists_count_cr")


def city_shortlist(tourism_cities: DataFrame, population: DataFrame, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """(rank, city): the top tourism cities, then the most populous, up to ``shortlist_size``.

    ``population`` holds (city, population) rows such as the population table;
    candidates are ordered by population descending, then city. A city taken
    by tourism is not taken again; a repeated row in the tourism top uses up
    a place.
    """
    top = tourism_top_k(tourism_cities, cfg.top_tourism).select("city", F.col("rank").alias("pos"))
    # A city's best place among the candidates is its largest population.
    candidates = population.where(F.col("city").isNotNull()).groupBy("city").agg(F.max("population").alias("population"))
    fresh = exclude_keys(candidates, top, "city", bounded=cfg.top_tourism)
    fill = top_k(fresh, [F.col("population").desc_nulls_last(), F.col("city").asc()], cfg.shortlist_size, "pos")
    return priority_union([top, fill.select("city", "pos")], "city", cfg.shortlist_size)


def _best_inputs(population: DataFrame, tourism_cities: DataFrame) -> tuple[DataFrame, DataFrame]:
    pop = population.select(city_key("city").alias("key"), "population")
    tour = tourism_cities.select(city_key("city").alias("key"), "tourists_count_cr")
    return pop, tour


def _profile(spine: DataFrame, pop: DataFrame, tour: DataFrame, cfg: DemandConfig) -> DataFrame:
    pop_best = pop.groupBy("key").agg(F.max("population").alias("population"))
    tour_best = tour.groupBy("key").agg(F.max("tourists_count_cr").alias("tourists_count_cr"))
    joined = left_join_all(spine, [pop_best, tour_best], "key")
    lakhs = joined.select(
        "city",
        "tourists_count_cr",
        F.floor(F.col("population") / F.lit(100000)).cast("bigint").alias("population_L"),
    )
    defaults = {"tourists_count_cr": cfg.default_tourists_cr, "population_L": cfg.default_population_l}
    return fill_defaults(lakhs, defaults)


def city_profile(
    shortlist: DataFrame, population: DataFrame, tourism_cities: DataFrame, cfg: DemandConfig = DEFAULT_CONFIG
) -> DataFrame:
    """(city, tourists_count_cr, population_L) per shortlisted city, defaults filled.

    Population is the largest with the city's key; tourists the largest
    non-NULL count. Inputs are first cut down to the shortlist's keys with a
    broadcast semi join (the shortlist is bounded), so the aggregates only see
    rows of shortlisted cities.
    """
    spine = shortlist.select("city", city_key("city").alias("key"))
    pop, tour = _best_inputs(population, tourism_cities)
    keys = spine.select("key")
    pop = restrict_to_keys(pop, "key", keys, "key", cfg.shortlist_size)
    tour = restrict_to_keys(tour, "key", keys, "key", cfg.shortlist_size)
    return _profile(spine, pop, tour, cfg)


def city_profile_all(
    spine_keys: DataFrame, population: DataFrame, tourism_cities: DataFrame, cfg: DemandConfig = DEFAULT_CONFIG
) -> DataFrame:
    """The same profile for every known city key (``spine_keys`` has a ``city`` key column)."""
    spine = spine_keys.select("city", F.col("city").alias("key"))
    pop, tour = _best_inputs(population, tourism_cities)
    return _profile(spine, pop, tour, cfg)


TOURISM_INGEST_SQL = """
SELECT lower(city) AS city, tourists_count_cr FROM tourism_cities
"""

TOURISM_TOP_K_SQL = """
SELECT CAST(row_number() OVER (ORDER BY tourists_count_cr DESC NULLS LAST, city) AS INTEGER) AS rank,
       city, tourists_count_cr
FROM (SELECT lower(city) AS city, tourists_count_cr FROM tourism_cities
      WHERE city IS NOT NULL AND city <> '')
ORDER BY tourists_count_cr DESC NULLS LAST, city
LIMIT 5
"""
