"""The whole job, raw inputs to contributions, one layer at a time.

Each layer is written once (a catalog table or a published CSV) and later
layers read what was written, so every intermediate result is computed once
per run, lineage stays short, and a lost executor only repeats the stage it
was running. A rerun replaces every table and file of the last run.

Layers, in order:

* bronze: most_pop_cities, tourism_city, final_city_list, cities (+ cities.csv),
  weather.csv, transport.csv, time_value.csv
* silver: one CSV per score, the score matrix (silver_all_scores.csv),
  final_expected_demand.csv, and the scorecard table silver_all_scores
* gold: gold_contribution.csv

The weather layer reads stored responses, so a rerun repeats no request.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from demandscore.config import DEFAULT_CONFIG, DemandConfig
from demandscore.plans import model, population, shortlist, signals, weather
from demandscore.session import output_path
from demandscore.sources.catalog import overwrite_table
from demandscore.sources.files import read_single_csv, write_single_csv
from demandscore.sources.tables import read_input

def _wait(futures) -> None:
    for future in futures:
        future.result()


class DemandRun:
    """One run of the model over the raw inputs in ``data_dir``.

    Each property computes its layer on first use, writes it and returns the
    written result; use the properties a job needs, or ``scorecard_with_contribution``
    for the whole run.
    """

    def __init__(self, spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG):
        self.spark = spark
        self.data_dir = data_dir
        # Without a moment the run scores the present one; every layer then uses the same.
        self.cfg = cfg if cfg.as_of else replace(cfg, as_of=dt.datetime.now(dt.timezone.utc))

    # raw inputs -----------------------------------------------------------
    def raw(self, name: str) -> DataFrame:
        return read_input(self.spark, self.data_dir, name)

    def file_path(self, name: str) -> str:
        return output_path(self.spark, "files", name)

    def export(self, df: DataFrame, name: str, order_by=None, columns=None) -> str:
        return write_single_csv(df, self.file_path(name), order_by, columns)

    # bronze ----------------------------------------------------------------
    @cached_property
    def population(self) -> DataFrame:
        rows = population.population_ingest(self.raw("city_pages"), self.cfg)
        return overwrite_table(rows, "most_pop_cities")

    @cached_property
    def tourism(self) -> DataFrame:
        return overwrite_table(shortlist.tourism_ingest(self.raw("tourism_cities")), "tourism_city")

    @cached_property
    def shortlist(self) -> DataFrame:
        rows = shortlist.city_shortlist(self.tourism, self.population, self.cfg)
        return overwrite_table(rows, "final_city_list")

    @cached_property
    def profile(self) -> DataFrame:
        rows = shortlist.city_profile(self.shortlist, self.population, self.tourism, self.cfg)
        table = overwrite_table(rows, "cities")
        self.export(table, "cities.csv", ["city"])
        return table

    @cached_property
    def weather(self) -> DataFrame:
        rows = weather.weather_ingest(self.shortlist, self.raw("weather_responses"), self.cfg)
        path = self.export(rows, "weather.csv", ["city"])
        marks = read_single_csv(self.spark, path, rows.schema)
        missing = weather.cities_without_weather(self.shortlist, marks)
        self.export(missing, "weather_missing.csv", ["rank"])
        return marks

    @cached_property
    def transport(self) -> DataFrame:
        return self._layer(signals.transport_volume(self.raw("movements")), "transport_volume", "transport.csv")

    @cached_property
    def hours(self) -> DataFrame:
        rows = model.hour_profile(self.spark)
        path = self.export(rows, "time_value.csv", ["hour"])
        return read_single_csv(self.spark, path, rows.schema)

    # silver ----------------------------------------------------------------
    def _layer(self, rows: DataFrame, table: str, file: str) -> DataFrame:
        """A table that later layers read in parallel, with a CSV copy for others."""
        written = overwrite_table(rows, table)
        self.export(written, file)
        return written

    def _score_file(self, name: str, rows: DataFrame) -> DataFrame:
        return self._layer(rows, f"silver_{name}_score", f"silver_{name}_score.csv")

    @cached_property
    def revenue_score(self) -> DataFrame:
        return self._score_file("revenue", signals.revenue_score(self.raw("third_parties"), self.cfg.places))

    @cached_property
    def transport_score(self) -> DataFrame:
        rows = signals.signal_score(self.transport, "transport", self.cfg.places)
        return self._score_file("transport", rows)

    @cached_property
    def poi_score(self) -> DataFrame:
        return self._score_file("poi", signals.poi_score(self.raw("poi_counts"), self.cfg.places))

    @cached_property
    def safety_score(self) -> DataFrame:
        return self._score_file("safety", signals.safety_score(self.raw("city_safety"), self.cfg.places))

    @cached_property
    def city_score(self) -> DataFrame:
        return self._score_file("city", model.city_score(self.profile, self.cfg.places))

    @cached_property
    def weather_score(self) -> DataFrame:
        return self._score_file("weather", model.weather_score(self.weather, self.cfg.places))

    @cached_property
    def time_score(self) -> DataFrame:
        rows = model.time_score(self.hours, self.cfg.places)
        path = self.export(rows, "silver_time_score.csv", ["hour"])
        return read_single_csv(self.spark, path, rows.schema)

    @cached_property
    def matrix(self) -> DataFrame:
        others = {
            "revenue_score": self.revenue_score,
            "weather_score": self.weather_score,
            "transport_score": self.transport_score,
            "poi_score": self.poi_score,
            "safety_score": self.safety_score,
        }
        rows = model.score_matrix(self.city_score, others, bound=self.cfg.shortlist_size)
        path = self.export(rows, "silver_all_scores.csv", ["city"])
        return read_single_csv(self.spark, path, rows.schema)

    @cached_property
    def demand(self) -> DataFrame:
        rows = model.expected_demand(self.matrix, self.time_score, self.cfg)
        self.export(rows, "final_expected_demand.csv", ["rank"], ["city", "expected_demand"])
        return rows

    @cached_property
    def scorecard(self) -> DataFrame:
        return overwrite_table(model.scorecard(self.matrix, self.time_score, self.cfg), "silver_all_scores")

    # gold ------------------------------------------------------------------
    @cached_property
    def contribution(self) -> DataFrame:
        rows = model.demand_contribution(self.scorecard.select("city", "expected_demand"), self.cfg.places)
        path = self.export(rows, "gold_contribution.csv", ["city"])
        return read_single_csv(self.spark, path, rows.schema)

    def run_layers(self) -> None:
        """Compute every layer once."""
        self.score_layers()
        with ThreadPoolExecutor(max_workers=2) as pool:
            _wait([pool.submit(self._compute, chain) for chain in (("demand",), ("scorecard", "contribution"))])

    def score_layers(self, workers: int = 8) -> None:
        """Compute the score matrix and every layer below it once.

        Independent layers are submitted from a thread pool, so their (mostly
        small) Spark jobs share the cluster instead of waiting for each other:
        the signal scores that do not depend on the shortlist start at once,
        next to the page parsing that the shortlist needs. A layer is only
        submitted once every layer it reads has been computed, so no layer is
        computed twice.
        """
        with ThreadPoolExecutor(max_workers=workers) as pool:

            def submit(*chains):
                return [pool.submit(self._compute, chain) for chain in chains]

            free = submit(
                ("transport", "transport_score"),
                ("hours", "time_score"),
                ("revenue_score",),
                ("poi_score",),
                ("safety_score",),
            )
            _wait(submit(("population",), ("tourism",)))
            self._compute(("shortlist",))
            _wait(submit(("profile", "city_score"), ("weather", "weather_score")) + free)
            self._compute(("matrix",))

    def _compute(self, chain) -> None:
        for layer in chain:
            getattr(self, layer)

    def scorecard_with_contribution(self) -> DataFrame:
        """Run every layer; one row per scored city with every score and its contribution."""
        self.run_layers()
        return self.scorecard.join(self.contribution, "city", "left")

