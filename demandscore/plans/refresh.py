"""Fetch runs over all cities and all list pages that can be stopped and started again at any request."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandscore.functions.keys import city_key
from demandscore.functions.text import fill_template
from demandscore.functions.timefns import timestamp_literal
from demandscore.plans.weather import weather_observations
from demandscore.sources.catalog import store
from demandscore.sources.request_log import Service, ask_once

RESPONSE_COLUMNS = ["response_id", "city", "requested_at", "received_at", "http_status", "body"]


def with_context(requests: DataFrame, contexts: DataFrame | None) -> DataFrame:
    """Requests with what ``contexts`` (url, context) knows of their address."""
    return requests if contexts is None else requests.join(contexts, "url", "left")


def _answered(responses: DataFrame) -> DataFrame:
    """Keys of the cities that have a usable response."""
    return weather_observations(responses).select(city_key("city").alias("city")).distinct()


def refresh_weather(
    cities: DataFrame,
    responses: DataFrame,
    run_start: dt.datetime,
    rounds: int,
    template: str,
    service: Service,
    folder: str,
    contexts: DataFrame | None = None,
    **limits: object,
) -> DataFrame:
    """Ask for the weather of each city key without a usable response since ``run_start``, in up to ``rounds`` rounds.

    A round asks once for every city that still has no usable answer. Answers are
    kept in ``folder``; with the same folder a stopped run goes on where it was.
    Returns a row for each request in the layout of stored responses, with
    attempt (from 1), request_url and error. ``limits`` go to ``ask_once``.
    """
    done = _answered(responses.where(F.col("requested_at") >= timestamp_literal(run_start)))
    pending = store(cities.select("city").join(done, "city", "left_anti"))
    sent = None
    for attempt in range(1, rounds + 1):
        requests = with_context(pending.select("city", fill_template(template, "city").alias("url")), contexts)
        answers = ask_once(requests, f"{folder}/{attempt}", service, attempt, **limits)
        answers = store(
            answers.select(
                F.xxhash64("url", "requested_at").alias("response_id"),
                *RESPONSE_COLUMNS[1:],
                F.lit(attempt).alias("attempt"),
                F.col("url").alias("request_url"),
                "error",
            )
        )
        sent = answers if sent is None else sent.union(answers)
        pending = store(pending.join(_answered(answers), "city", "left_anti"))
        if pending.isEmpty():
            break
    return sent


def fetch_every_page(stored_pages: DataFrame, service: Service, folder: str, contexts: DataFrame | None = None, **limits: object) -> DataFrame:
    """Ask once for each distinct url among the stored pages; rows in their layout, with ids that none of them has.

    New ids lie above all stored ones, or below them where there is more room.
    Write the result before reading it twice, since the ids are given in passing.
    """
    requests = with_context(stored_pages.select("url").distinct(), contexts)
    ends = stored_pages.agg(F.struct(F.coalesce(F.min("page_id"), F.lit(0)).alias("low"), F.coalesce(F.max("page_id"), F.lit(0)).alias("high"))).scalar()
    number = F.monotonically_increasing_id() + 1
    room_above = ends["high"] < F.lit(1 << 62)
    answers = ask_once(requests, folder, service, **limits)
    return answers.select(
        F.when(room_above, ends["high"] + number).otherwise(ends["low"] - number).alias("page_id"),
        "url",
        F.col("requested_at").alias("fetched_at"),
        "http_status",
        F.col("body").alias("html"),
    )
