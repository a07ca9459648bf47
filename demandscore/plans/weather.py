"""Weather signal from stored responses.

Responses are parsed once per row with built-in VARIANT functions; copies of
a response (equal response_id) are removed after the body has been reduced to
a few small columns, so the shuffle never carries response bodies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandscore.config import DEFAULT_CONFIG, DemandConfig
from demandscore.functions import weather_json as wj
from demandscore.functions.bands import rain_marks, temperature_marks
from demandscore.functions.keys import city_key
from demandscore.functions.text import fill_template
from demandscore.functions.timefns import micros_between, timestamp_literal, utc_day
from demandscore.operators.keyed import drop_copies, packed_order, restrict_to_keys
from demandscore.operators.partitioning import spread
from demandscore.operators.tables import exclude_keys
from demandscore.sources.fetch import Fetcher, fetch_by_key

MARK_COLUMNS = ["temperature", "temp_marks", "rainfall_mm", "rain_marks"]


def classified_responses(weather_responses: DataFrame) -> DataFrame:
    """Every response with its reject reason (NULL when usable) and readings.

    Each body is parsed once, in one projection. Filter on ``reason`` only
    after an aggregate that does not group by it (see ``distinct_responses``):
    otherwise the optimizer pushes the filter below the parse and parses the
    body once per check. The session is set to accept bodies that name a key
    twice, of which the last value counts.
    """
    weather_responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    rows = spread(weather_responses.select("response_id", "city", "requested_at", "received_at", "http_status", "body"))
    parsed = rows.select(
        "response_id", "city", "requested_at", "received_at", "http_status", "body", wj.parse_body("body").alias("doc")
    )
    return parsed.select(
        "response_id",
        "city",
        "requested_at",
        "received_at",
        "http_status",
        wj.reject_code(F.col("body"), F.col("doc")).alias("reject_code"),
        wj.temperature(F.col("doc")).alias("temperature"),
        wj.rainfall_mm(F.col("doc")).alias("rainfall_mm"),
    ).withColumn("reason", wj.reason_of("reject_code"))


def distinct_responses(weather_responses: DataFrame) -> DataFrame:
    """Classified responses, one row per response_id (rows with equal ids are copies).

    Copies are equal rows, so grouping by every column but the reject code
    and taking max(code) keeps one row each; the code is an aggregate output,
    so a later filter on it cannot be pushed below the parse, and the buffer is
    one integer, so the aggregate hashes and combines map-side.
    """
    rows = classified_responses(weather_responses).drop("body", "reason")
    keys = [c for c in rows.columns if c != "reject_code"]
    distinct = rows.groupBy(*keys).agg(F.max("reject_code").alias("reject_code"))
    return distinct.withColumn("reason", wj.reason_of("reject_code"))


def weather_observations(weather_responses: DataFrame) -> DataFrame:
    """(response_id, city, requested_at, temperature, rainfall_mm) per distinct usable response."""
    usable = distinct_responses(weather_responses).where(F.col("reason").isNull())
    return usable.select("response_id", "city", "requested_at", "temperature", "rainfall_mm")


def weather_rejects(weather_responses: DataFrame) -> DataFrame:
    """(response_id, city, http_status, reason) per distinct unusable response."""
    rejected = distinct_responses(weather_responses).where(F.col("reason").isNotNull())
    return rejected.select("response_id", "city", "http_status", "reason")


def add_marks(observations: DataFrame) -> DataFrame:
    return observations.withColumns(
        {"temp_marks": temperature_marks("temperature"), "rain_marks": rain_marks("rainfall_mm")}
    )


def weather_marks(weather_responses: DataFrame) -> DataFrame:
    """Usable observations with temperature and rain marks."""
    marked = add_marks(weather_observations(weather_responses))
    return marked.select("response_id", "city", "requested_at", *MARK_COLUMNS)


def latest_usable_per_key(marked: DataFrame, key_col: str = "key") -> DataFrame:
    """Per key, the usable row with the latest request time, then the highest id.

    ``marked`` holds classified responses with marks (``classified_responses``
    then ``add_marks``), copies included: a copy cannot change a maximum, so no
    copy removal is needed. Usability is folded into the order instead of a
    filter (which would be pushed below the parse), and the order is packed so
    that the aggregate hashes and combines map-side: one shuffle of one
    partial row per key and task. Works on a batch or a stream.
    """
    payload = ["response_id", "requested_at", *MARK_COLUMNS]
    rank = F.when(F.col("reason").isNull(), packed_order("requested_at", "response_id"))
    best = marked.groupBy(key_col).agg(*[F.max_by(F.col(p), rank).alias(p) for p in payload])
    return best.where(F.col("response_id").isNotNull())


def _marked_by_key(weather_responses: DataFrame) -> DataFrame:
    return add_marks(classified_responses(weather_responses)).withColumn("key", city_key("city"))


def weather_latest_per_city(weather_responses: DataFrame) -> DataFrame:
    """Per city key, the usable observation with the latest request time (then highest id).

    A partial aggregate per task keeps one candidate per key, so a city with a
    tenth of all requests costs one row per task in the shuffle.
    """
    latest = latest_usable_per_key(_marked_by_key(weather_responses))
    return latest.select(F.col("key").alias("city"), "response_id", "requested_at", *MARK_COLUMNS)


def weather_ingest(shortlist: DataFrame, weather_responses: DataFrame, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """(city, temperature, temp_marks, rainfall_mm, rain_marks) per shortlisted city with a usable response.

    Responses are first cut to the shortlist's keys with a broadcast semi join
    (the shortlist is bounded), then reduced to the latest per key.
    """
    spine = shortlist.select("city", city_key("city").alias("key"))
    wanted = restrict_to_keys(weather_responses, city_key("city"), spine, "key", cfg.shortlist_size)
    latest = latest_usable_per_key(_marked_by_key(wanted))
    return spine.join(latest, "key", "inner").select("city", *MARK_COLUMNS)


def cities_without_weather(shortlist: DataFrame, weather: DataFrame) -> DataFrame:
    """Shortlisted cities that have no usable response."""
    return exclude_keys(shortlist, weather, "city", bounded=DEFAULT_CONFIG.shortlist_size)


def weather_band_counts(weather_responses: DataFrame) -> DataFrame:
    marks = weather_marks(weather_responses)
    return marks.groupBy("temp_marks", "rain_marks").agg(F.count(F.lit(1)).alias("responses"))


def response_status_counts(weather_responses: DataFrame) -> DataFrame:
    """Distinct responses by HTTP status and usability."""
    distinct = distinct_responses(weather_responses).select(
        "response_id", "http_status", F.col("reason").isNull().alias("usable")
    )
    return distinct.groupBy("http_status", "usable").agg(F.count(F.lit(1)).alias("responses"))


def late_response_report(weather_responses: DataFrame, lateness: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Per UTC day of request: responses, late ones, timed-out ones and the longest delay."""
    rows = drop_copies(weather_responses.select("response_id", "requested_at", "received_at"))
    delay = micros_between("requested_at", "received_at")
    limit_us = int(lateness.total_seconds() * 1_000_000)
    return rows.groupBy(utc_day("requested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(delay > F.lit(limit_us), True)).alias("late"),
        F.count(F.when(F.col("received_at").isNull(), True)).alias("timed_out"),
        F.max(F.floor(delay / F.lit(1_000_000))).cast("bigint").alias("max_delay_s"),
    )


def weather_request_urls(shortlist: DataFrame, template: str) -> DataFrame:
    """(rank, city, url): the request address of each shortlisted city."""
    return shortlist.select("rank", "city", fill_template(template, "city").alias("url"))


def weather_fetch(
    shortlist: DataFrame,
    template: str,
    fetcher: Fetcher,
    partitions: int = 1,
    min_interval_s: float = 1.0,
    secret: str | None = None,
) -> DataFrame:
    """Request current weather once per shortlisted city, throttled; every outcome kept.

    Returns rows in the layout of stored weather responses (plus the request
    address and any call error), so they can be stored and then scored from
    storage by the same plans as any other response. ``response_id`` is a
    hash of the address and request time. The requests run on executors; the
    result must be written before it is read twice, or a recomputation would
    call the service again.
    """
    urls = weather_request_urls(shortlist, template)
    fetched = fetch_by_key(urls, "city", "url", fetcher, partitions, min_interval_s, secret)
    return fetched.select(
        F.xxhash64("url", "requested_at").alias("response_id"),
        "city",
        "requested_at",
        "received_at",
        "http_status",
        "body",
        "url",
        "error",
    )


def weather_fetch_pending(
    shortlist: DataFrame, weather_responses: DataFrame, run_start: dt.datetime, cfg: DemandConfig = DEFAULT_CONFIG
) -> DataFrame:
    """(rank, city) of shortlisted cities with no usable response requested since ``run_start``.

    Responses are cut to the run and the shortlist before any body is parsed.
    """
    spine = shortlist.select("rank", "city", city_key("city").alias("key"))
    recent = weather_responses.where(F.col("requested_at") >= timestamp_literal(run_start))
    wanted = restrict_to_keys(recent, city_key("city"), spine, "key", cfg.shortlist_size)
    done = weather_observations(wanted).select(city_key("city").alias("key")).distinct()
    return spine.join(done, "key", "left_anti").select("rank", "city")


# DuckDB reference SQL. A response is usable when the body is a JSON object
# whose main is an object with a numeric temp.
WEATHER_OBSERVATIONS_SQL = """
WITH d AS (SELECT DISTINCT ON (response_id) * FROM weather_responses),
     p AS (
       SELECT response_id, city, requested_at, body,
              CASE WHEN body IS NOT NULL AND json_valid(body) THEN body END AS j
       FROM d)
SELECT response_id, city, requested_at,
       CAST(json_extract(j, '$.main.temp') AS DOUBLE) AS temperature,
       CASE WHEN json_type(j, '$.rain."1h"') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(json_extract(j, '$.rain."1h"') AS DOUBLE) ELSE 0.0 END AS rainfall_mm
FROM p
WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.main') = 'OBJECT'
  AND json_type(j, '$.main.temp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
"""

WEATHER_MARKS_SQL = f"""
WITH o AS ({WEATHER_OBSERVATIONS_SQL})
SELECT response_id, city, temperature,
       CAST(CASE WHEN temperature BETWEEN 20 AND 30 THEN 50 WHEN temperature < 20 THEN 25 ELSE 10 END AS BIGINT)
         AS temp_marks,
       rainfall_mm,
       CAST(CASE WHEN rainfall_mm = 0 THEN 50 WHEN rainfall_mm <= 2 THEN 40 WHEN rainfall_mm <= 5 THEN 25
                 WHEN rainfall_mm <= 10 THEN 10 ELSE 0 END AS BIGINT) AS rain_marks
FROM o
"""

WEATHER_REJECTS_SQL = """
WITH d AS (SELECT DISTINCT ON (response_id) * FROM weather_responses),
     p AS (SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) THEN body END AS j FROM d),
     r AS (
       SELECT response_id, city, http_status,
              CASE WHEN body IS NULL THEN 'no_body'
                   WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'not_json'
                   WHEN coalesce(json_type(j, '$.main'), '') <> 'OBJECT' THEN 'no_main'
                   WHEN coalesce(json_type(j, '$.main.temp'), '') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                     THEN 'no_temp'
              END AS reason
       FROM p)
SELECT * FROM r WHERE reason IS NOT NULL
"""

WEATHER_BAND_COUNTS_SQL = f"""
SELECT temp_marks, rain_marks, count(*) AS responses FROM ({WEATHER_MARKS_SQL}) GROUP BY ALL
"""

WEATHER_LATEST_PER_CITY_SQL = f"""
WITH o AS ({WEATHER_OBSERVATIONS_SQL}),
     m AS (SELECT * FROM ({WEATHER_MARKS_SQL}) JOIN (SELECT response_id, requested_at FROM o) USING (response_id))
SELECT trim(lower(city), ' ') AS city,
       arg_max(response_id, (requested_at, response_id)) AS response_id,
       max(requested_at) AS requested_at,
       arg_max(temperature, (requested_at, response_id)) AS temperature,
       arg_max(temp_marks, (requested_at, response_id)) AS temp_marks,
       arg_max(rainfall_mm, (requested_at, response_id)) AS rainfall_mm,
       arg_max(rain_marks, (requested_at, response_id)) AS rain_marks
FROM m GROUP BY 1
"""

RESPONSE_STATUS_COUNTS_SQL = f"""
WITH d AS (SELECT DISTINCT ON (response_id) response_id, http_status FROM weather_responses),
     u AS (SELECT response_id FROM ({WEATHER_OBSERVATIONS_SQL}))
SELECT http_status, (u.response_id IS NOT NULL) AS usable, count(*) AS responses
FROM d LEFT JOIN u USING (response_id) GROUP BY ALL
"""

LATE_RESPONSE_REPORT_SQL = """
WITH d AS (SELECT DISTINCT ON (response_id) response_id, requested_at, received_at FROM weather_responses),
     x AS (SELECT *, epoch_us(received_at) - epoch_us(requested_at) AS delay_us FROM d)
SELECT CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS responses,
       count(*) FILTER (WHERE delay_us > 3600000000) AS late,
       count(*) FILTER (WHERE received_at IS NULL) AS timed_out,
       CAST(max(floor(delay_us / 1000000)) AS BIGINT) AS max_delay_s
FROM x GROUP BY 1
"""

WEATHER_CURRENT_MERGE_SQL = WEATHER_LATEST_PER_CITY_SQL.replace(
    "FROM weather_responses", "FROM (SELECT * FROM weather_responses WHERE received_at IS NOT NULL)"
)
