"""Throttled HTTP requests per key, run on executors.

``fetch_by_key`` sends one request per distinct key. Keys are spread over a
fixed number of partitions and each partition sends its requests one at a
time with a pause, so the total request rate is at most
``partitions / min_interval_s`` per second whatever the cluster size.

The fetcher is injected: any callable ``url -> (status, body)``. The default
one uses the standard library with a timeout, and adds an access key to the
address only inside the call, so the key never reaches a column, a log line
or an error message. Every outcome is kept, errors included, with the request
and arrival times, so the results can be stored and a rerun can skip the
cities already answered instead of calling again.
"""

from __future__ import annotations

import sys

import datetime as dt
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Executors run this module's parser; ship its code with each task so workers
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Fetcher = Callable[[str], tuple[int | None, str | None]]

RESULT_FIELDS = [
    T.StructField("requested_at", T.TimestampType(), True),
    T.StructField("received_at", T.TimestampType(), True),
    T.StructField("http_status", T.IntegerType(), True),
    T.StructField("body", T.StringType(), True),
    T.StructField("error", T.StringType(), True),
]


def http_fetcher(
    api_key: str | None = None,
    key_param: str = "appid",
    timeout_s: float = 10.0,
    headers: Mapping[str, str] | None = None,
) -> Fetcher:
    """A fetcher using urllib; ``api_key`` is appended as ``key_param`` per call, ``headers`` are sent along."""

    def fetch(url: str) -> tuple[int | None, str | None]:
        full = url
        if api_key:
            sep = "&" if urllib.parse.urlsplit(url).query else "?"
            full = f"{url}{sep}{urllib.parse.urlencode({key_param: api_key})}"
        try:
            request = urllib.request.Request(full, headers=dict(headers or {}))
            with urllib.request.urlopen(request, timeout=timeout_s) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")

    return fetch


def _redact(text: str, secret: str | None) -> str:
    return text.replace(secret, "***") if secret else text


def _fetch_partition(
    batches: Iterator[pd.DataFrame], url_col: str, fetcher: Fetcher, min_interval_s: float, secret: str | None
) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = {name: [] for name in ("requested_at", "received_at", "http_status", "body", "error")}
        for url in pdf[url_col]:
            started = time.monotonic()
            requested = dt.datetime.now(dt.timezone.utc)
            status = body = error = received = None
            try:
                status, body = fetcher(url)
                received = dt.datetime.now(dt.timezone.utc)
            except Exception as exc:
                error = _redact(f"{type(exc).__name__}: {exc}", secret)
            out["requested_at"].append(requested)
            out["received_at"].append(received)
            out["http_status"].append(status)
            out["body"].append(body)
            out["error"].append(error)
            # Every call is followed by the pause, errors included.
            pause = min_interval_s - (time.monotonic() - started)
            if pause > 0:
                time.sleep(pause)
        result = pdf.copy()
        for name, values in out.items():
            result[name] = values
        result["http_status"] = result["http_status"].astype("Int32")
        yield result


def fetch_by_key(
    keys: DataFrame,
    key_col: str,
    url_col: str,
    fetcher: Fetcher,
    partitions: int = 1,
    min_interval_s: float = 1.0,
    secret: str | None = None,
) -> DataFrame:
    """One request per distinct (key, url); returns them with status, body and error."""
    distinct = keys.select(key_col, url_col).dropDuplicates([key_col]).repartition(partitions, key_col)
    schema = T.StructType(list(distinct.schema.fields) + RESULT_FIELDS)
    return distinct.mapInPandas(
        lambda it: _fetch_partition(it, url_col, fetcher, min_interval_s, secret), schema
    ).withColumn("http_status", F.col("http_status").cast("int"))
