"""Requests whose answers are kept one by one, so that none is sent twice.

``ask_once`` saves each answer as a file of its own in a shared folder as soon as it
has come, and looks there before it asks. A run that was stopped after any request,
and a task that Spark repeats after losing an executor, go on with the first request
that has no answer yet. Requests are spread over a fixed number of partitions that
each pause between them, so the rate is at most ``partitions / min_interval_s`` a
second whatever the size of the cluster.
"""

from __future__ import annotations

import datetime as dt
import json
import sys
import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from hashlib import sha256

import pandas as pd
from pyarrow.fs import FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from demandscore.sources.fetch import http_fetcher

# Executors run this module's functions; ship its code with each task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ANSWER_SCHEMA = "requested_at timestamp, received_at timestamp, http_status int, body string, error string"


@dataclass(frozen=True)
class Request:
    """What is sent: the address, headers, how often it has been asked before plus 1, and what the caller knows of it."""

    url: str
    attempt: int = 1
    headers: Mapping[str, str] = field(default_factory=dict)
    context: object = None


# A service gives status and body; None and None stand for a call that timed out.
Service = Callable[[Request], tuple[int | None, str | None]]


def http_service(api_key: str | None = None, timeout_s: float = 10.0) -> Service:
    """The live service at each request's address; an access key is added inside the call only."""
    return lambda request: http_fetcher(api_key, timeout_s=timeout_s, headers=request.headers)(request.url)


class AnswerFiles:
    """Answers by address in a folder that all executors see."""

    def __init__(self, folder: str):
        if folder.startswith("file:"):
            folder = "/" + folder.removeprefix("file:").lstrip("/")
        self.files, self.folder = FileSystem.from_uri(folder)
        self.files.create_dir(self.folder, recursive=True)

    def _path(self, url: str) -> str:
        return f"{self.folder}/{sha256(url.encode()).hexdigest()}.json"

    def read(self, url: str) -> dict | None:
        if self.files.get_file_info(self._path(url)).type == FileType.NotFound:
            return None
        with self.files.open_input_stream(self._path(url)) as file:
            return json.loads(file.read())

    def write(self, url: str, answer: dict) -> None:
        """Write beside, then rename, so that a stop leaves either no answer or a whole one."""
        beside = f"{self._path(url)}.{uuid.uuid4().hex}"
        with self.files.open_output_stream(beside) as file:
            file.write(json.dumps(answer).encode())
        self.files.move(beside, self._path(url))


def _now() -> str:
    return dt.datetime.now(dt.timezone.utc).isoformat()


def _ask(service: Service, request: Request, secret: str | None) -> dict:
    answer = {"requested_at": _now(), "received_at": None, "http_status": None, "body": None, "error": None}
    try:
        answer["http_status"], answer["body"] = service(request)
        answer["received_at"] = _now() if answer["http_status"] is not None else None
    except Exception as problem:
        text = f"{type(problem).__name__}: {problem}"
        answer["error"] = text.replace(secret, "***") if secret else text
    return answer


def ask_once(
    requests: DataFrame,
    folder: str,
    service: Service,
    attempt: int = 1,
    headers: Mapping[str, str] | None = None,
    partitions: int = 1,
    min_interval_s: float = 1.0,
    secret: str | None = None,
) -> DataFrame:
    """Send a request to each distinct ``url`` that has no answer in ``folder``; returns all answers.

    ``requests`` has one row for each address, ``url``, and may have a ``context`` for
    the service; its other columns are returned with the answer. Every outcome is
    an answer, errors included.
    """
    kept = [field for field in requests.schema.fields if field.name != "context"]
    names = [field.name for field in kept]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files = AnswerFiles(folder)
        for rows in batches:
            answers = []
            contexts = rows["context"] if "context" in rows else [None] * len(rows)
            for url, context in zip(rows["url"], contexts):
                answer = files.read(url)
                if answer is None:
                    started = time.monotonic()
                    answer = _ask(service, Request(url, attempt, dict(headers or {}), context), secret)
                    files.write(url, answer)
                    time.sleep(max(0.0, min_interval_s - (time.monotonic() - started)))
                answers.append(answer)
            found = pd.DataFrame(answers, columns=["requested_at", "received_at", "http_status", "body", "error"], index=rows.index)
            for name in ("requested_at", "received_at"):
                found[name] = pd.to_datetime(found[name], utc=True, format="ISO8601")
            found["http_status"] = found["http_status"].astype("Int32")
            yield pd.concat([rows[names], found], axis=1)

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), ANSWER_SCHEMA])
    return requests.repartition(partitions, "url").mapInPandas(run, schema)
