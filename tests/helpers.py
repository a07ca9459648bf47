"""Comparing a Spark result with rows from DuckDB or from a brute-force check."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "tourism_cities", "movements", "poi_counts", "third_parties", "city_safety", "city_pages", "weather_responses",
]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, float):
        return ("f", value)
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, int):
        return ("i", value)
    if isinstance(value, list):
        return ("l", tuple(_norm(v) for v in value))
    return ("o", value)


def _sort_key(row):
    out = []
    for kind, value in row:
        if value is None:
            out.append((0, kind, ""))
        elif kind == "f":
            out.append((1, kind, "nan" if math.isnan(value) else f"{value:.6f}"))
        else:
            out.append((1, kind, repr(value)))
    return out


def _same(a, b) -> bool:
    (ka, va), (kb, vb) = a, b
    if va is None or vb is None:
        return va is None and vb is None
    if "f" in (ka, kb):
        fa, fb = float(va), float(vb)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=1e-12, abs_tol=1e-9)
    return va == vb


def assert_rows_equal(actual, expected, columns=None) -> None:
    """Multiset equality of two row lists; floats to 1e-12 relative."""
    a = sorted(([_norm(v) for v in row] for row in actual), key=_sort_key)
    e = sorted(([_norm(v) for v in row] for row in expected), key=_sort_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for i, (ra, re) in enumerate(zip(a, e)):
        assert len(ra) == len(re), f"row {i}: {ra} vs {re}"
        assert all(_same(x, y) for x, y in zip(ra, re)), f"row {i} of {columns}: {ra} != {re}"


def assert_matches_sql(df, con, sql: str) -> None:
    cursor = con.execute(sql)
    names = [d[0] for d in cursor.description]
    expected = cursor.fetchall()
    assert df.columns == names, f"columns {df.columns} != {names}"
    assert_rows_equal([tuple(r) for r in df.collect()], expected, names)
