"""Declared schemas of every raw input.

Inputs are never read with type inference: a declared schema makes a load
cheap (no extra pass) and turns a drifting file into an error instead of a
silently different table.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _D, _I, _TS = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TOURISM = _schema(("city", _S), ("tourists_count_cr", _D), ("loaded_at", _TS))
MOVEMENTS = _schema(
    ("city", _S),
    ("airport_count", _L),
    ("rail_count", _L),
    ("flights_per_day", _L),
    ("trains_per_day", _L),
    ("loaded_at", _TS),
)
POI = _schema(
    ("city", _S),
    ("office_count", _L),
    ("pg_count", _L),
    ("col_uni_count", _L),
    ("malls_count", _L),
    ("loaded_at", _TS),
)
THIRD_PARTIES = _schema(
    ("city", _S),
    ("revenue_delivery_apps", _L),
    ("revenue_ride_sharing", _L),
    ("loaded_at", _TS),
)
SAFETY = _schema(("city", _S), ("safety_index", _L), ("crime_rate", _L), ("loaded_at", _TS))
CITY_PAGES = _schema(
    ("page_id", _L), ("url", _S), ("fetched_at", _TS), ("http_status", _I), ("html", _S)
)
WEATHER_RESPONSES = _schema(
    ("response_id", _L),
    ("city", _S),
    ("requested_at", _TS),
    ("received_at", _TS),
    ("http_status", _I),
    ("body", _S),
)

# Input name -> declared schema.
INPUTS: dict[str, T.StructType] = {
    "tourism_cities": TOURISM,
    "movements": MOVEMENTS,
    "poi_counts": POI,
    "third_parties": THIRD_PARTIES,
    "city_safety": SAFETY,
    "city_pages": CITY_PAGES,
    "weather_responses": WEATHER_RESPONSES,
}

# The five per-city signal files and their numeric columns.
SIGNAL_TABLES: dict[str, tuple[str, ...]] = {
    "tourism_cities": ("tourists_count_cr",),
    "movements": ("airport_count", "rail_count", "flights_per_day", "trains_per_day"),
    "poi_counts": ("office_count", "pg_count", "col_uni_count", "malls_count"),
    "third_parties": ("revenue_delivery_apps", "revenue_ride_sharing"),
    "city_safety": ("safety_index", "crime_rate"),
}
