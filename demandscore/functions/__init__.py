"""Column expressions: keys, text parsing, bands, JSON fields and time."""

from demandscore.functions.bands import band, hour_value, rain_marks, temperature_marks
from demandscore.functions.keys import city_key, has_city_key, lower_city
from demandscore.functions.text import (
    clean_label,
    fill_template,
    is_grouped_int,
    parse_grouped_int,
    percent_encode,
    strip_whitespace,
)
from demandscore.functions.timefns import micros_between, timestamp_literal, utc_day

__all__ = [
    "band",
    "city_key",
    "clean_label",
    "fill_template",
    "has_city_key",
    "hour_value",
    "is_grouped_int",
    "lower_city",
    "micros_between",
    "parse_grouped_int",
    "percent_encode",
    "rain_marks",
    "strip_whitespace",
    "temperature_marks",
    "timestamp_literal",
    "utc_day",
]
