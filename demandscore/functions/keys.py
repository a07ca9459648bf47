"""City keys.

City names arrive as free text. Two spellings name the same city when they
agree after lower-casing and removing leading and trailing U+0020 spaces.
Tabs, no-break spaces and other whitespace are kept on purpose: they are
reported as distinct keys so that dirty sources stay visible.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def city_key(c: Column | str) -> Column:
    """Lower-cased city with spaces (U+0020 only) trimmed at both ends."""
    # Spark's one-argument trim removes only U+0020, which is the rule.
    return F.trim(F.lower(_col(c)))


def has_city_key(c: Column | str) -> Column:
    """True when the key is neither NULL nor empty."""
    key = city_key(c)
    return key.isNotNull() & (key != F.lit(""))


def lower_city(c: Column | str) -> Column:
    """Lower-cased city, all whitespace kept (the tourism table's spelling)."""
    return F.lower(_col(c))
