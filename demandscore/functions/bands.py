"""Range and equality bands, evaluated as one CASE expression.

A band table is a tuple of rules checked in order; the first rule that
matches gives the marks, and a value that matches none gets the default.
NULL input gives NULL rather than falling through to the default.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandscore import config
from demandscore.functions.keys import _col


def _predicate(value: Column, rule: Sequence) -> tuple[Column, object]:
    kind = rule[0]
    if kind == "between":
        _, low, high, marks = rule
        return value.between(low, high), marks
    if kind == "below":
        _, bound, marks = rule
        return value < bound, marks
    if kind == "at_most":
        _, bound, marks = rule
        return value <= bound, marks
    if kind == "equal":
        _, target, marks = rule
        return value == target, marks
    raise ValueError(f"unknown band rule {kind!r}")


def band(c: Column | str, rules: Sequence[Sequence], default: object, dtype: str = "bigint") -> Column:
    """Marks for a numeric column by ordered rules; first match wins."""
    value = _col(c)
    expr = F.when(value.isNull(), F.lit(None))
    for rule in rules:
        predicate, marks = _predicate(value, rule)
        expr = expr.when(predicate, F.lit(marks))
    return expr.otherwise(F.lit(default)).cast(dtype)


def temperature_marks(c: Column | str) -> Column:
    return band(c, config.TEMPERATURE_BANDS, config.TEMPERATURE_DEFAULT_MARKS)


def rain_marks(c: Column | str) -> Column:
    return band(c, config.RAIN_BANDS, config.RAIN_DEFAULT_MARKS)


def hour_value(c: Column | str) -> Column:
    """Relative demand of an hour of day (0-23)."""
    rules = [("between", first, last, value) for first, last, value in config.HOUR_VALUES]
    return band(c, rules, None)
