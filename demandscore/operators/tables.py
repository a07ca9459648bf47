"""Joining, excluding and filling keyed frames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def left_join_all(spine: DataFrame, others: Sequence[DataFrame], key: str) -> DataFrame:
    """Left equi-join each frame onto the spine by ``key``, in order.

    The spine decides which keys exist; right sides should hold one row per
    key (aggregate them first), or spine rows multiply. All joins share one
    key, so Spark keeps one hash partitioning across them.
    """
    out = spine
    for other in others:
        out = out.join(other, key, "left")
    return out


def exclude_keys(df: DataFrame, taken: DataFrame, key: str, bounded: int | None = None) -> DataFrame:
    """Rows of ``df`` whose key is not in ``taken`` (a left anti join).

    ``taken`` is broadcast only when its size is bounded by construction.
    """
    right = taken.select(key).distinct()
    if bounded is not None and bounded <= 10_000:
        right = F.broadcast(right)
    return df.join(right, key, "left_anti")


def fill_numeric(df: DataFrame, value: float = 0.0, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace NULL and NaN in numeric columns; strings stay NULL."""
    return df.fillna(value, subset=list(columns) if columns is not None else None)


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """A different default per column for NULLs."""
    return df.fillna(dict(defaults))


def with_constant(df: DataFrame, name: str, value: Column | object) -> DataFrame:
    """The same value on every row (a literal or a scalar subquery)."""
    return df.withColumn(name, value if isinstance(value, Column) else F.lit(value))
