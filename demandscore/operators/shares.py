"""Shares of a total, the central scoring operator.

A share needs the total of the whole input on every row. The total is a
scalar subquery: Spark runs a partial-then-final aggregate (only one partial
sum per task moves) and hands the single value to the row scan. The window
form ``x / sum(x).over(Window.partitionBy())`` is never used, because it moves
every row into one partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandscore.functions.keys import _col

# Fractional totals are summed as exact decimals, so the total (and every
# share) is the same however the rows are partitioned or ordered.
EXACT_SUM_TYPE = "decimal(38,12)"


def linear_combination(terms: Sequence[tuple[Column | str, float | None]], intercept: float | None = None) -> Column:
    """sum(col * weight) folded left to right; a weight of None adds the column as is.

    NULL in any term gives NULL, and the order of addition is the order given.
    """
    expr: Column | None = None
    for c, weight in terms:
        term = _col(c) if weight is None else _col(c) * F.lit(weight)
        expr = term if expr is None else expr + term
    if expr is None:
        raise ValueError("no terms")
    if intercept is not None:
        expr = expr + F.lit(intercept)
    return expr


def exact_sum(c: Column | str) -> Column:
    """Sum of a floating column as an exact decimal, returned as a double."""
    return F.sum(_col(c).cast(EXACT_SUM_TYPE)).cast("double")


def total_of(df: DataFrame, value: Column | str, exact: bool = False) -> Column:
    """The sum of non-NULL values of the whole frame, as a scalar subquery."""
    agg = exact_sum(value) if exact else F.sum(_col(value))
    return df.agg(agg.alias("total")).scalar()


def round_to(c: Column, places: int | None) -> Column:
    """Round half away from zero (Spark's round, not banker's bround)."""
    return c if places is None else F.round(c, places)


def percent_of(value: Column, total: Column, places: int | None) -> Column:
    """round(100 * value / total, places); NULL when the total is 0 or NULL."""
    return round_to(F.try_divide(F.lit(100) * value, total), places)


def share_of_total(
    df: DataFrame,
    value: Column | str,
    out: str,
    places: int | None = 2,
    exact: bool = False,
) -> DataFrame:
    """Add ``out`` = each row's percentage of the column total over all rows.

    Rows with a NULL value keep a NULL share and add nothing to the total.
    """
    value = _col(value)
    return df.withColumn(out, percent_of(value, total_of(df, value, exact), places))


def mean_of_shares(
    df: DataFrame,
    values: Sequence[str],
    out: str,
    places: int | None = 2,
    exact: bool = True,
) -> DataFrame:
    """Average of several unrounded shares, rounded once.

    All totals come from one aggregate over the frame (one scan, one subquery).
    """
    sums = [(exact_sum(v) if exact else F.sum(v)).alias(v) for v in values]
    totals = df.agg(F.struct(*sums).alias("totals")).scalar()
    shares = [F.try_divide(F.lit(100) * F.col(v), totals.getField(v)) for v in values]
    mean = linear_combination([(s, None) for s in shares]) / F.lit(len(values))
    return df.withColumn(out, round_to(mean, places))
