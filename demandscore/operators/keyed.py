"""Picking one row per key.

Every "one row per key" rule here is a keyed aggregate with a partial step in
each task, so a key that holds a third of all rows costs one partial row per
task in the shuffle, unlike a ``row_number()`` window, which sorts and ranks
every row of the key in one task.

``best_per_key`` takes any ordering: it is ``max(struct(order..., payload...))``
and ties are broken deterministically by the payload. A struct buffer is not
fixed-width, so Spark runs it as a sort-based aggregate. ``latest_per_key``
covers the common case of a time and an id that are never NULL: both are packed
into one exact decimal and every payload column is a ``max_by`` over it, which
keeps fixed-width buffers and runs as a hash aggregate (no sort per task) when
the payload columns are fixed-width too.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandscore.functions.keys import _col


def best_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    payload: Sequence[str],
) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    ``order`` fields compare left to right; NULL sorts lowest. Negate a field
    to prefer its smallest value. Output columns: keys, then payload.
    """
    fields = [c.alias(f"_o{i}") for i, c in enumerate(order)] + [F.col(p).alias(p) for p in payload]
    best = F.max(F.struct(*fields)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col("_best").getField(p).alias(p) for p in payload])


# Packed order: micros of the time times 2^64, plus the id shifted to be
# non-negative; exact for every Spark timestamp (|micros| < 2^58) in 38 digits.
_PACKED = "decimal(38,0)"
_ID_SPAN = Decimal(2**64)
_ID_SHIFT = Decimal(2**63)


def packed_order(time_col: Column | str, id_col: Column | str) -> Column:
    """One exact number ordered like the pair (time, id); NULL if either is NULL."""
    micros = F.unix_micros(_col(time_col)).cast(_PACKED)
    shifted = _col(id_col).cast(_PACKED) + F.lit(_ID_SHIFT).cast(_PACKED)
    return (micros * F.lit(_ID_SPAN).cast(_PACKED) + shifted).cast(_PACKED)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    payload: Sequence[str],
) -> DataFrame:
    """One row per key: the row with the latest ``time_col``, then the highest ``id_col``.

    Both columns must never be NULL (a row with either NULL is never chosen).
    Rows sharing a key, time and id must be copies, so each payload column,
    taken separately at the greatest packed order, comes from the same row.
    Output columns: keys, then payload.
    """
    order = packed_order(time_col, id_col)
    return df.groupBy(*keys).agg(*[F.max_by(F.col(p), order).alias(p) for p in payload])


def drop_copies(df: DataFrame) -> DataFrame:
    """Remove exact copies, for inputs whose rows with equal ids are copies.

    When rows with equal ids are whole-row copies, ``distinct()`` over the
    (already projected, small) columns gives one row per id, and runs as a
    hash aggregate combined map-side; ``dropDuplicates([id])`` would need
    ``first()`` buffers for every other column and fall back to a sort.
    """
    return df.distinct()


def split_rejects(df: DataFrame, predicate: Column) -> tuple[DataFrame, DataFrame]:
    """(kept, rejected): complementary filters; a NULL predicate rejects."""
    keep = F.coalesce(predicate, F.lit(False))
    return df.where(keep), df.where(~keep)


def restrict_to_keys(df: DataFrame, df_key: Column | str, keys: DataFrame, key: str, bounded: int) -> DataFrame:
    """Rows of ``df`` whose key is one of ``keys`` (a left semi join).

    ``keys`` must be bounded by construction (``bounded`` rows at most, e.g. a
    shortlist of ten); only then is it broadcast. Larger key sets use the
    shuffled semi join Spark picks.
    """
    right = keys.select(F.col(key).alias("_k")).distinct()
    if bounded <= 10_000:
        right = F.broadcast(right)
    return df.join(right, _col(df_key) == F.col("_k"), "left_semi")
