"""Words of many texts at once, read straight from Arrow buffers with numpy.

A batch of texts is one byte array with offsets. Words are runs of bytes to
which a byte table gives a value other than 0; their 64-bit hashes come from
one running sum over all bytes, so no Python string is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
PIECE_BYTES = 1 << 19
_STEP = 0x9E3779B97F4A7C15
_powers = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that scatters them evenly."""
    x = np.asarray(x, np.uint64)
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_values(separators: bytes = SPACES, lower: bool = False) -> np.ndarray:
    """A value for each byte: 0 for separators, and for A-Z that of a-z if lower."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
    if lower:
        values[65:91] = values[97:123]
    values[list(separators)] = 0
    return values


def letter_values() -> np.ndarray:
    """Values for words of letters and digits in any case; other ASCII separates."""
    return byte_values(bytes(b for b in range(128) if not chr(b).isalnum()), lower=True)


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, PIECE_BYTES + 1), base, np.uint64)
        table[0] = 1
        _powers[base] = table = np.multiply.accumulate(table)
    return table[:n]


_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)


@dataclass
class Texts:
    """Texts low to high of a batch: their bytes, and where each begins and ends."""

    low: int
    high: int
    data: np.ndarray
    offsets: np.ndarray


@dataclass
class Words:
    """Byte range and hash of each word; words of text i are first[i] to first[i + 1]."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[Texts]:
    """Cut a string column into runs of whole texts of about limit bytes; null is empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1)
        begin, end = int(offsets[low]), int(offsets[high])
        yield Texts(low, high, data[begin:end], offsets[low : high + 1].astype(np.int64) - begin)
        low = high


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of True values that lies within one text."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edge = offsets[:-1][offsets[:-1] < len(inside)]
    begins[edge] = inside[edge]
    edge = offsets[1:][offsets[1:] > 0] - 1
    ends[edge] = inside[edge]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A hash of each byte range that depends on nothing outside the range."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _power_table(_BASE, len(data)), out=sums[1:])
    return mix((sums[end] - sums[start]) * _power_table(_INVERSE, len(data) + 1)[start])


def find_words(texts: Texts, values: np.ndarray) -> Words:
    start, end = runs((values != 0)[texts.data], texts.offsets)
    return Words(start, end, range_hashes(texts.data, start, end, values), np.searchsorted(start, texts.offsets))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of `size` words, by first word, across text borders too."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    n = len(words) - size + 1
    total = np.full(n, size, np.uint64)
    for i in range(size):
        total += words[i : i + n] * mix(np.uint64(2 * i + 1))
    return mix(total)


def shingle_sets(column: pa.Array, size: int, values: np.ndarray) -> Iterator[np.ndarray]:
    """Each text's sorted distinct hashes of `size` words in a row.

    A text with fewer words has its whole sequence as its only shingle, one
    without words has none.
    """
    for texts in pieces(column):
        words = find_words(texts, values)
        windows = window_hashes(words.hash, size)
        for begin, end in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            if end - begin >= size:
                yield np.unique(windows[begin : end - size + 1])
            else:
                yield window_hashes(words.hash[begin:end], end - begin) if end > begin else windows[:0]


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows sorted by key, as tables that never split the rows of one key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(keys, keys[-1], "left"))
        if last or (held and held[-1].column(key)[-1].as_py() != keys[0]):
            if last == 0:
                yield pa.Table.from_batches(held)
            else:
                yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)
