"""Benchmark passages in documents, found by an edit-tolerant embedding.

A random walk reads a window of words: at each step it notes the word it stands
on, then stays or moves on, as a hash of the step and the word decides. Windows
a few edits apart fall back into step, so their notes agree in most places. A
few noted places make a signature; windows of documents and of benchmark items
with a signature in common are aligned and their edit distance is counted.
Several walks, with several signatures each, find nearly every passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandscore.llm.rows import keyed_rows, without_rows
from demandscore.llm.scratch import read_table
from demandscore.llm.words import Words, find_words, letter_values, mix, pieces

# Items of fewer words are reported, but documents are not dropped for them.
LEAST_WORDS = 5
# Edited words allowed, as a share of an item's words.
MAX_EDITS = 0.2
WALKS = 4
SIGNATURES = 4
PLACES = 5
# Window lengths in words. An item uses the longest within two thirds of it, so
# that several of its windows begin where a document's do.
LENGTHS = (1, 2, 3, 4, 6, 8, 12, 16, 24, 32)
MAX_STRIDE = 4
BLOCK_ITEMS = 20_000
_FILTER_BITS = 20


@dataclass
class Items:
    """Benchmark items of one block: their words, and the sorted signatures of their windows."""

    ids: np.ndarray
    words: list[np.ndarray]
    stride: int
    tables: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]]


def signatures(words: np.ndarray, start: np.ndarray, lengths: list[int]) -> Iterator[tuple[int, int, np.ndarray]]:
    """(length, number, signature of the window at each start) for all walks.

    One walk serves windows of every length: a longer window only reads on.
    """
    words = np.concatenate([words, np.zeros(2 * LENGTHS[-1], np.uint64)])
    for walk in range(WALKS):
        places = {
            (length, i): np.random.default_rng([walk, length, i]).choice(steps := max(1, 3 * length // 2), min(PLACES, steps), replace=False)
            for length in lengths
            for i in range(SIGNATURES)
        }
        found = {key: np.zeros(len(start), np.uint64) for key in places}
        at = start.copy()
        for step in range(max(1, 3 * lengths[-1] // 2)):
            word = words[at]
            noted = None
            for key, chosen in places.items():
                if step in chosen:
                    noted = word * mix(np.uint64(step + 1)) if noted is None else noted
                    found[key] += noted
            at += ((word * (mix(np.uint64(1000 * walk + step)) | np.uint64(1))) >> np.uint64(63)).astype(np.int64)
        for (length, i), signature in found.items():
            yield length, walk * SIGNATURES + i, signature


def prepare_items(ids: list, texts: list) -> Items | None:
    """Index benchmark items; those without words are left out."""
    column = pa.array(texts, pa.large_string())
    words = []
    for part in pieces(column):
        found = find_words(part, letter_values())
        words += np.split(found.hash, found.first[1:-1])
    kept = [i for i, own in enumerate(words) if len(own)]
    if not kept:
        return None
    ids, words = np.array(ids, dtype=np.int64)[kept], [words[i] for i in kept]
    stride = int(np.clip(min(map(len, words)) // 3, 1, MAX_STRIDE))
    by_length: dict[int, list[int]] = {}
    for i, own in enumerate(words):
        by_length.setdefault(max(length for length in LENGTHS if length <= max(1, 2 * len(own) // 3)), []).append(i)
    tables = {}
    for length, members in sorted(by_length.items()):
        offsets = [np.arange(len(words[i]) - length + 1) for i in members]
        item = np.repeat(members, [len(own) for own in offsets])
        base = np.cumsum([0, *(len(words[i]) for i in members)])[:-1]
        start = np.concatenate([own + first for own, first in zip(offsets, base)])
        offset = np.concatenate(offsets)
        tables[length] = []
        for _, _, signature in signatures(np.concatenate([words[i] for i in members]), start, [length]):
            order = np.argsort(signature)
            seen = np.zeros(1 << _FILTER_BITS, bool)
            seen[signature >> np.uint64(64 - _FILTER_BITS)] = True
            tables[length].append((signature[order], item[order], offset[order], seen))
    return Items(ids, words, stride, tables)


def edit_distance(item: np.ndarray, region: np.ndarray) -> int:
    """Fewest word insertions, deletions and changes that turn the item into a part of region."""
    place = np.arange(len(region) + 1)
    row = np.zeros(len(region) + 1, np.int64)
    for i, word in enumerate(item):
        change = np.minimum(row[1:] + 1, row[:-1] + (region != word))
        row = np.minimum.accumulate(np.concatenate([[i + 1], change]) - place) + place
    return int(row.min())


def _candidates(words: Words, items: Items) -> np.ndarray:
    """Distinct (item, word at which the item would begin) that share a signature."""
    start = np.concatenate([np.arange(a, b, items.stride) for a, b in zip(words.first[:-1], words.first[1:])])
    found = [np.zeros((0, 2), np.int64)]
    for length, number, signature in signatures(words.hash, start, list(items.tables)):
        known, item, offset, seen = items.tables[length][number]
        likely = np.flatnonzero(seen[signature >> np.uint64(64 - _FILTER_BITS)])
        low = np.searchsorted(known, signature[likely], "left")
        count = np.searchsorted(known, signature[likely], "right") - low
        each = np.repeat(np.arange(len(likely)), count)
        place = low[each] + np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)
        found.append(np.stack([item[place], start[likely[each]] - offset[place]], axis=1))
    return np.unique(np.concatenate(found), axis=0)


def search_passages(items: Items, max_edits: float):
    """Find (doc_id, item_id, edits), the least edits of every item in every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = letter_values()
        for batch in batches:
            found: dict[tuple[int, int], int] = {}
            for texts in pieces(batch.column(1)):
                words = find_words(texts, values)
                if not len(words.hash):
                    continue
                for item, begin in _candidates(words, items).tolist():
                    own = items.words[item]
                    limit = int(max_edits * len(own))
                    middle = min(max(begin + len(own) // 2, 0), len(words.hash) - 1)
                    text = int(np.searchsorted(words.first, middle, "right")) - 1
                    key = texts.low + text, item
                    if found.get(key, limit + 1) == 0:
                        continue
                    low, high = max(begin - limit, words.first[text]), min(begin + len(own) + limit, words.first[text + 1])
                    edits = edit_distance(own, words.hash[low:high])
                    if edits < found.get(key, limit + 1):
                        found[key] = edits
            rows = np.array([row for row, _ in found], np.int64)
            ids = pa.array(items.ids[[item for _, item in found]] if found else [], pa.int64())
            edits = pa.array(found.values(), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), ids, edits], ["doc_id", "item_id", "edits"])

    return run


def find_contamination(docs: DataFrame, benchmark: DataFrame, max_edits: float = MAX_EDITS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Benchmark items that occur in documents, whole, with at most max_edits of their words edited.

    benchmark has item_id and text. Words are runs of letters and digits; case
    and punctuation do not count. Returns (doc_id, item_id, edits), one row for
    each item found in a row of docs; clean documents have none, nor have null
    or empty texts or items. Documents are read where they lie, once for every
    BLOCK_ITEMS items, and only items are sent to the tasks.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.lower(text_column).alias("text"))
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("long"), F.lower("text").alias("text"))
    blocks = -(-items.count() // BLOCK_ITEMS)
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, edits long")
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        prepared = prepare_items([row[0] for row in rows], [row[1] for row in rows])
        if prepared:
            passages = texts.mapInArrow(search_passages(prepared, max_edits), "doc_id long, item_id long, edits long")
            found = passages if blocks == 1 else found.union(passages)
    return found


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without those that hold a benchmark item of LEAST_WORDS words or more.

    Shorter items are phrases that any text may hold by chance.
    """
    items = read_table(spark, data_dir, "benchmark").where(F.regexp_count("text", F.lit(r"[\p{L}\p{N}]+")) >= LEAST_WORDS)
    return without_rows(docs, find_contamination(keyed_rows(docs), items))
