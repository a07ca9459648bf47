"""Quality rules: fixed limits, then an isolation forest on each text's statistics.

Each tree of the forest splits some documents at random until each stands alone.
Odd documents are cut off early, so a short mean path marks them. Only the places of
the splits are left to chance: how many documents lie behind each is counted over all
of them. What varies among labelled sound documents is not odd: the forest sees only
what lies outside the range of all of these. Where "too short" begins is read off all
labelled sound and unsound documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandscore.llm.rows import keyed_rows, row_key, without_rows
from demandscore.llm.scratch import Scratch, read_table
from demandscore.llm.words import byte_values, find_words, mix, pieces, range_hashes, runs, window_hashes

SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_echo_words"]
COUNTS_SCHEMA = "doc_id long, " + ", ".join(f"{name} long" for name in COUNTS)
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW = 8

TREES = 100
TREE_ROWS = 256
TREE_DEPTH = 8
# Features and anomalies have so many decimals, so all documents together have few different ones.
DECIMALS = 4
PRIOR_WORDS = 100
# Share of the sound documents that each end of their usual range leaves out.
TAIL = 0.001
# Rejecting a share of the sound documents is as bad as keeping this many times it of the others.
SOUND_WEIGHT = 10
# Share of the sound documents that may be rejected where no others are labelled.
SOUND_REJECTED = 0.002


def _per_text(marks: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """How many marks lie between each border and the next."""
    return np.diff(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[borders])


def _copies(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes occur again in their text, and which have occurred before in it."""
    _, first, place, count = np.unique(
        hashes ^ mix(text.astype(np.uint64)), return_index=True, return_inverse=True, return_counts=True
    )
    later = np.ones(len(hashes), bool)
    later[first] = False
    return count[place] > 1, later


def count_statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The statistics in COUNTS of each (doc_id, text); null text counts as empty."""
    values = byte_values()
    every = byte_values(b"")
    symbols = np.zeros(256, bool)
    symbols[list(SYMBOLS)] = True
    for batch in batches:
        counts = np.zeros((len(COUNTS), batch.num_rows), np.int64)
        for texts in pieces(batch.column(1)):
            data, words = texts.data, find_words(texts, values)
            n_words = np.diff(words.first)
            text = np.repeat(np.arange(len(n_words)), n_words)

            windows = window_hashes(words.hash, WINDOW)
            inside = np.flatnonzero(text[: len(windows)] == text[WINDOW - 1 :]) if len(windows) else np.zeros(0, np.int64)
            repeated = inside[_copies(windows[inside], text[inside])[0]]
            covered = np.bincount(repeated, minlength=len(text) + 1) - np.bincount(repeated + WINDOW, minlength=len(text) + 1)
            echo = np.zeros(len(text), bool)
            echo[1:] = (words.hash[1:] == words.hash[:-1]) & (text[1:] == text[:-1])

            begin, end = runs(data != ord("\n"), texts.offsets)
            written = np.searchsorted(words.start, end) > np.searchsorted(words.start, begin)
            begin, end = begin[written], end[written]
            line_text = np.searchsorted(texts.offsets, begin, "right") - 1
            again = _copies(range_hashes(data, begin, end, every), line_text)[1]
            lines = np.searchsorted(begin, texts.offsets)

            code_points = (values != 0)[data] & ((data & 0xC0) != 0x80)
            counts[:, texts.low : texts.high] = [
                n_words,
                _per_text(code_points, texts.offsets),
                _per_text(symbols[data], texts.offsets),
                np.diff(lines),
                _per_text(again, lines),
                _per_text(np.cumsum(covered)[: len(text)] > 0, words.first),
                _per_text(echo, words.first),
            ]
        yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, counts)], ["doc_id", *COUNTS])


def features(counts: np.ndarray) -> np.ndarray:
    """What the forest sees of each document: word length, symbols and echoes a word.

    Rates do not depend on a text's length, and PRIOR_WORDS ordinary words are
    added to each text, since a short one is easily odd by chance. The root
    tells few symbols from none. Repeated lines and runs are left to the base
    rules, since sound pages repeat their headings.
    """
    n_words, word_chars, n_symbols, *_, n_echo_words = counts.astype(np.float64)
    words = n_words + PRIOR_WORDS
    rates = [(word_chars + 5 * PRIOR_WORDS) / words, np.sqrt(n_symbols / words), n_echo_words / words]
    return np.stack(rates, axis=1).round(DECIMALS)


def usual_range(values: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The least and the greatest usual one of ascending values that n documents each have."""
    last = n.sum() - 1
    places = [np.floor(TAIL * last), np.ceil((1 - TAIL) * last)]
    return values[np.searchsorted(np.cumsum(n), places, "right")]


def excess(rows: np.ndarray, usual: np.ndarray) -> np.ndarray:
    """How far each feature lies outside its usual range, 0 within."""
    return rows - np.clip(rows, *usual)


def anomaly_limit(values: np.ndarray, sound: np.ndarray, unsound: np.ndarray) -> float:
    """The anomaly above which documents are rejected.

    sound and unsound tell how many labelled documents have each of the ascending values.
    """
    if not sound.any():
        return 1.0
    kept = [np.cumsum(own) / max(own.sum(), 1) for own in (sound, unsound)]
    if not unsound.any():
        return float(values[np.searchsorted(kept[0], 1 - SOUND_REJECTED)])
    best = int(np.argmax(SOUND_WEIGHT * kept[0] - kept[1]))
    return float(values[best : best + 2].mean())


def grow_forest(rows: np.ndarray, trees: int = TREES, seed: int = 7) -> np.ndarray:
    """Random splits as (tree, node, [feature, value, rest]); node i has children 2i + 1 and 2i + 2.

    Where a node is not split, its value is infinite and rest is the mean path
    that its rows would still have had.
    """
    random = np.random.default_rng(seed)
    forest = np.zeros((trees, 2 ** (TREE_DEPTH + 1) - 1, 3))
    for tree in forest:
        members = {0: rows[random.choice(len(rows), min(TREE_ROWS, len(rows)), replace=False)]}
        for node in range(len(tree)):
            own = members.pop(node, rows[:0])
            low, high = (own.min(axis=0), own.max(axis=0)) if len(own) else (0, np.zeros(rows.shape[1]))
            varied = np.flatnonzero(high > low)
            if not len(varied) or 2 * node + 1 >= len(tree):
                tree[node] = 0, np.inf, _unsplit_path(len(own))
                continue
            feature = random.choice(varied)
            value = random.uniform(low[feature], high[feature])
            tree[node] = feature, value, 0
            left = own[:, feature] <= value
            members[2 * node + 1], members[2 * node + 2] = own[left], own[~left]
    return forest


def _unsplit_path(n: int) -> float:
    """Mean further path among n rows that were not split any more."""
    return 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n if n > 2 else float(n == 2)


def _paths(rows: np.ndarray, forest: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each tree, the node where each row ends and the splits on the way there."""
    every = np.arange(len(rows))
    for tree in forest:
        node, splits = np.zeros(len(rows), np.int64), np.zeros(len(rows))
        for _ in range(TREE_DEPTH):
            feature, value, _ = tree[node].T
            below = 2 * node + 1 + (rows[every, feature.astype(np.int64)] > value)
            splits += value < np.inf
            node = np.where(value < np.inf, below, node)
        yield node, splits


def anomaly(rows: np.ndarray, forest: np.ndarray) -> np.ndarray:
    """0 to 1 for each row; the shorter its mean path, the higher."""
    total = sum(splits + tree[node, 2] for tree, (node, splits) in zip(forest, _paths(rows, forest)))
    return (2 ** (-total / len(forest) / _unsplit_path(TREE_ROWS))).round(DECIMALS)


def weigh_forest(forest: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The forest with its rests for n documents that end at each node, as shares of TREE_ROWS."""
    sizes = np.arange(TREE_ROWS + 1)
    weighed = forest.copy()
    weighed[:, :, 2] = np.interp(n * TREE_ROWS / n.sum(axis=1, keepdims=True), sizes, [*map(_unsplit_path, sizes)])
    return weighed


def _counts_of(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([batch.column(name).to_numpy() for name in COUNTS])


def _with_anomaly(counts: DataFrame, forest: np.ndarray, usual: np.ndarray) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = anomaly(excess(features(_counts_of(batch)), usual), forest)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "anomaly"])

    return counts.mapInArrow(run, T.StructType([*counts.schema.fields, T.StructField("anomaly", T.DoubleType())]))


def _usual_ranges(counts: DataFrame) -> np.ndarray | None:
    """The usual range of each feature over all rows, None without any."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for feature, own in enumerate(features(_counts_of(batch)).T):
                values, n = np.unique(own, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), feature)), pa.array(values), pa.array(n)], ["feature", "value", "n"])

    found = counts.mapInArrow(run, "feature long, value double, n long").groupBy("feature", "value").agg(F.sum("n").alias("n"))
    table = found.toPandas().sort_values("value")
    ranges = [usual_range(own["value"].to_numpy(), own["n"].to_numpy()) for _, own in table.groupby("feature")]
    return np.stack(ranges, axis=1) if ranges else None


def _ends(counts: DataFrame, forest: np.ndarray, usual: np.ndarray) -> np.ndarray:
    """How many of all rows end at each node of each tree."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(forest.shape[:2], np.int64)
        for batch in batches:
            for own, (node, _) in zip(n, _paths(excess(features(_counts_of(batch)), usual), forest)):
                own += np.bincount(node, minlength=len(own))
        place = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(n.ravel()[place])], ["place", "n"])

    found = counts.mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    n = np.zeros(forest.shape[0] * forest.shape[1])
    n[found["place"]] = found["n"]
    return n.reshape(forest.shape[:2])


def _rows_for_trees(counts: DataFrame) -> np.ndarray:
    """The features of as many rows as all trees split, drawn from all rows by the hash of their ids."""
    drawn = counts.orderBy(F.xxhash64("doc_id"), *COUNTS).limit(TREES * TREE_ROWS)
    return features(drawn.select(*COUNTS).toPandas().to_numpy().T)


def quality_rules(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Statistics of every document's whole text, and whether it is kept.

    labels has doc_id and quality (1: sound, 0: not). Returns a row for each row of
    docs: doc_id, the columns in COUNTS, base_failed (fewer than MIN_WORDS
    words, or over MAX_REPEAT_PERCENT % of them in repeated runs of eight),
    anomaly (0 to 1) and kept. Null or empty texts have no words and fail.
    The forest is weighed by all documents that pass the base rules, and its
    limit is read off all of them that have a label; without labelled sound
    documents it rejects none.
    """
    scratch = Scratch(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    counts = texts.mapInArrow(count_statistics, COUNTS_SCHEMA)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    counts = scratch.keep(counts.withColumn("base_failed", failed))

    passed = counts.where("NOT base_failed")
    rows = _rows_for_trees(passed)
    if not len(rows):
        return counts.select("*", F.lit(0.0).alias("anomaly"), F.lit(False).alias("kept"))
    marked = labels.where("quality IN (0, 1)").select(F.col("doc_id").cast("long"), "quality").distinct()
    labelled = scratch.keep(passed.join(marked, "doc_id"))
    usual = _usual_ranges(labelled.where("quality = 1"))
    usual = _usual_ranges(passed) if usual is None else usual
    forest = grow_forest(excess(rows, usual))
    forest = weigh_forest(forest, _ends(passed, forest, usual))

    sums = [F.count(F.when(F.col("quality") == k, True)).alias(name) for k, name in enumerate(("unsound", "sound"))]
    known = _with_anomaly(labelled, forest, usual).groupBy("anomaly").agg(*sums).toPandas().sort_values("anomaly")
    limit = anomaly_limit(*(known[name].to_numpy() for name in ("anomaly", "sound", "unsound")))
    return _with_anomaly(counts, forest, usual).withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") <= limit))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules to all documents."""
    return quality_rules(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def drop_rejected(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the quality rules keep."""
    labels = docs.select("doc_id", row_key().alias("row")).join(read_table(spark, data_dir, "labels"), "doc_id")
    labels = labels.select(F.col("row").alias("doc_id"), "quality")
    return without_rows(docs, quality_rules(keyed_rows(docs), labels).where("NOT kept"))
