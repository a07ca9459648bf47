"""Quality grades of documents by ordinal regression on hashed text.

One weight for each hashed feature gives a text's worth; ordered thresholds on
that worth separate the grades. So all grades share what is learned about
words, and a text gets a chance for every grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandscore.llm.samples import labelled_sample
from demandscore.llm.scratch import Scratch, read_table
from demandscore.llm.words import byte_values, find_words, mix, pieces, range_hashes

SAMPLE_TEXTS = 3_000
FEATURES = 1 << 14
ENDING_BYTES = 3
ROUNDS = 300
PART_VALUES = 1 << 18
# poor; sound but toxic; sound and clean
GRADES = 3
KEEP_FROM_GRADE = 1
# Grades are sampled evenly, though most documents are sound: keep them unless clearly poor.
MIN_CHANCE = 0.2


def _features(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, features, where each text's begin) of a batch of (doc_id, text).

    A word has three features: itself, its ending, and whether it repeats the
    one before.
    """
    values = byte_values()
    for texts in pieces(batch.column(1)):
        words = find_words(texts, values)
        ending = range_hashes(texts.data, np.maximum(words.start, words.end - ENDING_BYTES), words.end, values)
        echo = np.zeros(len(words.hash), np.uint64)
        echo[1:] = words.hash[1:] == words.hash[:-1]
        echo[words.first[:-1][words.first[:-1] < len(echo)]] = 0
        hashes = np.stack([words.hash, mix(ending), mix(echo + np.uint64(1))], axis=1)
        yield texts.low, (hashes % np.uint64(FEATURES)).astype(np.int64).ravel(), 3 * words.first


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each labelled text's features and their shares, with the label."""
    for batch in batches:
        found = []
        for _, features, first in _features(batch):
            for begin, end in zip(first[:-1], first[1:]):
                own, count = np.unique(features[begin:end], return_counts=True)
                found.append((own.astype(np.int32), (count / max(1, end - begin)).astype(np.float32)))
        lists = [pa.array(column, pa.list_(kind)) for column, kind in zip([*zip(*found)] or [(), ()], (pa.int32(), pa.float32()))]
        yield pa.RecordBatch.from_arrays([batch.column(0), *lists, batch.column(2)], ["doc_id", "features", "shares", "label"])


@dataclass
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def chances(self, worth: np.ndarray) -> np.ndarray:
        """The chance of each grade from 1 on or a better one, by (row, grade)."""
        return 1 / (1 + np.exp(self.thresholds - worth[:, None]))


def fit_ordinal(features: np.ndarray, shares: np.ndarray, row: np.ndarray, grade: np.ndarray, grades: int) -> OrdinalModel:
    """Fit to rows given as sparse (row, feature, share); the likelihood has one slope for all grades.

    The sparse values are summed in parts, so that no second copy of them all is made.
    """
    parts = [slice(at, at + PART_VALUES) for at in range(0, len(features), PART_VALUES)]
    weights, thresholds = np.zeros(FEATURES), np.arange(1.0, grades) - grades / 2
    # Rare features learn as fast as common ones.
    squares = sum(np.bincount(features[p], shares[p] ** 2, FEATURES) for p in parts)
    scale = 1 / np.sqrt(squares / len(grade) + 1e-6)
    mean = np.zeros(FEATURES + grades - 1)
    square = np.zeros(FEATURES + grades - 1)
    every = np.arange(len(grade))
    for step in range(1, ROUNDS + 1):
        scaled = weights * scale
        worth = np.zeros(len(grade)) + sum(np.bincount(row[p], shares[p] * scaled[features[p]], len(grade)) for p in parts)
        below = np.concatenate([np.zeros((len(grade), 1)), 1 / (1 + np.exp(worth[:, None] - thresholds)), np.ones((len(grade), 1))], axis=1)
        low, high = below[every, grade], below[every, grade + 1]
        chance = np.maximum(high - low, 1e-9)
        wrong = 1 - low - high
        slope = sum(np.bincount(features[p], shares[p] * wrong[row[p]], FEATURES) for p in parts) * scale / len(grade) + 1e-4 * weights
        ends = np.zeros(grades + 1)
        np.add.at(ends, grade, low * (1 - low) / chance)
        np.add.at(ends, grade + 1, -high * (1 - high) / chance)
        slopes = np.concatenate([slope, ends[1:-1] / len(grade)])
        mean, square = 0.9 * mean + 0.1 * slopes, 0.99 * square + 0.01 * slopes**2
        move = 0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        weights -= move[:FEATURES]
        thresholds = np.sort(thresholds - move[FEATURES:])
    return OrdinalModel(weights * scale, thresholds)


def _grade(model: OrdinalModel, from_grade: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            worth = np.zeros(batch.num_rows)
            for low, features, first in _features(batch):
                total = np.concatenate([[0], np.cumsum(model.weights[features])])[first]
                worth[low : low + len(first) - 1] = np.diff(total) / np.maximum(np.diff(first), 1)
            chances = model.chances(worth)
            columns = [pa.array(chances.sum(axis=1)), pa.array(chances[:, from_grade - 1])]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "expected_grade", "chance"])

    return run


def grade_documents(
    docs: DataFrame, ratings: DataFrame, grades: int = GRADES, from_grade: int = KEEP_FROM_GRADE, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Grade every document's whole text, having learned from ratings (doc_id, grade).

    Grades run from 0 to grades - 1; at most SAMPLE_TEXTS of each are used.
    Returns for each row of docs: doc_id, expected_grade, chance (that its grade
    is from_grade or better) and kept (chance of MIN_CHANCE or more). A text
    that is null or has no words is judged by the thresholds alone. Without any
    ratings the expected grade and chance are null, and all are kept.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    known = ratings.select("doc_id", F.col("grade").cast("long").alias("label"))
    sample = labelled_sample(texts, known, grades, SAMPLE_TEXTS).mapInArrow(
        _count_features, "doc_id long, features array<int>, shares array<float>, label long"
    )
    rows = Scratch(docs.sparkSession).keep(sample).toPandas().sort_values("doc_id")
    if rows.empty:
        missing = F.lit(None).cast("double")
        return texts.select("doc_id", missing.alias("expected_grade"), missing.alias("chance"), F.lit(True).alias("kept"))
    row = np.repeat(np.arange(len(rows), dtype=np.int32), rows["features"].map(len))
    features, shares = (np.concatenate([*rows.pop(name)]) for name in ("features", "shares"))
    model = fit_ordinal(features, shares, row, rows["label"].to_numpy(), grades)
    graded = texts.mapInArrow(_grade(model, from_grade), "doc_id long, expected_grade double, chance double")
    return graded.withColumn("kept", F.col("chance") >= MIN_CHANCE)


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade all documents: 0 poor, 1 sound but toxic, 2 sound and clean."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("quality") == 1, F.when(F.col("toxic") == 1, 1).when(F.col("toxic") == 0, 2))
    ratings = read_table(spark, data_dir, "labels").select("doc_id", grade.alias("grade"))
    return grade_documents(read_table(spark, data_dir, "documents"), ratings)
