"""Toxicity scores from a recurrent network over words and letters.

Each word is seen as two numbers and a third: how much more often toxic texts
hold it than clean ones, and the mean and highest such value of the runs of
five letters in it, which speak for words never seen. The network reads overlapping
windows of a text; the most toxic window gives the text's score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandscore.llm.recurrent import Weights, predict, train
from demandscore.llm.samples import held_out, labelled_sample
from demandscore.llm.scratch import Scratch, read_table
from demandscore.llm.words import Texts, Words, find_words, letter_values, pieces

SAMPLE_TEXTS = 4_000
WINDOW = 64
STEP = 48
THRESHOLD = 0.7
WORD_BUCKETS = 1 << 16
LETTER_BUCKETS = 1 << 16
INPUTS = 3
# So many unseen texts are added to each bucket's counts.
PRIOR_TEXTS = 5


def _neighbours(letters: np.ndarray, edges: np.ndarray, step: int) -> np.ndarray:
    """The letter `step` places on in the same word, or 0 beyond its end."""
    found = letters
    for _ in range(abs(step)):
        found = np.roll(found, -1 if step > 0 else 1)
        found[edges] = 0
        found *= letters > 0
    return found


def _buckets(texts: Texts) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words, the bucket of each, and that of the letters around each byte."""
    values = letter_values()
    words = find_words(texts, values)
    letters = (values >> np.uint64(40)).astype(np.int64)[texts.data]
    first = texts.offsets[:-1][texts.offsets[:-1] < len(letters)]
    last = texts.offsets[1:][texts.offsets[1:] > 0] - 1
    around = letters * 3
    for step, edges in ((-2, first), (-1, first), (1, last), (2, last)):
        around += _neighbours(letters, edges, step) * (2 * step + 9)
    return words, (words.hash % WORD_BUCKETS).astype(np.int64), around % LETTER_BUCKETS


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of each label each bucket of words, then of letters, occurs."""
    counts = np.zeros((2, WORD_BUCKETS + LETTER_BUCKETS), np.int64)
    for batch in batches:
        toxic = batch.column(2).to_numpy()
        for texts in pieces(batch.column(1)):
            words, word, run = _buckets(texts)
            for i, label in enumerate(toxic[texts.low : texts.high]):
                own = run[texts.offsets[i] : texts.offsets[i + 1]]
                counts[label, np.unique(word[words.first[i] : words.first[i + 1]])] += 1
                counts[label, WORD_BUCKETS + np.unique(own)] += 1
    label, bucket = counts.nonzero()
    yield pa.RecordBatch.from_arrays([pa.array(label), pa.array(bucket), pa.array(counts[label, bucket])], ["label", "bucket", "texts"])


def _leanings(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Log odds that a text with a bucket is toxic, against those of any text."""
    share = sizes / sizes.sum()
    clean, toxic = np.maximum(counts, 0) + PRIOR_TEXTS * share[:, None]
    return (np.log(toxic / clean) - np.log(share[1] / share[0])).astype(np.float32)


def _word_inputs(texts: Texts, leanings: np.ndarray) -> tuple[Words, np.ndarray]:
    words, word, run = _buckets(texts)
    values = np.zeros((len(word) + WINDOW, INPUTS), np.float32)
    if len(word):
        edges = np.stack([words.start, words.end], axis=1).ravel()
        own = np.append(leanings[WORD_BUCKETS + run], np.float32(0))
        values[: len(word), 0] = leanings[word]
        values[: len(word), 1] = np.add.reduceat(own, edges)[::2] / (words.end - words.start)
        values[: len(word), 2] = np.maximum.reduceat(own, edges)[::2]
    return words, values


def _windows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and length of each overlapping window; texts without words have none."""
    n_words = np.diff(words.first)
    count = np.where(n_words > 0, 1 + np.maximum(0, -(-(n_words - WINDOW) // STEP)), 0)
    text = np.repeat(np.arange(len(count)), count)
    start = words.first[text] + STEP * (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count))
    return text, start, np.minimum(WINDOW, words.first[text + 1] - start)


def _examples(leanings: list[np.ndarray]):
    """The window of each labelled text with the word that leans most to toxic, and its last one.

    leanings has a table for either label, from which the text itself is left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic, rows = batch.column(2).to_numpy(), []
            for i, label in enumerate(toxic):
                for texts in pieces(batch.column(1).slice(i, 1)):
                    words, values = _word_inputs(texts, leanings[label])
                    _, start, length = _windows(words)
                    if not len(start):
                        continue
                    peak = int(values[: len(words.hash), 0].argmax())
                    telling = int(np.flatnonzero(start <= peak)[-1])
                    for w in {telling} if label else {telling, len(start) - 1}:
                        rows.append((values[start[w] : start[w] + WINDOW].tobytes(), int(length[w]), int(label)))
            columns = [*zip(*rows)] or [()] * 3
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.binary()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64())], ["inputs", "length", "label"]
            )

    return run


def _score(leanings: np.ndarray, weights: Weights):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = np.arange(WINDOW)[:, None]
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            for texts in pieces(batch.column(1)):
                words, values = _word_inputs(texts, leanings)
                text, start, length = _windows(words)
                if len(text):
                    np.maximum.at(scores, texts.low + text, predict(values[start + steps], steps < length, weights))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    return run


def score_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every document's whole text; returns doc_id and score (0 to 1) for each row.

    labels has doc_id and toxic (1 or 0) of the documents to learn from; at most
    SAMPLE_TEXTS of either label are used. Texts without words score 0, as do
    all texts if either label is missing.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.lower(text_column).alias("text"))
    known = labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").alias("label"))
    sample = Scratch(docs.sparkSession).keep(labelled_sample(texts, known, 2, SAMPLE_TEXTS))
    sizes = np.zeros(2)
    for label, n in sample.groupBy("label").count().collect():
        sizes[label] = n
    if not sizes.all():
        return texts.select("doc_id", F.lit(0.0).alias("score"))

    counted = sample.mapInArrow(_count_buckets, "label long, bucket long, texts long").groupBy("label", "bucket").agg(F.sum("texts").alias("texts")).toPandas()
    counts = np.zeros((2, WORD_BUCKETS + LETTER_BUCKETS))
    counts[counted["label"], counted["bucket"]] = counted["texts"]
    without_one = [_leanings(counts - np.eye(2)[label][:, None], sizes) for label in (0, 1)]
    rows = sample.mapInArrow(_examples(without_one), "inputs binary, length long, label long").toPandas()
    rows = rows.sort_values(["inputs", "label"])
    inputs = np.frombuffer(b"".join(rows["inputs"]), np.float32).reshape(len(rows), WINDOW, INPUTS).transpose(1, 0, 2)
    weights = train(inputs, np.arange(WINDOW)[:, None] < rows["length"].to_numpy(), rows["label"].to_numpy())
    return texts.mapInArrow(_score(_leanings(counts, sizes), weights), "doc_id long, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents, having learned from labels that are not held out."""
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    scored = score_toxicity(read_table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
