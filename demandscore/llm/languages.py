"""Language identification by cross-parsing with suffix automata.

For each language an automaton accepts every run of letters that occurs in its
labelled sample. A text is cut greedily into the longest runs that a language
knows; the language that needs the fewest cuts for the text is its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandscore.llm.samples import held_out
from demandscore.llm.scratch import read_table
from demandscore.llm.words import pieces

# Sample of each language: passages of MAX_CHARS at most from SAMPLE_TEXTS texts at most,
# and from fewer where there are many languages, so that ALL_TEXTS bounds their automata.
SAMPLE_TEXTS = 48
ALL_TEXTS = 384
MAX_CHARS = 4_000
# Long texts are parsed in parts of this many bytes, all at once.
PART_BYTES = 512
UNDETERMINED = "und"
_FOLD = np.full(256, ord(" "), np.uint8)
_FOLD[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLD[128:] = np.arange(128, 256)


def letters_only(data: np.ndarray) -> np.ndarray:
    """Lower-case text bytes with a space in place of whatever is not a letter."""
    return _FOLD[data]


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """The transitions of each state; every path from state 0 spells a part of text."""
    following, link, length = [{}], [-1], [0]
    last = 0
    for symbol in text:
        new = len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and symbol not in following[state]:
            following[state][symbol] = new
            state = link[state]
        if state >= 0:
            known = following[state][symbol]
            if length[known] > length[state] + 1:
                copy = len(following)
                following.append(following[known].copy())
                length.append(length[state] + 1)
                link.append(link[known])
                link[known] = copy
                while state >= 0 and following[state].get(symbol) == known:
                    following[state][symbol] = copy
                    state = link[state]
                known = copy
            link[new] = known
        last = new
    return following


@dataclass
class Parser:
    """A language's automaton as lists of its transitions. Symbol 0 stands for bytes it does not know."""

    language: str
    symbols: np.ndarray
    transitions: np.ndarray

    def table(self) -> np.ndarray:
        """The next state by state and symbol, negative where a new run begins."""
        state, symbol, target = self.transitions
        table = np.zeros((max(state.max(), target.max()) + 1, self.symbols.max() + 1), np.int32)
        first = state == 0
        # Where a run cannot go on, the next begins with the symbol at hand.
        table[0, symbol[first]] = target[first]
        table[:] = -table[0] - 1
        table[state, symbol] = target
        return table


def learn_languages(samples: dict[str, list[str]]) -> list[Parser]:
    """A parser for each language whose sample has letters."""
    parsers, most = [], max(ALL_TEXTS // max(len(samples), 1), 1)
    for language, texts in sorted(samples.items()):
        folded = letters_only(np.frombuffer(" ".join(texts[:most]).lower().encode(), np.uint8))
        used = np.unique(folded)
        if not np.any(used != ord(" ")):
            continue
        symbols = np.zeros(256, np.int32)
        symbols[used] = np.arange(1, len(used) + 1)
        following = suffix_automaton(symbols[folded].astype(np.uint8).tobytes())
        transitions = np.array([(s, c, t) for s, row in enumerate(following) for c, t in row.items()], np.int32)
        parsers.append(Parser(language, symbols, transitions.T))
    return parsers


def count_runs(symbols: np.ndarray, begin: np.ndarray, end: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Runs that each part of symbols from begin to end is cut into; begin to end fall in length."""
    flat, width = table.ravel(), table.shape[1]
    state, runs = np.zeros(len(begin), np.int64), np.zeros(len(begin), np.int64)
    length = end - begin
    live = len(begin)
    for step in range(int(length[0]) if live else 0):
        live = int(np.searchsorted(-length[:live], -step, "left"))
        following = flat[state[:live] * width + symbols[begin[:live] + step]]
        cut = following < 0
        runs[:live] += cut
        state[:live] = np.where(cut, -following - 1, following)
    return runs


def _identify(parsers: list[Parser]):
    languages = np.array([parser.language for parser in parsers], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [parser.table() for parser in parsers]
        for batch in batches:
            runs = np.zeros((len(parsers), batch.num_rows))
            size = np.ones(batch.num_rows)
            for texts in pieces(batch.column(1), limit=1 << 21):
                letters = letters_only(texts.data)
                lengths = np.diff(texts.offsets)
                parts = -(-lengths // PART_BYTES)
                text = np.repeat(np.arange(len(parts)), parts)
                begin = texts.offsets[text] + (np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)) * PART_BYTES
                end = np.minimum(begin + PART_BYTES, texts.offsets[text + 1])
                order = np.argsort(begin - end, kind="stable")
                size[texts.low : texts.high] = np.maximum(lengths, 1)
                for own, parser, table in zip(runs, parsers, tables):
                    cuts = count_runs(parser.symbols[letters], begin[order], end[order], table) + 1
                    own[texts.low : texts.high] = np.bincount(text[order], cuts, len(parts))
            rate = runs / size
            best = rate.argmin(axis=0)
            least, second = np.partition(rate, 1, axis=0)[:2] if len(rate) > 1 else (rate[0], np.ones(len(size)))
            written = batch.column(2).to_numpy(zero_copy_only=False)
            names = np.where(written, languages[best], UNDETERMINED)
            score = np.where(written, 1 - least / np.maximum(second, 1e-9), 0.0).clip(0, 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return run


def sample_texts(docs: DataFrame) -> dict[str, list[str]]:
    """Passages from up to SAMPLE_TEXTS texts of each language of (doc_id, text, lang).

    Each of as many buckets gives the text of least hash, so that no language's
    documents meet in one task. Of a long text a passage is taken that begins
    anywhere, since its first page may be in another language.
    """
    fit = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    starts = F.greatest(F.length("text") - MAX_CHARS, F.lit(0)) + 1
    begin = (F.pmod(F.xxhash64("text", F.lit(1)), starts) + 1).cast("int")
    hashed = fit.select("lang", F.substring("text", begin, F.lit(MAX_CHARS)).alias("text"), F.xxhash64("text").alias("hash"))
    chosen = hashed.groupBy("lang", F.pmod("hash", F.lit(SAMPLE_TEXTS)).alias("bucket")).agg(F.min_by("text", "hash").alias("text"))
    samples: dict[str, list[str]] = {}
    for row in chosen.orderBy("lang", "bucket").toLocalIterator():
        samples.setdefault(row["lang"], []).append(row["text"])
    return samples


def identify_languages(docs: DataFrame, labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The language of every document's whole text, learned from labelled (text, lang).

    Returns a row for each row of docs: doc_id, lang_pred and score (0 to 1, how
    much fewer runs than the next language it needs). Texts that are null or
    without letters, and all if nothing is labelled, are "und" with score 0.
    Languages whose labelled texts have no letters are not learned.
    """
    text = F.col(text_column)
    texts = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.lower(text).alias("text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("written")
    )
    parsers = learn_languages(sample_texts(labelled))
    if not parsers:
        return texts.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    return texts.mapInArrow(_identify(parsers), "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify all documents, having learned from those that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    found = identify_languages(docs, docs.where(~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
