"""Phrases whose words stand together more often than chance would have it.

Phrases are counted by dynamic itemset counting. The texts are dealt into shards
that are read in a cycle, one in each step. Words are counted from the first step. A
longer phrase is counted from the step after both phrases within it that lack one
word (its last, its first) have reached the least count, and until every shard has
been read once since. So phrases of all lengths are counted in the same scans, and
none that holds a rare part.

Counts go by a 64-bit hash of language and phrase; a last scan reads the words of
the frequent ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from zlib import compress, decompress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from demandscore.llm.scratch import Scratch, read_table
from demandscore.llm.words import Texts, byte_values, find_words, pieces, window_hashes

SHARDS = 4
# Characters that no phrase spans: . , ; : ! ? and line ends.
BREAKS = b".,;:!?\n\x0b\x0c\r"
NO_LANGUAGE = "und"
# Texts are counted together until they have this many bytes.
CHUNK_BYTES = 1 << 21
# Cells that tell which phrases have reached the least count. Where phrases share a
# cell, some are counted too early or again, which changes no result.
CELLS = 1 << 24
# Parts of a language that are ranked on their own before the best of all are.
RANKED_PARTS = 64
# Texts of one written file share a slot, which tells later where to look for a phrase.
SLOTS = 1 << 12
# facts packs the last step in which a phrase is counted, a slot that has it, and its size.
FOUND_SCHEMA = "code long, facts long, found long"
NAME_SCHEMA = "code long, lang string, phrase string"
# Names that a task remembers to have given.
REMEMBERED = 1 << 20
_VALUES = byte_values(BREAKS + b" \t", lower=True)
_BREAKS = np.isin(np.arange(256), list(BREAKS))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of one slot together, until they have CHUNK_BYTES."""
    held, size, slot = [], 0, None
    for batch in batches:
        slots = batch.column("slot").to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(slots)) + 1).tolist(), len(slots)]
        for begin, end in zip(edges, edges[1:]):
            if held and (size >= CHUNK_BYTES or slots[begin] != slot):
                yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                held, size = [], 0
            if end > begin:
                held.append(batch.slice(begin, end - begin))
                size, slot = size + held[-1].nbytes, slots[begin]
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


@dataclass
class Windows:
    """All runs of `size` words of some texts: their hashes, and whether no break parts them."""

    size: int
    code: np.ndarray
    whole: np.ndarray


class Words:
    """The words of some texts with their languages."""

    def __init__(self, texts: Texts, languages: list[str], language: np.ndarray, slot: int):
        self.texts, self.languages, self.slot = texts, languages, slot
        self.words = find_words(texts, _VALUES)
        owner = np.repeat(np.arange(texts.high - texts.low), np.diff(self.words.first))
        self.language = language[texts.low : texts.high][owner]
        passed = np.cumsum(_BREAKS[texts.data], dtype=np.int32)[self.words.start]
        new = (passed[1:] != passed[:-1]) | (owner[1:] != owner[:-1])
        self.piece = np.cumsum(np.append(True, new), dtype=np.int32)[: len(owner)]
        hashes = [int.from_bytes(blake2b(name.encode(), digest_size=8).digest()) for name in languages]
        self.codes = np.array(hashes, np.uint64)

    def windows(self, longest: int) -> Iterator[Windows]:
        for size in range(1, min(longest, len(self.piece)) + 1):
            n = len(self.piece) - size + 1
            code = window_hashes(self.words.hash, size) ^ self.codes[self.language[:n]]
            yield Windows(size, code, self.piece[:n] == self.piece[size - 1 :])

    def phrases(self, at: np.ndarray, size: int) -> list[str]:
        lower = _LOWER[self.texts.data]
        spans = zip(self.words.start[at].tolist(), self.words.end[at + size - 1].tolist())
        return [b" ".join(lower[begin:end].tobytes().split()).decode() for begin, end in spans]


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    """Words of (lang, text, slot), a bounded number of bytes at a time."""
    for batch in _chunks(batches):
        names = batch.column(0).dictionary_encode()
        for texts in pieces(batch.column(1), limit=CHUNK_BYTES):
            yield Words(texts, names.dictionary.to_pylist(), names.indices.to_numpy(), batch.column("slot")[0].as_py())


def count_phrases(step: int, cells: np.ndarray, shards: int, longest: int):
    """Count the phrases of (lang, text, slot) that are active in a step.

    A cell has, for the hash of each phrase that reached the least count, the step
    after that; 0 for others. Tasks get them compressed, as most are 0. Each
    language's words altogether are counted as the empty phrase.
    """
    packed = compress(cells.tobytes(), 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        started = np.frombuffer(decompress(packed), np.uint8)
        for words in _words(batches):
            if step < shards:
                total = np.bincount(words.language, minlength=len(words.codes))
                yield _counts(words.codes, total, shards - 1, words.slot, 0)
            begun = None
            for window in words.windows(longest):
                if window.size == 1:
                    until = np.full(len(window.code), shards - 1, np.uint8)
                else:
                    both = window.whole & (begun[1:] > 0) & (begun[:-1] > 0)
                    until = np.where(both, np.maximum(begun[1:], begun[:-1]) + np.uint8(shards - 1), 0)
                for last in np.flatnonzero(np.bincount(until)):
                    if last >= max(step, 1):
                        distinct, found = np.unique(window.code[until == last], return_counts=True)
                        yield _counts(distinct, found, int(last), words.slot, window.size)
                begun = started[window.code & np.uint64(len(started) - 1)]
                if not begun.any():
                    break

    return run


def _counts(code: np.ndarray, found: np.ndarray, until: int, slot: int, size: int) -> pa.RecordBatch:
    columns = [code.view(np.int64), np.full(len(code), until << 32 | slot << 8 | size), found.astype(np.int64)]
    return pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["code", "facts", "found"])


def name_phrases(cells: np.ndarray, longest: int):
    """(code, lang, phrase) of the phrases that have cells for the slot of their text, and the empty one of each language.

    Each phrase has two cells, found from either half of its hash, so that few others share both.
    """
    packed = compress(cells.tobytes(), 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, named = np.frombuffer(decompress(packed), np.uint8), np.zeros(0, np.uint64)
        for words in _words(batches):
            slot = np.uint64(words.slot << 12)
            yield _names(words.codes, words.languages, [""] * len(words.codes))
            for window in words.windows(longest):
                one, other = (wanted[(code ^ slot) & np.uint64(len(wanted) - 1)] for code in (window.code, window.code >> np.uint64(32)))
                at = np.flatnonzero(window.whole & (one & 1 > 0) & (other & 2 > 0))
                distinct, first = np.unique(window.code[at], return_index=True)
                new = ~np.isin(distinct, named)
                at = at[first[new]]
                yield _names(distinct[new], [words.languages[i] for i in words.language[at]], words.phrases(at, window.size))
                named = np.append(named[-REMEMBERED:], distinct[new])

    return run


def _names(code: np.ndarray, lang: list[str], phrase: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(code.view(np.int64)), pa.array(lang, pa.string()), pa.array(phrase, pa.string())], ["code", "lang", "phrase"])


def _add_step(state: DataFrame | None, found: DataFrame, step: int, shards: int, least: int) -> DataFrame:
    """(code, facts, sums) after a step; a shard that was counted for a phrase before is not added again.

    sums packs a phrase's count, the step after it reached `least`, and the shards it was counted in.
    """
    shard, none = 1 << (step % shards), F.lit(0).cast("long")
    new = found.withColumn("sums", none)
    rows = new if state is None else new.unionByName(state.withColumn("found", none))
    rows = rows.groupBy("code").agg(F.max("facts").alias("facts"), F.max("sums").alias("sums"), F.sum("found").alias("found"))
    read, reached, total = F.col("sums").bitwiseAND(255), F.shiftright("sums", 8).bitwiseAND(255), F.shiftright("sums", 16)
    total = total + F.when(read.bitwiseAND(shard) == 0, F.col("found")).otherwise(0)
    read = F.when(F.col("found") > 0, read.bitwiseOR(shard)).otherwise(read)
    rows = rows.select("code", "facts", total.alias("total"), reached.alias("reached"), read.alias("read"))
    reached = F.when((F.col("reached") == 0) & (F.col("total") >= least), step + 1).otherwise(F.col("reached"))
    kept = rows.where((F.col("total") >= least) | (F.shiftright("facts", 32) > step) | (_size() == 0))
    return kept.select("code", "facts", (F.shiftleft("total", 16) + F.shiftleft(reached, 8) + F.col("read")).alias("sums"))


def _size() -> Column:
    return F.col("facts").bitwiseAND(255).cast("int")


def _cells(codes: DataFrame) -> np.ndarray:
    """The cells of codes, read as bits of CELLS / 64 numbers at most."""
    cell = F.col("code").bitwiseAND(CELLS - 1)
    bit = F.expr("shiftleft(1L, cast(code & 63 as int))")
    rows = codes.groupBy(F.shiftright(cell, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toPandas()
    bits = np.unpackbits(rows["bits"].to_numpy(np.int64).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    word, place = np.nonzero(bits)
    return rows["word"].to_numpy(np.int64)[word] * 64 + place


def frequent_phrases(texts: DataFrame, least: int, longest: int, shards: int = SHARDS) -> DataFrame:
    """(lang, phrase, size, total) of all phrases of (lang, text) found `least` times or more.

    The empty phrase of size 0 has the number of all words of its language.
    """
    scratch = Scratch(texts.sparkSession)
    shard = F.monotonically_increasing_id() % shards
    slot = ((F.spark_partition_id() * shards + shard) % SLOTS).cast("int")
    dealt = scratch.keep(texts.select("lang", "text", slot.alias("slot"), shard.cast("int").alias("shard")), "shard")
    started, state, step = np.zeros(CELLS, np.uint8), None, 0
    while step < int(started.max()) + shards:
        part = dealt.where(F.col("shard") == step % shards).drop("shard")
        found = part.mapInArrow(count_phrases(step, started, shards, longest), FOUND_SCHEMA)
        state = scratch.keep(_add_step(state, found, step, shards, least))
        new = F.shiftright("sums", 8).bitwiseAND(255) == step + 1
        started[_cells(state.where(new & _size().between(1, longest - 1)))] = step + 1
        step += 1
    counts = state.select("code", _size().alias("size"), F.shiftright("sums", 16).alias("total"), F.shiftright("facts", 8).bitwiseAND(SLOTS - 1).alias("slot"))
    frequent = counts.where(f"total >= {least} OR size = 0")
    wanted = np.zeros(CELLS, np.uint8)
    for bit, half in ((1, F.col("code")), (2, F.shiftrightunsigned("code", 32))):
        wanted[_cells(frequent.where("size > 0").select(half.bitwiseXOR(F.shiftleft("slot", 12)).alias("code")))] |= bit
    names = dealt.drop("shard").mapInArrow(name_phrases(wanted, longest), NAME_SCHEMA).distinct()
    return scratch.keep(frequent.join(names, "code").select("lang", "phrase", "size", "total"))


def _best_cuts(counts: DataFrame) -> DataFrame:
    """Each phrase with the cut in two parts that its score is lowest for, the earliest of equal ones."""
    number = lambda name: F.col(name).cast("decimal(15,0)")
    parts = counts.where("size > 0").select("lang", F.col("phrase").alias("part"), F.col("total").alias("count"))
    words = counts.where("size = 0").select("lang", F.col("total").alias("n"))
    cuts = counts.where("size > 1").select("lang", "phrase", "size", F.col("total").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', k)")).withColumn("rest", F.expr("substring(phrase, length(first) + 2)"))
    for side, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(parts.select("lang", F.col("part").alias(side), F.col("count").alias(name)), ["lang", side])
    exact = cuts.join(words, "lang").withColumns({c: number(c) for c in "alrn"})
    scored = exact.select("lang", "phrase", "size", F.struct(F.expr("1000BD * a * n div (l * r)").alias("score"), "k", "a", "l", "r", "n").alias("cut"))
    return scored.groupBy("lang", "phrase", "size").agg(F.min("cut").alias("cut")).select("lang", "phrase", "size", "cut.*")


def _without_parts(phrases: DataFrame, percent: int) -> DataFrame:
    """Leave out phrases within a longer one that is found `percent` % as often.

    It is enough to look at phrases longer by one word: those between a phrase
    and a still longer one are at least as frequent as that one.
    """
    inner = F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring(phrase, instr(phrase, ' ') + 1)"))
    longer = phrases.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a")
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("outer_a"))
    return phrases.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("outer_a") < percent * F.col("a"), F.lit(True)))


def _ranked(phrases: DataFrame, top: int) -> DataFrame:
    order: list[Column] = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))
    best = phrases.withColumn("rank", F.row_number().over(W.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= top)
    return best.withColumn("rank", F.row_number().over(W.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)


def collocations(
    docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, percent: int = 100, lang_column: str = "lang", text_column: str = "text"
) -> DataFrame:
    """The `top` phrases of 2 to `longest` words of each language, by how much their parts attract each other.

    Words are what spaces and tabs part, A-Z as a-z; no phrase spans a sign of
    BREAKS. A phrase counts if found `least` times (a), overlaps included, and if
    no longer one around it is found `percent` % as often. Cut into parts found l
    and r times among the language's n words, its score is 1000 * a * n / (l * r)
    rounded down, at the cut that gives the least. Ties go to the more frequent
    phrase, then to the first by its bytes.

    Returns lang, rank, phrase, a, l, r, n and score. Documents without language
    are of language "und"; null and empty texts have no words, and an empty table
    gives no rows. Repeated rows count each time. Other columns are not read.
    """
    texts = docs.select(F.coalesce(F.col(lang_column), F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    phrases = _without_parts(_best_cuts(frequent_phrases(texts, least, longest)), percent)
    numbers = [F.col(c).cast("long").alias(c) for c in ("a", "l", "r", "n", "score")]
    return _ranked(phrases, top).select("lang", F.col("rank").cast("long"), "phrase", *numbers)


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of all documents."""
    return collocations(read_table(spark, data_dir, "documents"))
