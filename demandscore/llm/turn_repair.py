"""Repair the order of speakers in damaged conversations at least cost.

Only a row's role and fault matter to its repair, so a conversation is a sequence
over a few symbols, and the same runs of symbols come up in very many of them.
Re-Pair names the most frequent pair of neighbours, then the next, and so on. Each
name has one min-plus matrix: the cheapest edits that lead from any state of the
speakers' order to any other. It is the product of the matrices of its two parts, and
so is worked out once for all conversations. The edits are kept as ropes, which join
two parts without copying them.

Rows are range-partitioned by conversation and place, so a very long conversation lies
in many tasks; the matrices of its pieces are multiplied at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandscore.llm.scratch import Scratch

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
# A sound conversation: a system turn or none, then user and assistant in turns. States
# by what was said last: nothing, system, user, assistant. It may end in the first or last.
STATES = range(4)
NOTHING, SYSTEM, USER, ASSISTANT = STATES
ENDS = (NOTHING, ASSISTANT)
# Who may speak in a state, and so which state follows.
NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = "sua"
FAULTS = ["none", "truncated", "duplicate", "blank"]
# Symbols: initial (s, u, a or another) times 2, plus 1 if truncated; the last must go.
MUST_GO = 8
BLANKS = " \t\n\x0b\x0c\r"
# Which initials may follow each other, by their place in ROLES; the last is any other.
LEGAL = np.array([[a + b in ("su", "ua", "au") for b in "sua?"] for a in "sua?"])
# Rows that one grammar is made for, and the least use of a name.
GRAMMAR_ROWS = 1 << 17
LEAST_USE = 100
PIECE_SCHEMA = "conv_id long, part int, begin long, illegal long, first int, last int, ways array<struct<a:int,b:int,cost:long,edits:string>>"
CHOSEN_SCHEMA = "conv_id long, part int, begin long, cost long, edits string, spoken long, illegal long, system boolean"
STEP_SCHEMA = "conv_id long, part int, place long, position long, edit string, new_role string"
_I, _L = pa.int32(), pa.int64()
_WAYS = pa.list_(pa.struct([("a", _I), ("b", _I), ("cost", _L), ("edits", pa.string())]))
_PIECES = pa.schema([("conv_id", _L), ("part", _I), ("begin", _L), ("illegal", _L), ("first", _I), ("last", _I), ("ways", _WAYS)])
_CHOSEN = pa.schema(
    [("conv_id", _L), ("part", _I), ("begin", _L), ("cost", _L), ("edits", pa.string()), ("spoken", _L), ("illegal", _L), ("system", pa.bool_())]
)
_DIGEST = pa.schema([("conv_id", _L), ("repaired_sha256", pa.string())])
_BASE, _PRIME = 0x1F3D5B79, (1 << 61) - 1


class Ropes:
    """Strings made by joining others. A rope is a number; equal ropes have equal length and hash."""

    def __init__(self):
        self.parts: list[tuple[int, int] | str] = [""]
        self.length, self.hash, self.power = [0], [0], [1]

    def _add(self, parts, length: int, value: int, power: int) -> int:
        self.parts.append(parts)
        self.length.append(length)
        self.hash.append(value)
        self.power.append(power)
        return len(self.parts) - 1

    def leaf(self, text: str) -> int:
        value = 0
        for letter in text:
            value = (value * _BASE + ord(letter)) % _PRIME
        return self._add(text, len(text), value, pow(_BASE, len(text), _PRIME))

    def join(self, a: int, b: int) -> int:
        if not self.length[a] or not self.length[b]:
            return a if self.length[a] else b
        value = (self.hash[a] * self.power[b] + self.hash[b]) % _PRIME
        return self._add((a, b), self.length[a] + self.length[b], value, self.power[a] * self.power[b] % _PRIME)

    def text(self, rope: int) -> str:
        found, left = [], [rope]
        while left:
            parts = self.parts[left.pop()]
            if isinstance(parts, str):
                found.append(parts)
            else:
                left += reversed(parts)
        return "".join(found)

    def less(self, a: int, b: int) -> bool:
        """Whether a comes before b, found by descending to the first difference."""
        left, right = [a], [b]
        while left and right:
            a, b = left.pop(), right.pop()
            if self.length[a] == self.length[b] and self.hash[a] == self.hash[b]:
                continue
            one, other = self.parts[a], self.parts[b]
            if isinstance(one, str) and isinstance(other, str):
                n = min(len(one), len(other))
                if one[:n] != other[:n]:
                    return one < other
                left += [self.leaf(one[n:])] if len(one) > n else []
                right += [self.leaf(other[n:])] if len(other) > n else []
            elif isinstance(other, str) or (not isinstance(one, str) and self.length[a] >= self.length[b]):
                left += reversed(one)
                right.append(b)
            else:
                left.append(a)
                right += reversed(other)
        return bool(right)


Matrix = dict[tuple[int, int], tuple[int, int]]


class Repairs:
    """Cheapest edits from state to state as (cost, rope); of equal cost the first in the order of letters."""

    def __init__(self):
        self.ropes = Ropes()
        self.inserts = self._inserts()
        self.symbols = [self._symbol(symbol) for symbol in range(MUST_GO + 1)]

    def best(self, choices: list) -> dict:
        """The best (cost, rope) for each key of a list of both."""
        found = {}
        for way, (cost, rope) in choices:
            known = found.get(way)
            if known is None or cost < known[0] or (cost == known[0] and self.ropes.less(rope, known[1])):
                found[way] = cost, rope
        return found

    def times(self, a: Matrix, b: Matrix) -> Matrix:
        join = self.ropes.join
        ways = [((i, j), (x + y, (r, s))) for (i, k), (x, r) in a.items() for (m, j), (y, s) in b.items() if k == m]
        least = {}
        for way, (cost, _) in ways:
            least[way] = min(cost, least.get(way, cost))
        return self.best([(way, (cost, join(*parts))) for way, (cost, parts) in ways if cost == least[way]])

    def _inserts(self) -> Matrix:
        found = {}
        for state in STATES:
            cost, rope, now = 0, 0, state
            while (state, now) not in found:
                found[state, now] = cost, rope
                cost, rope, now = cost + INSERT_COST, self.ropes.join(rope, self.ropes.leaf(INSERT)), NEXT[now]
        return found

    def _symbol(self, symbol: int) -> Matrix:
        """What may be done with one row, after inserting rows before it."""
        edit = {letter: self.ropes.leaf(letter) for letter in (KEEP, REROLE, DELETE)}
        ways = [((state, state), (DELETE_COST, edit[DELETE])) for state in STATES]
        if symbol < MUST_GO:
            initial, truncated = divmod(symbol, 2)
            for state in STATES:
                ways.append(((state, NEXT[state]), (REROLE_COST + TRUNCATED_COST * truncated, edit[REROLE])))
                after = SYSTEM if initial == 0 and state == NOTHING else NEXT[state]
                if initial == after - SYSTEM:
                    ways.append(((state, after), (TRUNCATED_COST * truncated, edit[KEEP])))
        return self.times(self.inserts, self.best(ways))

    def grammar(self, symbols: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[Matrix]]:
        """Name pairs of neighbours within a piece, the most frequent first, while they are used enough.

        Returns the shorter sequence, the piece of each of its names, and the names' matrices.
        """
        matrices = list(self.symbols)
        while len(symbols) > 1:
            inside = np.flatnonzero(piece[1:] == piece[:-1])
            pairs = symbols[inside].astype(np.int64) << 32 | symbols[inside + 1]
            distinct, uses = np.unique(pairs, return_counts=True)
            if not len(uses) or uses.max() < LEAST_USE:
                break
            pair = distinct[uses.argmax()]
            at = inside[pairs == pair]
            if pair >> 32 == pair & 0xFFFFFFFF:
                # In a run of one symbol every second pair is named.
                run = np.cumsum(np.append(True, np.diff(at) > 1)) - 1
                first = np.flatnonzero(np.append(True, np.diff(at) > 1))
                at = at[(np.arange(len(at)) - first[run]) % 2 == 0]
            symbols = symbols.copy()
            symbols[at] = len(matrices)
            matrices.append(self.times(matrices[pair >> 32], matrices[pair & 0xFFFFFFFF]))
            symbols, piece = np.delete(symbols, at + 1), np.delete(piece, at + 1)
        return symbols, piece, matrices


def _multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The matrix of each piece: the rows of one conversation that follow each other in a part."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= GRAMMAR_ROWS:
            yield _matrices(pa.Table.from_batches(held))
            held, size = [], 0
    if size:
        yield _matrices(pa.Table.from_batches(held))


def _matrices(rows: pa.Table) -> pa.RecordBatch:
    ids, parts, places, initials, faults = (column.to_numpy() for column in rows.columns)
    new = np.append(True, (ids[1:] != ids[:-1]) | (parts[1:] != parts[:-1]))
    first, last = np.flatnonzero(new), np.flatnonzero(np.append(new[1:], True))
    repairs = Repairs()
    symbols = np.where(faults > 1, MUST_GO, initials * 2 + faults).astype(np.int64)
    names, piece, matrices = repairs.grammar(symbols, np.cumsum(new) - 1)
    known: dict[tuple[int, ...], list[dict]] = {}
    ways = []
    for own in np.split(names, np.flatnonzero(np.diff(piece)) + 1):
        key = tuple(own.tolist())
        if key not in known:
            product = reduce(repairs.times, map(matrices.__getitem__, key))
            known[key] = [{"a": a, "b": b, "cost": cost, "edits": repairs.ropes.text(rope)} for (a, b), (cost, rope) in product.items()]
        ways.append(known[key])
    illegal = np.append(0, ~LEGAL[initials[:-1], initials[1:]]) * ~new
    columns = [ids[first], parts[first], places[first], np.add.reduceat(illegal, first), initials[first], initials[last]]
    return pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(ways, _WAYS)], schema=_PIECES)


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of each piece on the cheapest way through its conversation; pieces come in order."""
    own: list[dict] = []
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            if own and own[-1]["conv_id"] != row["conv_id"]:
                rows += _cheapest(own)
                own = []
            own.append(row)
        yield pa.RecordBatch.from_pylist(rows, _CHOSEN)
    if own:
        yield pa.RecordBatch.from_pylist(_cheapest(own), _CHOSEN)


def _cheapest(pieces: list[dict]) -> list[dict]:
    """Work back from the end: the best edits from each state at the start of each piece."""
    repairs = Repairs()
    ropes, choices = repairs.ropes, []
    later = repairs.best([(a, edit) for (a, b), edit in repairs.inserts.items() if b in ENDS])
    for piece in reversed(pieces):
        ways = {(way["a"], way["b"]): (way["cost"], ropes.leaf(way["edits"])) for way in piece["ways"]}
        sums = {(a, b): (cost + later[b][0], ropes.join(rope, later[b][1])) for (a, b), (cost, rope) in ways.items()}
        later = repairs.best([(a, edit) for (a, _), edit in sums.items()])
        choices.append({a: (b, *ways[a, b]) for (a, b), edit in sums.items() if edit == later[a]})
    rows, state, spoken, before = [], NOTHING, 0, None
    for piece, choice in zip(pieces, reversed(choices)):
        state, cost, rope = choice[state]
        edits = ropes.text(rope)
        joint = before is not None and not LEGAL[before, piece["first"]]
        rows.append({"conv_id": piece["conv_id"], "part": piece["part"], "begin": piece["begin"], "cost": cost, "edits": edits, "spoken": spoken})
        rows[-1]["illegal"] = piece["illegal"] + joint
        spoken, before = spoken + len(edits) - edits.count(DELETE), piece["last"]
    missing = min(edit for (a, b), edit in repairs.inserts.items() if a == state and b in ENDS)
    rows[-1]["cost"] += missing[0]
    rows[-1]["edits"] += ropes.text(missing[1])
    total = spoken + missing[0] // INSERT_COST
    return [{**row, "system": total % 2 == 1} for row in rows]


def _explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each edit, with the place of its row and what it makes the speaker."""
    for batch in batches:
        column = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in ("conv_id", "part", "begin", "spoken", "system")}
        edits = batch.column("edits").to_pylist()
        sizes = np.array([*map(len, edits)], np.int64)
        row, start = np.repeat(np.arange(len(edits)), sizes), np.repeat(np.cumsum(sizes) - sizes, sizes)
        letters = np.frombuffer("".join(edits).encode(), np.uint8)

        def before(counted: np.ndarray) -> np.ndarray:
            sums = np.append(0, np.cumsum(counted))
            return sums[:-1] - sums[start]

        place = column["begin"][row] + before(letters != ord(INSERT))
        position = column["spoken"][row] + before(letters != ord(DELETE))
        role = np.array(["user", "assistant"], object)[(position + column["system"][row].astype(np.int64)) % 2]
        texts = [pa.array(np.array(list("".join(edits)), object), pa.string()), pa.array(role, pa.string())]
        columns = [column["conv_id"][row], column["part"][row], place, position]
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns), *texts], ["conv_id", "part", "place", "position", "edit", "new_role"])


class Repaired(NamedTuple):
    """conversations: conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit.
    turns: conv_id, position (from 0), role, text, edit."""

    conversations: DataFrame
    turns: DataFrame


def _faults(rows: DataFrame) -> DataFrame:
    """(conv_id, turn, part, place, initial, fault) of each row; faults by their number in FAULTS."""
    same = ["conv_id", "role", "digest"]
    place = F.struct("part", "place")
    slim = rows.select("conv_id", "turn", "part", "place", "role", F.md5("text").alias("digest"), F.rtrim("text", F.lit(BLANKS)).alias("ink"))
    slim = slim.select("*", F.when(F.col("ink") == "", 3).when(~F.right("ink", F.lit(1)).isin(*".!?"), 1).otherwise(0).alias("own")).drop("ink")
    repeats = slim.groupBy(*same).agg(F.min(place).alias("earliest"), F.count("*").alias("n")).where("n > 1").drop("n")
    joined = slim.join(repeats, same, "left")
    fault = F.when((F.col("own") < 3) & (place > F.col("earliest")), 2).otherwise(F.col("own"))
    initial = F.when(F.col("role") == "", 3).otherwise((F.instr(F.lit(ROLES), F.left("role", F.lit(1))) + 3) % 4)
    return joined.select("conv_id", "turn", "part", "place", initial.cast("int").alias("initial"), fault.cast("int").alias("fault"))


def repair_turns(conversations: DataFrame) -> Repaired:
    """Find the faults of (conv_id, turn, role, text) and mend the order of speakers by the cheapest edits.

    A row's fault is the first of: blank; duplicate, its role and text were there
    before; truncated, it does not end in . ! or ?. A repaired conversation is a
    system turn or none, then user and assistant in turns, by role initials; it may
    be empty. Edits are Keep, Rerole to user or assistant (1), Delete (2, a must for
    blank and duplicate rows) and Insert an empty turn (5); a truncated row that stays
    costs 5. audit has the initials of the edits; of equally cheap ones the first in
    ASCII order is taken.

    Rows count in the order of turn, nulls first, then role and text. Null roles and
    texts are empty. Rows without conversation are left out, and other columns are
    not read. gaps counts the turns missing between the first and the last.
    """
    scratch = Scratch(conversations.sparkSession)
    texts = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    rows = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *texts)
    rows = rows.repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text")
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    rows = scratch.keep(rows.select("*", F.spark_partition_id().alias("part"), place.alias("place")))
    faults = scratch.keep(_faults(rows))

    ordered = faults.select("conv_id", "part", "place", "initial", "fault").repartition("part").sortWithinPartitions("part", "place")
    pieces = ordered.mapInArrow(_multiply, PIECE_SCHEMA).repartition("conv_id").sortWithinPartitions("conv_id", "part", "begin")
    chosen = scratch.keep(pieces.mapInArrow(_choose, CHOSEN_SCHEMA))

    of_fault = [F.count_if(F.col("fault") == i).alias(name) for i, name in enumerate(FAULTS) if i]
    missing = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0))
    counts = faults.groupBy("conv_id").agg(missing.alias("gaps"), *of_fault)
    audit = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("part", "begin", "edits"))), lambda piece: piece["edits"]), "")
    costs = chosen.groupBy("conv_id").agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), audit.alias("audit"))

    steps = chosen.mapInArrow(_explode, STEP_SCHEMA)
    inserted = steps.where(F.col("edit") == INSERT).select("conv_id", "position", F.col("new_role").alias("role"), F.lit("").alias("text"), "edit")
    stayed = steps.where(F.col("edit").isin(KEEP, REROLE)).join(rows.drop("conv_id", "turn"), ["part", "place"])
    role = F.when(F.col("edit") == KEEP, F.col("role")).otherwise(F.col("new_role"))
    turns = stayed.select("conv_id", "position", role.alias("role"), "text", "edit").union(inserted)
    report = counts.join(costs, "conv_id").select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    return Repaired(report, turns)


def _hash_transcripts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    own, state = None, None
    for batch in batches:
        done = []
        for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            line = f"{role}:{text}".encode()
            if conv_id == own:
                state.update(b"\n" + line)
                continue
            if state:
                done.append({"conv_id": own, "repaired_sha256": state.hexdigest()})
            own, state = conv_id, sha256(line)
        yield pa.RecordBatch.from_pylist(done, _DIGEST)
    if state:
        yield pa.RecordBatch.from_pylist([{"conv_id": own, "repaired_sha256": state.hexdigest()}], _DIGEST)


def transcript_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256) of each conversation's role:text lines in the order of position.

    A digest has to read its lines in order, so each conversation streams through one task.
    """
    lines = turns.select("conv_id", "position", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return lines.mapInArrow(_hash_transcripts, "conv_id long, repaired_sha256 string")
