"""Turn repair against a search of all edits in plain Python, on invented conversations."""

import heapq
import random
import re
from hashlib import sha256

import pytest

from demandscore.llm import turn_repair
from demandscore.llm.turn_repair import repair_turns, transcript_digests


def repair_by_hand(rows):
    """Cheapest edits by a best-first search over (row, state), ordered by cost, then by audit."""
    faults, seen = [], set()
    for role, text in rows:
        ink = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not ink else "duplicate" if (role, text) in seen else "truncated" if ink[-1] not in ".!?" else ""
        seen.add((role, text))
        faults.append(fault)
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, roles, out = heapq.heappop(queue)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            break
        if (i, roles[-1:], not roles) in done:
            continue
        done.add((i, roles[-1:], not roles))
        speaker = "assistant" if roles.endswith("u") else "user"
        heapq.heappush(queue, (cost + 5, audit + "I", i, roles + speaker[0], (*out, (speaker, ""))))
        if i < len(rows):
            role, text = rows[i]
            heapq.heappush(queue, (cost + 2, audit + "D", i + 1, roles, out))
            if faults[i] not in ("blank", "duplicate"):
                more = 5 * (faults[i] == "truncated")
                heapq.heappush(queue, (cost + more + 1, audit + "R", i + 1, roles + speaker[0], (*out, (speaker, text))))
                if role[:1] == speaker[0] or (role[:1] == "s" and not roles):
                    heapq.heappush(queue, (cost + more, audit + "K", i + 1, roles + role[0], (*out, (role, text))))
    initials = [role[:1] for role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    digest = sha256("\n".join(f"{role}:{text}" for role, text in out).encode()).hexdigest() if out else None
    return [faults.count(f) for f in ("blank", "duplicate", "truncated")] + [illegal, cost, audit, digest]


def conversations(draw, n, longest):
    for conv_id in range(n):
        for turn in range(draw.randrange(1, longest)):
            role = draw.choice(["user", "assistant"]) if draw.random() < 0.4 else ("user", "assistant")[turn % 2]
            role = "system" if turn == 0 and draw.random() < 0.3 else draw.choice(["tool", "", "system", None]) if draw.random() < 0.05 else role
            yield conv_id, turn * 2, role, draw.choice(["Yes.", "Well, no!", "What? ", "cut off", " \t\n", "", None, f"Then {turn}.", f"So {turn}.\x0b"])


@pytest.mark.parametrize("seed,longest,names,rows_at_once", [(1, 9, 2, 1 << 17), (2, 9, 100, 1 << 17), (3, 40, 2, 7), (4, 120, 3, 50)])
def test_repairs_equal_a_search_of_all_edits(spark, monkeypatch, seed, longest, names, rows_at_once):
    """With few rows at once, conversations are put together from many pieces."""
    monkeypatch.setattr(turn_repair, "LEAST_USE", names)
    monkeypatch.setattr(turn_repair, "GRAMMAR_ROWS", rows_at_once)
    rows = list(conversations(random.Random(seed), 4000 // longest, longest))
    table = spark.createDataFrame([(*row, "clash") for row in rows], "conv_id long, turn long, role string, text string, part string")
    repaired = repair_turns(table.repartition(4))
    digests = {r.conv_id: r.repaired_sha256 for r in transcript_digests(repaired.turns).collect()}
    found = {r.conv_id: r for r in repaired.conversations.collect()}
    for conv_id in {row[0] for row in rows}:
        own = sorted((turn, role or "", text or "") for i, turn, role, text in rows if i == conv_id)
        r = found[conv_id]
        assert [r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, digests.get(conv_id)] == repair_by_hand([row[1:] for row in own])
        assert r.gaps == max(row[0] for row in own) + 1 - len(own)


def test_odd_rows(spark):
    rows = [(1, None, "user", "Hi."), (1, 3, "user", "Hi."), (1, 3, "user", "Hi."), (None, 1, "user", "lost"), (2, None, None, None), (3, 5, "assistant", "x" * 100_000 + ".")]
    repaired = repair_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.cost, r.audit) for r in repaired.conversations.collect()}
    assert found == {1: (0, 0, 2, 6, "DDD"), 2: (0, 1, 0, 2, "D"), 3: (0, 0, 0, 2, "D")}
    assert repaired.turns.collect() == []
    none = repair_turns(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))
    assert none.conversations.collect() == [] and transcript_digests(none.turns).collect() == []
