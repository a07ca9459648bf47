import random

import pytest

from demandscore.llm import near_duplicates as nd
from demandscore.llm.components import components
from demandscore.llm.scratch import Scratch


def groups_by_hand(rows, words, percent):
    """Component of each id by comparing every pair of sets."""
    sets = {}
    for doc_id, text in rows:
        own = (text or "").lower().split()
        sets[doc_id] = {tuple(own[i : i + words]) for i in range(len(own) - words + 1)} if len(own) >= words else ({tuple(own)} if own else set())
    group = {doc_id: doc_id for doc_id in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return group


def near_copies(copies, seed=1):
    """Invented texts: one with many near copies, a chain of drifting copies, exact copies and odd rows."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdefgh", k=5))
    base = [word() for _ in range(120)]
    rows = []
    for _ in range(copies):
        text = list(base)
        text[draw.randrange(120)] = word()
        rows.append(" ".join(text))
    chain = [word() for _ in range(100)]
    for i in range(12):
        rows.append(" ".join(chain))
        chain[8 * i] = word()
    rows += ["Same Text here", "same text HERE", "two words", "two words", "", None, "   ", " ".join(word() for _ in range(3000))]
    return list(enumerate(rows, 10))


@pytest.mark.parametrize("limit", [1000, 6])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, limit):
    monkeypatch.setattr(nd, "NODE_LIMIT", limit)
    rows = near_copies(40)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component_id", nd.F.lit("clash"))
    found = {r.doc_id: r for r in nd.near_duplicates(docs, words=3, percent=85).collect()}
    expected = groups_by_hand(rows, 3, 85)
    assert {i: r.component_id for i, r in found.items()} == expected
    assert {i for i, r in found.items() if r.kept} == {i for i, g in expected.items() if i == g}


def test_rows_without_id_and_with_repeated_ids(spark):
    rows = [(1, "a b c d e f"), (1, "u v w x y z"), (2, "u v w x y z"), (None, "a b c d e f"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = nd.near_duplicates(docs).collect()
    assert sorted((r.doc_id, r.component_id, r.kept) for r in found if r.doc_id) == [(1, 1, True), (1, 1, True), (2, 1, False)]
    assert all(r.kept and r.component_id is None for r in found if r.doc_id is None)


def test_no_documents(spark):
    assert nd.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5), (None, 1)]
    found = components(spark.createDataFrame(edges, "a long, b long"), Scratch(spark)).collect()
    assert dict(map(tuple, found)) == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(200, 260)]}


def test_likeness_tells_near_copies_from_other_texts(spark):
    texts = {True: [text for _, text in near_copies(300)[:300]], False: [f"{i} {i + 1} {i + 2} {i + 3}" for i in range(0, 3000, 10)]}
    docs = spark.createDataFrame([(i, text) for same in texts.values() for i, text in enumerate(same)], "doc_id long, text string")
    prints = docs.mapInArrow(nd.tokens_of(3), nd.TOKENS_SCHEMA).select(nd._signs(), (nd.F.col("n_shingles") > 2).alias("alike"))
    found = dict(map(tuple, prints.groupBy("alike").agg(nd._likeness()).collect()))
    assert found[True] > 0.85 and found[False] < 0.1


def test_copies_partly_like_a_large_group_keep_meeting(spark, monkeypatch):
    """Pairs that are 90 % alike, but only 66 % like 500 near copies of one text."""
    monkeypatch.setattr(nd, "NODE_LIMIT", 50)
    draw = random.Random(4)
    new = lambda n: ["".join(draw.choices("abcdefgh", k=6)) for _ in range(n)]
    base = new(200)

    def changed(text, n):
        at = draw.randrange(len(text) - n)
        return text[:at] + new(n) + text[at + n :]

    texts = [changed(base, 1) for _ in range(500)]
    for _ in range(50):
        one = changed(base, 38)
        texts += [one, changed(one, 8)]
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "id long, text string")
    scratch = Scratch(spark)
    members = scratch.keep(docs.mapInArrow(nd.tokens_of(3), nd.TOKENS_SCHEMA).select(nd.F.col("doc_id").alias("id"), "tokens"))
    nodes = {}
    for node, i in nd.tree_nodes(members, 0.85, scratch).collect():
        nodes.setdefault(i, set()).add(node)
    shared = [len(nodes[i] & nodes[i + 1]) for i in range(500, 600, 2)]
    assert sum(shared) / len(shared) > nd.TREES / 2 and min(shared) > 0
