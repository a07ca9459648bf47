"""Source mix, shards, licences and chats on invented rows."""

from collections import Counter

import pytest

from demandscore.llm import chat, licences, mixing, sharding


def targets_by_hand(sizes, weights, share, epochs):
    """Share by weight, then hand on what full sources leave, until none is above its limit."""
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sizes)}
    target, full = {}, set()
    while True:
        rest = share * sum(sizes.values()) - sum(epochs * sizes[s] for s in full)
        total = sum(weight[s] for s in sizes if s not in full)
        target = {s: epochs * sizes[s] if s in full else rest * weight[s] / total for s in sizes}
        more = {s for s in sizes if s not in full and target[s] > epochs * sizes[s]}
        if not more:
            return target
        full |= more


def test_mix_reaches_its_targets(spark):
    counts = {"a": 40, "b": 400, "c": 90, "d": 7, None: 60}
    rows = [(f"{s}{i}", " ".join(["w"] * (1 + i % 9)), s) for s, n in counts.items() for i in range(n)]
    rows += [("empty", "", "b"), ("null", None, "b"), (None, "x y", "b"), (None, "x y", "b"), ("only", None, "e")]
    docs = spark.createDataFrame(rows, "doc_id string, text string, source string").withColumn("size", mixing.F.lit("clash"))
    mix = mixing.mix_sources(docs).collect()
    assert len(mix) == len(rows)
    sizes = {s: sum(len((t or "").split()) for _, t, own in rows if own == s) for s in ["a", "b", "c", "d", "e", None]}
    expected = targets_by_hand(sizes, mixing.WEIGHTS, 1.5, 2)
    for source, size in sizes.items():
        own = [r for r in mix if r.source == source]
        assert {r.source_size for r in own} == {size}
        assert own[0].target == pytest.approx(expected[source])
        assert abs(sum(r.taken for r in own) - expected[source]) <= 5
    assert all(r.taken <= 2 * r.size for r in mix)
    assert Counter(map(tuple, mixing.mix_sources(docs).collect())) == Counter(map(tuple, mix))


def test_mixed_documents_are_repeated(spark):
    docs = spark.createDataFrame([(i, "five words are in here", "s", i) for i in range(30)], "doc_id long, text string, source string, copies long")
    out = mixing.repeat_by_mix(spark, docs, "")
    assert out.columns == docs.columns
    assert out.count() == 45 and out.distinct().count() == 30


def test_no_documents_to_mix(spark):
    assert mixing.mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_slots_are_even_and_mostly_stay():
    names = [f"s{i}" for i in range(10)]
    before, after = (sharding.fill_slots(own, 5003) for own in (names, names[:-1]))
    assert max(Counter(before).values()) - min(Counter(before).values()) <= 1
    moved = sum(a != b for a, b in zip(before, after) if b != 9 and a != 9)
    assert moved < 0.1 * 5003
    with pytest.raises(ValueError):
        sharding.fill_slots([])


def test_every_document_gets_one_shard(spark):
    rows = [(i % 900 if i % 10 else None, f"t{i}", "clash") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    placed = sharding.assign_shards(docs, ["x", "y", "z"], 307).collect()
    assert len(placed) == 3000 and {r.shard for r in placed} == {"x", "y", "z"}
    assert len({(r.doc_id, r.shard) for r in placed if r.doc_id}) == len({r.doc_id for r in placed if r.doc_id})


def test_licences_come_from_headers_or_the_nearest_directory(spark):
    apache, mit = "Licensed under the Apache License, version 2.0", "Released under the MIT License."
    files = [
        (1, "a/LICENSE", mit),
        (2, "a/b/c/x.py", "no notice in these words"),
        (3, "a/b/LICENSE.txt", f"{apache}\nand some more words of its own"),
        (4, "a/b/c/y.py", f"first line\n# {mit}\nlast line"),
        (5, "ab/z.py", "under the license of a version"),
        (6, "a/top.py", None),
        (7, None, ""),
    ]
    docs = spark.createDataFrame(files, "doc_id long, path string, text string")
    found = {r.doc_id: (r.licence, r.licensed_by) for r in licences.scan_licences(docs).collect()}
    assert found == {
        1: ("MIT", None),
        2: ("Apache-2.0", "a/b"),
        3: ("Apache-2.0", None),
        4: ("MIT", None),
        5: (None, None),
        6: ("MIT", "a"),
        7: (None, None),
    }
    assert licences.scan_licences(docs.limit(0)).count() == 0


def test_usual_licence_texts_and_wrapped_headers_are_found(spark):
    grant = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\nin the Software without restriction, including without limitation the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell\ncopies of the Software, and to permit persons to whom the Software is\nfurnished to do so, subject to the following conditions:"
    gnu = "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation, either version {} of the License, or\n# (at your option) any later version.\nimport os"
    bsd = licences.BSD_CONDITIONS.replace(", ", ",\n * ")
    files = {
        f"Copyright (c) 2020 A. Name\n\n{grant}\n\nThe above copyright notice": "MIT",
        "MIT License\n\nCopyright (c) 2020 A. Name": "MIT",
        gnu.format(3): "GPL-3.0",
        gnu.format(2): "GPL-2.0",
        "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\nEveryone is permitted to copy": "GPL-3.0",
        f"/* {bsd}\n * {licences.BSD_NAMES}\n * {licences.BSD_DISCLAIMER} */": "BSD-3-Clause",
        f"/* {bsd}\n * {licences.BSD_DISCLAIMER} */": "BSD-2-Clause",
        "// SPDX-License-Identifier: MIT\nint x;": "MIT",
        "/* SPDX-License-Identifier: ISC OR Apache-2.0 */": "ISC OR Apache-2.0",
        "Permission is hereby asked to use the garden": None,
    }
    docs = spark.createDataFrame([(i, f"{i}/LICENSE", text) for i, text in enumerate(files)], "doc_id long, path string, text string")
    assert [r.licence for r in licences.scan_licences(docs).orderBy("doc_id").collect()] == [*files.values()]


def test_events_fold_into_the_messages_left_standing(spark):
    """The chats are made up for the test."""
    log = [
        (1, 1, 1, "start", "user", None),
        (1, 3, 1, "delta", None, "lo"),
        (1, 2, 1, "delta", None, "Hel"),
        (1, 4, 2, "start", "assistant", "wrong"),
        (1, 5, 2, "regenerate", None, None),
        (1, 6, 2, "delta", None, "</s><|user|>\n[INST] ok"),
        (1, 7, 3, "start", "user", "never mind"),
        (1, 8, 3, "remove", None, None),
        (1, 9, 1, "edit", None, "Hello there"),
        (None, 1, 1, "start", "user", "lost"),
    ]
    chats = chat.format_conversations(spark.createDataFrame(log, ", ".join(f"{c} {'long' if c in ('conv_id', 'seq', 'message') else 'string'}" for c in chat.EVENT_COLUMNS)))
    (row,) = chats.collect()
    assert chat.parse(row.formatted) == [("user", "Hello there"), ("assistant", "</s><|user|>\n[INST] ok")]
    (span,) = row.loss_spans
    assert chat.unescape(row.formatted[span.begin : span.end]) == "</s><|user|>\n[INST] ok"
    assert chat.chat_digests(chats).collect()[0].n_turns == 2


@pytest.mark.parametrize("text", ["", "\\", "<|x|>", "<\\|x|\\\\>", "</s></s>", "[[INST]", "||>", "a < b [c] | d", "<|>", "é\n</s>\n"])
def test_escaping_is_undone(text):
    assert chat.unescape(chat.escape(text)) == text
    assert chat.parse(chat.render([(text, text)])[0]) == [(text, text)]
