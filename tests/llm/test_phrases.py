"""Phrases against a count of everything in plain Python, on invented texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from demandscore.llm import phrases


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def by_hand(rows, least, longest, top, percent=100):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text or "")):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    out = []
    for lang, f in counts.items():
        scored = []
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        for phrase, a in frequent.items():
            around = [b for other, b in frequent.items() if len(other) > len(phrase) and any(other[i : i + len(phrase)] == phrase for i in range(len(other)))]
            if any(100 * b >= percent * a for b in around):
                continue
            cuts = [(1000 * a * words[lang] // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, words[lang], -score))
    return sorted(out)


def texts_with_set_phrases(draw, n):
    """Random words among which some sequences come again and again."""
    words = ["Ala", "bo", "cé", "du", "éo", "fi", "GO", "hu"]
    fixed = ["new york city hall now", "rare but fixed", "cé cé cé cé cé cé", "in spite of"]
    for _ in range(n):
        parts = [draw.choice(words) if draw.random() < 0.8 else draw.choice(fixed) for _ in range(draw.randrange(60))]
        yield draw.choice(["en", "fr", None]), "".join(part + draw.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ","]) for part in parts)


@pytest.mark.parametrize("seed,least,top,percent", [(1, 12, 2000, 100), (2, 30, 7, 100), (3, 12, 40, 60)])
def test_phrases_equal_a_plain_count(spark, seed, least, top, percent):
    draw = random.Random(seed)
    rows = list(texts_with_set_phrases(draw, 300)) + [("en", None), ("fr", ""), ("en", " \t"), ("de", "one two " * 40), ("en", "x" * 100_000)]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, score int").repartition(5)
    found = phrases.collocations(docs, least, 5, top, percent)
    assert sorted(map(tuple, found.collect())) == by_hand(rows, least, 5, top, percent)


def test_phrases_that_share_cells_are_counted_once(spark, monkeypatch):
    """With few cells, phrases begin too early and are counted again."""
    monkeypatch.setattr(phrases, "CELLS", 64)
    rows = list(texts_with_set_phrases(random.Random(4), 200))
    found = phrases.collocations(spark.createDataFrame(rows, "lang string, text string"), 15)
    assert sorted(map(tuple, found.collect())) == by_hand(rows, 15, 5, 2000)


def test_no_documents_have_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
