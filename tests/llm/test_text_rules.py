"""Quality rules, benchmark passages, grades, toxicity and languages on invented texts."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandscore.llm import contamination, grades, languages, quality_rules, recurrent, toxicity

WORDS = ["river", "stone", "letter", "green", "walks", "under", "seven", "candle", "often", "market", "quiet", "garden"]
ODD_TEXTS = [None, "", " \t\n", "é", "a" * 100_000, "x " * 30_000, "tie tie", "tie tie"]


def sentence(draw, n=60, words=WORDS):
    return " ".join(draw.choice(words) + draw.choice("abcdefgh") for _ in range(n))


def frame(spark, texts):
    rows = [(i, text, "clash") for i, text in enumerate(texts)] + [(None, "no id", "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, score string")


def statistics_by_hand(text):
    words = text.split()
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if line.split()]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def test_statistics_equal_a_plain_count_and_junk_is_rejected(spark):
    draw = random.Random(2)
    texts = [sentence(draw, 80) for _ in range(120)]
    texts += ["\n".join([texts[0], texts[1], texts[0], "über %% é", "über %% é"]), *ODD_TEXTS[1:]]
    texts += ["### ".join(sentence(draw).split()) for _ in range(3)]
    labels = spark.createDataFrame([(i, 1) for i in range(0, 120, 2)], "doc_id long, quality int")
    rows = {r.doc_id: r for r in quality_rules.quality_rules(frame(spark, texts), labels).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == statistics_by_hand(text)
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
    assert all(rows[i].kept for i in range(0, 120, 2))
    assert not any(rows[i].kept for i in range(len(texts) - 3, len(texts)))


def test_symbols_are_rejected_and_rare_sound_texts_kept(spark):
    """A few sound texts repeat words, and would be odder than the junk to a forest that knew no labels."""
    draw = random.Random(8)
    texts = [sentence(draw, 80) for _ in range(1000)]
    for i in range(0, 1000, 100):
        texts[i] = " ".join(word if k % 4 else f"{word} {word}" for k, word in enumerate(texts[i].split()))
    texts += [" ".join(word + "#" * (k % 2) for k, word in enumerate(sentence(draw, 80).split())) for _ in range(100)]
    labels = spark.createDataFrame([(i, int(i < 1000)) for i in range(0, 1100, 2)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality_rules.quality_rules(frame(spark, texts), labels).collect()}
    assert np.mean([kept[i] for i in range(1000)]) > 0.99
    assert not any(kept[i] for i in range(1000, 1100))


def test_every_labelled_text_tells_what_is_sound(spark):
    """One sound text in twenty has symbols, none of them among the 20,000 ids of least hash."""
    place = F.xxhash64("doc_id") / F.lit(2.0**63)
    rows = spark.range(40_000).select(F.col("id").alias("doc_id")).withColumn("quality", (place > -0.96).cast("int"))
    marked = F.when((F.col("quality") == 0) | (place > 0.9), "# ").otherwise("x ")
    word = lambda k: F.concat(F.substring(F.sha2(F.concat_ws(" ", "doc_id", k), 256), 1, 6), marked)
    docs = rows.withColumn("text", F.array_join(F.transform(F.sequence(F.lit(1), F.lit(24)), word), ""))
    found = quality_rules.quality_rules(docs, rows).join(rows.where("quality = 1"), "doc_id")
    symbols, n, kept = found.where("n_symbols > 0").agg(F.sum("n_symbols"), F.count("*"), F.sum(F.col("kept").cast("int"))).first()
    assert symbols == 24 * n and n > 1500 and kept > 0.99 * n


def test_edited_passages_are_found_and_others_are_not(spark):
    draw = random.Random(3)
    items = [sentence(draw, n) for n in (12, 20, 35, 60, 90)]
    planted, clean = [], [sentence(draw, 300) for _ in range(20)]
    for k, item in enumerate(items * 8):
        words = item.upper().split()
        for _ in range(len(words) // 12):
            words[draw.randrange(len(words))] = "changed"
        planted.append((k % len(items), f"{sentence(draw, k)} {'. '.join(words)} {sentence(draw, 50)}"))
    docs = frame(spark, [text for _, text in planted] + clean + ODD_TEXTS)
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (8, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contamination.find_contamination(docs, benchmark).collect()}
    expected = {(i, item) for i, (item, _) in enumerate(planted)}
    assert found <= expected and len(found) >= 0.95 * len(expected)


def test_edit_distance_ignores_what_surrounds_the_item():
    item, region = np.array([1, 2, 3, 4]), np.array([9, 9, 1, 3, 4, 9])
    assert contamination.edit_distance(item, region) == 1
    assert contamination.edit_distance(item, item[:0]) == 4


def test_no_benchmark_finds_nothing(spark):
    empty = spark.createDataFrame([], "item_id long, text string")
    assert contamination.find_contamination(frame(spark, ["text"]), empty).count() == 0


def test_grades_of_unseen_texts(spark):
    draw = random.Random(4)
    extra = [["murky", "broken"], ["plain", "usual"], ["bright", "lucid"]]
    texts = [" ".join([sentence(draw, 30), *draw.choices(extra[i % 3], k=6)]) for i in range(300)] + ODD_TEXTS
    ratings = spark.createDataFrame([(i, i % 3) for i in range(150)], "doc_id long, grade int")
    rows = {r.doc_id: r for r in grades.grade_documents(frame(spark, texts), ratings).collect()}
    assert len(rows) == len(texts) + 1
    right = [round(rows[i].expected_grade) == i % 3 for i in range(150, 300)]
    assert np.mean(right) > 0.9
    assert all(0 <= r.chance <= 1 for r in rows.values())


def test_gradients_equal_small_differences():
    random_ = np.random.default_rng(1)
    x = random_.normal(size=(5, 4, 3))
    live = np.arange(5)[:, None] < np.array([5, 3, 1, 4])
    positive = np.array([1, 0, 1, 0])
    weights = {name: w.astype(np.float64) for name, w in recurrent.new_weights(3).items()}

    def loss():
        chance = recurrent.predict(x, live, weights)
        return -np.mean(np.log(np.where(positive, chance, 1 - chance)))

    for name, slope in recurrent.gradients(x, live, positive, weights).items():
        place = tuple(0 for _ in weights[name].shape)
        weights[name][place] += 1e-3
        above = loss()
        weights[name][place] -= 2e-3
        below = loss()
        weights[name][place] += 1e-3
        assert slope[place] == pytest.approx((above - below) / 2e-3, abs=2e-4)


def test_toxicity_of_unseen_texts(spark):
    """The insults are made up for the test."""
    draw = random.Random(5)
    texts = []
    for i in range(600):
        words = sentence(draw, draw.randrange(20, 300)).split()
        if i % 3 == 0:
            words[draw.randrange(len(words))] = draw.choice(["Grobnik!", "vilesnout", "vilesnouts"])
        texts.append(" ".join(words))
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)], "doc_id long, toxic int")
    rows = toxicity.score_toxicity(frame(spark, texts + ODD_TEXTS), labels).collect()
    scores = {r.doc_id: r.score for r in rows}
    assert len(rows) == len(texts + ODD_TEXTS) + 1 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.7) == (i % 3 == 0) for i in range(400, 600)]) > 0.95


def test_languages_of_unseen_texts(spark):
    draw = random.Random(6)
    sounds = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "er"], "cc": ["é", "oux", "mi"]}
    speak = lambda lang, n: " ".join("".join(draw.choices(sounds[lang], k=3)) for _ in range(n))
    names = [draw.choice([*sounds]) for _ in range(120)]
    labelled = spark.createDataFrame([(speak(lang, 80), lang) for lang in names] + [(None, "aa"), ("x", None)], "text string, lang string")
    docs = frame(spark, [speak(lang, 5 + i) for i, lang in enumerate(names)] + [*ODD_TEXTS, "12 .. 34"])
    rows = {r.doc_id: r for r in languages.identify_languages(docs, labelled).collect()}
    assert np.mean([rows[i].lang_pred == lang for i, lang in enumerate(names)]) > 0.95
    assert [rows[len(names) + i].lang_pred for i in (0, 1, 2, 8)] == ["und"] * 4
    assert all(0 <= r.score <= 1 for r in rows.values())


def test_a_language_of_long_texts_only_is_learned(spark):
    draw = random.Random(9)
    speak = lambda sounds, n: " ".join("".join(draw.choices(sounds, k=3)) for _ in range(n))
    short, long = ["ka", "lo", "mi"], ["sch", "ung", "er"]
    labelled = [(speak(short, 80), "aa") for _ in range(20)] + [(speak(long, 2000), "bb") for _ in range(20)]
    samples = languages.sample_texts(spark.createDataFrame(labelled, "text string, lang string"))
    assert samples.keys() == {"aa", "bb"} and max(map(len, samples["bb"])) == languages.MAX_CHARS
    docs = frame(spark, [speak(own, 30) for own in (short, long) * 10])
    rows = languages.identify_languages(docs, spark.createDataFrame(labelled, "text string, lang string")).where("doc_id IS NOT NULL").collect()
    assert all(r.lang_pred == ("aa", "bb")[r.doc_id % 2] for r in rows)


def test_languages_without_letters_are_not_learned(spark):
    labelled = spark.createDataFrame([("", "empty"), ("12 ..", "signs"), ("kalomi lomika", "aa")], "text string, lang string")
    docs = frame(spark, ["kalo mika", "", "éé"])
    assert {r.lang_pred for r in languages.identify_languages(docs, labelled).collect()} == {"aa", "und"}
    assert {r.lang_pred for r in languages.identify_languages(docs, labelled.where("lang <> 'aa'")).collect()} == {"und"}


def test_many_languages_keep_their_automata_small():
    draw = random.Random(3)
    texts = ["".join(draw.choices("abcdefgh ", k=languages.MAX_CHARS)) for _ in range(languages.SAMPLE_TEXTS)]
    few = languages.learn_languages({"a": texts})
    many = languages.learn_languages({str(i): texts for i in range(64)})
    assert sum(parser.table().nbytes for parser in many) < 10 * few[0].table().nbytes


def test_cutting_equals_a_plain_longest_match():
    known, text = "the cat sat on the mat", "that hat on a mat the"
    (parser,) = languages.learn_languages({"en": [known]})
    expected, rest = 0, text
    while rest:
        length = next((n for n in range(len(rest), 0, -1) if rest[:n] in known), 1)
        expected, rest = expected + 1, rest[length:]
    symbols = parser.symbols[languages.letters_only(np.frombuffer(text.encode(), np.uint8))]
    cuts = languages.count_runs(symbols, np.array([0]), np.array([len(text)]), parser.table())
    assert cuts[0] + 1 == expected
