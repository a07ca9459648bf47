"""The whole pipeline on invented documents whose ids are missing, repeated or shared by different texts."""

import random
import tempfile

import corpus_pipeline


def test_each_row_is_judged_by_its_own_text(spark):
    draw = random.Random(7)
    text = lambda n=60: " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(n))
    item, one_word = text(30), "abcab"
    kept = [(i, text()) for i in range(40)] + [(None, text()), (None, text()), (50, f"{text()} {one_word} {text()}")]
    gone = [(None, "too short"), (3, "too short as well"), (None, f"{text()} {item}"), (4, f"{item} {text()}"), (51, kept[5][1]), (6, None)]
    docs = [(i, t, "en", "s", len(t or "")) for i, t in kept + gone]
    data_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = {
        "documents": (docs, "doc_id long, text string, lang string, source string, n_chars long"),
        "benchmark": ([(1, item), (2, one_word), (3, None)], "item_id long, text string"),
        "labels": ([(i, 1, 0) for i in range(0, 40, 2)], "doc_id long, quality int, toxic int"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{data_dir}/{name}.parquet")
    out = corpus_pipeline.run(spark, data_dir).collect()
    assert {(r.doc_id, r.text) for r in out} == set(kept)
    assert all(r.shard is not None for r in out) and len(kept) < len(out) < 2 * len(kept)
