"""Byte-level BPE against the tiktoken library and exact round trips."""

import os
import random

import pytest
import tiktoken

from demandscore.llm import byte_bpe

RANKS = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.MULTILINGUAL))
PEER = tiktoken.Encoding("peer", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={})
ENCODER = byte_bpe.Encoder(RANKS)

# Invented texts, some with white space and signs of many kinds.
TEXTS = [
    "", " ", "\n\n  x \t\r\n", "don't we'll I'd 'S it's''", "Straße über élève naïve", "12345 6 7890,12", "<|endoftext|>",
    "日本語の文章です。", "👩‍👩‍👧 🇮🇳 é e\u0301", "a" * 3000, "ab" * 999 + " " * 500 + "x", "\x00\x1c\x85\u2028 \u3000y", "----====####" * 40,
]


def noise(draw: random.Random) -> str:
    letters = draw.choice(["ab", "aeiou nst", "the ing\n", "éèüß ox", "日本 語a", "().,;  \t", "0123 x", "\U0001f600\U0001f601 \u200d"])
    return "".join(draw.choices(letters, k=draw.randrange(1, 80)))


def test_ids_equal_those_of_tiktoken():
    draw = random.Random(1)
    for text in TEXTS + [noise(draw) for _ in range(4000)]:
        assert ENCODER.encode(text).tolist() == PEER.encode_ordinary(text), repr(text)


def test_cutting_equals_merging_for_pieces_that_are_no_token():
    draw = random.Random(2)
    for _ in range(3000):
        piece = noise(draw).encode().decode("latin-1")
        assert ENCODER.cut(piece) == ENCODER.merge(piece), repr(piece)


def test_long_texts_are_split_where_a_word_ends(monkeypatch):
    draw = random.Random(3)
    monkeypatch.setattr(byte_bpe, "PART_CHARS", 7)
    for text in TEXTS + [noise(draw) + " " + noise(draw) for _ in range(1000)]:
        assert ENCODER.encode(text).tolist() == PEER.encode_ordinary(text), repr(text)


def test_memory_forgets_and_goes_on(monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 3)
    encoder = byte_bpe.Encoder(RANKS)
    text = "never seen words like zorvanda and quilimbu come again, zorvanda"
    assert encoder.encode(text).tolist() == PEER.encode_ordinary(text)
    assert len(encoder.known) <= 3


@pytest.mark.parametrize("rows", [[], [(i, text, [0]) for i, text in enumerate(TEXTS)] + [(None, None, None), (0, "tie", None), (0, "tie", None)]])
def test_documents_come_back_whole(spark, rows):
    """The column ids of the input is not that of the result; null texts have no ids."""
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids array<int>")
    encoded = byte_bpe.encode_documents(docs, RANKS)
    back = encoded.select("doc_id", byte_bpe.decode_ids(RANKS)("ids").alias("text")).collect()
    key = lambda row: (row[0] is None, row)
    assert sorted(((r.doc_id, bytes(r.text).decode()) for r in back), key=key) == sorted(((i, text or "") for i, text, _ in rows), key=key)
