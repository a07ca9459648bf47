"""Byte-level BPE: texts to token ids and back, as a file of token ranks defines them.

Merging the pair of least rank again and again gives one cut of a text, and a cut
is that one exactly when merging leaves every two neighbours of it as they are. So
no merge runs over the text. An Aho-Corasick automaton finds the longest token at
each byte; from left to right a token is taken if it can stand after the one
before, else the next shorter one, and where none can, the one before is given up.
No place of the text is given up twice, so the time grows with its length.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandscore.llm.scratch import read_table

# The split pattern of the vocabulary files: contractions, words, numbers, signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MULTILINGUAL = "byte_bpe_multi_50k.tiktoken"
# Entries that a worker remembers of words, and of pairs of tokens.
REMEMBERED = 1 << 18
# Ids that are decoded at once.
PART_IDS = 1 << 18
# Long texts are split this many characters at a time.
PART_CHARS = 1 << 20
_WORD_END = regex.compile(r"(?<=\S)\s")


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file: a line for each, of its bytes in base 64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Memory(dict):
    """Results by argument, forgotten all at once when there are too many."""

    def __init__(self, function: Callable):
        super().__init__()
        self.function = function

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.clear()
        self[key] = value = self.function(key)
        return value


class Encoder:
    """Token ids of texts. Bytes are written as the Latin-1 characters of the same number."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.split = regex.compile(pattern).findall
        self.tokens = ahocorasick.Automaton()
        for token in self.ranks:
            self.tokens.add_word(token, token)
        self.tokens.make_automaton()
        self.halves = Memory(self._halves)
        self.stays = Memory(self._stays)
        self.shorter = Memory(self._shorter)
        self.known = Memory(self._encode_piece)

    def merge(self, text: str, left: int = 1) -> list[str]:
        """Tokens of a short text by the definition: merge the first pair of least rank while there is one.

        Stops when no more than `left` tokens are left.
        """
        parts = list(text)
        while len(parts) > left:
            pairs = [self.ranks.get(a + b, len(self.ranks)) for a, b in zip(parts, parts[1:])]
            least = min(pairs)
            if least == len(self.ranks):
                break
            i = pairs.index(least)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _halves(self, token: str) -> list[str]:
        """The two tokens whose merge makes a token; itself if it is a byte, more if merging never makes it."""
        return self.merge(token, 2)

    def _stays(self, pair: tuple[str, str]) -> bool:
        """Whether merging leaves two neighbours as they are; the first is empty at the start.

        Goes back from the latest merge to the bytes at the border. The two would
        have been joined if a token across the border came before the next merge
        of either side; of equal ranks the left pair comes first.
        """
        left, right = pair
        if len(self.halves[right]) > 2 or not left:
            return len(self.halves[right]) <= 2
        before = len(self.ranks)
        while self.ranks.get(left + right, before) >= before:
            made = [self.ranks[token] if len(token) > 1 else -1 for token in (left, right)]
            if max(made) < 0:
                return True
            if made[0] > made[1]:
                before, left = made[0], self.halves[left][1]
            else:
                before, right = made[1] + 1, self.halves[right][0]
        return False

    def _shorter(self, token: str) -> str | None:
        """The longest token that begins the given one."""
        return next((token[:n] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ranks), None)

    def cut(self, text: str) -> list[str]:
        """The tokens that merging would give, found from the longest ones by going back."""
        longest = [""] * len(text)
        for last, token in self.tokens.iter(text):
            longest[last + 1 - len(token)] = token
        taken, at, given_up = [""], 0, bytearray(len(text) + 1)
        token = longest[0] if text else None
        while at < len(text):
            if token is None:
                given_up[at] = True
                token = taken.pop()
                at -= len(token)
            elif not given_up[at + len(token)] and self.stays[taken[-1], token]:
                taken.append(token)
                at += len(token)
                token = longest[at] if at < len(text) else None
                continue
            token = self.shorter[token]
        return taken[1:]

    def _encode_piece(self, piece: str) -> list[int]:
        text = piece.encode().decode("latin-1")
        whole = self.ranks.get(text)
        return [whole] if whole is not None else [self.ranks[token] for token in self.cut(text)]

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, split by the pattern. A part ends where a word does, as a match would."""
        found, begin = [], 0
        while begin < len(text):
            border = _WORD_END.search(text, begin + PART_CHARS) if len(text) > begin + PART_CHARS else None
            end = border.start() if border else len(text)
            pieces = self.split(text[begin:end])
            found.append(np.fromiter(chain.from_iterable(map(self.known.__getitem__, pieces)), np.int32))
            begin = end
        return np.concatenate(found) if found else np.zeros(0, np.int32)


def encode_texts(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> Callable[[Column], Column]:
    """A function from a text column to an array column of token ids; null is taken as empty."""

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(ranks, pattern)
        for batch in batches:
            rows = [encoder.encode(text.as_py() or "") for text in batch]
            ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
            yield pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *rows]))

    return ids


def decode_ids(ranks: dict[bytes, int]) -> Callable[[Column], Column]:
    """A function from an array column of token ids to the bytes they stand for; null is taken as empty."""

    @F.arrow_udf("binary")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        length = np.zeros(max(ranks.values()) + 1, np.int64)
        length[list(ranks.values())] = [*map(len, ranks)]
        start = np.cumsum(length) - length
        letters = np.frombuffer(b"".join(sorted(ranks, key=ranks.get)), np.uint8)
        for batch in batches:
            ids, found = batch.flatten().to_numpy(zero_copy_only=False), [letters[:0]]
            for part in np.split(ids, range(PART_IDS, len(ids), PART_IDS)):
                size = length[part]
                found.append(letters[np.repeat(start[part] - np.cumsum(size) + size, size) + np.arange(size.sum())])
            rows = np.cumsum([0, *batch.value_lengths().fill_null(0).to_numpy()])
            ends = np.append(0, np.cumsum(length[ids]))[rows].astype(np.int32)
            yield pa.Array.from_buffers(pa.binary(), len(batch), [None, *map(pa.py_buffer, (ends, np.concatenate(found)))])

    return text


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, ids) for every row of docs, repeated ids and null ones included; empty texts have no ids."""
    return docs.select(F.col(id_column).cast("long").alias("doc_id"), encode_texts(ranks)(F.col(text_column)).alias("ids"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents and decode them again; returns digests of both to compare with other tools.

    tokenizer_dir holds the rank file; by default it is named by TOKENIZER_DIR.
    """
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MULTILINGUAL))
    encoded = encode_documents(read_table(spark, data_dir, "documents"), ranks)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode_ids(ranks)(F.col("ids")), 256).alias("decoded_sha256"),
    )
