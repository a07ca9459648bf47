"""Training texts from chat event logs.

A log tells how a conversation came about: messages start, grow by streamed
pieces, are edited, or are thrown away and written again. Events are folded in
order into the messages that were left standing, and those are rendered with
marks around each turn. The loss mask covers the assistant's texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandscore.llm.words import whole_groups

EVENT_COLUMNS = ["conv_id", "seq", "message", "kind", "role", "text"]
CHAT_SCHEMA = "conv_id long, formatted string, loss_spans array<struct<begin: long, end: long>>"
DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

# A backslash after the first character takes the meaning from a control string
# of this or another common template; those that have some get one more.
_CONTROL = r"(?=/?s>|/?INST\]|\||>)"
_PLAIN = re.compile(r"([<\[|]\\*)" + _CONTROL)
_ESCAPED = re.compile(r"([<\[|]\\*)\\" + _CONTROL)
_TURN = re.compile(r"<\|(.*?)\|>\n(.*?)</s>\n", re.DOTALL)


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def fold(events: Iterator[tuple]) -> list[tuple[str, str]]:
    """(role, text) of each message that (message, kind, role, text) events leave, by first event.

    start and delta add to the text, edit replaces it, and regenerate empties it
    for what follows. remove takes the message away. A role holds until another
    is given.
    """
    messages: dict = {}
    for message, kind, role, text in events:
        if kind == "remove":
            messages.pop(message, None)
            continue
        state = messages.setdefault(message, ["", []])
        state[0] = role if role is not None else state[0]
        if kind in ("edit", "regenerate"):
            state[1].clear()
        if text and kind != "regenerate":
            state[1].append(text)
    return [(role, "".join(parts)) for role, parts in messages.values()]


def render(messages: list[tuple[str, str]]) -> tuple[str, list[dict[str, int]]]:
    """The formatted conversation, and where the assistant's texts begin and end in it."""
    parts, spans, at = [], [], 0
    for role, text in messages:
        head, body = f"<|{escape(role)}|>\n", escape(text)
        if role == "assistant":
            spans.append({"begin": at + len(head), "end": at + len(head) + len(body)})
        parts += [head, body, "</s>\n"]
        at += len(head) + len(body) + len("</s>\n")
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The messages that render() was given."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def _render_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, "conv_id"):
        rows, ids, conversations = table.to_pydict(), [], []
        for conv_id, *event in zip(*(rows[c] for c in ("conv_id", "message", "kind", "role", "text"))):
            if not ids or ids[-1] != conv_id:
                ids.append(conv_id)
                conversations.append([])
            conversations[-1].append(event)
        formatted, spans = zip(*(render(fold(events)) for events in conversations))
        spans = pa.array(spans, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])))
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(formatted), spans], ["conv_id", "formatted", "loss_spans"])


def format_conversations(log: DataFrame) -> DataFrame:
    """Fold and render a log with the columns in EVENT_COLUMNS, a row for each conversation.

    Events apply in the order of seq; equal ones in that of message, kind, role
    and text, so that repeated rows give the same result in every run. Null
    texts are empty. Events without a conversation are left out. Whole
    conversations meet in one task, since each becomes one text.
    """
    events = log.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), *EVENT_COLUMNS[1:])
    return events.repartition("conv_id").sortWithinPartitions(*EVENT_COLUMNS).mapInArrow(_render_all, CHAT_SCHEMA)


def _digest_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = []
        for row in batch.to_pylist():
            formatted = row["formatted"]
            messages = parse(formatted)
            turns = "".join(f"{role}\n{text}\n" for role, text in messages)
            loss = "".join(unescape(formatted[span["begin"] : span["end"]]) for span in row["loss_spans"])
            hashes = [sha256(text.encode()).hexdigest() for text in (turns, loss)]
            digests.append((row["conv_id"], len(messages), hashes[0], len(loss), hashes[1], len(formatted)))
        columns = [*zip(*digests)] or [()] * 6
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def chat_digests(chats: DataFrame) -> DataFrame:
    """What formatted conversations say when they are read back.

    Returns conv_id, n_turns, turns_sha256 (of role, line end, text and line end
    of each turn), loss_chars and loss_sha256 (of the text under the loss mask,
    unescaped) and formatted_chars, to compare with the source of a log.
    """
    return chats.mapInArrow(_digest_all, DIGEST_SCHEMA)
