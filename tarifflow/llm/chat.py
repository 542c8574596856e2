"""Chat logs folded into final conversations and rendered as training text with a loss mask."""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One turn is START role TEXT text END. Texts never hold "<|": one backslash more is written between.
START, TEXT, END = "<|start|>", "<|text|>", "<|end|>\n"
_TURN = re.compile(re.escape(START) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END), re.DOTALL)
ROWS = 512
FORMATTED = "conv_id long, formatted string, loss_spans array<struct<start: long, stop: long>>"


def escape(text: str) -> str:
    """Text in which nothing reads as a control string; :func:`unescape` gives the text back."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def fold(messages: list[list], kind: str | None, turn: int | None, role: str, text: str) -> None:
    """Applies one event to the messages ``[turn, role, text parts]`` so far."""
    at = next((i for i in range(len(messages) - 1, -1, -1) if messages[i][0] == turn), None)
    if kind in (None, "message") or at is None:
        messages.append([turn, role, [text]])
    elif kind == "delta":
        messages[at][2].append(text)
    elif kind == "edit":
        messages[at][2] = [text]
    elif kind == "regenerate":
        messages[at][2] = [text]
        del messages[at + 1:]
    else:
        raise ValueError(f"unknown event kind {kind!r}")


def render(messages: list[list]) -> tuple[str, list[dict]]:
    """The formatted conversation, and the places of the assistant's texts in it."""
    parts, spans, length = [], [], 0
    for _, role, texts in messages:
        head, text = START + escape(role) + TEXT, escape("".join(texts))
        if role == "assistant":
            spans.append({"start": length + len(head), "stop": length + len(head) + len(text)})
        parts += [head, text, END]
        length += len(head) + len(text) + len(END)
    return "".join(parts), spans


def format_conversations(events: DataFrame) -> DataFrame:
    """Rebuilds every conversation from its event log and renders it.

    ``events`` has ``conv_id``, ``seq`` (order in the log), ``kind``, ``turn``, ``role`` and ``text``. A
    ``message`` (or null kind) adds a message; a ``delta`` adds text to the latest message of its turn; an
    ``edit`` replaces that message's text; a ``regenerate`` does too and drops what came after it. An
    event on a turn not seen before adds it.

    Gives per conversation the text, and as ``loss_spans`` the character ranges of the assistant's texts.
    The log is dealt out by conversation and sorted by Spark, so a task holds one conversation and a
    batch of events at a time. Events with equal ``seq`` are taken by turn, role and text, nulls first; a
    repeated ``message`` row is a message of its own; null roles and texts are empty; rows with a null
    ``conv_id`` form one conversation; an empty log gives no rows.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()), ("loss_spans", pa.list_(
        pa.struct([("start", pa.int64()), ("stop", pa.int64())])))])

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        messages: list[list] = []
        current: int | None = None

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        for batch in batches:
            for conv_id, kind, turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if messages and conv_id != current:
                    done.append((current, *render(messages)))
                    messages = []
                    if len(done) == ROWS:
                        yield batch_of(done)
                        done = []
                current = conv_id
                fold(messages, kind, turn, role or "", text or "")
        if messages:
            done.append((current, *render(messages)))
        if done:
            yield batch_of(done)

    order = ["conv_id", "seq", "turn", "role", "text"]
    return (events.select(F.col("conv_id").cast("long"), "seq", "kind", F.col("turn").cast("long"), "role", "text")
            .repartition("conv_id").sortWithinPartitions(*order)
            .select("conv_id", "kind", "turn", "role", "text").mapInArrow(rebuild, FORMATTED))


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What reading each formatted conversation back gives: turn count, lengths and digests.

    ``turns_sha256`` covers role, newline, text and newline of each turn, ``loss_sha256`` all text under
    the loss mask.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
                turns = read_turns(text)
                learned = "".join(unescape(text[s["start"]:s["stop"]]) for s in spans)
                rows.append((conv_id, len(turns), sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                             len(learned), sha256(learned.encode()).hexdigest(), len(text)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=names)

    return formatted.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                        "loss_sha256 string, formatted_chars long")


def digest_conversation_table(conversations: DataFrame) -> DataFrame:
    """Formats a table of finished turns (``conv_id, turn, role, text``) and reads the result back."""
    events = conversations.select("conv_id", F.col("turn").alias("seq"), F.lit("message").alias("kind"),
                                  "turn", "role", "text")
    return conversation_digests(format_conversations(events))
