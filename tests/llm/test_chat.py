"""Conversations are rebuilt from event logs, rendered and read back without loss."""

from __future__ import annotations

from hashlib import sha256

from hypothesis import given
from hypothesis import strategies as st

from tarifflow.llm.chat import digest_conversation_table, escape, format_conversations, read_turns, render, unescape

EVENTS = "conv_id long, seq long, kind string, turn long, role string, text string, formatted string"


@given(st.text("<|\\a\n>"), st.text("<|\\a\n>"))
def test_any_text_survives(role, text):
    assert unescape(escape(text)) == text
    assert read_turns(render([[0, role, [text]], [1, text, [role]]])[0]) == [(role, text), (text, role)]


def test_events_fold_into_final_messages(spark):
    # A made-up log: an answer streamed in pieces, an edited question, and a regenerated answer.
    log = [(1, 0, "message", 0, "user", "Hullo"), (1, 2, "delta", 1, "assistant", " there"),
           (1, 1, "delta", 1, "assistant", "Hi"), (1, 3, "edit", 0, "user", "Hello <|end|>\n"),
           (1, 4, "message", 2, "user", "gone"), (1, 5, "regenerate", 1, "assistant", ""),
           (1, 6, "delta", 1, "assistant", "Good day"), (2, 0, "message", None, None, None), (None, 0, None, 0, "user", "x")]
    got = {r.conv_id: r for r in format_conversations(spark.createDataFrame([(*e, "") for e in log], EVENTS)).collect()}
    assert read_turns(got[1].formatted) == [("user", "Hello <|end|>\n"), ("assistant", "Good day")]
    assert [got[1].formatted[s.start:s.stop] for s in got[1].loss_spans] == ["Good day"]
    assert read_turns(got[2].formatted) == [("", "")]
    assert read_turns(got[None].formatted) == [("user", "x")]
    assert format_conversations(spark.createDataFrame([], EVENTS)).count() == 0


def test_digests_of_the_turn_table(spark, sf0001):
    table = spark.read.parquet(f"{sf0001}/conversations.parquet")
    table = table.union(table.where("conv_id = 3"))  # repeated rows are turns of their own
    turns: dict[int, list] = {}
    for r in sorted(table.collect(), key=lambda r: (r.conv_id, r.turn, r.role, r.text)):
        turns.setdefault(r.conv_id, []).append((r.role, r.text))
    got = {r.conv_id: r for r in digest_conversation_table(table).collect()}
    assert got.keys() == turns.keys()
    for conv_id, own in turns.items():
        said = "".join(t for role, t in own if role == "assistant")
        r = got[conv_id]
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (len(own), len(said), sha256(said.encode()).hexdigest())
        assert r.turns_sha256 == sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
