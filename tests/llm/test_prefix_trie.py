"""The prefix trie equals one built turn by turn."""

from __future__ import annotations

import random
from hashlib import sha256

from tarifflow.llm.prefix_trie import numbered_turns, shared_prefixes

TURNS = "conv_id long, turn long, role string, text string, node string"


def brute_force(conversations):
    """Rows of the trie over ``{conv_id: [(role, text), ...]}``."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        childless = [n for n in below if not any(m[:-1] == n for m in members if m)]
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                     sum(len(m) == len(node) + 1 for m in below), len(childless),
                     sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n), sha256(ends.encode()).hexdigest()))
    return sorted(rows)


def test_equals_brute_force(spark):
    # Made-up chats over a small set of turns, so that many share their start; some are longer than two blocks.
    draw = random.Random(3)
    said = [("user", "a b"), ("user", "ab"), ("assistant", "a b"), ("user", ""), ("", "one two  three")]
    conversations = {c * 3 % 101: [draw.choice(said[:draw.choice([1, 1, 2, 5])]) for _ in range(draw.choice([0, 1, 2, 3, 9, 20]))]
                     for c in range(90)}
    conversations |= {7000 + i: [said[0]] * 30 for i in range(20)}
    rows = [(c, i - 1 if i else None, role or None, text or None, "x")
            for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    turns = numbered_turns(spark.createDataFrame(rows, TURNS))
    every = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert sorted(tuple(r) for r in shared_prefixes(turns, every).collect()) == brute_force(conversations)


def test_odd_tables(spark):
    empty = spark.createDataFrame([], TURNS)
    assert shared_prefixes(numbered_turns(empty)).count() == 0
    rows = [(1, None, "user", "x", ""), (1, None, "user", "x", ""), (None, 0, "user", "x", ""), (2, 0, None, None, "")]
    got = shared_prefixes(numbered_turns(spark.createDataFrame(rows, TURNS))).collect()
    assert sorted(tuple(r) for r in got) == brute_force({1: [("user", "x")] * 2, 2: [("", "")]})
