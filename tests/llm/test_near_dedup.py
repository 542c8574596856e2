"""Weighted minwise hashing is unbiased, and the classes equal those of a search through all pairs."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tarifflow.llm.components import connected_components
from tarifflow.llm.near_dedup import bag_min_hash, near_duplicates
from tarifflow.llm.shingles import plain_words, shingle_hashes


def bag(text):
    words = (text or "").lower().split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def brute_classes(docs, least=0.8):
    names = {d: d for d, _ in docs}
    bags = [(d, bag(t)) for d, t in docs]
    for i, (a, x) in enumerate(bags):
        for b, y in bags[:i]:
            if x == y or (x & y).total() >= least * (x | y).total():
                low, high = sorted((names[a], names[b]))
                names = {d: low if c == high else c for d, c in names.items()}
    return names


def test_signatures_estimate_weighted_similarity():
    a, b = "one two three four five " * 9 + "six seven", "one two three four five " * 5 + "six eight nine"
    x, y = bag(a), bag(b)
    rows = bag_min_hash(*shingle_hashes([plain_words(a.encode()), plain_words(b.encode())]), 2, 20_000)
    assert abs((rows[0] == rows[1]).mean() - (x & y).total() / (x | y).total()) < 0.015


def test_classes_equal_brute_force(spark):
    rng = random.Random(3)  # made-up words
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    texts = [None, "", " \n", "Few words", "few  WORDS", "same " * 40, "same " * 41, "same " * 90]
    for _ in range(25):
        base = [word() for _ in range(rng.choice([30, 80, 300]))]
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2, 5])):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    docs = list(enumerate(texts))
    table = spark.createDataFrame([(d, t, 1) for d, t in docs] + [(None, "x", 1)], "doc_id long, text string, class_id int")
    got = near_duplicates(table).collect()
    expected = brute_classes(docs)
    assert {r.doc_id: r.class_id for r in got} == expected
    sizes = Counter(expected.values())
    assert all(r.class_size == sizes[r.class_id] for r in got) and len(got) == len(docs)
    assert near_duplicates(table.where("doc_id < 0")).count() == 0


def test_buckets_of_two_are_compared(spark):
    """A text that shares one bucket with a looser text and others with a close copy is linked with the copy."""
    rng = random.Random(5)  # made-up words
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    # Threes of ids in which the looser text comes first by number and by hash, so it leads both others.
    ids = [r.id for r in spark.range(600).orderBy(F.xxhash64("id")).collect()]
    threes = [three for three in zip(ids[::3], ids[1::3], ids[2::3]) if list(three) == sorted(three)]
    docs, expected = [], {}
    for three in threes:
        base = [word() for _ in range(300)]
        group = []
        for doc_id, changes in zip(three, (20, 5, 0)):
            copy = list(base)
            for place in rng.sample(range(300), changes):
                copy[place] = word()
            group.append((doc_id, " ".join(copy)))
        docs += group
        expected |= brute_classes(group)
    got = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == expected


def test_components(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 99), (100, 100), (None, 5), (100, 99)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 99: 99, 100: 99}
    assert np.unique(list(got.values())).tolist() == [0, 99]
