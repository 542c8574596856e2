"""The nearest vectors equal those of a search through all pairs."""

from __future__ import annotations

import numpy as np

from tarifflow.llm.topk import NearestSoFar, nearest_embeddings, quantized, segment_sketch, top_k


def brute(queries, vectors, k):
    out = []
    for q, x in queries:
        best = sorted((-int(np.dot(x, y)), v) for v, y in vectors if v != q and len(x) == len(y))[:k]
        out += [(q, i + 1, v, -s) for i, (s, v) in enumerate(best)]
    return sorted(out)


def test_bounds_hold_and_blocks_are_exact():
    rng = np.random.default_rng(1)
    v = rng.integers(-300, 300, (200, 13))
    v[50:120] = v[3]
    for segments in (1, 4, 16):
        a = segment_sketch(v.astype(float), segments)
        assert (a @ a.T >= v @ v.T - 1e-6).all()
    expected = sorted((q, i, s) for q, _, i, s in brute(list(enumerate(v[:9])), list(enumerate(v)), 5))
    for scale in (1, 10 ** 6):  # the larger sums are beyond the whole numbers of floating point
        for order in (np.arange(200), rng.permutation(200)):
            nearest = NearestSoFar(v[:9] * scale, np.arange(9), 5)
            for ids in np.array_split(order, 7):
                nearest.add(v[ids] * scale, ids)
            got = zip(*(c.to_pylist() for c in nearest.matches().columns))
            assert sorted((q, i, s // scale ** 2) for q, i, s in got) == expected


def test_bounds_drop_what_cannot_match():
    rng = np.random.default_rng(2)
    near, far = rng.integers(200, 300, (50, 64)), rng.integers(-300, -200, (50, 64))
    nearest = NearestSoFar(near[:3], np.arange(3), 5)
    nearest.add(near, np.arange(50))
    assert [len(x) for x in nearest.survivors(far)] == [0, 0]


def test_whole_table(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding").collect()
    vectors = [(r.vec_id, np.floor(256 * np.array(r.embedding, float)).astype(int)) for r in rows]
    expected = brute([x for x in vectors if x[0] % 50 == 0], vectors, 5)
    assert sorted(map(tuple, nearest_embeddings(spark, sf001).collect())) == expected


def test_odd_rows(spark):
    rows = [(0, [1.0, 2.0]), (1, [1.0, 2.0]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]),
            (5, [float("inf"), 1.0]), (6, []), (7, [1.0]), (8, [-1.0, 0.0]), (8, [-1.0, 0.0]), (None, [9.0, 9.0])]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, score int")
    vectors = table.select("vec_id", quantized(scale=1).alias("components"))
    got = top_k(vectors.where("vec_id = 0"), vectors, k=5)
    expected = [(0, 1, 1, 5), (0, 2, 8, -1), (0, 3, 8, -1)]
    assert sorted(map(tuple, got.collect())) == expected
    twice = vectors.where("vec_id = 0").union(vectors.where("vec_id = 0"))
    assert sorted(map(tuple, top_k(twice, vectors, k=5).collect())) == expected
    assert top_k(vectors.where("vec_id > 99"), vectors).count() == top_k(vectors, vectors.where("vec_id > 99")).count() == 0


def test_copied_queries_are_not_broadcast(spark):
    """Queries are few before, but many after they are copied to every shard."""
    rng = np.random.default_rng(3)
    rows = [(i, rng.integers(-9, 9, 8).tolist()) for i in range(500)]
    vectors = spark.createDataFrame(rows, "vec_id long, components array<long>")
    found = top_k(vectors.where("vec_id % 50 = 0"), vectors)
    assert len(found.collect()) == 50
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
