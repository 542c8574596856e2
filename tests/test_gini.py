"""Gini indices against plain Python."""

import random

from tarifflow.operators.ordered import gini_indices


def test_gini_indices_of_groups_match_the_sum_over_sorted_rows(spark):
    draw = random.Random(5)
    rows = [(i, draw.choice("ab"), draw.choice([0.0, 0.0, 9.0 * draw.random()]), draw.choice([0.0, 1.0, 2.0]),
             round(draw.random(), 1), draw.random()) for i in range(3000)]
    df = spark.createDataFrame(rows, "k bigint, g string, y double, b double, p double, w double").repartition(7)
    found = {r["g"]: r for r in gini_indices(df, "y", "b", "p", "k", {"plain": None, "weighted": "w"}, ["g"]).collect()}
    for g in "ab":
        own = sorted((r for r in rows if r[1] == g), key=lambda r: (r[3] == 0, r[4] / r[3] if r[3] else 0, r[0]))
        assert found[g]["policies"] == len(own)
        for name in ("plain", "weighted"):
            area = loss = base = 0.0
            for _, _, y, b, _, w in own:
                y, b = (y * w, b * w) if name == "weighted" else (y, b)
                area, loss, base = area + (2 * loss + y) * b, loss + y, base + b
            assert abs(found[g][name] - (1 - area / loss / base)) < 1e-9
