"""Connected components of a graph that no single machine needs to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarifflow.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id connected with it) of every end of the edges ``a, b``.

    Every round takes the smallest label among a node's neighbours, then the label of that label, so
    the number of rounds grows with the logarithm of the longest path. Repeated edges and loops do no
    harm; an edge with a null end is left out.
    """
    edges = edges.where("a IS NOT NULL AND b IS NOT NULL")
    both = stored(edges.select("a", "b").union(edges.select("b", "a")), "edges")
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.least("a", F.min("b")).alias("component")), "labels")
    while True:
        near = (both.join(labels, F.col("b") == F.col("id")).groupBy(F.col("a").alias("id"))
                .agg(F.min("component").alias("near")))
        lower = stored(labels.join(near, "id").select(
            "id", F.least("component", "near").alias("label"), F.col("component").alias("before")), "labels")
        jump = lower.select(F.col("id").alias("label"), F.col("label").alias("component"))
        joined = stored(lower.join(jump, "label").select("id", "component", "before"), "labels")
        labels = joined.select("id", "component")
        if joined.where("component <> before").isEmpty():
            return labels
