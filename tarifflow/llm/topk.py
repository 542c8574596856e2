"""Exact nearest neighbours by inner product, with bounds from segment means and deviations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarifflow.runtime import output_path, write_table
from tarifflow.sources import read_table

# Vectors in one block, and the number of equal segments at each resolution, coarse to fine.
BLOCK = 1024
RESOLUTIONS = (1, 4, 16)
NOTHING = np.iinfo(np.int64).min
MATCHES = "query_id long, vec_id long, score long"


def quantized(vector: str = "embedding", scale: int = 256) -> Column:
    """Whole-number components ``floor(scale * x)``; null for a vector with a null or non-finite component."""
    values = F.transform(F.col(vector).cast("array<double>"), lambda x: F.floor(x * scale))
    usable = F.forall(F.col(vector).cast("array<double>"),
                      lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable & (F.size(vector) > 0), values)


def segment_sketch(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each vector's segments, scaled so that the inner product of two sketches
    is at least that of the vectors."""
    width = vectors.shape[1]
    starts = np.unique(np.arange(segments) * width // segments)
    sizes = np.diff(np.append(starts, width))
    means = np.add.reduceat(vectors, starts, axis=1) / sizes
    spread = np.add.reduceat((vectors - np.repeat(means, sizes, axis=1)) ** 2, starts, axis=1)
    return np.hstack([means * np.sqrt(sizes), np.sqrt(spread)])


class NearestSoFar:
    """The k best matches of a block of queries, kept while blocks of vectors pass by.

    A vector has to beat a query's k-th best match so far. Upper bounds from segment means and deviations,
    coarse to fine, drop the queries and vectors of a block that no pair needs any more. What survives is
    scored exactly. Bounds and scores are matrix products.
    """

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, k: int):
        self.queries, self.query_ids, self.k = queries, query_ids, k
        self.sketches = [segment_sketch(queries.astype(float), n) for n in RESOLUTIONS]
        self.norm = np.linalg.norm(queries.astype(float), axis=1).max()
        self.row = self.ids = self.score = np.zeros(0, np.int64)
        # Score and id of each query's k-th best match; anything beats the start values.
        self.beat, self.last = np.full(len(queries), NOTHING), np.full(len(queries), NOTHING)

    def survivors(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the queries and vectors that may still form a match."""
        rows, cols = np.arange(len(self.queries)), np.arange(len(vectors))
        if (self.beat == NOTHING).any():
            return rows, cols
        values = vectors.astype(float)
        slack = 1e-9 * (1 + self.norm * np.linalg.norm(values, axis=1).max())
        for segments, sketch in zip(RESOLUTIONS, self.sketches):
            bounds = sketch[rows] @ segment_sketch(values[cols], segments).T
            alive = bounds >= self.beat[rows, None] - slack
            rows, cols = rows[alive.any(axis=1)], cols[alive.any(axis=0)]
            if not len(rows):
                break
        return rows, cols

    def add(self, vectors: np.ndarray, ids: np.ndarray) -> None:
        """Takes a block of vectors."""
        rows, cols = self.survivors(vectors)
        if not len(rows):
            return
        q, v, ids = self.queries[rows], vectors[cols], ids[cols]
        # Sums below 2 ** 53 are exact in floating point, whose products are much faster.
        exact = self.norm * np.linalg.norm(v.astype(float), axis=1).max() < 2 ** 52
        scores = (q.astype(float) @ v.astype(float).T).astype(np.int64) if exact else q @ v.T
        scores[self.query_ids[rows, None] == ids] = NOTHING
        beat = self.beat[rows, None]
        better = (scores > beat) | (scores == beat) & (ids < self.last[rows, None])
        if len(ids) > self.k and better.sum() > 2 * self.k * len(rows):
            better &= scores >= np.partition(scores, -self.k, axis=1)[:, -self.k, None]
        row, col = np.nonzero(better)
        self._keep(np.append(self.row, rows[row]), np.append(self.ids, ids[col]), np.append(self.score, scores[row, col]))

    def _keep(self, row: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        order = np.lexsort((ids, -score, row))
        row, ids, score = row[order], ids[order], score[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        self.row, self.ids, self.score = (x[rank < self.k] for x in (row, ids, score))
        full = rank == self.k - 1
        self.beat[row[full]], self.last[row[full]] = score[full], ids[full]

    def matches(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (self.query_ids[self.row], self.ids, self.score)],
                                          names=["query_id", "vec_id", "score"])


def _blocks(vectors: DataFrame) -> DataFrame:
    """Rows of up to ``BLOCK`` vectors of one dimension: their ids and their components, as int64 bytes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lists = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1)
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
            values = lists.flatten().to_numpy(zero_copy_only=False)
            starts = np.cumsum(sizes) - sizes
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                for part in (own[i:i + BLOCK] for i in range(0, len(own), BLOCK)):
                    yield pa.RecordBatch.from_pydict({
                        "size": pa.array([size], pa.int32()), "ids": [ids[part].tobytes()],
                        "components": [values[starts[part][:, None] + np.arange(size)].tobytes()]})

    return vectors.mapInArrow(pack, "size int, ids binary, components binary")


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """Each query's k vectors of highest inner product, equal scores by smaller id.

    Both tables have ``vec_id`` and ``components`` (array of long). A query's own id is no match. Rows
    with a null id or vector take no part, vectors only meet queries of the same dimension, and a query
    with fewer than k candidates gets them all. Repeated rows are candidates of their own, but one query.

    Vectors travel in blocks, dealt out to shards. Every block of queries visits every shard, which passes
    on k matches per query.
    """
    spark = vectors.sparkSession
    usable = "vec_id IS NOT NULL AND components IS NOT NULL"
    columns = [F.col("vec_id").cast("long"), "components"]
    path = output_path(spark, "vector-blocks")
    write_table(_blocks(vectors.where(usable).select(*columns)), path)
    stored = spark.read.parquet(path)
    shards = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    stored = stored.withColumn("shard", F.pmod(F.xxhash64("ids"), F.lit(shards)).cast("int"))
    asked = _blocks(queries.where(usable).select(*columns).distinct()).select(
        "size", F.monotonically_increasing_id().alias("visitor"), F.col("ids").alias("query_ids"),
        F.col("components").alias("query_components"),
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, nearest = None, None
        for batch in batches:
            for shard, visitor, size, query_ids, q, ids, v in zip(*batch.columns):
                visit = shard.as_py(), visitor.as_py()
                width = size.as_py()
                if visit != current:
                    if nearest:
                        yield nearest.matches()
                    current, nearest = visit, NearestSoFar(np.frombuffer(q.as_buffer(), np.int64).reshape(-1, width),
                                                           np.frombuffer(query_ids.as_buffer(), np.int64), k)
                nearest.add(np.frombuffer(v.as_buffer(), np.int64).reshape(-1, width), np.frombuffer(ids.as_buffer(), np.int64))
        if nearest:
            yield nearest.matches()

    # Merged, for Spark plans a broadcast by the size of the queries before they are copied to every shard.
    matches = (asked.join(stored.hint("merge"), ["shard", "size"])
               .select("shard", "visitor", "size", "query_ids", "query_components", "ids", "components")
               .mapInArrow(match, MATCHES))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (matches.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, by inner product of whole-number components."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", quantized().alias("components"))
    return top_k(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)
