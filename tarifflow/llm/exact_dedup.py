"""Exact deduplication against a persistent index of text digests."""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow.runtime import output_path, write_table
from tarifflow.sources import read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"

# What deduplicated_documents returns, as DuckDB states it.
DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, text_sha256
FROM texts
WINDOW same AS (PARTITION BY text_sha256)
"""


def text_digest(text: str = "text") -> Column:
    """SHA-256 of a text whose runs of white space are each replaced by one blank; null counts as empty."""
    plain = F.regexp_replace(F.coalesce(F.col(text).cast("string"), F.lit("")), WHITE_SPACE, " ")
    return F.unhex(F.sha2(plain, 256))


class DigestIndex:
    """The digests of all texts seen so far, in a Parquet table bucketed and sorted by digest.

    The table lies at ``path``, where a later session opens it with the same number of buckets. Each
    row holds a digest and ``keep_id``, the id of the document that keeps its text.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark = spark
        self.buckets = buckets
        self.path = path
        self.name = f"digest_index_{zlib.crc32(path.encode()):08x}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} (digest BINARY, keep_id BIGINT) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")

    def add(self, docs: DataFrame) -> DataFrame:
        """Appends the new texts of ``docs`` to the index and says what becomes of every document.

        Gives one row per input row: ``doc_id``, ``digest``, ``keep_id`` (the document that keeps the
        text: the one in the index, or else the smallest id of this batch), ``group_size`` (rows of this
        batch with the text) and ``kept``. Null and empty texts are equal. A repeated id keeps its text
        once per row; a null id keeps a text only if no other id has it. An empty batch adds nothing.
        """
        digests = docs.select(F.col("doc_id").cast("long"), text_digest().alias("digest"))
        path = output_path(self.spark, "text-digests")
        write_table(digests, path)
        digests = self.spark.read.parquet(path)
        groups = digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("group_size"))
        new = groups.join(self.spark.table(self.name).hint("merge"), "digest", "left_anti")
        (new.select("digest", F.col("first_id").alias("keep_id")).repartition(self.buckets, "digest")
         .write.mode("append").format("parquet").option("path", self.path)
         .bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.name))
        # Groups of one text may be large, so both sides are shuffled here, where Spark can split them.
        sized = output_path(self.spark, "text-groups")
        write_table(groups.join(self.spark.table(self.name).hint("merge"), "digest"), sized)
        kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
        return digests.join(self.spark.read.parquet(sized), "digest").select(
            "doc_id", "digest", "keep_id", "group_size", kept.alias("kept"))


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which one keeps its text, starting from an empty index."""
    index = DigestIndex(spark, output_path(spark, "digest-index"))
    return index.add(read_table(spark, data_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
