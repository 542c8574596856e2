"""Exact deduplication equals the SQL statement of it, and the index remembers earlier batches."""

from __future__ import annotations

import duckdb
from pyspark.sql import functions as F

from tarifflow.llm.exact_dedup import DUPLICATES_SQL, DigestIndex, deduplicated_documents
from tarifflow.runtime import output_path

DOCS = "doc_id long, text string, digest string"


def test_equals_the_sql_statement(spark, sf001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{sf001}/documents.parquet')")
    expected = sorted(con.execute(DUPLICATES_SQL).fetchall())
    got = deduplicated_documents(spark, sf001)
    assert sorted(map(tuple, got.select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect())) == expected


def test_later_batches_and_odd_rows(spark):
    path = output_path(spark, "index")
    index = DigestIndex(spark, path, buckets=4)
    first = spark.createDataFrame([(5, "a  b", "x"), (3, "a\tb", None), (9, None, "x"), (8, "", "x"), (None, "c", "x"),
                                   (7, " a b", "x"), (1, "z" * 100_000, "x"), (1, "z" * 100_000, "x")], DOCS)
    got = sorted((r.doc_id or -1, r.keep_id, r.group_size, r.kept) for r in index.add(first).collect())
    assert got == [(-1, None, 1, True), (1, 1, 2, True), (1, 1, 2, True), (3, 3, 2, True), (5, 3, 2, False),
                   (7, 7, 1, True), (8, 8, 2, True), (9, 8, 2, False)]
    again = DigestIndex(spark, path, buckets=4)
    second = spark.createDataFrame([(2, "a b", "x"), (4, "new", "x")], DOCS)
    assert {(r.doc_id, r.keep_id, r.kept) for r in again.add(second).collect()} == {(2, 3, False), (4, 4, True)}
    assert again.add(first.where(F.lit(False))).count() == 0
    assert spark.table(again.name).count() == 6
