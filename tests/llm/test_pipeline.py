"""The pipeline drops copies and what is no text, masks secrets, and keeps every clean document."""

from __future__ import annotations

import re

import corpus_pipeline


def test_each_stage_on_the_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, sf001), "stage")
        assert docs.columns == columns
        kept[name] = docs.count()
    assert kept["language"] == 1000
    rows = docs.collect()
    assert kept["language"] > kept["exact copies"] > kept["near copies"] == kept["secrets"] == len({r.doc_id for r in rows})
    assert not any(re.search(r"[0-9a-f]{40}", r.text, re.I) for r in rows) and all(r.n_chars == len(r.text) for r in rows)


def test_odd_rows_and_empty_table(spark, sf001, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    text = "the thing that was in the house of the other one and then some more of it"
    rows = [(1, text, "en", None, None), (2, text + " ", None, "s", 5), (3, None, None, None, None), (4, "", "en", "s", 0),
            (5, "?!", "de", "s", 2), (6, "das ist ein haus und der hund ist nicht da", "de", "s", 9)]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {1, 6}
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0


def test_no_text_is_lost_to_a_shared_id(spark, tmp_path):
    """Made-up rows with repeated ids; extra columns are named like what the language stage adds."""
    rows = [(0, "b b", 1), (1, "a a", 1), (1, "b  b", 1), (1, "a a", 1), (2, "c c", 1), (2, "c c", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    kept = corpus_pipeline.without_copies(spark, docs, str(tmp_path))
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(0, "b b"), (1, "a a"), (2, "c c")]
    text = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(0, text, 1), (1, text + " more", 1), (2, text + " less", 1), (2, "quite another text", 1)], docs.schema)
    kept = corpus_pipeline.without_near_copies(spark, docs, str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 2]


def test_extra_columns_may_have_any_name(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").selectExpr("*", "1 AS score", "'x' AS lang_pred", "true AS rejected")
    kept = corpus_pipeline.known_languages(spark, docs, sf0001)
    assert kept.columns == docs.columns and 0 < kept.count() <= docs.count() and kept.where("score <> 1").count() == 0
