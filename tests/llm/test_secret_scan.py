"""The forest tells secrets from lookalikes, on held-out findings and in documents."""

from __future__ import annotations

import re

import pytest

from tarifflow.llm.secret_scan import (candidates, describe, find_secrets, mask_secrets, secrets, secrets_in_documents,
                                       starter_findings, starter_forest)


@pytest.fixture(scope="module")
def forest(spark):
    return starter_forest(spark)


def test_held_out_accuracy(forest):
    rows = starter_findings(1500, seed=99)
    right = [(forest.share(describe(b, v, a)) >= 0.5) == secret for b, v, a, secret in rows]
    assert sum(right) / len(right) > 0.97


def test_documents(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    planted = {(d, m.start(1)) for d, t in texts.items() for m in re.finditer(r'token = "([0-9a-f]{40})"', t, re.I)}
    found = {(r.doc_id, r.start): texts[r.doc_id][r.start:r.start + r.length] for r in secrets_in_documents(spark, sf001).collect()}
    assert planted and planted == found.keys(), {k: v for k, v in found.items() if k not in planted}


def test_masking_and_odd_rows(spark, forest):
    key = "a1B2c3D4" * 5  # made up for the test
    texts = [None, "", f'api_key = "{key}" and so on', "x " * 300_000 + f'token="{key}"', "y" * 100_000]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate([*texts, texts[2]])], "doc_id long, text string, score string")
    assert sorted((r.doc_id, r.start, r.length) for r in find_secrets(docs, forest).collect()) == [
        (2, 11, 40), (3, 600_007, 40), (5, 11, 40)]
    got = mask_secrets(docs, forest).orderBy("doc_id").collect()
    assert [r.text for r in got] == [t and t.replace(key, "[secret]") for t in [*texts, texts[2]]]
    assert got[0].score == "s" and list(candidates(None)) == []
    assert find_secrets(docs.where("doc_id < 0"), forest).count() == 0


def test_short_passwords_and_unquoted_settings(forest):
    key = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"  # this and the passwords are made up for the test
    texts = {'password = "hunter2"': "hunter2", "db_password: 'Xk4!pq'": "Xk4!pq", '{"passwd": "tr0ub4dor&3"}': "tr0ub4dor&3",
             f"API_TOKEN={key}": key, f"export SERVICE_ACCESS_TOKEN={key}\n": key, "PASSWORD=blue42sky": "blue42sky",
             f"secret_key={key[:30]}==": key[:30] + "=="}
    for text, value in texts.items():
        assert [text[a:b] for a, b, _ in secrets(text, forest, 0.5)] == [value]
    for text in ("password = None", "password: string", "token = get_token()", "PASSWORD=${DB_PASSWORD}", f"commit={key}"):
        assert secrets(text, forest, 0.5) == []
