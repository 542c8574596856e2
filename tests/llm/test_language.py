"""Language models are proper distributions, and held-out documents are identified."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tarifflow.llm.language import (BITS, ORDER, document_languages, fit_language_model, identify_languages,
                                    kneser_ney, letter_grams)


def test_probabilities_add_up_to_one():
    _, keys, _ = next(letter_grams(["the cat sat on the mat, the end"]))
    key, n = np.unique(keys, return_counts=True)
    _, other, _ = next(letter_grams(["der hund und die katze"]))
    key2, n2 = np.unique(other, return_counts=True)
    counts = pd.DataFrame({"model": [0] * len(key) + [1] * len(key2), "key": [*key, *key2], "n": [*n, *n2]})
    table = kneser_ney(counts, 2)
    for context in (0, int(keys[5]) >> BITS, (7 << BITS) + 7):
        every = (context << BITS) + np.arange(1 << BITS)
        np.testing.assert_allclose(np.exp(table.score(every).astype(float)).sum(axis=0), 1, atol=1e-4)
    assert table.order == ORDER


def test_held_out_accuracy(spark, sf001):
    got = document_languages(spark, sf001).toPandas()
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").toPandas()
    both = got.merge(truth, on="doc_id")
    assert len(both) == len(truth) == len(got) and both["score"].between(0, 1).all()
    held_out = both[both["held_out"]]
    assert (held_out["lang_pred"] == held_out["lang"]).mean() > 0.98


def test_odd_rows(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = fit_language_model(docs)
    texts = [None, "", "12 34 !!", "The thing that was in the nation of the other one is the best", "zqxj" * 200_000]
    odd = spark.createDataFrame([(i, t, 0.0) for i, t in enumerate(texts * 2)], "doc_id long, text string, score double")
    got = identify_languages(odd, model).collect()
    assert len(got) == 10
    for r in got:
        assert (r.lang_pred == "und") == (r.doc_id % 5 < 3)
        assert r.rejected == (r.doc_id % 5 != 3)
    assert identify_languages(odd.where("doc_id < 0"), model).count() == 0
    assert fit_language_model(docs.where("lang IS NULL")) is None
    assert {r.lang_pred for r in identify_languages(odd, None).collect()} == {"und"}
    kept = identify_languages(docs, model).where("NOT rejected").count()
    assert kept == docs.count()


def test_very_long_clean_texts_are_kept(spark, sf001):
    """A text that reads like the least usual document of its language is kept at any length."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = fit_language_model(docs)
    rows = docs.select("lang", "text").toPandas()
    number, loss = model.losses(rows["text"].tolist())
    for lang, own in rows.assign(loss=loss.min(axis=1), n=number).groupby("lang"):
        text = own[own["n"] > 200].sort_values("loss")["text"].iloc[-1]
        long = (text + " ") * (5_000_000 // len(text))
        best, _, rejected = model.verdicts(*model.losses([long]))
        assert model.languages[best[0]] == lang and not rejected[0]
