"""Operators on small hand-built rows: exact cases, laws, and independent NumPy fits."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarifflow.functions.caps import Cap
from tarifflow.functions.distributions import normal_quantile, student_t_quantile
from tarifflow.operators.linear import design_of, fit_ols, fit_tweedie_glm, ols_diagnostics
from tarifflow.operators.modelling import modelling_table
from tarifflow.operators.oneway import one_way
from tarifflow.operators.ordered import gini_index, lift_table, running_sums
from tarifflow.operators.features import align_categories, category_vocabulary, prepare_features

POLICY_SCHEMA = ("IDpol long, ClaimNb long, Exposure double, VehPower long, VehAge long, DrivAge long, "
                 "BonusMalus long, VehBrand string, VehGas string, Area string, Density long, Region string")


def _policy(i, n, e, area):
    return (i, n, e, 4, 1, 30, 50, "B1", "Diesel", area, 10, "R1")


def test_capping_join_and_targets(spark):
    # Made-up book: policy 99 does not exist; policy 5 counts a claim with no claim row.
    policies = spark.createDataFrame(
        [_policy(1, 0, 1.0, "A"), _policy(2, 2, 0.5, "A"), _policy(3, 1, 0.25, "B"), _policy(4, 0, 0.0, "B"),
         _policy(5, 1, 1.0, "B"), _policy(6, 0, 0.25, "C"), _policy(7, 1, 0.0, "C"), _policy(2, 2, 0.5, "A")],
        POLICY_SCHEMA)
    claims = spark.createDataFrame(
        [(2, 8000.0), (2, 30000.0), (3, 1500000.0), (7, 500.0), (99, 700.0), (3, None)],
        "IDpol long, ClaimAmount double")
    t = {r["IDpol"]: r for r in modelling_table(policies, claims, [Cap("10K", 10_000)]).collect()}
    assert sorted(t) == [1, 2, 3, 4, 5, 6, 7]
    assert t[2]["ClaimAmount_capped_10K"] == 18000 and t[2]["pure_premium_capped_10K"] == 36000
    assert t[3]["ClaimAmount_capped_10K"] == 10000 and t[3]["frequency"] == 4
    assert t[5]["severity_capped_10K"] == 0 and t[7]["pure_premium_capped_10K"] == 0
    assert t[7]["severity_capped_10K"] == 500
    ow = {r["level"]: r for r in one_way(modelling_table(policies, claims, [Cap("10K", 10_000)]), ["Area"], {},
                                           "pure_premium", loss="ClaimAmount_capped_10K").collect()}
    assert ow["A"]["metric"] == pytest.approx(12000) and ow["A"]["se"] == pytest.approx(18000)
    assert ow["B"]["metric"] == pytest.approx(8000) and ow["B"]["se"] == pytest.approx(20000)
    assert ow["C"]["metric"] == pytest.approx(2000) and ow["C"]["se"] is None
    assert ow["A"]["portfolio_metric"] == pytest.approx(9500)


def test_lift_and_gini_hand_case(spark):
    rows = spark.createDataFrame([(1, 1.0, 0.0, 10.0), (2, 0.5, 40.0, 20.0), (3, 0.5, 0.0, 30.0),
                                  (4, 2.0, 90.0, 40.0)], "k long, e double, ya double, yp double")
    lift = {r["decile"]: r for r in lift_table(rows, "ya", "yp", "e", "k", n=4).collect()}
    assert sorted(lift) == [1, 2, 4]
    assert lift[2]["actual_pp"] == pytest.approx(20) and lift[2]["pred_pp"] == pytest.approx(25)
    assert lift[4]["pred_lift"] == pytest.approx(40 / 28.75)
    flat = rows.withColumn("b", F.lit(1.0))
    g = gini_index(flat, "ya", "b", "yp", "k").first()["gini"]
    assert g == pytest.approx(23 / 52)
    rev = gini_index(flat.withColumn("yp", 1 / F.col("yp")), "ya", "b", "yp", "k").first()["gini"]
    assert rev == pytest.approx(-23 / 52)


def test_running_sums_do_not_depend_on_partitioning(spark):
    rng = np.random.default_rng(3)
    data = [(int(i), int(rng.integers(0, 3)), float(rng.integers(0, 5)), float(rng.random()))
            for i in range(30_000)]
    df = spark.createDataFrame(data, "k long, g int, s double, v double")
    expect = {}
    for g in range(3):
        acc = 0.0
        for k, gg, s, v in sorted((r for r in data if r[1] == g), key=lambda r: (r[2], r[0])):
            acc += v
            expect[k] = acc
    for parts in (1, 7):
        out = running_sums(df.repartition(parts), ["s", "k"], {"v": "v"}, ["g"], rows_per_bucket=4000)
        got = {r["k"]: r["cum_v"] for r in out.collect()}
        assert got.keys() == expect.keys()
        assert all(math.isclose(got[k], expect[k], rel_tol=1e-9, abs_tol=1e-9) for k in expect)
        assert "SinglePartition, ENSURE_REQUIREMENTS" not in out._jdf.queryExecution().executedPlan().toString()


def test_normal_and_t_quantiles():
    ps = np.array([1e-10, 0.001, 0.02, 0.3, 0.5, 0.7, 0.975, 0.999999])
    expected = [NormalDist().inv_cdf(p) for p in ps]
    assert np.allclose(normal_quantile(ps), expected, rtol=1e-12, atol=1e-12)
    assert student_t_quantile(0.975, 1e7) == pytest.approx(1.959964, abs=1e-5)
    assert student_t_quantile(0.975, 10) == pytest.approx(2.228139, abs=1e-5)


def _design_rows(spark, n=3000, seed=5):
    rng = np.random.default_rng(seed)
    area = rng.choice(["A", "B", "C"], n)
    x = rng.integers(18, 80, n).astype(float)
    mu = np.exp(5 + 0.3 * (area == "B") - 0.2 * (area == "C") + 0.01 * x)
    y = np.where(rng.random(n) < 0.3, rng.gamma(2.0, mu / 0.6), 0.0)
    rows = [(int(i), str(a), float(v), float(t)) for i, (a, v, t) in enumerate(zip(area, x, y))]
    return spark.createDataFrame(rows, "IDpol long, Area string, DrivAge double, y double"), area, x, y


def _numpy_design(area, x):
    return np.column_stack([np.ones(len(x)), area == "B", area == "C", x]).astype(float)


def test_ols_and_diagnostics_match_numpy(spark):
    df, area, x, y = _design_rows(spark)
    design = design_of(df, ["Area"], ["DrivAge"])
    fit = fit_ols(df, design, "y")
    X = _numpy_design(area, x)
    beta = np.linalg.lstsq(X, y, rcond=None)[0]
    assert np.allclose(fit.beta, beta, rtol=1e-8)
    h = np.einsum("ij,jk,ik->i", X, np.linalg.inv(X.T @ X), X)
    diag = ols_diagnostics(df, fit, "y").orderBy("IDpol").toPandas()
    assert np.allclose(diag["leverage"], h, rtol=1e-8)
    assert diag["leverage"].sum() == pytest.approx(4)
    assert diag["residual"].sum() == pytest.approx(0, abs=1e-6)


def test_tweedie_glm_matches_numpy_irls(spark):
    df, area, x, y = _design_rows(spark)
    fit = fit_tweedie_glm(df, design_of(df, ["Area"], ["DrivAge"]), "y", 1.85)
    X = _numpy_design(area, x)
    beta = np.zeros(4)
    beta[0] = math.log(y.mean())
    for _ in range(100):
        mu = np.exp(X @ beta)
        w = mu ** 0.15
        z = X @ beta + (y - mu) / mu
        new = np.linalg.solve((X * w[:, None]).T @ X, X.T @ (w * z))
        if np.max(np.abs(new - beta)) < 1e-12:
            break
        beta = new
    assert fit.converged
    assert np.allclose(fit.beta, beta, rtol=1e-8)
    score = X.T @ ((y - np.exp(X @ fit.beta)) * np.exp(X @ fit.beta) ** (1 - 1.85))
    assert np.allclose(score, 0, atol=1e-10 * np.abs(X.T @ y).max())


def test_vocabulary_and_alignment(spark):
    # Made-up policy and quote codes, including a missing value and an unseen code.
    pol = spark.createDataFrame([("A",), ("B",), (None,)], "Area string")
    vocab = category_vocabulary(pol, ["Area"])
    assert sorted((r["level"], r["code"]) for r in vocab.collect()) == [("A", 0), ("B", 1), ("__MISSING__", 2)]
    quotes = spark.createDataFrame([(1, "A", " 7", 1.0), (2, "Z", "x", None), (3, None, "inf", float("nan"))],
                                   "quote_id long, Area string, VehAge string, Exposure double")
    got = {r["quote_id"]: r for r in align_categories(quotes, vocab, "quote_id", ["Area"], ["VehAge"],
                                                       "Exposure").collect()}
    assert [got[i]["Area"] for i in (1, 2, 3)] == ["A", "__MISSING__", "__MISSING__"]
    assert [got[i]["VehAge"] for i in (1, 2, 3)] == [7.0, 0.0, 0.0]
    assert [got[i]["weight"] for i in (1, 2, 3)] == [1.0, 0.0, 0.0]
    no_missing = category_vocabulary(spark.createDataFrame([("A",), ("B",)], "Area string"), ["Area"])
    got = {r["quote_id"]: r["Area"] for r in align_categories(quotes, no_missing, "quote_id", ["Area"],
                                                                ["VehAge"], "Exposure").collect()}
    assert [got[i] for i in (1, 2, 3)] == ["A", None, None]
    prepared = {r["quote_id"]: r["Area"] for r in prepare_features(quotes, "quote_id", ["Area"], ["VehAge"],
                                                                    "Exposure").collect()}
    assert prepared[3] == "__MISSING__" and prepared[2] == "Z"
