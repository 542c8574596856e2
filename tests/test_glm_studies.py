"""Fits that share passes, the Tweedie density, and the laws of the GLM studies."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tarifflow.operators.factor_pairs import factor_pair_sums
from tarifflow.operators.linear import Target, design_of, fit_ols, fit_tweedie_glm, fit_tweedie_glms, with_predictions
from tarifflow.operators.ordered import gini_index
from tarifflow.plans import glm_studies, linear_models


@pytest.fixture(scope="module")
def book(spark):
    rng = np.random.default_rng(5)
    rows = [(i, "ABC"[i % 3], float(i % 11), float(max(0, rng.normal(20 + 10 * (i % 3), 40))), float(rng.gamma(1, 900) * (i % 9 == 0)),
             1.0 + i % 4) for i in range(900)]
    return spark.createDataFrame(rows, "IDpol long, Area string, age double, y double, rare double, w double").cache()


def test_shared_fits_equal_single_ones(book):
    design = design_of(book, ["Area"], ["age"])
    targets = [Target("y"), Target("rare"), Target("y", "w")]
    for target, fit in zip(targets, fit_tweedie_glms(book, design, targets, 1.5)):
        alone = fit_tweedie_glm(book, design, target.y, 1.5, weight=target.weight)
        assert fit.converged and np.allclose(fit.beta, alone.beta, rtol=1e-12)
        assert np.allclose(fit.coefficients()[1][1:6], alone.coefficients()[1][1:6], rtol=1e-9)


def test_weights_count_rows_as_often(spark, book):
    design = design_of(book, ["Area"], ["age"])
    repeated = book.selectExpr("*", "explode(sequence(1, int(w))) AS copy")
    assert np.allclose(fit_ols(book, design, "y", "w").beta, fit_ols(repeated, design, "y").beta)
    assert np.allclose(fit_tweedie_glm(book, design, "y", weight="w").beta, fit_tweedie_glm(repeated, design, "y").beta)
    flat = book.selectExpr("*", "1.0D AS flat", "age + 1 AS p", "1.0D AS one")
    plain, unit = (gini_index(flat, "y", "flat", "p", "IDpol", weight=w).first() for w in (None, "one"))
    assert plain == unit
    rows = sorted(flat.collect(), key=lambda r: (r.p, r.IDpol))
    x, z = (np.concatenate([[0], np.cumsum(v) / np.sum(v)]) for v in ([r.w for r in rows], [r.y * r.w for r in rows]))
    expected = 1 - ((z[1:] + z[:-1]) * np.diff(x)).sum()
    assert gini_index(flat, "y", "flat", "p", "IDpol", weight="w").first()["gini"] == pytest.approx(expected, rel=1e-12)


def density(y, power, phi, mu):
    """Direct sum over the number of amounts: Poisson probability times gamma density."""
    rate, shape, scale = mu ** (2 - power) / (phi * (2 - power)), (2 - power) / (power - 1), phi * (power - 1) * mu ** (power - 1)
    if y == 0:
        return math.exp(-rate)
    return sum(math.exp(-rate + n * math.log(rate) - math.lgamma(n + 1) + (n * shape - 1) * math.log(y) - y / scale
                        - n * shape * math.log(scale) - math.lgamma(n * shape)) for n in range(1, 500))


def test_weighting_study(spark, sf0001):
    got = {(r.model, r.weighting): r for r in glm_studies.compare_exposure_weighting(spark, sf0001).collect()}
    assert len(got) == 4 and got["ols", "exposure"].balance == pytest.approx(1, rel=1e-9)
    assert got["ols", "none"].gini == pytest.approx(linear_models.ols_gini_index(spark, sf0001).first()["gini"], rel=1e-9)
    assert got["glm", "none"].gini == pytest.approx(linear_models.glm_gini_index(spark, sf0001).first()["gini"], rel=1e-9)


def test_cap_study(spark, sf0001):
    got = glm_studies.compare_caps_on_holdout(spark, sf0001).toPandas()
    assert len(got) == 16 and got["policies"].nunique() == 1
    caps = [c.label for c in glm_studies.CAPS] + ["uncapped"]
    losses = got.set_index("cap_label")["actual_loss"][caps]
    assert (losses.diff().dropna() >= -1e-6).all() and got["pred_loss"].gt(0).all()


def test_factor_pairs(spark, sf0001):
    rows = [("a", "1", 2.0), ("a", "2", 3.0), ("b", "1", 5.0), ("a", "1", 7.0)]
    sums = factor_pair_sums(spark.createDataFrame(rows, "f string, g string, m double"), {"f": ["a", "b"], "g": ["1", "2"]}, ["m"])
    assert sorted(tuple(r) for r in sums.collect()) == [
        ("f", "a", "f", "a", 12), ("f", "a", "g", "1", 9), ("f", "a", "g", "2", 3), ("f", "b", "f", "b", 5),
        ("f", "b", "g", "1", 5), ("g", "1", "g", "1", 14), ("g", "2", "g", "2", 3)]
    got = glm_studies.glm_fit_by_factor_pair(spark, sf0001).toPandas().groupby(["factor_a", "factor_b"])[
        ["policies", "exposure", "actual_loss", "pred_loss"]].sum()
    assert len(got) == 45 and np.allclose(got, got.iloc[0], rtol=1e-9)


def test_repricing_keeps_the_total(spark, sf0001):
    got = glm_studies.reprice_book_with_glm(spark, sf0001).join(
        glm_studies.modelling(spark, sf0001).select("IDpol", "Exposure"), "IDpol").toPandas()
    priced = got[got["glm_rate"].notna()]
    assert len(priced) < len(got) == got["IDpol"].nunique() and got["new_premium"].isna().sum() == len(got) - len(priced)
    total = (priced["annual_premium"] * priced["Exposure"]).sum()
    assert (priced["new_premium"] * priced["Exposure"]).sum() == pytest.approx(total, rel=1e-9)


def test_unknown_levels_get_no_prediction(spark, book):
    design = design_of(book.where("Area <> 'C'"), ["Area"], ["age"])
    got = with_predictions(book, design, {"p": np.zeros(design.k)}, {"q": np.ones(design.k)})
    assert got.where("(Area = 'C') <> (p IS NULL) OR (Area = 'C') <> (q IS NULL)").count() == 0
    assert got.where("p = 1 AND q = age + IF(Area = 'B', 2, 1)").count() == 600
