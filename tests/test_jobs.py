"""Whole jobs on the smallest book against the same figures computed with pandas and NumPy."""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tarifflow.functions.exprs import text_to_number
from tarifflow.operators import quantiles
from tarifflow.operators.profile import numeric_summary_table
from tarifflow.plans import exploration, features, linear_models, tariff
from tarifflow.sources.tables import NUMERIC_FACTORS, RATING_FACTORS


@pytest.fixture(scope="module")
def book(sf0001):
    """One row per policy with its losses, raw and with each claim capped at a million."""
    policies = pd.read_parquet(f"{sf0001}/policies.parquet").drop_duplicates("IDpol")
    claims = pd.read_parquet(f"{sf0001}/claims.parquet")
    claims["capped"] = claims["ClaimAmount"].clip(upper=1e6)
    losses = claims.groupby("IDpol")[["ClaimAmount", "capped"]].sum()
    return policies.merge(losses, on="IDpol", how="left").fillna({"ClaimAmount": 0.0, "capped": 0.0})


def edges_of(values):
    values = values.dropna()
    return np.unique(np.quantile(values, np.linspace(0, 1, min(12, values.nunique()) + 1)))


def levels_of(book, factor):
    if factor not in NUMERIC_FACTORS:
        return book[factor].fillna("NA")
    bins = np.maximum(np.searchsorted(edges_of(book[factor]), book[factor], side="left"), 1)
    return pd.Series(np.where(book[factor].isna(), "NA", bins.astype(str)), index=book.index)


def test_quantile_bins(spark, sf0001, book):
    got = exploration.quantile_bins(spark, sf0001).toPandas().set_index(["factor", "bin"]).sort_index()
    for f in NUMERIC_FACTORS:
        edges, groups = edges_of(book[f]), book.groupby(levels_of(book, f))
        for b, row in got.loc[f].iterrows():
            assert (row.lo, row.hi) == pytest.approx((edges[b - 1], edges[b]))
            assert (row.policies, row.exposure) == (len(groups.get_group(str(b))), groups.get_group(str(b))["Exposure"].sum())


def test_one_way_tables(spark, sf0001, book):
    tables = {"frequency": exploration.one_way_frequency(spark, sf0001), "severity": exploration.one_way_severity(spark, sf0001)}
    for metric, table in tables.items():
        got = table.toPandas().set_index(["factor", "level"])
        assert set(got.index.get_level_values(0)) == set(RATING_FACTORS)
        for f in RATING_FACTORS:
            for level, rows in book.groupby(levels_of(book, f)):
                exposure, claims, loss = rows[["Exposure", "ClaimNb", "ClaimAmount"]].sum()
                if metric == "frequency":
                    value, se = claims / exposure, np.sqrt(claims) / exposure
                else:
                    own = rows[rows["ClaimNb"] > 0]
                    value = loss / claims if claims else 0.0
                    se = (own["ClaimAmount"] / own["ClaimNb"]).std() / np.sqrt(len(own)) if len(own) else 0.0
                row = got.loc[f, level]
                assert (row.exposure, row.claims) == (exposure, claims)
                assert np.allclose([row.metric, row.se], [value, se], equal_nan=True), (metric, f, level)


def test_bands(spark, sf0001, book):
    got = exploration.one_way_bands(spark, sf0001).toPandas().set_index("level")
    for level, rows in book.groupby(levels_of(book, "BonusMalus")):
        priced = rows[rows["Exposure"] > 0]
        se = (priced["capped"] / priced["Exposure"]).std() / np.sqrt(len(priced))
        mean = rows["capped"].sum() / rows["Exposure"].sum()
        assert np.allclose(got.loc[level, ["lower", "upper"]].astype(float), [max(mean - se, 0), mean + se])


def test_numeric_summary(spark):
    rng = np.random.default_rng(1)
    values = pd.DataFrame({"a": rng.normal(0, 1e6, 997), "b": np.repeat([0.0, -3.5, 1e-300], [900, 50, 47]), "c": np.arange(997.0)})
    rows = [(*map(float, r), None, None if i else 7) for i, r in enumerate(values.itertuples(index=False))]
    table = spark.createDataFrame(rows, "a double, b double, c double, none double, one long").repartition(3)
    got = numeric_summary_table(table, table.columns).toPandas().set_index("column_name")
    for c in "abc":
        assert np.allclose(got.loc[c].astype(float), values[c].describe()[["count", "mean", "std", "min", "25%", "50%", "75%", "max"]], rtol=1e-13)
    assert got.loc["none", "count"] == 0 and got.loc["none"][1:].isna().all()
    assert list(got.loc["one"][["count", "p25", "p75"]]) == [1, 7, 7] and np.isnan(got.loc["one", "std"])


def test_quartiles_are_settled_as_soon_as_their_digits_hold_one_value(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "PASSES", (16,))
    got = numeric_summary_table(spark.range(9).selectExpr("id", "-1.7D same", "if(id = 8, 0.1D, 0D) loss"), ["id", "same", "loss"])
    assert [(r.p25, r.p50, r.p75) for r in got.collect()] == [(2, 4, 6), (-1.7,) * 3, (0, 0, 0)]


def test_loss_ratios_join_the_premiums_once(spark, sf0001, capsys):
    table = exploration.loss_ratio_by_factor(spark, sf0001)
    table.explain()
    assert "Join" not in capsys.readouterr().out
    assert {r["factor"] for r in table.collect()} == set(RATING_FACTORS)


def test_table_profile_lists_columns_as_stored(spark, tmp_path):
    spark.createDataFrame([(1, None), (None, None)], "more long, IDpol long").write.parquet(f"{tmp_path}/policies.parquet")
    spark.createDataFrame([("x",)], "note string").write.parquet(f"{tmp_path}/claims.parquet")
    assert [tuple(r) for r in exploration.table_profile(spark, str(tmp_path)).collect()] == [
        ("policies", "more", 1, "bigint", 2, 1), ("policies", "IDpol", 2, "bigint", 2, 0), ("claims", "note", 1, "string", 1, 1)]


def test_only_blanks_may_surround_a_number(spark):
    texts = spark.createDataFrame([(" 12.5  ", 12.5), ("14\n", 0.0), ("\t3", 0.0), ("+2", 2.0), ("1e3", 0.0), (None, 0.0)], "t string, v double")
    assert texts.where(text_to_number(F.col("t")) != F.col("v")).count() == 0


def test_design_terms(spark, sf0001, book):
    complete = book.dropna(subset=RATING_FACTORS)
    expected = ["Intercept"] + [f"{f}={v}" for f in ("Area", "VehBrand", "VehGas", "Region") for v in sorted(complete[f].unique())[1:]]
    got = features.design_matrix_terms(spark, sf0001).orderBy("position").toPandas()
    assert got["term"].tolist() == expected + NUMERIC_FACTORS and got["position"].tolist() == list(range(len(got)))


def test_least_squares_reports(spark, sf0001):
    rows = linear_models.ols_diagnostics(spark, sf0001).toPandas()
    top = linear_models.top_influence(spark, sf0001).toPandas()
    assert top["IDpol"].tolist() == rows.sort_values(["cooks", "IDpol"], ascending=[False, True])["IDpol"].head(5).tolist()
    low = linear_models.lowest_predictions(spark, sf0001).toPandas()
    assert np.allclose(low["fitted"], np.sort(rows["fitted"])[:10]) and low["rank"].tolist() == list(range(1, 11))
    share = linear_models.negative_share(spark, sf0001).first()
    assert (share["rows"], share["negative"]) == (len(rows), (rows["fitted"] < 0).sum())
    assert share["share_pct"] == pytest.approx(round((rows["fitted"] < 0).mean(), 3) * 100)
    qq = linear_models.ols_qq_table(spark, sf0001).toPandas().sort_values("position")
    assert np.allclose(qq["sample"], np.sort(rows["student_resid"]))
    assert qq["theoretical"].tolist()[::97] == pytest.approx([NormalDist().inv_cdf(i / (len(rows) + 1)) for i in qq["position"].tolist()[::97]])


def test_curve_sample(spark, sf0001):
    curve = tariff.ordered_lorenz_curve(spark, sf0001).toPandas().set_index("point").sort_index()
    sample = tariff.lorenz_curve_sample(spark, sf0001).toPandas().set_index("point")
    assert len(sample) == len(curve) // 10 and sample.index.is_monotonic_increasing
    assert np.allclose(sample[["p_dist", "l_dist"]], curve.loc[sample.index, ["p_dist", "l_dist"]])
