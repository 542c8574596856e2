"""Laws and independent solutions of the pricing models, on small books and hand-built rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from tarifflow.plans import exploration, linear_models
from tarifflow.plans.portfolio import modelling
from tarifflow.plans.workspace import materialized


@pytest.fixture(scope="module")
def book(spark):
    rng = np.random.default_rng(4)
    rows = [(i, "ABC"[i % 3], float(i % 7), float(10 * (i % 3) + (i % 7 > 3) * 40), 1.0 + i % 2) for i in range(600)]
    rng.shuffle(rows)
    rows = [(int(float(a)), str(b), float(c), float(d), float(e)) for a, b, c, d, e in rows]
    return spark.createDataFrame(rows, "k long, area string, age double, y double, w double")


def test_glm_solves_its_equations_on_the_nine_factors(spark, sf0001):
    model = linear_models.glm_model(spark, sf0001)
    rows = linear_models.model_rows(modelling(spark, sf0001)).toPandas()
    x, y = model.design.matrix(rows), rows[linear_models.TARGET].to_numpy()
    finite = model.beta > -15  # a level without any loss has no finite estimate
    mu = np.exp(x @ model.beta)
    size = np.abs(x).T @ (y * mu ** -0.85 + mu ** 0.15)
    assert (np.abs(x.T @ ((y - mu) * mu ** -0.85)) / size)[finite].max() < 1e-10
    table = linear_models.glm_relativities_by_level(spark, sf0001).toPandas()
    assert (table.groupby("factor")["is_reference"].sum() == 1).all()
    assert (table[table["is_reference"]]["relativity"] == 1).all()
    assert np.allclose(table.groupby("factor")["exposure"].sum(), rows["Exposure"].sum())


def test_severity_scenarios(spark, sf0001):
    table = exploration.severity_by_cap_scenario(spark, sf0001).toPandas()
    plain = exploration.one_way_severity(spark, sf0001).toPandas()
    both = table[table["cap_label"] == "uncapped"].merge(plain, on=["factor", "level"])
    assert len(both) == len(plain)
    for c in ("metric", "se", "portfolio_metric"):
        assert np.allclose(both[f"{c}_x"], both[f"{c}_y"], equal_nan=True)


def test_saved_tables_follow_their_folder(spark, tmp_path):
    count = lambda: materialized(spark, "copy", str(tmp_path), lambda: spark.read.parquet(f"{tmp_path}/t.parquet")).count()
    spark.range(3).write.parquet(f"{tmp_path}/t.parquet")
    assert count() == 3
    spark.range(4).write.mode("append").parquet(f"{tmp_path}/t.parquet")
    assert count() == 7
