"""The JVM compiles methods of at most 8,000 bytes; longer ones run many times slower."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pytest

from tarifflow.operators.linear import Design
from tarifflow.operators.oneway import one_way
from tarifflow.sources.tables import CATEGORICAL_FACTORS, NUMERIC_FACTORS, RATING_FACTORS

LEVELS = tuple(f"R{i}" for i in range(60))


@pytest.fixture
def longest(spark, capsys):
    """The size of the longest method that Spark generates for a query."""
    def size(df):
        df.explain("codegen")
        return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield size
    spark.conf.unset("spark.sql.adaptive.enabled")


@pytest.fixture
def book(spark, tmp_path):
    """A few policies, some without a level, as a stored table."""
    names = [f"cast(id % 5 as string) {f}" for f in CATEGORICAL_FACTORS[1:]] + [f"id % 50 {f}" for f in NUMERIC_FACTORS]
    spark.range(200).selectExpr("if(id % 4 = 0, null, if(id % 4 = 1, 'NA', 'B')) Area", *names, "0.5D Exposure", "id % 2 ClaimNb",
                                "double(id) ClaimAmount").write.parquet(f"{tmp_path}/book")
    return spark.read.parquet(f"{tmp_path}/book")


def test_one_way_tables(book, longest):
    table = one_way(book, RATING_FACTORS, {f: [4.0 * i for i in range(13)] for f in NUMERIC_FACTORS})
    assert longest(table) < 8000
    area = [(r["level"], r["rank"], r["exposure"]) for r in table.where("factor = 'Area'").orderBy("rank").collect()]
    assert area == [("B", 0, 50.0), ("NA", 1, 25.0), ("NA", 2, 25.0)]


def test_predictions_of_many_levels(spark, tmp_path, longest):
    design = Design(("a", "b", "c"), (LEVELS,) * 3, ("x",))
    beta = np.arange(design.k) / 7
    rows = pd.DataFrame({"a": [*LEVELS, None, "new"], "b": "R0", "c": "R59", "x": 2.5})
    spark.createDataFrame(rows).write.parquet(f"{tmp_path}/rows")
    rows = spark.read.parquet(f"{tmp_path}/rows")
    predicted = rows.select("*", design.linear_predictor(beta).alias("p"))
    assert longest(predicted) < 8000
    coded = design.coded(predicted).toPandas()
    known = coded["a"] >= 0
    assert known.sum() == 60 and coded["p"].isna().equals(~known)
    assert np.allclose(design.matrix(coded[known]) @ beta, coded["p"][known])
