"""Sums over every pair of levels of every pair of factors, from one scan."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def factor_pair_sums(df: DataFrame, levels: dict[str, list[str]], measures: list[str]) -> DataFrame:
    """``factor_a, level_a, factor_b, level_b`` and the sum of each measure over the rows that have both levels.

    ``df`` holds each factor of ``levels`` as text, with no other values than those listed. A factor is also
    paired with itself. Tasks turn levels into numbers and add up one small table per pair of factors, so a
    row is never copied and only the tables' cells are shuffled.
    """
    pairs = list(combinations_with_replacement(levels, 2))

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tables = [np.zeros((len(measures), len(levels[a]) * len(levels[b]))) for a, b in pairs]
        for pdf in batches:
            codes = {f: pd.Categorical(pdf[f], categories=known).codes.astype(np.int64) for f, known in levels.items()}
            values = [pdf[m].to_numpy(dtype=float) for m in measures]
            for table, (a, b) in zip(tables, pairs):
                cell = codes[a] * len(levels[b]) + codes[b]
                for sums, value in zip(table, values):
                    sums += np.bincount(cell, value, len(sums))
        for table, (a, b) in zip(tables, pairs):
            used = np.flatnonzero(table.any(axis=0))
            at_a, at_b = np.divmod(used, len(levels[b]))
            yield pd.DataFrame({"factor_a": a, "level_a": np.array(levels[a], object)[at_a], "factor_b": b,
                                "level_b": np.array(levels[b], object)[at_b], **dict(zip(measures, table[:, used]))})

    keys = ["factor_a", "level_a", "factor_b", "level_b"]
    schema = ", ".join([f"{k} string" for k in keys] + [f"`{m}` double" for m in measures])
    return df.select(*levels, *measures).mapInPandas(partial, schema).groupBy(*keys).agg(*(F.sum(m).alias(m) for m in measures))
