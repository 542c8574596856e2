"""Exact and approximate quantiles, and right-closed quantile bins.

Exact quantiles never gather a column's values in one buffer: values are
counted per distinct value (partial aggregation, one shuffle), the counts are
ranked with the distributed running sum, and each wanted order statistic is
picked from the value whose rank range covers it. Quantiles interpolate
linearly between order statistics at position ``p (n - 1)``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarifflow.operators.ordered import running_sums
from tarifflow.runtime import small_side

MAX_BINS = 12


def unpivot_values(df: DataFrame, columns: list[str], keep: list[str] | None = None) -> DataFrame:
    """Long form ``(column_name, value)`` of numeric columns, NULL and NaN values left out."""
    keep = list(keep or [])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
                      for c in columns])
    long = df.select(*keep, F.explode(pairs).alias("_u")).select(*keep, "_u.column_name", "_u.value")
    return long.where(F.col("value").isNotNull() & ~F.isnan("value"))


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column_name, value, n)``: how often each distinct non-null value occurs."""
    return unpivot_values(df, columns).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"))


def quantiles_from_counts(counts: DataFrame, probs: dict[str, list[float]]) -> dict[str, list[float | None]]:
    """Exact quantiles ``{column: [value at each p]}`` from a ``value_counts`` table."""
    spark = counts.sparkSession
    ranked = running_sums(counts, ["value"], {"n": "n"}, ["column_name"], with_totals=True)
    ranked = ranked.withColumn("_start", F.col("cum_n") - F.col("n"))
    wanted = [(c, i, float(p)) for c, ps in probs.items() for i, p in enumerate(ps)]
    if not wanted:
        return {}
    targets = spark.createDataFrame(wanted, "column_name string, idx int, p double")
    joined = ranked.join(small_side(targets), "column_name")
    pos = F.col("p") * (F.col("total_n") - 1).cast("double")
    joined = joined.withColumns({"_pos": pos, "_lo": F.floor(pos), "_hi": F.ceil(pos)})
    covers_lo = (F.col("_start") <= F.col("_lo")) & (F.col("_lo") < F.col("cum_n"))
    covers_hi = (F.col("_start") <= F.col("_hi")) & (F.col("_hi") < F.col("cum_n"))
    picked = joined.where(covers_lo | covers_hi).groupBy("column_name", "idx").agg(
        F.max(F.when(covers_lo, F.col("value"))).alias("v_lo"),
        F.max(F.when(covers_hi, F.col("value"))).alias("v_hi"),
        F.first("_pos").alias("pos"), F.first("_lo").alias("lo"))
    result: dict[str, list[float | None]] = {c: [None] * len(ps) for c, ps in probs.items()}
    for r in picked.collect():
        frac = r["pos"] - r["lo"]
        result[r["column_name"]][r["idx"]] = r["v_lo"] + (r["v_hi"] - r["v_lo"]) * frac
    return result


def distinct_counts(counts: DataFrame) -> dict[str, int]:
    rows = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("d")).collect()
    return {r["column_name"]: r["d"] for r in rows}


def dedupe_edges(edges: list[float]) -> list[float]:
    out: list[float] = []
    for e in edges:
        if not out or e != out[-1]:
            out.append(e)
    return out


def quantile_edges(df: DataFrame, columns: list[str], max_bins: int = MAX_BINS) -> dict[str, list[float] | None]:
    """Bin edges per column: quantiles at 0, 1/q, ..., 1 with q = min(max_bins, distinct values).

    Repeated edges are removed. A column with at most one distinct value gets
    ``None`` (it is not binned).
    """
    counts = value_counts(df, columns).persist()
    try:
        d = distinct_counts(counts)
        probs = {}
        for c in columns:
            if d.get(c, 0) > 1:
                q = min(max_bins, d[c])
                probs[c] = [j / q for j in range(q + 1)]
        qs = quantiles_from_counts(counts, probs)
    finally:
        counts.unpersist()
    return {c: (dedupe_edges(qs[c]) if c in qs else None) for c in columns}


def approx_quantile_edges(df: DataFrame, columns: list[str], max_bins: int = MAX_BINS,
                          accuracy: int = 10_000) -> dict[str, list[float] | None]:
    """As ``quantile_edges`` but each inner edge is an approximate quantile.

    Edge 0 is the exact minimum and the last edge the exact maximum. The
    rank error of ``percentile_approx`` is at most ``n / accuracy``.
    """
    aggs: list[Column] = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [F.count_distinct(v).alias(f"{c}__d"), F.min(v).alias(f"{c}__min"),
                 F.max(v).alias(f"{c}__max")]
    stats = df.agg(*aggs).first()
    probs_agg = []
    qs = {}
    for c in columns:
        d = stats[f"{c}__d"]
        if d > 1:
            q = min(max_bins, d)
            qs[c] = q
            inner = [j / q for j in range(1, q)]
            probs_agg.append(F.percentile_approx(F.col(c).cast("double"), inner, accuracy).alias(c))
    approx = df.agg(*probs_agg).first() if probs_agg else None
    out: dict[str, list[float] | None] = {}
    for c in columns:
        if c not in qs:
            out[c] = None
            continue
        edges = [stats[f"{c}__min"]] + list(approx[c]) + [stats[f"{c}__max"]]
        out[c] = dedupe_edges(sorted(edges))
    return out


def bin_number(value: Column, edges: list[float]) -> Column:
    """Right-closed bin of ``value``: 1 + number of inner edges below it (bin 1 holds the minimum)."""
    expr = F.lit(1)
    for e in edges[1:-1]:
        expr = expr + F.when(value > F.lit(float(e)), 1).otherwise(0)
    return F.when(value.isNull(), F.lit(None).cast("int")).otherwise(expr.cast("int"))


def bins_table(df: DataFrame, edges: dict[str, list[float] | None], exposure: str = "Exposure") -> DataFrame:
    """``(factor, bin, lo, hi, policies, exposure)`` for the binned columns; empty bins have no row."""
    binned = [c for c, e in edges.items() if e is not None and len(e) >= 2]
    if not binned:
        spark = df.sparkSession
        return spark.createDataFrame([], "factor string, bin int, lo double, hi double, "
                                         "policies bigint, exposure double")
    items = F.array(*[F.struct(F.lit(c).alias("factor"),
                               bin_number(F.col(c).cast("double"), edges[c]).alias("bin"))
                      for c in binned])
    long = df.select(F.col(exposure).alias("_e"), F.explode(items).alias("_u")).select(
        "_e", "_u.factor", "_u.bin").where(F.col("bin").isNotNull())
    agg = long.groupBy("factor", "bin").agg(F.count(F.lit(1)).alias("policies"),
                                           F.sum("_e").alias("exposure"))
    spark = df.sparkSession
    bounds = [(c, j, float(edges[c][j - 1]), float(edges[c][j]))
              for c in binned for j in range(1, len(edges[c]))]
    bounds_df = spark.createDataFrame(bounds, "factor string, bin int, lo double, hi double")
    return agg.join(F.broadcast(bounds_df), ["factor", "bin"]).select(
        "factor", "bin", "lo", "hi", "policies", "exposure")



# Binary digits of a value that each pass settles, from the highest.
PASSES = (16, 12, 12, 12, 12)
# Columns that are computed and counted together: the JVM does not compile the long code of many.
COLUMNS_AT_ONCE = 8


def _sortable(values: np.ndarray) -> np.ndarray:
    """Doubles as unsigned integers in the same order."""
    bits = (values + 0.0).view(np.uint64)
    return np.where(bits >> np.uint64(63) == 1, ~bits, bits | np.uint64(1 << 63))


def order_statistics(df: DataFrame, ranks: dict[str, list[int]]) -> dict[str, dict[int, float]]:
    """The values at some ranks (from 0) of each column's sorted values, nulls and NaN left out.

    Every pass counts the next binary digits of the values that still share a wanted value's leading ones,
    for all open columns in one job. Only counts are shuffled, never rows or values. A value is found once all
    that share its digits are equal, which is often so after the first pass and always after the fifth.
    """
    values: dict[str, dict[int, float]] = {c: {} for c, wanted in ranks.items() if wanted}
    # Per open column and rank: the leading digits found so far, and the rank among the values that share them.
    found = {c: {r: (0, r) for r in ranks[c]} for c in values}
    settled = 0
    for digits in PASSES:
        columns = list(found)
        if not columns:
            break
        prefixes = {c: np.array(sorted({lead for lead, _ in found[c].values()}), np.uint64) for c in columns}
        shift, width = 64 - settled - digits, 1 << digits

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = {}
            for batch in batches:
                for c, column in zip(batch.schema.names, batch.columns):
                    size = len(prefixes[c]) * width
                    total, low, high = totals.setdefault(c, (np.zeros(size, np.int64), np.full(size, np.inf), np.full(size, -np.inf)))
                    own = column.to_numpy(zero_copy_only=False)
                    own = own[~np.isnan(own)] + 0.0
                    key = _sortable(own) >> np.uint64(shift)
                    lead = key >> np.uint64(digits)
                    at = np.minimum(np.searchsorted(prefixes[c], lead), len(prefixes[c]) - 1)
                    same = prefixes[c][at] == lead
                    cell = at[same] * width + (key[same] & np.uint64(width - 1)).astype(np.int64)
                    total += np.bincount(cell, minlength=size)
                    np.minimum.at(low, cell, own[same])
                    np.maximum.at(high, cell, own[same])
            for c, (total, low, high) in totals.items():
                used = np.flatnonzero(total)
                yield pa.RecordBatch.from_pydict({"column": np.full(len(used), columns.index(c), np.int32), "cell": used,
                                                  "n": total[used], "low": low[used], "high": high[used]})

        parts = [df.select(*(F.col(c).cast("double").alias(c) for c in columns[first:first + COLUMNS_AT_ONCE])).mapInArrow(
            count, "column int, cell long, n long, low double, high double") for first in range(0, len(columns), COLUMNS_AT_ONCE)]
        counted = reduce(DataFrame.union, parts).groupBy("column", "cell").agg(
            F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high")).toPandas().sort_values(["column", "cell"])
        for i, c in enumerate(columns):
            own = counted[counted["column"] == i]
            cells, ends, low, high = own["cell"].to_numpy(), np.cumsum(own["n"].to_numpy()), own["low"].to_numpy(), own["high"].to_numpy()
            still = {}
            for r, (lead, rank) in found[c].items():
                first = np.searchsorted(cells, int(np.searchsorted(prefixes[c], np.uint64(lead))) * width)
                before = int(ends[first - 1]) if first else 0
                at = int(np.searchsorted(ends, before + rank, side="right"))
                if low[at] == high[at]:
                    values[c][r] = float(low[at])
                else:
                    still[r] = (lead << digits) + int(cells[at]) % width, before + rank - (int(ends[at - 1]) if at else 0)
            found[c] = still
        found = {c: still for c, still in found.items() if still}
        settled += digits
    return values
