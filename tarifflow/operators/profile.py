"""Table profiles: key checks, schema and null counts, numeric summaries, correlations."""

from __future__ import annotations

import math
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarifflow.operators.quantiles import order_statistics


def key_profile(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """``rows, keys, nulls, is_unique`` of one key column, from one aggregation."""
    agg = df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(column).alias("keys"),
                 F.count_if(F.col(column).isNull()).alias("nulls"))
    return agg.select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
                      F.col("rows").cast("long").alias("rows"), F.col("keys").cast("long").alias("keys"),
                      F.col("nulls").cast("long").alias("nulls"),
                      ((F.col("keys") == F.col("rows")) & (F.col("nulls") == 0)).alias("is_unique"))


def _type_name(dt) -> str:
    name = dt.simpleString()
    return {"timestamp_ntz": "timestamp"}.get(name, name)


def schema_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: position, type as read, row count and non-null count."""
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count(F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)])
    items = [F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                      F.lit(_type_name(f.dataType)).alias("data_type"),
                      F.col(f"_nn{i}").alias("non_null")) for i, f in enumerate(fields)]
    long = agg.select("_rows", F.explode(F.array(*items)).alias("c"))
    return long.select(F.lit(table_name).alias("table_name"), "c.column_name",
                       F.col("c.position").cast("int").alias("position"), "c.data_type",
                       F.col("_rows").cast("long").alias("rows"),
                       F.col("c.non_null").cast("long").alias("non_null"))


def numeric_summary_table(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, std, min, exact p25/p50/p75 and max of each column; NULLs skipped.

    Moments and extremes come from one job with an aggregation per column, since the JVM does not compile the
    long code of one for all. The values around each quartile come from a few counting passes, so no column is
    sorted or gathered into one buffer.
    """
    spark = df.sparkSession
    parts = []
    for c in columns:
        v = F.col("v")
        own = df.select(F.col(c).cast("double").alias("v")).select(F.when(~F.isnan(v), v).alias("v"))
        parts.append(own.agg(F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
                             F.min(v).alias("min"), F.max(v).alias("max")).select(F.lit(c).alias("column_name"), "*"))
    moments = {r["column_name"]: r for r in reduce(DataFrame.union, parts).collect()}
    places = {c: [p * (moments[c]["n"] - 1) for p in (0.25, 0.5, 0.75)] if moments[c]["n"] else [] for c in columns}
    values = order_statistics(df, {c: sorted({r for place in at for r in (math.floor(place), math.ceil(place))})
                                   for c, at in places.items()})
    rows = []
    for c in columns:
        own = moments[c]
        q = [values[c][math.floor(at)] + (at - math.floor(at)) * (values[c][math.ceil(at)] - values[c][math.floor(at)])
             for at in places[c]] or [None, None, None]
        rows.append((c, own["n"], own["mean"], own["std"], own["min"], *q, own["max"]))
    return spark.createDataFrame(rows, "column_name string, count bigint, mean double, std double, "
                                       "min double, p25 double, p50 double, p75 double, max double")


def correlation_table(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both values are present.

    ``regr_sxy / sqrt(regr_sxx * regr_syy)`` skips incomplete pairs and gives
    NULL for a constant column or fewer than two pairs, where ``corr`` would not.
    """
    pairs = [(a, b) for a, b in product(columns, columns)]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        x, y = F.col(a).cast("double"), F.col(b).cast("double")
        aggs += [F.regr_sxy(y, x).alias(f"sxy{i}"), F.regr_sxx(y, x).alias(f"sxx{i}"),
                 F.regr_syy(y, x).alias(f"syy{i}"), F.regr_count(y, x).alias(f"n{i}")]
    agg = df.agg(*aggs)
    items = []
    for i, (a, b) in enumerate(pairs):
        den = F.sqrt(F.col(f"sxx{i}") * F.col(f"syy{i}"))
        corr = F.when((F.col(f"n{i}") >= 2) & (den > 0), F.col(f"sxy{i}") / den)
        corr = F.when(corr.isNotNull(), F.least(F.greatest(corr, F.lit(-1.0)), F.lit(1.0)))
        items.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), corr.alias("corr")))
    return agg.select(F.explode(F.array(*items)).alias("c")).select("c.*")


def approx_distinct_table(df: DataFrame, columns: list[str], rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-null values per column, values compared as stored."""
    agg = df.agg(*[F.approx_count_distinct(F.col(c), rsd).alias(f"d{i}") for i, c in enumerate(columns)])
    items = [F.struct(F.lit(c).alias("column_name"), F.col(f"d{i}").cast("long").alias("approx_distinct"))
             for i, c in enumerate(columns)]
    return agg.select(F.explode(F.array(*items)).alias("c")).select("c.*")
