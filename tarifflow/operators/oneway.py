"""One-way analysis: exposure, claims, loss and a metric per level of each rating factor.

Each factor has an aggregation of its own (partial sums map-side, one small
shuffle) that reads only its column and the measures; all run in one job. One
aggregation of unpivoted rows would be many times slower: it copies every row
per factor, and its generated code is too long for the JVM to compile. Numeric
factors are cut into right-closed quantile bins first; a NULL value forms the
level ``NA``, ranked last.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarifflow.functions.exprs import NA_LEVEL, ratio_or_zero
from tarifflow.operators.quantiles import bin_number

METRICS = ("frequency", "severity", "pure_premium")


def normalize_metric(metric: str) -> str:
    m = metric.strip().lower().replace(" ", "_")
    if m not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}, got {metric!r}")
    return m


def factor_key(factor: str, edges: dict[str, list[float] | None]) -> tuple[Column, bool]:
    """What tells the levels of a factor apart, and whether that is the number of a bin.

    A factor in ``edges`` with at least two edges is binned. Other factors keep their stored value as text,
    compared exactly.
    """
    own = edges.get(factor)
    if own is not None and len(own) >= 2:
        return bin_number(F.col(factor).cast("double"), own), True
    return F.col(factor).cast("string"), False


def by_factor_level(df: DataFrame, factors: list[str], edges: dict[str, list[float] | None],
                    measures: dict[str, Column], aggs: list[Column]) -> DataFrame:
    """Group ``measures`` by (factor, level) with ``aggs``, adding ``rank`` from 0 per factor.

    Ranks run in bin order for binned factors and code-point order for text,
    with ``NA`` last. ``df`` is read once per factor, so it should be a stored table.
    """
    parts = []
    for f in factors:
        key, binned = factor_key(f, edges)
        own = df.select(key.alias("_key"), *[c.alias(n) for n, c in measures.items()]).groupBy("_key").agg(*aggs)
        parts.append(own.select(
            F.lit(f).alias("factor"), F.coalesce(F.col("_key").cast("string"), F.lit(NA_LEVEL)).alias("level"),
            F.col("_key").isNull().alias("_na"), (F.col("_key") if binned else F.lit(None).cast("int")).alias("_bin"),
            *own.columns[1:]))
    order = Window.partitionBy("factor").orderBy("_na", "_bin", "level")
    return reduce(DataFrame.union, parts).withColumn("rank", (F.row_number().over(order) - 1).cast("int")).drop("_na", "_bin")


def row_metric(metric: str, loss: Column, exposure: Column, claims: Column) -> Column:
    """One policy's metric; NULL where its denominator is 0."""
    if metric == "frequency":
        return F.try_divide(claims.cast("double"), exposure)
    if metric == "severity":
        return F.when(claims != 0, loss / claims)
    return F.when(exposure != 0, loss / exposure)


def one_way(df: DataFrame, factors: list[str], edges: dict[str, list[float] | None],
            metric: str = "pure_premium", loss: str = "ClaimAmount",
            exposure: str = "Exposure", claims: str = "ClaimNb") -> DataFrame:
    """One-way table of ``metric`` per factor level, with standard error and portfolio metric.

    ``factor, level, rank, exposure, claims, loss, metric, se, portfolio_metric``.
    The metric is a ratio of sums; the standard error of severity and pure
    premium is the unweighted sample deviation of the defined row metrics over
    the root of their count (0 with none, NULL with one). Frequency uses the
    Poisson error ``sqrt(claims) / exposure``. Every row counts towards exactly
    one level of each factor, so the portfolio totals are the sums over a
    factor's levels and need no second scan.
    """
    metric = normalize_metric(metric)
    e, n, lo = F.col(exposure), F.col(claims), F.col(loss)
    measures = {"_e": e, "_n": n, "_loss": lo, "_m": row_metric(metric, lo, e, n)}
    aggs = [F.sum("_e").alias("exposure"), F.sum("_n").alias("claims"),
            F.sum("_loss").alias("loss"), F.stddev_samp("_m").alias("_sd"),
            F.count("_m").alias("_cnt")]
    g = by_factor_level(df, factors, edges, measures, aggs)
    whole = Window.partitionBy("factor")
    te, tn, tl = (F.sum("exposure").over(whole), F.sum("claims").over(whole),
                  F.sum("loss").over(whole))
    ge, gn, gl = F.col("exposure"), F.col("claims"), F.col("loss")
    if metric == "frequency":
        value = ratio_or_zero(gn.cast("double"), ge)
        se = F.when(ge == 0, F.lit(0.0)).otherwise(F.sqrt(gn.cast("double")) / ge)
        port = ratio_or_zero(tn.cast("double"), te)
    else:
        if metric == "severity":
            value = ratio_or_zero(gl, gn.cast("double"))
            port = ratio_or_zero(tl, tn.cast("double"))
        else:
            value = ratio_or_zero(gl, ge)
            port = ratio_or_zero(tl, te)
        se = F.when(F.col("_cnt") == 0, F.lit(0.0)).otherwise(
            F.col("_sd") / F.sqrt(F.col("_cnt").cast("double")))
    out = g.withColumns({"metric": value, "se": se, "portfolio_metric": port})
    return out.select("factor", "level", "rank", "exposure", "claims", "loss", "metric", "se",
                      "portfolio_metric")


def with_bands(one_way_table: DataFrame, nstd_max: int = 1) -> DataFrame:
    """One row per level and n in 1..nstd_max with ``max(metric -/+ n se, 0)``; NULL when se is."""
    t = one_way_table.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(int(nstd_max)))))
    se = F.col("se")
    lower = F.when(se.isNull(), F.lit(None).cast("double")).otherwise(
        F.greatest(F.col("metric") - F.col("n") * se, F.lit(0.0)))
    upper = F.when(se.isNull(), F.lit(None).cast("double")).otherwise(
        F.greatest(F.col("metric") + F.col("n") * se, F.lit(0.0)))
    return t.withColumns({"n": F.col("n").cast("int"), "lower": lower, "upper": upper})


def severity_scenarios(df: DataFrame, factors: list[str], edges: dict[str, list[float] | None],
                       losses: dict[str, str]) -> DataFrame:
    """Severity per factor level under each loss scenario ``{label: loss column}``, from one scan.

    Rows are those of :func:`one_way` for severity, with ``cap_label``.
    """
    claims = F.col("ClaimNb")
    measures: dict[str, Column] = {"_e": F.col("Exposure"), "_n": claims}
    aggs = [F.sum("_e").alias("exposure"), F.sum("_n").alias("claims")]
    for i, column in enumerate(losses.values()):
        measures[f"_l{i}"] = F.col(column)
        row = F.when(F.col("_n") != 0, F.col(f"_l{i}") / F.col("_n"))
        aggs += [F.sum(f"_l{i}").alias(f"loss{i}"), F.stddev_samp(row).alias(f"sd{i}")]
    aggs.append(F.count_if(F.col("_n") != 0).alias("_rows"))
    g = by_factor_level(df, factors, edges, measures, aggs)
    rows = F.array(*[F.struct(F.lit(label).alias("cap_label"), F.col(f"loss{i}").alias("loss"), F.col(f"sd{i}").alias("sd"))
                     for i, label in enumerate(losses)])
    long = g.select("factor", "level", "rank", "exposure", "claims", "_rows", F.explode(rows).alias("_s")).select(
        "_s.*", "factor", "level", "rank", "exposure", "claims", "_rows")
    whole = Window.partitionBy("cap_label", "factor")
    se = F.when(F.col("_rows") == 0, F.lit(0.0)).otherwise(F.col("sd") / F.sqrt(F.col("_rows").cast("double")))
    return long.select(
        "cap_label", "factor", "level", "rank", "exposure", "claims", "loss",
        ratio_or_zero(F.col("loss"), F.col("claims").cast("double")).alias("metric"), se.alias("se"),
        ratio_or_zero(F.sum("loss").over(whole), F.sum("claims").over(whole).cast("double")).alias("portfolio_metric"))


def one_way_scenarios(df: DataFrame, factor: str, losses: dict[str, str],
                      exposure: str = "Exposure") -> DataFrame:
    """Pure premium per level of ``factor`` under each loss scenario ``{label: loss column}``.

    One scan aggregates every scenario side by side; the result is then
    unpivoted to ``cap_label, level, rank, exposure, loss, metric, se, portfolio_metric``.
    """
    e = F.col(exposure)
    measures: dict[str, Column] = {"_e": e}
    aggs = [F.sum("_e").alias("exposure")]
    for i, (label, col) in enumerate(losses.items()):
        measures[f"_l{i}"] = F.col(col)
        measures[f"_m{i}"] = F.when(e != 0, F.col(col) / e)
        aggs += [F.sum(f"_l{i}").alias(f"loss{i}"), F.stddev_samp(f"_m{i}").alias(f"sd{i}"),
                 F.count(f"_m{i}").alias(f"cnt{i}")]
    g = by_factor_level(df, [factor], {}, measures, aggs)
    whole = Window.partitionBy("factor")
    g = g.withColumns({f"port{i}": ratio_or_zero(F.sum(f"loss{i}").over(whole),
                                                 F.sum("exposure").over(whole))
                       for i in range(len(losses))})
    scen = []
    for i, label in enumerate(losses):
        scen.append(F.struct(
            F.lit(label).alias("cap_label"), F.col(f"loss{i}").alias("loss"),
            F.when(F.col(f"cnt{i}") == 0, F.lit(0.0)).otherwise(
                F.col(f"sd{i}") / F.sqrt(F.col(f"cnt{i}").cast("double"))).alias("se"),
            F.col(f"port{i}").alias("portfolio_metric")))
    long = g.select("level", "rank", "exposure", F.explode(F.array(*scen)).alias("_s"))
    return long.select("_s.cap_label", "level", "rank", "exposure", "_s.loss",
                       ratio_or_zero(F.col("_s.loss"), F.col("exposure")).alias("metric"),
                       "_s.se", "_s.portfolio_metric")
