"""Exploration jobs: one-way tables, quantile bins, profiles and data checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow.functions.caps import CAPS, LARGE_LOSS, UNCAPPED
from tarifflow.functions.exprs import DECIMAL_TEXT
from tarifflow.operators.modelling import distinct_policies
from tarifflow.operators.oneway import one_way, one_way_scenarios, severity_scenarios, with_bands
from tarifflow.operators.profile import (
    approx_distinct_table,
    correlation_table,
    key_profile,
    numeric_summary_table,
    schema_profile,
)
from tarifflow.operators.quantiles import approx_quantile_edges, bins_table, quantile_edges
from tarifflow.plans.portfolio import modelling, modelling_with_premium
from tarifflow.plans.workspace import materialized, remembered
from tarifflow.runtime import small_side
from tarifflow.sources.tables import (
    CATEGORICAL_FACTORS,
    NUMERIC_FACTORS,
    POLICY_COLUMNS,
    QUOTE_COLUMNS,
    RATING_FACTORS,
    read_claims,
    read_policies,
    read_premiums,
    read_quotes,
    read_table,
)


def factor_edges(spark: SparkSession, data_dir: str) -> dict[str, list[float] | None]:
    """Exact quantile-bin edges of the numeric rating factors, one value per policy."""
    return remembered(spark, "factor_edges", data_dir, lambda: quantile_edges(
        modelling(spark, data_dir).select(*NUMERIC_FACTORS), NUMERIC_FACTORS))


def quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most twelve right-closed quantile bins per numeric rating factor."""
    table = modelling(spark, data_dir)
    return bins_table(table, factor_edges(spark, data_dir))


def approx_quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantile bins whose inner edges are approximate quantiles, for very large books."""
    table = distinct_policies(read_policies(spark, data_dir))
    edges = approx_quantile_edges(table, NUMERIC_FACTORS)
    return bins_table(table, edges)


def _one_way(spark: SparkSession, data_dir: str, metric: str, loss: str) -> DataFrame:
    return one_way(modelling(spark, data_dir), RATING_FACTORS, factor_edges(spark, data_dir),
                   metric, loss=loss)


def one_way_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim frequency and its Poisson standard error per level of the nine factors."""
    t = _one_way(spark, data_dir, "frequency", "ClaimAmount")
    return t.select("factor", "level", "rank", "exposure", "claims", "metric", "se",
                    "portfolio_metric")


def one_way_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncapped severity and its empirical standard error per level of the nine factors."""
    t = _one_way(spark, data_dir, "severity", "ClaimAmount")
    return t.select("factor", "level", "rank", "exposure", "claims", "metric", "se",
                    "portfolio_metric", "loss")


def one_way_pure_premium_all_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncapped pure premium and its standard error per level of the nine factors."""
    return _one_way(spark, data_dir, "pure_premium", "ClaimAmount")


def one_way_bands(spark: SparkSession, data_dir: str, nstd_max: int = 1) -> DataFrame:
    """Standard-error bands of the capped pure premium by BonusMalus bin."""
    t = one_way(modelling(spark, data_dir), ["BonusMalus"], factor_edges(spark, data_dir),
                "pure_premium", loss=LARGE_LOSS.loss_column)
    return with_bands(t, nstd_max).select("factor", "level", "rank", "n", "metric", "se",
                                          "lower", "upper", "portfolio_metric")


def one_way_by_cap_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pure premium by Region under every cap and uncapped, from one scan."""
    losses = {UNCAPPED: "ClaimAmount"}
    losses.update({c.label: c.loss_column for c in CAPS})
    return one_way_scenarios(modelling(spark, data_dir), "Region", losses)


def severity_by_cap_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim severity per level of the nine factors under every cap and uncapped, from one scan."""
    losses = {UNCAPPED: "ClaimAmount"} | {c.label: c.loss_column for c in CAPS}
    return severity_scenarios(modelling(spark, data_dir), RATING_FACTORS, factor_edges(spark, data_dir), losses)


def loss_ratio_by_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capped loss against in-force premium per level of each rating factor."""
    from tarifflow.operators.oneway import by_factor_level

    rows = materialized(spark, "premiums_and_losses", data_dir, lambda: modelling_with_premium(spark, data_dir).where(
        F.col("annual_premium").isNotNull()).select(*RATING_FACTORS, "Exposure", "annual_premium", LARGE_LOSS.loss_column))
    measures = {"_e": F.col("Exposure"), "_p": F.col("annual_premium") * F.col("Exposure"),
                "_l": F.col(LARGE_LOSS.loss_column)}
    aggs = [F.sum("_e").alias("exposure"), F.sum("_p").alias("premium"), F.sum("_l").alias("loss")]
    g = by_factor_level(rows, RATING_FACTORS, factor_edges(spark, data_dir), measures, aggs)
    ratio = F.when(F.col("premium") != 0, F.col("loss") / F.col("premium"))
    return g.select("factor", "level", "exposure", "premium", "loss", ratio.alias("loss_ratio"))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of every numeric modelling column."""
    table = modelling(spark, data_dir)
    cols = [c for c in table.columns if c not in CATEGORICAL_FACTORS]
    return numeric_summary_table(table, cols)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise Pearson correlation of the numeric factors over complete pairs."""
    table = distinct_policies(read_policies(spark, data_dir))
    return correlation_table(table, NUMERIC_FACTORS)


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each table's key column is unique, with row, distinct-key and null counts."""
    parts = [key_profile(read_policies(spark, data_dir), "policies", "IDpol"),
             key_profile(read_claims(spark, data_dir), "claims", "IDpol"),
             key_profile(read_premiums(spark, data_dir), "inforce_premiums", "IDpol"),
             key_profile(read_quotes(spark, data_dir), "quotes", "quote_id")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, row count and non-null count of every column of the raw policy and claim tables."""
    return schema_profile(read_table(spark, data_dir, "policies"), "policies").unionByName(
        schema_profile(read_table(spark, data_dir, "claims"), "claims"))


def policy_data_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many policy records fail each basic check; all records count, repeats included."""
    pol = read_policies(spark, data_dir)
    e, n = F.col("Exposure"), F.col("ClaimNb")
    checks: dict[str, Column] = {
        "zero_exposure": e == 0,
        "exposure_over_one": e > 1,
        "claims_on_zero_exposure": (e == 0) & (n > 0),
    }
    checks.update({f"null_{c}": F.col(c).isNull() for c in POLICY_COLUMNS})
    aggs = [F.count(F.lit(1)).alias("_all"), F.count_distinct("IDpol").alias("_keys")]
    aggs += [F.count_if(cond).alias(name) for name, cond in checks.items()]
    totals = pol.agg(*aggs)
    items = [F.struct(F.lit("repeated_record").alias("check"),
                      (F.col("_all") - F.col("_keys")).alias("records"))]
    items += [F.struct(F.lit(name).alias("check"), F.col(name).alias("records")) for name in checks]
    long = totals.select("_all", F.explode(F.array(*items)).alias("c"))
    return long.select("c.check", F.col("c.records").cast("long").alias("records"),
                       F.try_divide(F.col("c.records").cast("double"), F.col("_all")).alias("share"))


def quote_data_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quote field: missing values, text that is not a number, and codes the book never uses."""
    quotes = read_quotes(spark, data_dir)
    policies = read_policies(spark, data_dir)
    fields = NUMERIC_FACTORS + CATEGORICAL_FACTORS
    # Known codes per field: distinct values in the book, joined back on (field, value).
    book = policies.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in CATEGORICAL_FACTORS
    ])).alias("u")).select("u.*").where(F.col("value").isNotNull()).distinct()
    long = quotes.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in fields
    ])).alias("u")).select("u.*")
    tagged = long.join(small_side(book.withColumn("_known", F.lit(True))),
                       ["column_name", "value"], "left")
    is_num_field = F.col("column_name").isin(NUMERIC_FACTORS)
    agg = tagged.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.count_if(F.col("value").isNotNull() & ~F.col("value").rlike(DECIMAL_TEXT)).alias("_bad"),
        F.count_if(F.col("value").isNotNull() & F.col("_known").isNull()).alias("_unknown"))
    return agg.select(
        "column_name", "rows", "nulls",
        F.when(is_num_field, F.col("_bad")).cast("long").alias("bad_numbers"),
        F.when(~is_num_field, F.col("_unknown")).cast("long").alias("unknown_codes"))


def approx_distinct_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct raw values of each quote field (HyperLogLog++, 1% target error)."""
    fields = [c for c in QUOTE_COLUMNS if c not in ("quote_id", "quoted_at")]
    return approx_distinct_table(read_quotes(spark, data_dir), fields)


def approx_claim_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate upper quantiles of single-claim amounts, rank error at most n / 10,000."""
    probs = [0.5, 0.75, 0.9, 0.95, 0.99, 0.995, 0.999]
    amounts = read_claims(spark, data_dir).where(
        F.col("ClaimAmount").isNotNull() & ~F.isnan("ClaimAmount"))
    q = amounts.agg(F.percentile_approx("ClaimAmount", probs, 10_000).alias("q"))
    probs_col = F.array(*[F.lit(p) for p in probs])
    return q.select(F.posexplode("q").alias("i", "amount")).select(
        F.element_at(probs_col, F.col("i") + 1).alias("p"), "amount")
