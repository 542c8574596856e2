"""Jobs on the raw book: the modelling table, clean-up, quarantines and large-loss review.

Every job takes ``(spark, data_dir)``; ``data_dir`` holds one Parquet dataset
per table (``policies``, ``claims``, ``inforce_premiums``, ``quotes``).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarifflow.functions.caps import CAPS, LARGE_LOSS
from tarifflow.operators.modelling import claim_totals, distinct_policies, modelling_table, policy_losses, with_targets
from tarifflow.operators.oneway import one_way
from tarifflow.plans.workspace import materialized
from tarifflow.runtime import output_path, write_table
from tarifflow.sources.tables import POLICY_COLUMNS, read_claims, read_policies, read_premiums



def modelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling table of the book in ``data_dir``.

    Policies and losses are written once per application. Frequency, severities and pure premiums are ratios of
    these columns, so each job derives the few that it reads.
    """
    return with_targets(materialized(spark, "policy_losses", data_dir, lambda: policy_losses(
        read_policies(spark, data_dir), read_claims(spark, data_dir))))


def modelling_with_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling table joined to the in-force premium of each policy (inner join)."""
    return modelling(spark, data_dir).join(read_premiums(spark, data_dir), "IDpol")


def pure_premium_by_area_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pure premium by Area with each claim capped at 1,000,000 before summing."""
    table = modelling_table(read_policies(spark, data_dir), read_claims(spark, data_dir))
    t = one_way(table, ["Area"], {}, "pure_premium", loss=LARGE_LOSS.loss_column)
    return t.select(F.col("level").alias("Area"), "exposure", "claims", "loss",
                    F.col("metric").alias("pure_premium"), "se")


def deduplicate_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one record per policy, and the re-delivered copies to a quarantine table.

    One aggregation by ``IDpol`` yields both: the record and how often it came.
    Returns the clean table as written.
    """
    policies = read_policies(spark, data_dir)
    rec = F.struct(*[F.col(c) for c in POLICY_COLUMNS])
    counted = policies.groupBy("IDpol").agg(F.any_value(rec).alias("rec"),
                                            F.count(F.lit(1)).alias("copies"))
    counted = counted.persist()
    clean_path = output_path(spark, "policies_clean")
    quarantine_path = output_path(spark, "policies_repeated")
    try:
        write_table(counted.select("rec.*"), clean_path)
        extra = counted.where(F.col("copies") > 1).select(
            F.explode(F.array_repeat(F.col("rec"), (F.col("copies") - 1).cast("int"))).alias("r"))
        write_table(extra.select("r.*"), quarantine_path)
    finally:
        counted.unpersist()
    return spark.read.parquet(clean_path)


def orphan_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the claim rows whose policy does not exist to a quarantine table, and return them."""
    keys = read_policies(spark, data_dir).select("IDpol").distinct()
    orphans = read_claims(spark, data_dir).join(keys, "IDpol", "left_anti")
    path = output_path(spark, "claims_orphaned")
    write_table(orphans, path)
    return spark.read.parquet(path)


def known_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim rows of existing policies, repeats kept (a left-semi join)."""
    keys = read_policies(spark, data_dir).select("IDpol").distinct()
    return read_claims(spark, data_dir).join(keys, "IDpol", "left_semi")


def large_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every claim above 1,000,000 on a known policy, with the policy's exposure and pure premium."""
    big = read_claims(spark, data_dir).where(F.col("ClaimAmount") > LARGE_LOSS.amount)
    table = modelling(spark, data_dir).select("IDpol", "Exposure", "pure_premium_uncapped")
    return big.join(table, "IDpol").select(
        "IDpol", "ClaimAmount", "loaded_at",
        (F.col("ClaimAmount") - F.lit(float(LARGE_LOSS.amount))).alias("excess"),
        "Exposure", "pure_premium_uncapped")


def top_pure_premium_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten policies with the highest uncapped pure premium (a top-k, planned as one)."""
    table = modelling(spark, data_dir)
    top = table.orderBy(F.desc("pure_premium_uncapped"), F.asc("IDpol")).limit(10)
    rank = F.row_number().over(Window.orderBy(F.desc("pure_premium_uncapped"), F.asc("IDpol")))
    return top.select(rank.cast("int").alias("rank"), "IDpol", "Exposure", "ClaimNb",
                      "ClaimAmount", "pure_premium_uncapped", f"pure_premium_capped_{LARGE_LOSS.label}")


def claim_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policies whose counted claims differ from their claim rows."""
    pol = distinct_policies(read_policies(spark, data_dir)).select("IDpol", "ClaimNb", "Exposure")
    claims = read_claims(spark, data_dir).select("IDpol").repartition("IDpol")
    rows = claims.groupBy("IDpol").agg(F.count(F.lit(1)).alias("claim_rows"))
    j = pol.join(rows, "IDpol", "left").withColumn("claim_rows", F.coalesce("claim_rows", F.lit(0)))
    return j.where(F.col("claim_rows") != F.col("ClaimNb")).select(
        "IDpol", "ClaimNb", F.col("claim_rows").cast("long").alias("claim_rows"),
        (F.col("claim_rows") - F.col("ClaimNb")).cast("long").alias("difference"),
        (F.col("Exposure") == 0).alias("has_zero_exposure"))


# Load time the earlier modelling run saw: the last microsecond of 2024, UTC.
AS_OF = datetime(2024, 12, 31, 23, 59, 59, 999999, tzinfo=timezone.utc)


def claim_totals_as_of(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Per-policy claim totals counting only rows loaded at or before ``as_of``.

    The filter on ``loaded_at`` is pushed into the Parquet scan.
    """
    claims = read_claims(spark, data_dir).where(F.col("loaded_at") <= F.lit(as_of))
    return claim_totals(claims, [LARGE_LOSS], with_rows=True).select(
        "IDpol", "claim_rows", "ClaimAmount", LARGE_LOSS.loss_column)


def cap_scenario_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each cap: claims above it, loss kept under it, excess above it and its share."""
    claims = known_claims(spark, data_dir).where(F.col("ClaimAmount").isNotNull())
    amount = F.col("ClaimAmount")
    aggs = [F.sum(amount).alias("total_loss")]
    for i, c in enumerate(CAPS):
        cap = F.lit(float(c.amount))
        aggs += [F.count_if(amount > cap).alias(f"over{i}"),
                 F.sum(F.least(amount, cap)).alias(f"capped{i}"),
                 F.sum(F.greatest(amount - cap, F.lit(0.0))).alias(f"excess{i}")]
    totals = claims.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c.label).alias("cap_label"), F.lit(float(c.amount)).alias("cap"),
                              F.col(f"over{i}").alias("claims_over_cap"),
                              F.coalesce(F.col(f"capped{i}"), F.lit(0.0)).alias("capped_loss"),
                              F.coalesce(F.col(f"excess{i}"), F.lit(0.0)).alias("excess_loss"))
                     for i, c in enumerate(CAPS)])
    total = F.coalesce(F.col("total_loss"), F.lit(0.0))
    out = totals.select(total.alias("total_loss"), F.explode(rows).alias("s"))
    return out.select("s.cap_label", "s.cap", "s.claims_over_cap", "s.capped_loss", "s.excess_loss",
                      "total_loss", F.try_divide(F.col("s.excess_loss"), F.when(
                          F.col("total_loss") != 0, F.col("total_loss"))).alias("excess_share"))


def policies_without_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policies the current tariff does not price: no row, a null premium or a zero premium."""
    keys = read_policies(spark, data_dir).select("IDpol").distinct()
    prem = read_premiums(spark, data_dir)
    j = keys.join(prem.withColumn("_has", F.lit(True)), "IDpol", "left")
    reason = (F.when(F.col("_has").isNull(), F.lit("no_row"))
              .when(F.col("annual_premium").isNull(), F.lit("null_premium"))
              .when(F.col("annual_premium") == 0, F.lit("zero_premium")))
    return j.select("IDpol", reason.alias("reason")).where(F.col("reason").isNotNull())
