"""From raw policies and claims to the one-row-per-policy modelling table.

Claims are capped one by one before they are summed, so a policy's capped
total can exceed the cap. Totals are aggregated before the join (map-side
partial sums, one shuffle on ``IDpol``), and the join is a left join from the
de-duplicated policies, so claims of unknown policies drop out and
``ClaimNb`` stays as the policy system counted it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarifflow.functions.caps import CAPS, Cap, cap_amount
from tarifflow.functions.exprs import ratio_or_zero
from tarifflow.sources.tables import POLICY_COLUMNS


def distinct_policies(policies: DataFrame, key: str = "IDpol") -> DataFrame:
    """One record per policy key. Records sharing a key are identical re-deliveries.

    Copies are few, so looking for them in each input split first would only fill memory: rows are shuffled by
    key as they are, and a task holds one shuffle partition.
    """
    return policies.repartition(key).dropDuplicates([key])


def cap_claims(claims: DataFrame, caps: list[Cap] = CAPS) -> DataFrame:
    """Add one capped amount per cap to each claim row; a missing amount stays missing."""
    amount = F.col("ClaimAmount")
    return claims.withColumns({c.loss_column: cap_amount(amount, c) for c in caps})


def loss_columns(caps: list[Cap] = CAPS) -> list[str]:
    return ["ClaimAmount"] + [c.loss_column for c in caps]


def claim_totals(claims: DataFrame, caps: list[Cap] = CAPS, key: str = "IDpol",
                 with_rows: bool = False, with_last_loaded: bool = False) -> DataFrame:
    """Per-policy sums of the raw and capped amounts of non-null claims (0 if none).

    ``with_rows`` adds ``claim_rows`` (all rows, repeats and null amounts
    included); ``with_last_loaded`` adds the latest ``loaded_at``.
    """
    capped = cap_claims(claims, caps)
    aggs: list[Column] = []
    if with_rows:
        aggs.append(F.count(F.lit(1)).alias("claim_rows"))
    aggs += [F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in loss_columns(caps)]
    if with_last_loaded:
        aggs.append(F.max("loaded_at").alias("last_loaded_at"))
    return capped.groupBy(key).agg(*aggs)


def pricing_targets(df: DataFrame, caps: list[Cap] = CAPS) -> DataFrame:
    """Frequency, severities and pure premiums; a zero denominator gives 0."""
    exposure, count = F.col("Exposure"), F.col("ClaimNb")
    cols = {"frequency": ratio_or_zero(count, exposure),
            "severity_uncapped": ratio_or_zero(F.col("ClaimAmount"), count)}
    for c in caps:
        cols[f"severity_capped_{c.label}"] = ratio_or_zero(F.col(c.loss_column), count)
    cols["pure_premium_uncapped"] = ratio_or_zero(F.col("ClaimAmount"), exposure)
    for c in caps:
        cols[f"pure_premium_capped_{c.label}"] = ratio_or_zero(F.col(c.loss_column), exposure)
    return df.withColumns(cols)


def policy_losses(policies: DataFrame, claims: DataFrame, caps: list[Cap] = CAPS) -> DataFrame:
    """Policy columns and 16 loss columns, one row per distinct ``IDpol``. Losses are missing without claims."""
    pol = distinct_policies(policies.select(*POLICY_COLUMNS))
    totals = claim_totals(claims.select("IDpol", "ClaimAmount").repartition("IDpol"), caps)
    return pol.join(totals, "IDpol", "left").select(*POLICY_COLUMNS, *loss_columns(caps))


def with_targets(policies: DataFrame, caps: list[Cap] = CAPS) -> DataFrame:
    """The table of :func:`policy_losses` with missing losses as 0, frequency, severities and pure premiums."""
    return pricing_targets(policies.fillna(0.0, subset=loss_columns(caps)), caps)


def modelling_table(policies: DataFrame, claims: DataFrame, caps: list[Cap] = CAPS) -> DataFrame:
    """The modelling table: policy columns, 16 loss columns, frequency, severities, pure premiums.

    One row per distinct ``IDpol``. Policies without claims get 0 losses.
    """
    return with_targets(policy_losses(policies, claims, caps), caps)

