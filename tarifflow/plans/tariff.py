"""Jobs that judge a premium against losses: deciles, lift, Lorenz curve, Gini, Tweedie loss.

The premium judged here is the in-force tariff; the model jobs reuse the
same operators on their own predictions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow.functions.caps import LARGE_LOSS
from tarifflow.functions.exprs import seeded_hash
from tarifflow.operators.ordered import gini_index as gini_operator
from tarifflow.operators.ordered import lift_table as lift_operator
from tarifflow.operators.ordered import lorenz_curve, row_positions, weighted_deciles as deciles_operator
from tarifflow.operators.tweedie import base_rate_table, tweedie_loss
from tarifflow.plans.portfolio import modelling, modelling_with_premium

TARGET = f"pure_premium_capped_{LARGE_LOSS.label}"
SEED = 42


def flat_premium(table: DataFrame) -> F.Column:
    """The flat premium: total uncapped loss over total exposure of the modelling table.

    Returned as a one-row aggregate column to be joined, never collected.
    """
    return F.try_divide(F.sum("ClaimAmount"), F.sum("Exposure"))


def _priced(spark: SparkSession, data_dir: str) -> DataFrame:
    return modelling_with_premium(spark, data_dir).where(
        (F.col("Exposure") > 0) & F.col("annual_premium").isNotNull())


def weighted_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten buckets of about equal exposure along the in-force premium."""
    d = deciles_operator(_priced(spark, data_dir).select("IDpol", "annual_premium", "Exposure"),
                         "annual_premium", "Exposure", "IDpol")
    return d.select("IDpol", "decile")


def lift_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposure-weighted lift table of the in-force premium against capped pure premium."""
    return lift_operator(_priced(spark, data_dir), TARGET, "annual_premium", "Exposure", "IDpol")


def _lorenz_input(spark: SparkSession, data_dir: str) -> DataFrame:
    table = modelling(spark, data_dir)
    rows = modelling_with_premium(spark, data_dir).select("IDpol", "Region", TARGET, "annual_premium")
    return attach_scalar(rows, table.agg(flat_premium(table).alias("flat")))


def attach_scalar(rows: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row, as a broadcast join on a constant."""
    keyed = one_row.withColumn("_one", F.lit(1))
    return rows.withColumn("_one", F.lit(1)).join(F.broadcast(keyed), "_one").drop("_one")


def ordered_lorenz_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered Lorenz curve of the in-force premium against the flat premium."""
    curve = lorenz_curve(_lorenz_input(spark, data_dir), TARGET, "flat", "annual_premium", "IDpol")
    return curve.select("point", "IDpol", "y", "b", "p", "r", "p_dist", "l_dist")


def lorenz_curve_sample(spark: SparkSession, data_dir: str, fraction: float = 0.1,
                        seed: int = SEED) -> DataFrame:
    """A seeded sample of ``floor(fraction * N)`` curve points (all if that is 0), in order.

    Points are ranked by a hash of (seed, point) with the distributed running
    count, and the first k are kept, so the sample has exactly k points.
    """
    curve = ordered_lorenz_curve(spark, data_dir)
    ranked = row_positions(curve.withColumn("_h", seeded_hash(seed, "point")), ["_h", "point"],
                           name="_rank", with_count=True)
    keep = F.floor(F.lit(fraction) * F.col("_rank_count"))
    chosen = ranked.where((keep == 0) | (F.col("_rank") <= keep))
    return chosen.select("point", "IDpol", "y", "b", "p", "r", "p_dist", "l_dist").orderBy("point")


def gini_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered Gini index of the in-force premium against the flat premium."""
    return gini_operator(_lorenz_input(spark, data_dir), TARGET, "flat", "annual_premium", "IDpol")


def gini_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered Gini index of the in-force premium within each region (NULL region as 'NA')."""
    rows = _lorenz_input(spark, data_dir).withColumn("Region", F.coalesce("Region", F.lit("NA")))
    return gini_operator(rows, TARGET, "flat", "annual_premium", "IDpol", ["Region"])


def base_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposure-weighted mean of the uncapped and capped pure premium, and its log."""
    return base_rate_table(modelling(spark, data_dir), ["pure_premium_uncapped", TARGET], "Exposure")


def tweedie_nloglik(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposure-weighted Tweedie loss of the in-force premium at powers 1.2, 1.5 and 1.85."""
    rows = modelling_with_premium(spark, data_dir).where(F.col("annual_premium") > 0)
    return tweedie_loss(rows, TARGET, "annual_premium", "Exposure", [1.2, 1.5, 1.85])

