"""Joins in which a few keys may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Groups above this fraction of all rows are broadcast, and there can be no more of them than its inverse.
HOT_SHARE = 1 / 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: list[str], size: str) -> DataFrame:
    """Adds to each row what ``groups`` says of its key; null where it says nothing.

    ``groups`` has one row per key, and ``size`` counts the key's rows. Groups with over a thousandth of
    the rows, at most a thousand, are broadcast. Their rows are then dealt out at random while the others
    meet their groups by a shuffle, in which no key holds more than that share.
    """
    values = [c for c in groups.columns if c not in key and c != size]
    total = groups.agg(F.sum(size)).first()[0] or 0
    hot = groups.where(F.col(size) > total * HOT_SHARE).select(
        *key, F.lit(True).alias("_hot"), *(F.col(v).alias(f"_hot_{v}") for v in values))
    cold = groups.where(F.col(size) <= total * HOT_SHARE).select(*key, F.lit(0).alias("_salt"), *values)
    spread = F.pmod(F.xxhash64(*rows.columns), F.lit(1_000_003)).cast("int") + 1
    joined = (rows.join(F.broadcast(hot), key, "left")
              .withColumn("_salt", F.when(F.col("_hot"), spread).otherwise(F.lit(0)))
              .join(cold, [*key, "_salt"], "left"))
    return joined.select(*rows.columns, *(F.when(F.col("_hot"), F.col(f"_hot_{v}")).otherwise(F.col(v)).alias(v)
                                          for v in values))
