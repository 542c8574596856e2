"""Model features: category vocabularies, cleaning of raw inputs, vocabulary alignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarifflow.functions.exprs import MISSING_LEVEL, text_to_number
from tarifflow.runtime import small_side

FEATURE_COLUMNS = ["VehBrand", "VehGas", "Area", "Region", "VehPower", "VehAge", "DrivAge",
                   "BonusMalus", "Density", "weight"]


def category_vocabulary(df: DataFrame, features: list[str]) -> DataFrame:
    """``feature, level, code``: distinct stored values in code-point order, coded from 0.

    ``__MISSING__`` follows with the next code when the feature is NULL on any row.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("level")) for f in features
    ])).alias("u")).select("u.*")
    levels = long.where(F.col("level").isNotNull()).distinct()
    coded = levels.withColumn("code", (F.row_number().over(
        Window.partitionBy("feature").orderBy("level")) - 1).cast("int"))
    stats = long.groupBy("feature").agg(F.count_if(F.col("level").isNull()).alias("_nulls"),
                                       F.count_distinct("level").alias("_levels"))
    missing = stats.where(F.col("_nulls") > 0).select(
        "feature", F.lit(MISSING_LEVEL).alias("level"), F.col("_levels").cast("int").alias("code"))
    return coded.unionByName(missing)


def clean_weight(c: str) -> F.Column:
    v = F.col(c).cast("double")
    return F.when(v.isNull() | F.isnan(v), F.lit(0.0)).otherwise(v)


def prepare_features(df: DataFrame, key: str, categorical: list[str], numeric: list[str],
                     weight: str) -> DataFrame:
    """Missing categories become ``__MISSING__``; numbers parse from text or become 0; weight 0 if missing.

    One row per distinct ``key`` (copies of a row are identical).
    """
    rows = df.dropDuplicates([key])
    cols = [F.col(key)]
    cols += [F.coalesce(F.col(c).cast("string"), F.lit(MISSING_LEVEL)).alias(c) for c in categorical]
    cols += [text_to_number(F.col(c).cast("string")).alias(c) for c in numeric]
    cols.append(clean_weight(weight).alias("weight"))
    return rows.select(*cols)


def align_categories(df: DataFrame, vocabulary: DataFrame, key: str, categorical: list[str],
                     numeric: list[str], weight: str, keep: list[str] | None = None) -> DataFrame:
    """Map codes onto a training vocabulary; numbers and weight as in ``prepare_features``.

    A code equal to a level of its feature is kept; any other value, NULL
    included, becomes ``__MISSING__`` when the vocabulary has it and NULL when
    not. Each feature's vocabulary is joined by value (broadcast when small).
    ``keep`` names input columns carried through unchanged.
    """
    keep = list(keep or [])
    rows = df.dropDuplicates([key])
    has_missing = (vocabulary.where(F.col("level") == MISSING_LEVEL).select("feature").distinct()
                   .withColumn("_m", F.lit(True)))
    out = rows.select(key, *keep, *[F.col(c).cast("string").alias(f"_raw_{c}") for c in categorical],
                      *[text_to_number(F.col(c).cast("string")).alias(c) for c in numeric],
                      clean_weight(weight).alias("weight"))
    for c in categorical:
        known = vocabulary.where((F.col("feature") == c) & (F.col("level") != MISSING_LEVEL)).select(
            F.col("level").alias(f"_raw_{c}"), F.lit(True).alias(f"_k_{c}"))
        out = out.join(small_side(known), f"_raw_{c}", "left")
        flag = has_missing.where(F.col("feature") == c).select(F.col("_m").alias(f"_m_{c}"))
        out = _attach_flag(out, flag, f"_m_{c}")
    cols = [F.col(key)]
    for c in categorical:
        mapped = (F.when(F.col(f"_k_{c}"), F.col(f"_raw_{c}"))
                  .when(F.col(f"_m_{c}"), F.lit(MISSING_LEVEL)))
        cols.append(mapped.alias(c))
    cols += [F.col(c) for c in numeric] + [F.col("weight")] + [F.col(c) for c in keep]
    return out.select(*cols)


def _attach_flag(rows: DataFrame, flag: DataFrame, name: str) -> DataFrame:
    # ``flag`` has at most one row: join it on a constant key, as a broadcast.
    keyed = flag.withColumn("_one", F.lit(1))
    return rows.withColumn("_one", F.lit(1)).join(F.broadcast(keyed), "_one", "left").drop("_one")
