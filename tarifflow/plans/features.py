"""Feature jobs: vocabularies, cleaned quote features, vocabulary alignment, design terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarifflow.operators.features import align_categories as align_operator
from tarifflow.operators.features import category_vocabulary as vocabulary_operator
from tarifflow.operators.features import prepare_features as prepare_operator
from tarifflow.operators.linear import Design, complete_rows, design_of
from tarifflow.plans.portfolio import modelling
from tarifflow.plans.workspace import materialized, remembered
from tarifflow.sources.tables import (
    CATEGORICAL_FACTORS,
    NUMERIC_FACTORS,
    RATING_FACTORS,
    read_policies,
    read_quotes,
)

FEATURE_ORDER = ["quote_id", "VehBrand", "VehGas", "Area", "Region", "VehPower", "VehAge",
                 "DrivAge", "BonusMalus", "Density", "weight"]
# The model's categorical features in the order quotes list them.
QUOTE_CATEGORICAL = ["VehBrand", "VehGas", "Area", "Region"]


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered levels of each categorical factor over every policy record."""
    return vocabulary_operator(read_policies(spark, data_dir), CATEGORICAL_FACTORS).select(
        "feature", "level", "code")


def policy_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialized(spark, "policy_vocabulary", data_dir,
                        lambda: category_vocabulary(spark, data_dir))


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote requests cleaned into model features, one row per distinct request."""
    return prepare_operator(read_quotes(spark, data_dir), "quote_id", QUOTE_CATEGORICAL,
                            NUMERIC_FACTORS, "Exposure").select(*FEATURE_ORDER)


def align_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote features with codes mapped onto the policy vocabulary."""
    return align_operator(read_quotes(spark, data_dir), policy_vocabulary(spark, data_dir),
                          "quote_id", QUOTE_CATEGORICAL, NUMERIC_FACTORS, "Exposure").select(
        *FEATURE_ORDER)


def model_design(spark: SparkSession, data_dir: str, rows: DataFrame | None = None,
                 scope: str = "all") -> Design:
    """The pricing design over the complete rows (whole modelling table unless ``rows``)."""
    def build() -> Design:
        table = rows if rows is not None else modelling(spark, data_dir)
        return design_of(complete_rows(table, RATING_FACTORS), CATEGORICAL_FACTORS, NUMERIC_FACTORS)
    return remembered(spark, f"design_{scope}", data_dir, build)


def design_matrix_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The terms of the pricing design: intercept, treatment indicators, numeric factors."""
    design = model_design(spark, data_dir)
    rows = [(i, term, f, lv) for i, (term, f, lv) in enumerate(design.terms)]
    return spark.createDataFrame(rows, "position int, term string, factor string, level string")
