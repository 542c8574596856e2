"""Readers for the portfolio tables.

Each table is one Parquet dataset named after the table inside a data folder.
Readers return the stored columns unchanged, so filters and projections
applied later reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

POLICY_COLUMNS = ["IDpol", "ClaimNb", "Exposure", "VehPower", "VehAge", "DrivAge",
                  "BonusMalus", "VehBrand", "VehGas", "Area", "Density", "Region"]
CLAIM_COLUMNS = ["IDpol", "ClaimAmount", "loaded_at"]
PREMIUM_COLUMNS = ["IDpol", "annual_premium"]
QUOTE_COLUMNS = ["quote_id", "quoted_at", "Exposure", "VehPower", "VehAge", "DrivAge",
                 "BonusMalus", "VehBrand", "VehGas", "Area", "Density", "Region"]

CATEGORICAL_FACTORS = ["Area", "VehBrand", "VehGas", "Region"]
NUMERIC_FACTORS = ["VehPower", "VehAge", "DrivAge", "BonusMalus", "Density"]
# The nine rating factors in the order the one-way analysis reports them.
RATING_FACTORS = ["Area", "VehPower", "VehAge", "DrivAge", "BonusMalus",
                  "VehBrand", "VehGas", "Density", "Region"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "policies").select(*POLICY_COLUMNS)


def read_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "claims").select(*CLAIM_COLUMNS)


def read_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "inforce_premiums").select(*PREMIUM_COLUMNS)


def read_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quotes").select(*QUOTE_COLUMNS)
