"""Intermediate tables in the shared work folder, which cut a plan's lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tarifflow.runtime import output_path, write_table


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df``, written below the session's work folder and read from there."""
    path = output_path(df.sparkSession, name)
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
