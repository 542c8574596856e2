"""Shared intermediate tables, written once per Spark application.

Jobs that start from the same derived table (the modelling table, the split,
fitted models) read it from the shared work folder instead of recomputing
it. The written table also cuts the lineage, so a lost executor costs a
re-read rather than a replay from the raw files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow.runtime import output_path, write_table

_TABLES: dict[tuple[str, str, str], str] = {}
_VALUES: dict[tuple[str, str, str], object] = {}


def _key(spark: SparkSession, name: str, data_dir: str) -> tuple[str, str, str]:
    """A key that changes with the tables: it holds the size and time of each entry of the data folder."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(data_dir)
    system = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    state = sorted((entry.getPath().getName(), entry.getLen(), entry.getModificationTime())
                   for entry in system.listStatus(folder))
    return (spark.sparkContext.applicationId, name, f"{data_dir} {state}")


def materialized(spark: SparkSession, name: str, data_dir: str,
                 build: Callable[[], DataFrame], sides: tuple[str, list[str]] | None = None) -> DataFrame:
    """The table ``name`` of a data folder, built and written on first use and after the folder's tables change.

    ``sides`` names a column and all its values, which get a folder each. They are written one after another,
    since writing them together would sort all rows.
    """
    key = _key(spark, name, data_dir)
    path = _TABLES.get(key)
    if path is None:
        path = output_path(spark, name)
        table = build()
        if sides:
            column, values = sides
            for value in values:
                write_table(table.where(F.col(column) == value).drop(column), f"{path}/{column}={value}")
        else:
            write_table(table, path)
        _TABLES[key] = path
    return spark.read.parquet(path)


def is_written(spark: SparkSession, name: str, data_dir: str) -> bool:
    """Whether :func:`materialized` has written this table."""
    return _key(spark, name, data_dir) in _TABLES


def remembered(spark: SparkSession, name: str, data_dir: str, build: Callable[[], object]) -> object:
    """A small driver-side result (edges, coefficients, a fitted model) computed on first use."""
    key = _key(spark, name, data_dir)
    if key not in _VALUES:
        _VALUES[key] = build()
    return _VALUES[key]
