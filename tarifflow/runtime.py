"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A side with at most this many rows may be broadcast to every task.
BROADCAST_MAX_ROWS = 200_000


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Intermediate and output tables are written below it, so every executor
    can read them and a lost executor costs a recomputation, not the job.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def output_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the work folder for a table called ``name``."""
    return f"{work_dir(spark)}/tarifflow/{name}-{uuid.uuid4().hex[:12]}"


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` when it has at most ``max_rows`` rows, else leave it to a shuffle join."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what an earlier attempt left there."""
    df.write.mode("overwrite").parquet(path)
