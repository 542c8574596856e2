"""Per-policy claim totals kept current while claims stream in.

The stream is a stateful aggregation by ``IDpol`` in update mode: Spark's
state store holds each policy's running totals, and the checkpoint records
which input has been counted, so a restarted run resumes exactly where it
stopped. No watermark is set, because late rows must still count; the state
therefore holds one entry per policy ever seen, which is the table being kept.

Each micro-batch upserts its changed policies into a table keyed by ``IDpol``.
The table is versioned by batch id: batch ``b`` reads the newest complete
version before ``b``, replaces the changed keys and writes version ``b``. A
batch replayed after a failure rewrites the same version from the same
input, so the upsert is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow.functions.caps import CAPS, cap_amount
from tarifflow.runtime import output_path
from tarifflow.sources.tables import CLAIM_COLUMNS

# A batch costs a pass through the state and the table, so it takes many files.
FILES_PER_BATCH = 1000
TOTAL_COLUMNS = (["IDpol", "claim_rows", "ClaimAmount"] + [c.loss_column for c in CAPS]
                 + ["last_loaded_at"])


def claim_stream(spark: SparkSession, data_dir: str, table: str = "claims") -> DataFrame:
    """The claim files of ``data_dir`` read as a stream, in file arrival order."""
    schema = spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet").schema
    return (spark.readStream.schema(schema).option("basePath", data_dir)
            .option("maxFilesPerTrigger", FILES_PER_BATCH)
            .parquet(f"{data_dir.rstrip('/')}/{table}.parquet*").select(*CLAIM_COLUMNS))


def running_totals(claims: DataFrame) -> DataFrame:
    """Stateful totals per policy: rows, non-null raw and capped amounts, latest load time."""
    amount = F.col("ClaimAmount")
    aggs = [F.count(F.lit(1)).alias("claim_rows"), F.sum(amount).alias("ClaimAmount")]
    aggs += [F.sum(cap_amount(amount, c)).alias(c.loss_column) for c in CAPS]
    aggs.append(F.max("loaded_at").alias("last_loaded_at"))
    return claims.groupBy("IDpol").agg(*aggs)


def _finished_versions(spark: SparkSession, table_dir: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    out = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def latest_totals(spark: SparkSession, table_dir: str) -> DataFrame | None:
    versions = _finished_versions(spark, table_dir)
    if not versions:
        return None
    return spark.read.parquet(f"{table_dir}/v={versions[-1]}")


def _upsert(table_dir: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed = batch.select(
            "IDpol", "claim_rows", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c)
                                     for c in TOTAL_COLUMNS[2:-1]], "last_loaded_at")
        earlier = [v for v in _finished_versions(spark, table_dir) if v < batch_id]
        if earlier:
            kept = spark.read.parquet(f"{table_dir}/v={earlier[-1]}").join(
                changed.select("IDpol"), "IDpol", "left_anti")
            merged = kept.unionByName(changed)
        else:
            merged = changed
        merged.write.mode("overwrite").parquet(f"{table_dir}/v={batch_id}")
    return apply


def run_claim_totals(spark: SparkSession, data_dir: str, table_dir: str, checkpoint_dir: str,
                     table: str = "claims") -> DataFrame:
    """Process every claim file available now, upserting totals into ``table_dir``.

    Calling it again with the same folders resumes from the checkpoint and
    counts only files not yet seen.
    """
    query = (running_totals(claim_stream(spark, data_dir, table)).writeStream
             .outputMode("update").option("checkpointLocation", checkpoint_dir)
             .foreachBatch(_upsert(table_dir)).trigger(availableNow=True).start())
    query.awaitTermination()
    out = latest_totals(spark, table_dir)
    if out is None:
        return spark.createDataFrame([], running_totals(spark.read.parquet(
            f"{data_dir.rstrip('/')}/{table}.parquet").select(*CLAIM_COLUMNS)).schema)
    return out.select(*TOTAL_COLUMNS)


def claim_totals_streaming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the claims of ``data_dir`` into a fresh totals table and return it."""
    base = output_path(spark, "claim_totals_stream")
    return run_claim_totals(spark, data_dir, f"{base}/table", f"{base}/checkpoint")
