"""Quote requests cleaned as they stream in, once per request.

Re-sent copies are dropped with streaming de-duplication on ``quote_id``
(the state keeps every id seen, because a copy may come at any time and
nothing may be dropped for lateness). Codes are mapped onto the policy
vocabulary, fixed when the run starts, through stream-static joins. The
file sink and the checkpoint together make the output exactly-once, so a
restarted run neither loses nor repeats a request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarifflow.operators.features import align_categories
from tarifflow.plans.features import FEATURE_ORDER, QUOTE_CATEGORICAL, category_vocabulary
from tarifflow.runtime import output_path
from tarifflow.sources.tables import NUMERIC_FACTORS, QUOTE_COLUMNS

# A batch costs a task per part of the state, however little it reads, so it takes many files.
FILES_PER_BATCH = 1000


def quote_stream(spark: SparkSession, data_dir: str, table: str = "quotes") -> DataFrame:
    schema = spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet").schema
    return (spark.readStream.schema(schema).option("basePath", data_dir)
            .option("maxFilesPerTrigger", FILES_PER_BATCH)
            .parquet(f"{data_dir.rstrip('/')}/{table}.parquet*").select(*QUOTE_COLUMNS))


def run_quote_cleaning(spark: SparkSession, data_dir: str, vocabulary: DataFrame, sink_dir: str,
                       checkpoint_dir: str, table: str = "quotes") -> DataFrame:
    """Append cleaned, de-duplicated quotes to ``sink_dir``; rerun with the same folders to resume."""
    cleaned = align_categories(quote_stream(spark, data_dir, table), vocabulary, "quote_id",
                               QUOTE_CATEGORICAL, NUMERIC_FACTORS, "Exposure", keep=["quoted_at"])
    query = (cleaned.select(*FEATURE_ORDER, "quoted_at").writeStream.format("parquet")
             .outputMode("append").option("path", sink_dir)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(sink_dir)


def quote_stream_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the quotes of ``data_dir`` into a fresh scoring-ready table and return it."""
    base = output_path(spark, "quotes_clean_stream")
    vocab = category_vocabulary(spark, data_dir).persist()
    try:
        return run_quote_cleaning(spark, data_dir, vocab, f"{base}/table", f"{base}/checkpoint")
    finally:
        vocab.unpersist()
