"""Turns a table of raw documents into packed training sequences.

Each stage takes what the one before kept: documents in no known language go, then exact copies, then
near copies; secrets are masked; the rest is tokenized and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow.llm.exact_dedup import DigestIndex, text_digest
from tarifflow.llm.language import fit_language_model, identify_languages
from tarifflow.llm.near_dedup import near_duplicates
from tarifflow.llm.packing import pack_documents
from tarifflow.llm.secret_scan import mask_secrets, starter_forest
from tarifflow.llm.storage import stored
from tarifflow.runtime import output_path
from tarifflow.sources import read_table


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that have no letters or read like none of the labelled languages."""
    rows = docs.select("doc_id", "text", F.struct("*").alias("_row"))  # columns of any name travel inside
    return identify_languages(rows, fit_language_model(docs), keep=["_row"]).where("NOT rejected").select("_row.*")


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one row of each text; runs of white space count as one blank.

    Rows are told apart by id and text, so another text under the id of a dropped row stays.
    """
    found = DigestIndex(spark, output_path(spark, "digest-index")).add(docs)
    key = ["doc_id", "_digest"]
    dropped = found.where("NOT kept").select("doc_id", F.col("digest").alias("_digest"))
    return docs.withColumn("_digest", text_digest()).join(dropped, key, "left_anti").dropDuplicates(key).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate class.

    Different texts under one id all stay, since a class can't say which of them it means.
    """
    shared = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    dropped = near_duplicates(docs).where("doc_id <> class_id").select("doc_id").join(shared, "doc_id", "left_anti")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def secrets_masked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps all documents, with their secrets replaced and their lengths counted again."""
    masked = mask_secrets(docs, starter_forest(spark))
    return masked.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, in training sequences of 1,024."""
    return pack_documents(docs)


STAGES = [
    ("language", known_languages),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("secrets", secrets_masked),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each one's result is written before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
