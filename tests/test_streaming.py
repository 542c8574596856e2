"""Streams read many files in one batch, and a rerun takes only the new ones."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

from tarifflow.sources.tables import QUOTE_COLUMNS
from tarifflow.streaming.claims import run_claim_totals
from tarifflow.streaming.quotes import run_quote_cleaning

DAY = datetime(2025, 1, 1)


def batches(checkpoint: Path) -> int:
    return len([p for p in (checkpoint / "commits").iterdir() if p.name.isdigit()])


def test_claim_files_share_a_batch(spark, tmp_path):
    def deliver(amount: float) -> None:
        spark.createDataFrame([(1, amount, DAY), (int(amount), 5.0, DAY)], "IDpol long, ClaimAmount double, loaded_at timestamp"
                              ).coalesce(1).write.mode("append").parquet(f"{tmp_path}/claims.parquet")

    def totals() -> list[tuple]:
        table = run_claim_totals(spark, str(tmp_path), f"{tmp_path}/table", f"{tmp_path}/checkpoint")
        return sorted(map(tuple, table.select("IDpol", "claim_rows", "ClaimAmount").collect()))

    for amount in (10.0, 20.0, 30.0):
        deliver(amount)
    assert totals() == [(1, 3, 60.0), (10, 1, 5.0), (20, 1, 5.0), (30, 1, 5.0)]
    assert batches(tmp_path / "checkpoint") == 1
    deliver(20.0)
    assert totals() == [(1, 4, 80.0), (10, 1, 5.0), (20, 2, 10.0), (30, 1, 5.0)]


def test_quote_files_share_a_batch(spark, tmp_path):
    types = {"quote_id": "long", "quoted_at": "timestamp", "Exposure": "double"}
    schema = ", ".join(f"{c} {types.get(c, 'string')}" for c in QUOTE_COLUMNS)
    vocabulary = spark.createDataFrame([(c, "A") for c in ("VehBrand", "VehGas", "Area", "Region")], "feature string, level string")

    def deliver(*ids: int) -> None:
        spark.createDataFrame([(i, DAY, 1.0, *["7"] * 4, "A", "A", "A", "7", "A") for i in ids], schema
                              ).coalesce(1).write.mode("append").parquet(f"{tmp_path}/quotes.parquet")

    def cleaned() -> list[int]:
        table = run_quote_cleaning(spark, str(tmp_path), vocabulary, f"{tmp_path}/table", f"{tmp_path}/checkpoint")
        return sorted(r.quote_id for r in table.collect())

    for ids in ((1, 2), (2, 3), (3, 4)):
        deliver(*ids)
    assert cleaned() == [1, 2, 3, 4]
    assert batches(tmp_path / "checkpoint") <= 2  # the second only closes the first
    deliver(4, 5)
    assert cleaned() == [1, 2, 3, 4, 5]
