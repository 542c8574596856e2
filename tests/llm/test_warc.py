"""Archives keep every page, store equal payloads once, and skip what a query does not ask for."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import zlib

import pytest
from pyspark.sql import functions as F

from tarifflow.llm import warc

# Made-up pages: copies, empty and null texts, a line break in the address, and text that looks like a record.
PAGES = [(5, "http://a/", "<p>one</p>", 1), (3, "http://b/", "<p>one</p>", 1), (9, "http://b/2", "<p>one</p>", 1), (1, None, None, 1),
         (2, "http://c/", "", 1), (4, "http://d/\r\nX: y", "WARC/1.1\r\nContent-Length: 0\r\n\r\n" * 3, 1), (6, "", "é漢" * 90_000, 1)]
SCHEMA = "page_id long, url string, html string, payload int"


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("warc") / "pages")
    warc.archive_pages(spark.createDataFrame(PAGES, SCHEMA).repartition(3), path)
    return path


def expected(pages, smallest=0):
    out = []
    for page_id, _, html, _ in pages:
        payload = (html or "").encode()
        first = min(p for p, _, other, _ in pages if (other or "").encode() == payload)
        revisit = first != page_id and len(payload) >= smallest
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        out.append((page_id, len(payload), digest, "revisit" if revisit else "response", first if revisit else None))
    return sorted(out)


def test_round_trip(spark, archive, tmp_path):
    assert sorted(tuple(r) for r in warc.archived_pages(spark, archive).collect()) == expected(PAGES)
    warc.archive_pages(spark.createDataFrame(PAGES, SCHEMA), f"file:{tmp_path}/large", min_revisit_bytes=5)
    assert sorted(tuple(r) for r in warc.archived_pages(spark, f"{tmp_path}/large").collect()) == expected(PAGES, 5)


def test_filters_reach_the_reader(spark, archive):
    records = warc.read_warc(spark, archive)
    found = records.where("warc_type = 'response' AND warc_target_uri LIKE 'http://b%' AND payload_length > 2")
    assert [bytes(r.payload) for r in found.collect()] == [b"<p>one</p>"]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Filter (isnotnull(payload_length" in plan and "warc_type#" not in plan.split("Filter")[1].split("\n")[0]
    assert records.where(F.col("warc_type").isin("revisit", "request")).count() == 3


def test_unwanted_payloads_are_not_inflated():
    content = [warc.record_bytes({"warc_type": kind, "payload": b"x" * 3_000_000}) for kind in ("request", "response", "request")]
    for file in (b"".join(map(warc._member, content)), b"".join(map(gzip.compress, content)), b"".join(content)):
        got = list(warc.read_records(io.BufferedReader(io.BytesIO(file)), lambda r: r["warc_type"] == "response", True))
        assert [(r["payload_length"], len(r["payload"])) for r in got] == [(3_000_000, 3_000_000)]
    broken = bytearray(b"".join(map(warc._member, content)))
    broken[1500:2500] = b"\xa5" * 1000  # ruins the first record's content, which nobody asks for
    got = list(warc.read_records(io.BufferedReader(io.BytesIO(broken)), lambda r: r["warc_type"] == "response", True))
    assert len(got) == 1
    with pytest.raises(zlib.error):
        list(warc.read_records(io.BufferedReader(io.BytesIO(broken)), lambda r: True, True))


def test_odd_tables(spark, tmp_path):
    empty = spark.createDataFrame([], SCHEMA)
    warc.archive_pages(empty, f"{tmp_path}/empty")
    assert warc.archived_pages(spark, f"{tmp_path}/empty").count() == 0
    rows = [(None, None, "a", 0), (7, "u", "a", 0), (7, "u", "a", 0), (None, "u", "b", 0)]
    warc.archive_pages(spark.createDataFrame(rows, SCHEMA), f"{tmp_path}/odd")
    got = [(r.page_id, r.record_type, r.refers_to) for r in warc.archived_pages(spark, f"{tmp_path}/odd").collect()]
    assert sorted(got, key=str) == [(7, "response", None), (7, "response", None), (None, "response", None), (None, "revisit", 7)]
