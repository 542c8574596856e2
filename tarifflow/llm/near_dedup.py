"""Near-duplicate documents by weighted minwise hashing of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow.llm.components import connected_components
from tarifflow.llm.shingles import mix, plain_words, shingle_hashes, slices
from tarifflow.llm.storage import stored
from tarifflow.sources import read_table

# Texts of similarity 0.8 share no band with a probability of (1 - 0.8 ** 6) ** 36, or 0.00002.
BANDS, BAND_ROWS = 36, 6
STEP = np.uint64(0xD1342543DE82EF95)
# Bags whose shingles are listed together.
SLICE_BAGS = 256


def bag_min_hash(text: np.ndarray, hashes: np.ndarray, texts: int, size: int) -> np.ndarray:
    """One signature row of ``size`` values per text, from its shingles' hashes (sorted by text).

    A shingle's weight is how often the text has it. The weight axis is cut at the powers of two, and
    each shingle has in every such range its own Poisson process of points, which are dealt at random
    to the places of the signature. A place keeps the earliest point below the shingle's weight, so two
    texts agree in a place with a probability equal to their weighted Jaccard similarity. Points are
    drawn in order of time, and a process ends once it is later than all places of its text.
    """
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    at = np.flatnonzero(new)
    weight = np.diff(np.append(at, len(text)))
    ranges = np.ceil(np.log2(weight)).astype(np.int64) + 1
    own = np.repeat(np.arange(len(at)), ranges)
    level = np.arange(len(own)) - np.repeat(np.cumsum(ranges) - ranges, ranges)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    width = np.maximum(low, 1.0)
    row, seed = text[at][own], mix(hashes[at][own] + level.astype(np.uint64) * STEP)
    share = np.minimum((weight[own] - low) / width, 1.0)
    time = np.zeros(len(row))
    earliest = np.full(texts * size, np.inf)
    latest = np.full(texts, np.inf)
    while len(row):
        seed = seed + STEP
        drawn = mix(seed)
        time = time - np.log(((drawn >> np.uint64(24)).astype(float) + 0.5) / 2.0 ** 40) / width
        alive = time < latest[row]
        if not alive.all():
            row, seed, share, time, width, drawn = (x[alive] for x in (row, seed, share, time, width, drawn))
        place = row * size + ((drawn & np.uint64(0xFFFFFF)) * np.uint64(size) >> np.uint64(24)).astype(np.int64)
        below = share == 1.0
        if not below.all():
            below |= (mix(drawn) >> np.uint64(11)).astype(float) / 2.0 ** 53 < share
            np.minimum.at(earliest, place[below], time[below])
        else:
            np.minimum.at(earliest, place, time)
        latest = earliest.reshape(texts, size).max(axis=1)
    return earliest.reshape(texts, size)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One key per band of each signature; the band's number is part of it."""
    values = signatures.view(np.uint64).reshape(len(signatures), BANDS, BAND_ROWS)
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), values.shape[:2])
    for i in range(BAND_ROWS):
        key = mix(key * STEP + values[:, :, i])
    return key.view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of each text's words, and the band keys; none for a text without words."""
    for batch in batches:
        words = [plain_words(t) for t in batch.column(1).to_pylist()]
        for part in slices(words):
            own = words[part]
            text, hashes = shingle_hashes(own)
            keys = band_keys(bag_min_hash(text, hashes, len(own), BANDS * BAND_ROWS))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0)[part], "size": np.bincount(text, minlength=len(own)), "digest": [blake2b(t, digest_size=16).digest() for t in own],
                "bands": pa.array([k if t else [] for k, t in zip(keys, own)], pa.list_(pa.int64()))})


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's shingles as sorted 64-bit hashes; the n-th copy of a shingle has a hash of its own."""
    for batch in batches:
        words = [plain_words(t) for t in batch.column(1).to_pylist()]
        for part in slices(words):
            text, hashes = shingle_hashes(words[part])
            order = np.lexsort((hashes, text))
            text, hashes = text[order], hashes[order]
            at = np.arange(len(text))
            new = np.ones(len(text), bool)
            new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
            copy = at - np.maximum.accumulate(np.where(new, at, 0))
            hashes = mix(hashes + copy.astype(np.uint64) * STEP)
            cuts = np.searchsorted(text, np.arange(len(words[part]) + 1))
            yield pa.RecordBatch.from_pydict({
                "id": batch.column(0)[part],
                "bag": pa.array([np.sort(hashes[a:b]).tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())})


def similarity(a: bytes, b: bytes) -> float:
    """Weighted Jaccard similarity of two shingle bags."""
    both = np.sort(np.concatenate([np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)]), kind="stable")
    common = int((both[1:] == both[:-1]).sum())
    return common / max(len(both) - common, 1)


def _similar(pairs: DataFrame, bags: DataFrame, least: float) -> DataFrame:
    """The pairs ``a, b`` whose texts are at least that similar."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [similarity(x, y) >= least for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(bags.select(F.col("id").alias("a"), F.col("bag").alias("bag_a")), "a")
            .join(bags.select(F.col("id").alias("b"), F.col("bag").alias("bag_b")), "b")
            .select("a", "b", "bag_a", "bag_b").mapInArrow(check, "a long, b long"))


def _first_leaders(shared: DataFrame) -> DataFrame:
    """Each text with the first leader of both kinds among its buckets."""
    first = shared.groupBy("id").agg(F.min("low").alias("low"), F.min_by("any", F.xxhash64("any")).alias("any"))
    return first.select(F.col("id").alias("x"), F.explode(F.array("low", "any")).alias("y")).where("x <> y")


def _labelled(shared: DataFrame, classes: DataFrame) -> DataFrame:
    """Bucket members with their own class and that of the bucket's leader."""
    led = classes.select(F.col("id").alias("low"), F.col("component").alias("lead"))
    return shared.join(classes, "id", "left").join(led, "low", "left").select(
        *shared.columns, F.coalesce("component", "id").alias("class"), F.coalesce("lead", "low").alias("low_class"))


def _hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per shingle of the bags."""
    for batch in batches:
        for part in (batch.slice(i, SLICE_BAGS) for i in range(0, len(batch), SLICE_BAGS)):
            bags = [np.frombuffer(bag, np.int64) for bag in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "id": np.repeat(part.column(0).to_numpy(), [len(bag) for bag in bags]), "shingle": np.concatenate(bags)})


def _within_reach(mixed: DataFrame, bags: DataFrame, least: float) -> DataFrame:
    """The bucket members that can have a similar text in their bucket, with their count of ``common`` shingles.

    Shingles that no other text has are common to no pair, so two texts share at most the smaller of
    their counts of common shingles. A copy whose own changes exceed what the similarity allows is thus
    left out without being compared with the rest of a large group. The bucket's leader ``low`` is now
    the text that meets most others in its buckets, which is the closest to what was copied.
    """
    shingles = bags.join(mixed.select("id").distinct(), "id", "left_semi").select("id", "bag").mapInArrow(
        _hashes, "id long, shingle long")
    single = shingles.groupBy("shingle").agg(F.min("id").alias("id"), F.count("*").alias("texts")).where("texts = 1")
    own = single.groupBy("id").agg(F.count("*").alias("own"))
    smallest = mixed.groupBy("bucket").agg(F.min("size").alias("smallest"))
    known = mixed.join(own, "id", "left").withColumn("common", F.col("size") - F.coalesce("own", F.lit(0)))
    other = F.greatest("smallest", "common")
    within = stored(known.join(smallest, "bucket").where(F.col("common") >= least * (F.col("size") + other - F.col("common")))
                    .select("bucket", "id", "size", "common", "n"), "within")
    nearness = within.groupBy("id").agg(F.sum("n").alias("nearness"), F.collect_set("bucket").alias("buckets"))
    known = stored(within.join(nearness, "id"), "known")
    central = known.groupBy("bucket").agg(F.max(F.struct("nearness", "id")).alias("central"))
    return known.drop("nearness").join(central, "bucket").select(
        "bucket", "buckets", "id", "size", "common", F.col("central.id").alias("low"), F.col("central.nearness").alias("nearness"))


def near_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """The near-duplicate class of every document: ``doc_id``, ``class_id`` and ``class_size``.

    Two documents are linked when their bags of five-word shingles have a weighted Jaccard similarity
    of at least ``least``; classes are the connected groups, named by their smallest id. Letters A to Z
    count in lower case, white space only separates words, and a text of fewer than five words is one
    shingle. Null, empty and blank texts form one class. Repeated rows each get a row; documents
    without an id are left out, for want of a name; an empty table gives no rows.

    Equal word sequences are merged first. Every text is compared with a few leaders of the buckets that
    its bands share with others, and the two texts of a bucket of two with each other. Only where a larger
    bucket then still holds several classes, its members outside the leader's class are compared with all
    the others, so large groups of copies never make all their pairs, and no link within a bucket is lost.
    Texts are not compared there when their numbers of shingles, or of shingles found in other texts, rule
    the similarity out.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text")).where(
        "doc_id IS NOT NULL")
    sketches = stored(docs.mapInArrow(_sketch, "doc_id long, size long, digest binary, bands array<long>"), "sketches")
    texts = stored(sketches.groupBy("digest").agg(F.min("doc_id").alias("id"), F.first("size").alias("size"),
                                                F.first("bands").alias("bands")), "texts")
    members = texts.select("id", "size", F.explode("bands").alias("bucket"))
    leaders = stored(members.groupBy("bucket").agg(
        F.min("id").alias("low"), F.min_by("id", F.xxhash64("id")).alias("any"), F.count("*").alias("n"),
        F.max("id").alias("high"), (F.min("size") / F.max("size")).alias("reach")).where("n > 1"), "leaders")
    shared = stored(members.join(leaders.drop("high", "reach"), "bucket"), "buckets")
    twos = leaders.where((F.col("n") == 2) & (F.col("reach") >= least)).select(F.col("low").alias("x"), F.col("high").alias("y"))
    ids = shared.select("id").distinct().withColumnRenamed("id", "doc_id")
    bags = stored(docs.join(ids, "doc_id", "left_semi").select("doc_id", "text").mapInArrow(_bags, "id long, bag binary"),
                  "bags").dropDuplicates(["id"])

    def compared(pairs: DataFrame) -> DataFrame:
        pairs = pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
        return stored(_similar(stored(pairs, "pairs"), bags, least), "links")

    # One leader of each kind per text and both texts of every bucket of two, then the most central text of
    # the larger buckets that are still mixed.
    links = compared(_first_leaders(shared).union(twos))
    classes = connected_components(links)
    labelled = stored(_labelled(shared.where("n > 2"), classes), "labelled")
    mixed = labelled.join(labelled.where("class <> low_class").select("bucket").distinct(), "bucket", "left_semi")
    open_texts = stored(_within_reach(mixed, bags, least), "open")
    central = open_texts.groupBy("id").agg(F.max(F.struct("nearness", "low"))["low"].alias("low"))
    links = links.union(compared(central.select(F.col("id").alias("x"), F.col("low").alias("y")).where("x <> y")))
    classes = connected_components(links)

    # What is still apart: members outside the leader's class against members of other classes.
    apart = stored(_labelled(open_texts, classes), "apart")
    columns = ["id", "size", "common", "class", "low_class", "buckets"]
    x, y = (apart.select("bucket", *(F.col(c).alias(f"{side}_{c}") for c in columns)) for side in "xy")
    common = F.least("x_common", "y_common")
    once = (F.col("x_id") < F.col("y_id")) | (F.col("y_class") == F.col("y_low_class"))
    first_shared = F.array_min(F.array_intersect("x_buckets", "y_buckets")) == F.col("bucket")
    more = compared(x.where("x_class <> x_low_class").join(y, "bucket")
                    .where((F.col("x_class") != F.col("y_class")) & once
                           & (common >= least * (F.col("x_size") + F.col("y_size") - common)) & first_shared)
                    .select(F.col("x_id").alias("x"), F.col("y_id").alias("y")))
    if not more.isEmpty():
        classes = connected_components(links.union(more))

    named = texts.join(classes, "id", "left").select("digest", F.coalesce("component", "id").alias("class_id"))
    found = stored(sketches.select("doc_id", "digest").join(stored(named, "classes"), "digest"), "found")
    sizes = stored(found.groupBy("class_id").agg(F.count("*").alias("class_size")), "sizes")
    return found.join(sizes, "class_id").select("doc_id", "class_id", "class_size")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
