"""Alignment of two tokenizers: which of their tokens cover the same bytes, and how often over a corpus.

Which documents hold a pair of tokens is kept as an inverted index of compressed bitmaps. Documents are
numbered in segments; each pair has, per segment, one bitmap for every binary digit ("plane") of its
number of links in a document. Counting bits gives the corpus-wide counts, and reading the bitmaps back
gives every document the counts of its pairs, so no row per document and pair is ever made.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tarifflow.llm.storage import stored
from tarifflow.llm.tokens import library_encoder, read_vocabulary, token_bytes
from tarifflow.runtime import small_side
from tarifflow.sources import read_table

# The most documents in a segment.
SEGMENT_DOCS = 1 << 13
# Characters that are aligned together. Longer texts are cut at a blank, where both tokenizers cut too.
SLICE = 200_000
_BLANK = re.compile(r"(?<=\S) (?=\S)")
ROWS = 4096

ALIGNED = pa.schema([("segment", pa.int64()), ("place", pa.int32()), ("doc_id", pa.int64()), ("n_a", pa.int64()),
                     ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups", pa.string()),
                     ("a", pa.int32()), ("b", pa.int32()), ("documents", pa.int64()), ("links", pa.int64()),
                     ("planes", pa.list_(pa.binary()))])
ALIGNED_DDL = ("segment long, place int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
               "a int, b int, documents long, links long, planes array<binary>")


def to_bitmap(places: np.ndarray) -> bytes:
    """A set of places in a segment: their numbers, or one bit per place where that is shorter."""
    if 16 * len(places) < SEGMENT_DOCS:
        return places.astype("<u2").tobytes()
    bits = np.zeros(SEGMENT_DOCS, bool)
    bits[places] = True
    return np.packbits(bits).tobytes()


def from_bitmap(bitmap: bytes) -> np.ndarray:
    if len(bitmap) < SEGMENT_DOCS // 8:
        return np.frombuffer(bitmap, "<u2")
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))


def chunks(text: str) -> Iterator[str]:
    """Parts of a text that are tokenized on their own; the blank between two parts belongs to neither."""
    start = 0
    while len(text) - start > SLICE and (cut := _BLANK.search(text, start + SLICE)):
        yield text[start:cut.start()]
        start = cut.end()
    yield text[start:]


class TokenAligner:
    """Encodes texts with a byte-level vocabulary (A) and a sentencepiece model (B) and matches the tokens."""

    def __init__(self, vocabulary: str, model: bytes):
        self.encode_a = library_encoder(vocabulary, special=False)
        self.model_b = SentencePieceProcessor(model_proto=model)
        known = token_bytes(vocabulary)
        self.bytes_a = [known.get(i, b"") for i in range(max(known) + 1)]
        pieces = [self.model_b.id_to_piece(i) for i in range(self.model_b.piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.model_b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.size_a, self.size_b = (np.array([len(b) for b in table]) for table in (self.bytes_a, self.bytes_b))
        # The digits of each id, one row per id, with room for a separator.
        names = [str(i).encode() for i in range(max(len(self.bytes_a), len(self.bytes_b)))]
        self.digits = np.array([len(name) for name in names])
        width = len(names[-1]) + 1
        self.names = np.frombuffer(b"".join(name.ljust(width) for name in names), np.uint8).reshape(-1, width)

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
        """Ids of each text in A and B, and whether the bytes of both are those of a blank and the text."""
        a = [self.encode_a(" " + text) for text in texts]
        b = self.model_b.encode(texts, num_threads=1)
        same = [b"".join(map(self.bytes_b.__getitem__, ids_b)) == (whole := b" " + text.encode())
                and b"".join(map(self.bytes_a.__getitem__, ids_a.tolist())) == whole
                for text, ids_a, ids_b in zip(texts, a, b)]
        return a, [np.array(ids, np.int64) for ids in b], np.array(same, bool)

    def align(self, a: list[np.ndarray], b: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]:
        """Counts (tokens of A, of B, groups, links) per text, each link's text and pair, and the groups' texts.

        Token ends cut the bytes into stretches, and every stretch belongs to one token of A and one of B:
        these are the linked pairs. A group ends where tokens of both end.
        """
        n = len(a)
        ids_a, ids_b = np.concatenate(a).astype(np.int64), np.concatenate(b)
        text_a, text_b = np.repeat(np.arange(n), [len(x) for x in a]), np.repeat(np.arange(n), [len(x) for x in b])
        end_a, end_b = np.cumsum(self.size_a[ids_a]), np.cumsum(self.size_b[ids_b])
        ends = np.union1d(end_a, end_b)
        at_a, at_b = np.searchsorted(end_a, ends), np.searchsorted(end_b, ends)
        shared = ends[(end_a[at_a] == ends) & (end_b[at_b] == ends)]
        text_of_link = text_a[at_a]
        counts = np.stack([np.bincount(x, minlength=n) for x in
                           (text_a, text_b, text_a[np.searchsorted(end_a, shared)], text_of_link)], axis=1)
        # Written group by group, tokens of A first: "a1,a2|b1;a3|b2".
        turn = np.concatenate([2 * np.searchsorted(shared, end_a), 2 * np.searchsorted(shared, end_b) + 1])
        order = np.argsort(turn, kind="stable")
        ids, turn = np.concatenate([ids_a, ids_b])[order], np.append(turn[order], -1)
        same_side, same_group = turn[:-1] == turn[1:], turn[:-1] // 2 == turn[1:] // 2
        letters, digits = self.names[ids], self.digits[ids]
        letters[np.arange(len(ids)), digits] = np.where(same_side, ord(","), np.where(same_group, ord("|"), ord(";")))
        written = letters[np.arange(letters.shape[1]) <= digits[:, None]].tobytes().decode("ascii")
        text_of = np.concatenate([text_a, text_b])[order]
        stops = np.cumsum(np.bincount(text_of, digits + 1, n).astype(np.int64)).tolist()
        groups = [written[start:stop - 1] for start, stop in zip([0, *stops], stops)]
        return counts, text_of_link, ids_a[at_a] * len(self.bytes_b) + ids_b[at_b], groups


class Segment:
    """Up to ``SEGMENT_DOCS`` documents, their counts and groups, and the entries of their pairs."""

    def __init__(self, aligner: TokenAligner, number: int):
        self.aligner, self.number = aligner, number
        self.doc_ids: list[int | None] = []
        self.counts = np.zeros((SEGMENT_DOCS, 4), np.int64)
        self.groups: list[list[str]] = []
        self.broken: set[int] = set()
        self.entries: list[np.ndarray] = []  # pair and place in one number, each with its links
        self.links: list[np.ndarray] = []
        self.held = 0

    def add(self, part: list[tuple[int, str]]) -> None:
        """Aligns texts, each given with its document's place."""
        a, b, same = self.aligner.encode([text for _, text in part])
        places = np.array([place for place, _ in part])
        self.broken.update(places[~same].tolist())
        keep = np.flatnonzero(same)
        if not len(keep):
            return
        counts, text, pair, groups = self.aligner.align([a[i] for i in keep], [b[i] for i in keep])
        np.add.at(self.counts, places[keep], counts)
        for i, written in zip(keep, groups):
            self.groups[part[i][0]].append(written)
        entries, links = np.unique(pair * SEGMENT_DOCS + places[keep][text], return_counts=True)
        self.entries.append(entries)
        self.links.append(links)
        self.held += len(entries)

    def rows(self) -> Iterator[pa.RecordBatch]:
        """The documents, then the bitmaps of every pair."""
        size = len(self.doc_ids)
        for place in self.broken:
            self.counts[place], self.groups[place] = 0, []
        # Long texts make large batches, so documents leave in small ones.
        for low in range(0, size, 64):
            part = range(low, min(low + 64, size))
            yield _batch(len(part), segment=[self.number] * len(part), place=list(part),
                         doc_id=[self.doc_ids[i] for i in part], groups=[";".join(self.groups[i]) for i in part],
                         **dict(zip(("n_a", "n_b", "n_groups", "n_links"), self.counts[part.start:part.stop].T)))
        if not self.entries:
            return
        entries, of = np.unique(np.concatenate(self.entries), return_inverse=True)
        links = np.bincount(of, np.concatenate(self.links)).astype(np.int64)
        if self.broken:
            whole = ~np.isin(entries % SEGMENT_DOCS, list(self.broken))
            entries, links = entries[whole], links[whole]
        pairs, places = entries // SEGMENT_DOCS, entries % SEGMENT_DOCS
        first = np.flatnonzero(np.diff(pairs, prepend=-1))
        rows: list[list[bytes]] = []
        for low, high in zip(first, [*first[1:], len(pairs)]):
            own, count = places[low:high], links[low:high]
            rows.append([to_bitmap(own[(count >> k) & 1 == 1]) for k in range(int(count.max()).bit_length())])
        documents = np.diff(np.append(first, len(pairs)))
        total = np.add.reduceat(links, first) if len(first) else first
        a, b = np.divmod(pairs[first], len(self.aligner.bytes_b))
        for low in range(0, len(first), ROWS):
            part = slice(low, low + ROWS)
            yield _batch(len(a[part]), segment=[self.number] * len(a[part]), a=a[part], b=b[part],
                         documents=documents[part], links=total[part], planes=rows[part])


def _batch(size: int, **columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type)
                                       for f in ALIGNED], schema=ALIGNED)


@lru_cache(maxsize=1)
def _aligner(vocabulary: str, model: bytes) -> TokenAligner:
    return TokenAligner(vocabulary, model)


def index_alignments(docs: DataFrame, vocabulary_path: str | None = None, model_path: str | None = None,
                     segment_entries: int = 2_000_000) -> DataFrame:
    """Tokenizes every text twice; gives a row per document and a row per pair of tokens and segment.

    Document rows (``place`` is not null) hold the document's segment and place, token, group and link
    counts, and the text of its ``groups``. Pair rows (``a`` is not null) hold the ids, how many documents
    and links of the segment have them linked, and the bitmaps. A null or empty text, or one that either
    tokenizer doesn't keep byte for byte, has no tokens; a repeated row is a document of its own; an empty
    table gives no rows. Write the result before reading it twice: segments follow the input's partitions.
    A segment ends early when it holds ``segment_entries`` (pair, document) entries, which bounds memory.
    """
    vocabulary = read_vocabulary(vocabulary_path)
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        segment = Segment(_aligner(vocabulary, model), number)
        waiting: list[tuple[int, str]] = []
        length = 0
        for batch in batches:
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                place = len(segment.doc_ids)
                segment.doc_ids.append(doc_id)
                segment.groups.append([])
                for part in chunks(text) if text else ():
                    waiting.append((place, part))
                    length += len(part)
                    if length >= SLICE:
                        segment.add(waiting)
                        waiting, length = [], 0
                if len(segment.doc_ids) == SEGMENT_DOCS or segment.held >= segment_entries:
                    if waiting:
                        segment.add(waiting)
                        waiting, length = [], 0
                    yield from segment.rows()
                    number += 1
                    segment = Segment(segment.aligner, number)
        if waiting:
            segment.add(waiting)
        yield from segment.rows()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(index, ALIGNED_DDL)


def pair_counts(index: DataFrame) -> DataFrame:
    """Per pair of ids the documents and links of the whole corpus; ``best`` marks each B id's most linked ones."""
    pairs = index.where("a IS NOT NULL").groupBy("a", "b").agg(
        F.sum("documents").alias("documents"), F.sum("links").alias("links"))
    return pairs.withColumn("best", F.col("links") == F.max("links").over(Window.partitionBy("b")))


def document_scores(index: DataFrame, pairs: DataFrame) -> DataFrame:
    """Hands the pairs' counts back to the documents in their bitmaps.

    Gives, per segment and place that has links, ``n_best`` (links whose pair is ``best``) and ``count_sum``
    (the corpus-wide count of each link's pair, summed).
    """
    schema = pa.schema([("segment", pa.int64()), ("place", pa.int32()), ("n_best", pa.int64()), ("count_sum", pa.int64())])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sums = None, np.zeros((SEGMENT_DOCS, 2), np.int64)

        def scores() -> pa.RecordBatch:
            places = np.flatnonzero(sums[:, 1])
            return pa.RecordBatch.from_arrays([pa.array([current] * len(places), pa.int64()), pa.array(places, pa.int32()),
                                               *map(pa.array, sums[places].T)], schema=schema)

        for batch in batches:
            for segment, total, best, planes in zip(*(column.to_pylist() for column in batch.columns)):
                if segment != current:
                    if current is not None:
                        yield scores()
                    current, sums = segment, np.zeros((SEGMENT_DOCS, 2), np.int64)
                for k, bitmap in enumerate(planes):
                    if bitmap:
                        sums[from_bitmap(bitmap)] += (best << k, total << k)
        if current is not None:
            yield scores()

    found = (index.where("a IS NOT NULL").select("segment", "a", "b", "planes")
             .join(small_side(pairs.select("a", "b", F.col("links").alias("total"), "best")), ["a", "b"]))
    return (found.select("segment", "total", "best", "planes").repartition("segment").sortWithinPartitions("segment")
            .mapInArrow(add_up, "segment long, place int, n_best long, count_sum long"))


def align_tokenizers(docs: DataFrame, vocabulary_path: str | None = None, model_path: str | None = None,
                     groups: Column | None = None, segment_entries: int = 2_000_000) -> DataFrame:
    """Aligns two tokenizations of every document and scores the links by their counts over all documents.

    Gives ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups`` (ids as ``a1,a2|b1;a3|b2,b3``),
    ``n_best`` and ``count_sum``. ``groups`` can be an expression of that column, to keep less of it. Odd
    texts are treated as in :func:`index_alignments`; documents without tokens have zeros.
    """
    index = index_alignments(docs, vocabulary_path, model_path, segment_entries)
    index = stored(index if groups is None else index.withColumn("groups", groups), "alignments")
    pairs = stored(pair_counts(index), "token-pairs")
    return index.where("place IS NOT NULL").join(document_scores(index, pairs), ["segment", "place"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups",
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")))


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment counts and scores of every document, with a digest of its groups."""
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise(F.col("groups"))
    return align_tokenizers(read_table(spark, data_dir, "documents"), groups=digest).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
