"""Byte-pair encoding and decoding with a public vocabulary."""

from __future__ import annotations

import heapq
import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow.llm.tokens import PRINTABLE_BYTES, WORDS, read_vocabulary, token_bytes
from tarifflow.sources import read_table

# Parts from which scanning for the lowest rank costs more than keeping the ranks in a heap.
LONG_WORD = 200
# Texts whose ids are returned together.
SLICE = 64
NO_MERGE = 1 << 40
# Distinct words in each of a worker's two generations, about 70 MB.
MAX_WORDS = 500_000


class WordIds(dict):
    """Id bytes of each word, found by ``encode_word`` when it is first asked for.

    When the table is full it becomes the older generation, from which words return as they are used
    again, so common words are never encoded twice. Long words are not kept.
    """

    def __init__(self, encode_word: Callable[[str], bytes], most: int = MAX_WORDS):
        super().__init__()
        self.encode_word, self.most = encode_word, most
        self.old: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self.old.get(word) or self.encode_word(word)
        if len(word) <= LONG_WORD:
            if len(self) >= self.most:
                self.old = dict(self)
                self.clear()
            self[word] = ids
        return ids


class BytePairCoder:
    """Encodes and decodes with the merges and byte strings of one vocabulary file."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        self.ids: dict[str, int] = spec["model"]["vocab"]
        merges = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.ranks = {(left, right): rank for rank, (left, right) in enumerate(merges)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = re.compile("|".join(f"({re.escape(t)})" for t in self.special) or "(?!)").split
        self.split_words = regex.compile(WORDS).findall
        self.bytes_of = token_bytes(vocabulary)
        others = [b for b in range(256) if b not in PRINTABLE_BYTES]
        self.written = dict(zip([*PRINTABLE_BYTES, *others], map(chr, [*PRINTABLE_BYTES, *range(256, 256 + len(others))])))
        self.words = WordIds(self.encode_word)

    def encode_word(self, word: str) -> bytes:
        """Ids of one word, whose bytes the vocabulary writes as characters."""
        written = word.encode().decode("latin-1").translate(self.written)
        return array("I", map(self.ids.__getitem__, self.merge(written))).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text, as little-endian unsigned 32-bit integers."""
        ids: list[bytes] = []
        for part in self.split_special(text):
            if part in self.special:
                ids.append(array("I", [self.special[part]]).tobytes())
            elif part:
                ids.extend(map(self.words.__getitem__, self.split_words(part)))
        return b"".join(ids)

    def decode(self, ids: bytes) -> str:
        """The text that ids stand for; bytes that are no valid text become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")

    def merge(self, word: str) -> list[str]:
        """The parts of a word after all merges, lowest rank first and leftmost among equals."""
        if len(word) > LONG_WORD:
            return self._merge_long(word)
        rank, bounds = self.ranks.get, list(range(len(word) + 1))
        ranks = [rank(pair, NO_MERGE) for pair in zip(word, word[1:])]
        while ranks and (lowest := min(ranks)) < NO_MERGE:
            i = ranks.index(lowest)
            del ranks[i], bounds[i + 1]
            part = word[bounds[i]:bounds[i + 1]]
            if i < len(ranks):
                ranks[i] = rank((part, word[bounds[i + 1]:bounds[i + 2]]), NO_MERGE)
            if i:
                ranks[i - 1] = rank((word[bounds[i - 1]:bounds[i]], part), NO_MERGE)
        return [word[a:b] for a, b in zip(bounds, bounds[1:])]

    def _merge_long(self, word: str) -> list[str]:
        """The same for a long word, in time that grows little faster than its length."""
        end = len(word)
        after, before = list(range(1, end + 1)), list(range(-1, end))
        heap: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            """Queues the merge of the part at i with the next one."""
            if i >= 0 and (middle := after[i]) < end:
                rank = self.ranks.get((word[i:middle], word[middle:after[middle]]))
                if rank is not None:
                    heapq.heappush(heap, (rank, i, middle, after[middle]))

        for i in range(end):
            offer(i)
        while heap:
            _, i, middle, stop = heapq.heappop(heap)
            if after[i] == middle and middle < end and after[middle] == stop:
                after[i], before[stop], after[middle] = stop, i, -1
                offer(i)
                offer(before[i])
        parts, i = [], 0
        while i < end:
            parts.append(word[i:after[i]])
            i = after[i]
        return parts


@lru_cache(maxsize=2)
def _coder(vocabulary: str) -> BytePairCoder:
    return BytePairCoder(vocabulary)


def encode_and_decode(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Each document's token ids, and the text that they decode to.

    ``ids`` holds little-endian unsigned 32-bit integers. Ids equal those of the vocabulary file's own
    library, special tokens within the text included. A null or empty text has no ids and decodes to
    the empty text; repeated rows are encoded again; an empty table gives no rows. Texts are handled
    whole, a slice at a time.
    """
    vocabulary = read_vocabulary(vocabulary_path)
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("decoded", pa.string())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(vocabulary)
        for batch in batches:
            for low in range(0, batch.num_rows, SLICE):
                part = batch.slice(low, SLICE)
                ids = [coder.encode(t or "") for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.binary()), pa.array(map(coder.decode, ids), pa.string())],
                    schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, ids binary, decoded string")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document."""
    return encode_and_decode(read_table(spark, data_dir, "documents")).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
