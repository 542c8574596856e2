"""Packing of tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow.llm.tokens import library_encoder, read_vocabulary
from tarifflow.sources import read_table

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")
# Documents whose pieces are returned together.
SLICE = 64


class WindowPacker:
    """Packs a stream of token runs into sequences of ``size``, with ``open_windows`` open at a time.

    A run that fits goes to the window it leaves the least room in. When it fits nowhere, the fullest
    window is topped up with the run's head and emitted. At the end the open windows are merged, and
    the rest that fills no sequence is cut into lengths that are powers of two, which need no padding.
    """

    def __init__(self, size: int, open_windows: int, first_id: int):
        self.size, self.open_windows, self.next_id = size, open_windows, first_id
        self.windows: list[tuple[int, list[tuple]]] = []

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        """Takes a document; gives the rows of the sequences that are now complete."""
        total, start = len(ids) // 4, 0
        while start < total:
            run = min(total - start, self.size)
            fits = [(size, i) for i, (size, _) in enumerate(self.windows) if size + run <= self.size]
            if run == self.size or not fits and len(self.windows) < self.open_windows:
                self.windows.append((0, []))
                at = len(self.windows) - 1
            else:
                at = max(fits)[1] if fits else max(range(len(self.windows)), key=lambda i: self.windows[i][0])
            filled, pieces = self.windows[at]
            run = min(run, self.size - filled)
            pieces.append((doc_id, start, run, ids[4 * start:4 * (start + run)], total))
            self.windows[at] = (filled + run, pieces)
            start += run
            if filled + run == self.size:
                yield from self._emit(self.windows.pop(at)[1])

    def finish(self) -> Iterator[tuple]:
        """Merges the open windows; gives the rows of the last sequences."""
        rest = [piece for _, pieces in self.windows for piece in pieces]
        left = sum(piece[2] for piece in rest)
        self.windows = []
        while left:
            room = length = self.size if left >= self.size else 1 << (left.bit_length() - 1)
            pieces = []
            while room:
                doc_id, start, run, ids, total = rest.pop(0)
                if run > room:
                    rest.insert(0, (doc_id, start + room, run - room, ids[4 * room:], total))
                    run, ids = room, ids[:4 * room]
                pieces.append((doc_id, start, run, ids, total))
                room -= run
            left -= length
            yield from self._emit(pieces)

    def _emit(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for piece in pieces:
            yield (*piece, self.next_id, offset)
            offset += piece[2]
        self.next_id += 1


def pack_documents(docs: DataFrame, size: int = 1024, open_windows: int = 32, end_id: int = 0,
                   vocabulary_path: str | None = None) -> DataFrame:
    """Packs every document's token ids, each followed by ``end_id``, into sequences of ``size``.

    Gives one row per piece of a document: its first token's place in the document, its length and
    ids, the document's token count, the sequence it lies in and its offset there. Each token lies in
    exactly one piece. Sequences are full, but for at most ``log2(size)`` per partition whose lengths
    are powers of two. A null or empty text gives the end token alone; a repeated row is packed again;
    an empty table gives no rows. Memory per task is the open windows and one slice of texts.
    Sequence ids hold the partition's number, so the input should be a stored table or another plan
    whose partitions come out the same when a task runs again.
    """
    vocabulary = read_vocabulary(vocabulary_path)
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                        ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = library_encoder(vocabulary)
        packer = WindowPacker(size, open_windows, TaskContext.get().partitionId() << 33)

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        for batch in batches:
            for low in range(0, batch.num_rows, SLICE):
                part = batch.slice(low, SLICE)
                rows = [row for doc_id, text in zip(*(c.to_pylist() for c in part.columns))
                        for row in packer.add(doc_id, encode(text or "").tobytes() + end)]
                if rows:
                    yield table(rows)
        if rows := list(packer.finish()):
            yield table(rows)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PIECES)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packing of all documents into 1,024-token sequences, with a checksum of each piece's ids."""
    return pack_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
