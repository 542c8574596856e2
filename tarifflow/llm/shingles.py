"""Hashes of word shingles, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
# Texts that are hashed together hold at most this many bytes, unless one text alone has more.
SLICE_BYTES = 500_000
SLICE_TEXTS = 1024


def mix(x: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit values of 64-bit values (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def plain_words(text: bytes | None) -> bytes:
    """The text's words in lower case (A to Z only), one blank between them."""
    return b" ".join((text or b"").lower().split())


def slices(texts: list[bytes]) -> Iterator[slice]:
    """Ranges of texts that are hashed together."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and (size + len(text) > SLICE_BYTES or i - start == SLICE_TEXTS):
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def shingle_hashes(texts: list[bytes], words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers and hashes of all runs of ``words`` words, for texts made by :func:`plain_words`.

    A shorter text is one run; a text without words has none. Both arrays are in text order.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    size = max(1 << len(data).bit_length(), 1 << SLICE_BYTES.bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    letters = mix(np.arange(1, 257, dtype=np.uint64))
    np.cumsum(letters[data] * _powers(BASE, size)[:len(data)], out=sums[1:])
    ends = np.flatnonzero((data == 32) | (data == 10))
    starts = np.concatenate([[0], ends[:-1] + 1])
    text = np.cumsum(data[ends] == 10) - (data[ends] == 10)
    first = np.searchsorted(text, np.arange(len(texts)))
    last = np.append(first[1:], len(ends)) - 1
    at = np.arange(len(ends))
    keep = (at <= np.maximum(last - words + 1, first)[text]) & (starts < ends)
    at, text = at[keep], text[keep]
    stop = np.minimum(at + words - 1, last[text])
    begin = starts[at]
    return text, mix((sums[ends[stop]] - sums[begin]) * _powers(INVERSE, size)[begin])
