"""Byte-level BPE token ids of whole texts.

Ids travel as little-endian unsigned 32-bit integers in a binary value, which
``numpy.frombuffer(value, "<u4")`` reads.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Vocabulary files write these bytes as the characters of the same number, and the others, in order,
# as the characters from number 256 on.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# How byte-level vocabularies split a text: endings after an apostrophe, letters, digits, marks, white space.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def read_vocabulary(path: str | None = None) -> str:
    """The tokenizer file's text; by default ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def token_bytes(vocabulary: str) -> dict[int, bytes]:
    """The bytes that each id stands for; special tokens stand for their own text."""
    spec = json.loads(vocabulary)
    others = [b for b in range(256) if b not in PRINTABLE_BYTES]
    byte_of = {chr(b): b for b in PRINTABLE_BYTES} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
    return {i: bytes(byte_of[c] for c in token) for token, i in spec["model"]["vocab"].items()
            if i not in special} | special


@lru_cache(maxsize=4)
def library_encoder(vocabulary: str, special: bool = True) -> Callable[[str], np.ndarray]:
    """Encodes a text as the vocabulary file's own library does, in a quarter of its time.

    The ids of these vocabularies rise in the order of their merges, which is all that tiktoken needs.
    With ``special``, a special token within the text gets its own id; otherwise it is plain text.
    """
    marks = {t["content"]: t["id"] for t in json.loads(vocabulary)["added_tokens"]}
    ranks = {token: i for i, token in token_bytes(vocabulary).items() if i not in marks.values()}
    fast = tiktoken.Encoding("vocabulary", pat_str=WORDS, mergeable_ranks=ranks,
                             special_tokens=marks if special else {})

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all", disallowed_special=())
        except ValueError:  # a run of white space that is too long for its splitter
            slow = Tokenizer.from_str(vocabulary)
            slow.encode_special_tokens = not special
            slow.no_padding()
            slow.no_truncation()
            return np.array(slow.encode(text, add_special_tokens=False).ids, np.uint32)

    return encode
