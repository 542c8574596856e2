"""Token ids equal the tokenizers library's, decode to the text, and are packed without loss."""

from __future__ import annotations

import zlib
from array import array

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarifflow.llm.bpe import BytePairCoder, WordIds, encode_and_decode
from tarifflow.llm.packing import pack_documents
from tarifflow.llm.tokens import library_encoder, read_vocabulary

# Made-up texts with odd white space, scripts, long runs and control strings.
TEXTS = ["", None, " ", "\n", "a", " a", "a ", "  two  blanks  ", "end.\n", "tab\t and\n new line", "a  b", "a \x85 b",
         "it's 42% of <|endoftext|> it", "<|endoftext|>", "naïve Ünïcode 漢字 한국어 😀😀 é", "x" * 3000, "ab " * 400,
         "===" * 150 + " " * 90 + "end", "\x00\x1c \x1f a", "ᲀ ⅷ ² ꟊ ᠎ z", "don't  'll DON'T"]


@pytest.fixture(scope="module")
def expected():
    tokenizer = Tokenizer.from_str(read_vocabulary())
    return {t or "": tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS}


def rows(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")


def test_both_encoders_equal_the_library(expected):
    assert [library_encoder(read_vocabulary())(text).tolist() for text in expected] == list(expected.values())
    coder = BytePairCoder(read_vocabulary())
    for _ in range(2):  # the second time from the table of words
        assert [list(array("I", coder.encode(text))) for text in expected] == list(expected.values())
    coder.words = WordIds(coder.encode_word, most=3)
    assert [list(array("I", coder.encode(text))) for text in expected] == list(expected.values())
    assert len(coder.words) <= 3 and len(coder.words.old) <= 3


def test_every_character_is_split_alike():
    """All splitters put each character in the same class: letter, digit, mark or white space."""
    tokenizer, encode = Tokenizer.from_str(read_vocabulary()), library_encoder(read_vocabulary())
    coder = BytePairCoder(read_vocabulary())
    characters = map(chr, [*range(0xD800), *range(0xE000, 0x20000), *range(0xE0000, 0xE0200)])
    texts = [f"a{c}b 1{c}2 .{c}. {c} {c}{c}" for c in characters]
    for text, own in zip(texts, tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
        assert encode(text).tolist() == own.ids, repr(text)
        assert list(array("I", coder.encode(text))) == own.ids, repr(text)


def test_very_long_white_space():
    ids = library_encoder(read_vocabulary())(" " * 3_000_000 + "a")
    assert len(ids) == 3_000_000 and len(set(ids[:-1].tolist())) == 1


def test_encoding_round_trip(spark, expected):
    got = {r.doc_id: r for r in encode_and_decode(rows(spark, TEXTS)).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        assert list(array("I", bytes(got[i].ids))) == expected[text or ""]
        assert got[i].decoded == (text or "")


@pytest.mark.parametrize("size,open_windows", [(16, 1), (64, 4), (1024, 8)])
def test_packing_places_every_token_once(spark, expected, size, open_windows):
    docs = rows(spark, TEXTS).repartition(2, F.col("doc_id"))
    pieces = pack_documents(docs, size=size, open_windows=open_windows, end_id=0).collect()
    for i, text in enumerate(TEXTS):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert [p.start for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        assert list(array("I", b"".join(bytes(p.ids) for p in own))) == [*expected[text or ""], 0]
        assert {p.doc_tokens for p in own} == {len(expected[text or ""]) + 1}
    for sequence in {p.sequence_id for p in pieces}:
        own = sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset)
        length = sum(p.length for p in own)
        assert [p.offset for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        assert length <= size and length & (length - 1) == 0


def test_empty_table_and_repeated_rows(spark):
    assert pack_documents(rows(spark, [])).count() == encode_and_decode(rows(spark, [])).count() == 0
    twice = rows(spark, ["one two"]).union(rows(spark, ["one two"]))
    assert pack_documents(twice).agg(F.sum("length")).first()[0] == 2 * 3
    assert zlib.crc32(bytes(encode_and_decode(twice).first().ids)) > 0
