"""Aligned tokens and corpus-wide link counts equal those of a plain double loop."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tarifflow.llm import alignment
from tarifflow.llm.tokens import read_vocabulary, token_bytes

# Made-up texts with odd white space, scripts, control strings, repeats and a mark that tokenizer B replaces.
TEXTS = ["The tokenizers disagree here.", None, "", " ", "two  blanks \n\t and lines\r\n", "naïve 漢字 한국어 😀 é", "a▁b",
         "<|endoftext|> </s> <unk> [INST]", "same words " * 50, "same words " * 50, "x" * 400, "\x00 \x1c a", "it's 42% of 1234567"]


def intervals(ids, size):
    out, at = [], 0
    for i in ids:
        out.append((i, at, at + size(i)))
        at += size(i)
    return out


@pytest.fixture(scope="module")
def expected():
    tokenizer = Tokenizer.from_str(read_vocabulary())
    tokenizer.encode_special_tokens = True
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    bytes_a = token_bytes(read_vocabulary())

    def bytes_b(i):
        piece = model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()

    documents = []
    for text in TEXTS:
        a = tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = model.encode(text) if text else []
        if b"".join(map(bytes_b, b)) != (" " + text if text else "").encode():
            a = b = []
        a, b = intervals(a, lambda i: len(bytes_a[i])), intervals(b, lambda i: len(bytes_b(i)))
        links = [(x, y) for x, start, stop in a for y, low, high in b if start < high and low < stop]
        groups, start = [], 0
        for end in sorted({stop for *_, stop in a} & {stop for *_, stop in b}):
            groups.append("|".join(",".join(str(i) for i, low, high in side if start <= low and high <= end) for side in (a, b)))
            start = end
        documents.append((len(a), len(b), ";".join(groups), len(groups), links))
    counts = Counter(link for *_, links in documents for link in links)
    highest = {}
    for (_, y), n in counts.items():
        highest[y] = max(n, highest.get(y, 0))
    rows = [(i, na, nb, n, len(links), groups, sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links))
            for i, (na, nb, groups, n, links) in enumerate(documents)]
    return rows, counts


@pytest.mark.parametrize("segment_entries", [2_000_000, 30])
def test_equals_a_double_loop(spark, expected, segment_entries):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a int").repartition(3)
    rows, counts = expected
    got = alignment.align_tokenizers(docs, segment_entries=segment_entries).collect()
    assert sorted(tuple(r) for r in got) == rows
    pairs = alignment.pair_counts(alignment.index_alignments(docs)).collect()
    assert {(r.a, r.b): r.links for r in pairs} == counts


def test_cut_texts_align_alike():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        aligner = alignment.TokenAligner(read_vocabulary(), file.read())
    text = "  It's a long, long text:\n with 12 kinds  of\tblanks .. and s's " * 9000
    parts = list(alignment.chunks(text))
    assert len(parts) > 2 and " ".join(parts) == text
    whole, cut = ([aligner.encode(t)[side] for side in (0, 1)] for t in ([text], parts))
    for one, many in zip(whole, cut):
        assert one[0].tolist() == [i for ids in many for i in ids.tolist()]


def test_bitmaps_round_trip():
    for places in ([0], [8191], list(range(600)), list(range(0, 8192, 3))):
        assert alignment.from_bitmap(alignment.to_bitmap(alignment.np.array(places))).tolist() == places


def test_empty_table(spark):
    assert alignment.align_tokenizers(spark.createDataFrame([], "doc_id long, text string")).count() == 0
