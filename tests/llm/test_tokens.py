"""Encoding, decoding and packing against the tokenizers library, odd texts included."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from panelaudit.llm import byte_pairs, packing

# Texts made up for the test: runs of one symbol, special tokens, signs, scripts and white space of all kinds.
ODD = ["", None, "a\n <|endoftext|> b", "don't  stop\t\tnow  ", "aaaaaaa aaaa aaaaa", "日本語 テキスト　全角", "ΑΣ ΣΑΣ İx é   x",
       "x\x1cy \x1f z \x85 q", "123 4567 a1b2 '' 's'S", "<|startoftext|>Hi<|endoftext|>", "   lead", "\x00 nul,\x00,", "\x01",
       "🙂👍🏽!!", "a <b> <|x", "foo\n\n  bar \n", "ﬁ ǅ ß ẞ Straße", "x" * 9000 + " " + "ab" * 2000, "same row", "same row"]


def tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return Tokenizer.from_file(path), byte_pairs.Vocabulary.load(path)


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")


def test_round_trip_equals_library(spark):
    library, vocabulary = tokenizer("byte_bpe_50k.json")
    got = {r.doc_id: r for r in byte_pairs.round_trip_digests(docs(spark, ODD), vocabulary).collect()}
    assert len(got) == len(ODD)
    for i, text in enumerate(ODD):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].n_tokens == len(ids), text
        assert got[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), text
        assert got[i].decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_pieces_hold_each_id_once(spark):
    library, vocabulary = tokenizer("word_bpe_49k.json")
    rows = packing.packing_digests(docs(spark, ODD), vocabulary).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    for i, text in enumerate(ODD):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start):
            assert r.start == at and r.offset == 0 and r.doc_tokens == len(ids)
            assert r.length <= 4096 and r.length & (r.length - 1) == 0
            at += r.length
            assert r.ids_crc32 == zlib.crc32(ids[r.start:at].tobytes())
        assert at == len(ids)


def test_binary_pieces_take_the_longest_first():
    row, size = packing.binary_pieces(np.array([11, 0, 16, 3]), 4)
    assert row.tolist() == [0, 0, 0, 0, 2, 2, 2, 2, 3, 3]
    assert size.tolist() == [4, 4, 2, 1, 4, 4, 4, 4, 2, 1]


def test_empty_table_and_bad_length(spark):
    _, vocabulary = tokenizer("word_bpe_49k.json")
    assert packing.pack(docs(spark, []), vocabulary).count() == 0
    with pytest.raises(ValueError):
        packing.pack(docs(spark, []), vocabulary, longest=100)
