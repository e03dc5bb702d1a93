"""Packed and encoded texts against the tokenizer libraries applied to whole texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cadence.llm import packing, sentence_pieces
from cadence.llm.packing import VOCABULARY, WordEncoder, pack_documents, piece_lengths
from cadence.llm.sentence_pieces import MODEL, PieceTable, decode, encode_documents

FOLDER = os.environ["TOKENIZER_DIR"]
RNG = random.Random(3)
LONG = " ".join("".join(RNG.choice("abcdeé'1. ") for _ in range(9)) for _ in range(9000))
TEXTS = [None, "", " ", "  a  b ", "a▁b ▁", "don't STOP\x0b\x1c\x85now é ́x", "<|endoftext|> a<|endoftext|>",
         "</s> <s> <0x41> <unk>", "\U0001f600\x00 ß ΑΣ", LONG, LONG, "x" * 5000]
MIXED = st.text(st.sampled_from(" ▁\n\té́a1'.,*H̱<>|sΣ\U0001f600\x00\x1c 　"), max_size=40)


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.text(max_size=60), MIXED))
def test_words_encode_like_whole_texts(text):
    text = text.encode("utf-8", "replace").decode()
    pieces, words = sentence_pieces._table(os.path.join(FOLDER, MODEL)), packing._encoder(os.path.join(FOLDER, VOCABULARY))
    assert pieces.independent and pieces.encode(text).tolist() == pieces.model.encode(text)
    expected = words.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(words.encode(text.encode()), "<u4").tolist() == expected


def test_emptied_tables_give_the_same_ids(monkeypatch):
    monkeypatch.setattr(packing, "CACHE_BYTES", 50)
    monkeypatch.setattr(sentence_pieces, "CACHE_CHARS", 50)
    pieces, words = PieceTable(os.path.join(FOLDER, MODEL)), WordEncoder(os.path.join(FOLDER, VOCABULARY))
    for start in range(0, 5000, 500):
        text = LONG[start:start + 700]
        assert pieces.encode(text).tolist() == pieces.model.encode(text)
        assert np.frombuffer(words.encode(text.encode()), "<u4").tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, start int")


def test_every_token_lies_in_one_piece(spark, docs):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, VOCABULARY))
    rows = pack_documents(docs, os.path.join(FOLDER, VOCABULARY)).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    for i, text in enumerate(TEXTS):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist() == ids
        assert [r.start for r in own] == np.cumsum([0] + [r.length for r in own])[:-1].tolist()
        assert all(r.length & (r.length - 1) == 0 and r.length <= 4096 and r.offset == 0 for r in own)
        assert {r.doc_tokens for r in own} == {len(ids)}


def test_piece_lengths():
    assert piece_lengths(4096 * 2 + 5, 4096) == [4096, 4096, 4, 1]
    assert all(sum(piece_lengths(n, 16)) == n for n in range(100))


def test_documents_encode_and_decode_like_the_model(docs):
    path = os.path.join(FOLDER, MODEL)
    model = SentencePieceProcessor(model_file=path)
    encoded = encode_documents(docs, path)
    rows = encoded.select("doc_id", "ids", decode(F.col("ids"), path).alias("decoded")).collect()
    expected = {i: model.encode(t or "") for i, t in enumerate(TEXTS)}
    assert {r.doc_id: r.ids for r in rows} == expected
    assert {r.doc_id: r.decoded for r in rows} == {i: model.decode(ids) for i, ids in expected.items()}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(none, os.path.join(FOLDER, VOCABULARY)).collect() == []
    assert encode_documents(none, os.path.join(FOLDER, MODEL)).collect() == []


def test_a_vocabulary_that_keeps_case_encodes_whole_texts(spark, docs):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = pack_documents(docs, path).collect()
    for i, text in enumerate(TEXTS):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
