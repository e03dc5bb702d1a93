"""Best-fit sequences against the tokenizer library, the rules of cutting, and the bound on open sequences."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cadence.llm.best_fit_packing import END_ID, VOCABULARY, OpenSequences, TextEncoder, best_fit_documents, pack_best_fit

FOLDER = os.environ["TOKENIZER_DIR"]
RNG = random.Random(5)
LONG = " ".join("".join(RNG.choice("abcdeé'1.\n") for _ in range(7)) for _ in range(9000))
TEXTS = [None, "", " ", "  a  b ", "don't STOP\x0b\x85now é ́x", "<|endoftext|> a<|endoftext|>", LONG, LONG, "x" * 9000,
         "\U0001f600\x00 ß"] + [LONG[i * 37:i * 37 + 5 * i] for i in range(300)]


@pytest.fixture(scope="module")
def encoders():
    return TextEncoder(os.path.join(FOLDER, VOCABULARY)), Tokenizer.from_file(os.path.join(FOLDER, VOCABULARY))


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.one_of(st.characters(codec="utf-8"), st.sampled_from(" \n\t'sré1.　<|>")), max_size=60))
def test_ids_equal_the_tokenizer_library(encoders, text):
    ours, library = encoders
    assert ours.fast and ours.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_other_kinds_of_vocabulary_use_the_library(encoders):
    other = os.path.join(FOLDER, "word_bpe_49k.json")
    assert TextEncoder(other).fast is None
    assert TextEncoder(other).encode("A b").tolist() == Tokenizer.from_file(other).encode("A b", add_special_tokens=False).ids


def test_pieces_hold_every_token_once_and_sequences_have_no_gaps(spark, encoders):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], 1)], "doc_id long, text string, piece int")
    rows = pack_best_fit(docs.repartition(3), os.path.join(FOLDER, VOCABULARY), capacity=128).collect()
    for i, text in enumerate(TEXTS):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        own = own[::2] if i == 3 else own  # its row stands twice
        ids = encoders[1].encode(text or "", add_special_tokens=False).ids + [END_ID]
        assert np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist() == ids
        assert [r.piece for r in own] == list(range(-(-len(ids) // 128)))
        assert [r.length for r in own][1:] == [128] * (len(own) - 1)
        assert [r.start for r in own] == np.cumsum([0] + [r.length for r in own])[:-1].tolist()
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == np.cumsum([0] + [n for _, n in pieces])[:-1].tolist()
        assert sum(n for _, n in pieces) <= 128
    assert len(sequences) < 1.02 * sum(r.length for r in rows) / 128 + 3


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 6))
def test_places_equal_a_search_of_all_open_sequences(lengths, most):
    packed, free, count = OpenSequences(20, most), {}, 0
    for length in lengths:
        sequence, offset = packed.place(length)
        fits = [f for f in free.values() if f >= length]
        if fits:
            assert free[sequence] == min(fits) == 20 - offset
        else:
            assert (sequence, offset) == (count, 0)
            count += 1
            if len(free) == most and length < 20:
                kept = {s for held in packed.by_free for s in held} - {sequence}
                closed = set(free) - kept
                assert len(closed) == 1 and free[closed.pop()] == min(free.values())
                free = {s: f for s, f in free.items() if s in kept}
            free[sequence] = 20
        free[sequence] -= length
        if not free[sequence]:
            del free[sequence]
        assert len(free) == packed.open <= most


def test_documents_table(spark, tmp_path, encoders):
    spark.createDataFrame([(1, "one two"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in best_fit_documents(spark, str(tmp_path)).collect()}
    ids = np.array(encoders[1].encode("one two", add_special_tokens=False).ids + [END_ID], "<u4")
    assert (rows[1].piece, rows[1].start, rows[1].length, rows[1].ids_crc32) == (0, 0, len(ids), zlib.crc32(ids.tobytes()))
    assert (rows[2].length, rows[2].ids_crc32) == (1, zlib.crc32(np.array([END_ID], "<u4").tobytes()))


def test_no_documents_give_no_pieces(spark):
    assert not pack_best_fit(spark.createDataFrame([], "doc_id long, text string"), os.path.join(FOLDER, VOCABULARY)).collect()
