"""Token ids against the tokenizer itself, and exact round trips through files and index."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickpulse.llm.token_store import Encoder, PerfectHash, locate, stored_documents, write_token_store
from clickpulse.session import scratch_path

SCHEMA = "doc_id long, text string, file string, copy string"
FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = ["a", "It's", " ", "\n", "\t", "b1", "!!", "é", "  ", " ", "'ll", "漢", "\r", " \n", "<|endoftext|>", "\x1f", "　"]


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(FILE)
    found.encode_special_tokens = True
    return found


@pytest.fixture(scope="module")
def encoder():
    return Encoder(FILE)


@settings(max_examples=600, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=8).map("".join) | st.text(max_size=30))
def test_encoder_equals_tokenizer(tokenizer, encoder, text):
    assert np.frombuffer(encoder.encode(text), encoder.type).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_perfect_hash_is_one_to_one():
    ids, copies = np.arange(-5000, 5000).repeat(2), np.tile([0, 1], 10_000)
    slots = PerfectHash.of(ids, copies).slots(ids, copies)
    assert sorted(slots.tolist()) == list(range(20_000))


def test_round_trip(spark, tokenizer):
    rows = [(9, "last words", "f", "c"), (3, None, "f", "c"), (1, "", "f", "c"), (5, "b same id", "f", "c"), (5, "a same id", "f", "c")]
    rows += [(-2, "né  e\t\n", "f", "c"), (None, "no id", "f", "c"), (2**60 + 1, "long " * 50_000, "f", "c")]
    docs = spark.createDataFrame(rows, SCHEMA)
    at, expected = 0, []
    for doc_id, text, _, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    found = sorted(map(tuple, stored_documents(docs, FILE).collect()), key=lambda r: r[1])
    assert found == expected


def test_unknown_keys_are_not_found(spark):
    docs = spark.createDataFrame([(i, f"text {i}", None, None) for i in range(50)], SCHEMA)
    store = write_token_store(docs, scratch_path(spark, "store"), FILE)
    keys = spark.createDataFrame([(7, 0), (7, 1), (70, 0)], "doc_id long, copy long")
    assert [(r.doc_id, r.copy) for r in locate(store, keys).collect()] == [(7, 0)]


def test_empty_table(spark):
    assert stored_documents(spark.createDataFrame([], SCHEMA), FILE).count() == 0
