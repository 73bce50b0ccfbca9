"""Two-stage suffix sorting and passage removal against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from clickpulse.llm import repeated_text
from clickpulse.llm.repeated_text import remove_repeated_passages, suffix_order

SCHEMA = "doc_id long, text string, key string, mark string"


@given(st.lists(st.sampled_from(list(b"ab\0\xff")), max_size=60).map(bytes))
def test_suffix_order(text):
    assert suffix_order(text, len(text) + 1).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def brute_force(texts: list[str | None], length: int) -> list[tuple]:
    raw = [(t or "").encode() for t in texts]
    times = Counter(t[i : i + length] for t in raw for i in range(len(t) - length + 1))
    rows = []
    for text in raw:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if times[text[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(c for c, g in zip(text, gone, strict=True) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        rows.append((len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest(), kept))
    return rows


@pytest.mark.parametrize("together", [500, 1])
def test_removal_equals_brute_force(spark, monkeypatch, together):
    monkeypatch.setattr(repeated_text, "TOGETHER", together)
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdeéß", k=rng.randint(1, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = prose(40)
    texts = [prose(rng.randint(1, 120)) for _ in range(40)]
    texts += [f"{prose(9)} {shared[: rng.randint(30, 200)]} {prose(9)}" for _ in range(30)]
    texts += [f"{prose(9)} {shared[rng.randint(0, 150) :]}" for _ in range(30)]
    texts += [None, "", "short", "a" * 500, "ab " * 300, texts[0], texts[0], prose(3000) + shared]
    docs = spark.createDataFrame([(i, t, "k", "m") for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: (*tuple(r)[1:5], bytes(r.kept)) for r in remove_repeated_passages(docs, length=40).collect()}
    assert found == dict(enumerate(brute_force(texts, 40)))


def test_repeated_rows_and_empty_table(spark):
    text = "".join(random.Random(2).choices("abcdefgh ", k=90))
    docs = spark.createDataFrame([(1, text, "k", "m")] * 2 + [(None, text[::-1], "k", "m")], SCHEMA)
    assert sorted(r.n_removed for r in remove_repeated_passages(docs, length=40).collect()) == [0, 90, 90]
    assert remove_repeated_passages(docs.limit(0), length=40).count() == 0
