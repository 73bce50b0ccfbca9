"""Spelling variants against comparing all pairs of words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from clickpulse.llm import spelling
from clickpulse.llm.spelling import near_words, spelling_variants, vocabulary_filter, word_counts

SCHEMA = "doc_id long, text string, word string, n string"


def plain_counts(rows: list[tuple]) -> Counter:
    counts = Counter()
    for doc_id, text, *_ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            if h % 199 == 0:
                word = word[: h % len(word)] + word[h % len(word) + 1 :]
            counts[word] += 1
    return Counter({w: n for w, n in counts.items() if len(w) >= 6 and n >= 5})


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_version(rows: list[tuple]) -> dict:
    counts = plain_counts(rows)
    found = {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(w, word)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= 5 * n else None
        found[word] = [form, word, n, len(near), counts[form] if form else None]
    for row in found.values():
        while found[row[1]][0]:
            row[1] = found[row[1]][0]
    return {word: tuple(row) for word, row in found.items()}


def made_rows() -> list[tuple]:
    """Invented words with misspelt copies of them, the latter rarer by steps."""
    rng = random.Random(4)
    letters = "abdeorstéÉß"
    texts = []
    for _ in range(25):
        word = "".join(rng.choices(letters, k=rng.choice([5, 6, 7, 9, 40])))
        for times in (700, 130, 25, 5):
            texts += [word.title() if rng.random() < 0.1 else word] * times
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "x", "aa", word[at] * 2]) + word[at + 1 :]
    texts += ["letter", "lettre", "leter"] * 30 + ["tied-bcdefgh bcdefgi bcdefgj"] * 8 + ["bcdefgx"] * 5
    rng.shuffle(texts)
    rows = [(i, " ".join(texts[i * 50 : i * 50 + 50]), "x", "y") for i in range(len(texts) // 50 + 1)]
    return [*rows, (None, "letter 中 letter中letter " * 9, "x", "y"), rows[0], (-1, None, "x", "y"), (-2, "", "x", "y")]


def test_equals_comparing_all_pairs(spark):
    rows = made_rows()
    got = spelling_variants(spark.createDataFrame(rows, SCHEMA), slips_one_in=199).collect()
    expected = plain_version(rows)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == expected
    assert len(got) == len(expected) > 60
    assert any(row[0] and row[0] != row[1] for row in expected.values())


def test_crowded_filter_loses_no_pair(spark, monkeypatch):
    words = word_counts(spark.createDataFrame(made_rows(), SCHEMA), 6).persist()
    expected = {(r.word, r.near) for r in near_words(words).collect()}
    monkeypatch.setattr(spelling, "MOST_BLOCKS", 1)
    assert vocabulary_filter(words).bits.shape[0] < 30
    assert {(r.word, r.near) for r in near_words(words).collect()} == expected
    words.unpersist()


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0
