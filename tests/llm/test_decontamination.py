"""Benchmark passages against comparing every window of every document with every item."""

from __future__ import annotations

import random
from collections import Counter

from clickpulse.llm.decontamination import SHINGLE, benchmark_leaks


def shingles(text):
    parts = (text or "").lower().split()
    return [tuple(parts[i : i + SHINGLE]) for i in range(len(parts) - SHINGLE + 1)]


def best_similarity(text, item):
    found, wanted, best = shingles(text), shingles(item), 0.0
    for start in range(len(found)) if wanted else ():
        window = Counter(found[start : start + len(wanted)])
        shared = (window & Counter(wanted)).total()
        best = max(best, shared / (window.total() + len(wanted) - shared))
    return best


def altered(rng, words, changes):
    out = list(words)
    for _ in range(changes):
        at = rng.randrange(len(out))
        out[at : at + rng.choice([0, 1, 1])] = rng.choice([["new"], ["new"], []])
    return out


def test_equals_comparing_all_windows(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    opening = rng.choices(vocabulary, k=12)
    items = [[*opening, *rng.choices(vocabulary, k=rng.randint(20, 90))] for _ in range(25)]
    items += [["again"] * 30, vocabulary[:5], vocabulary[:4]]
    docs = [(i, " ".join(rng.choices(vocabulary, k=60) + altered(rng, items[i % 28], i // 28) + rng.choices(vocabulary, k=40))) for i in range(140)]
    docs += [(900 + i, " ".join([*opening, *rng.choices(vocabulary, k=50)])) for i in range(10)]
    docs += [(None, " ".join(items[0])), (0, "same id"), (0, docs[0][1]), (990, None), (991, ""), (992, " ".join(items[1][3:]))]
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)] + [(77, None), (1, " ".join(items[1]))], "item_id long, text string")
    found = benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    expected = {}
    for doc, text in docs:
        for i, item in enumerate(items):
            similarity = best_similarity(text, " ".join(item))
            if similarity >= 0.8:
                expected[doc, i] = max(similarity, expected.get((doc, i), 0))
    got = {(r.doc_id, r.item_id): r.similarity for r in found}
    assert len(got) == len(found) and set(got) <= set(expected)
    # Windows are laid where words line up, so a passage just at the limit may be seen a word off its best place.
    missed = {pair: expected[pair] for pair in set(expected) - set(got)}
    assert not missed, missed
    assert all(abs(got[pair] - expected[pair]) < 0.05 for pair in got)
    assert len(expected) > 60
