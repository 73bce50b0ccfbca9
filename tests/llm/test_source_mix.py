"""Targets, takes and repeatability of the source mix."""

from __future__ import annotations

from collections import defaultdict

import pytest

from clickpulse.llm.source_mix import mix_sources, sized_documents, taken_words

SCHEMA = "doc_id long, source string, text string, size string, target string"


def shared_out(sizes: dict, weights=(1, 2, 3), most=3) -> dict:
    """Targets by sharing out again and again what sources can't take."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, open_names = dict.fromkeys(names, 0.0), float(sum(sizes.values())), names
    while left > 1e-9 and open_names:
        unit = left / sum(weight[s] for s in open_names)
        for s in open_names:
            target[s] += unit * weight[s]
        left = sum(max(0.0, target[s] - most * sizes[s]) for s in names)
        target = {s: min(target[s], most * sizes[s]) for s in names}
        open_names = [s for s in names if target[s] < most * sizes[s]]
    return target


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "big", "w " * (i % 50), None, None) for i in range(600)]
    rows += [(1000 + i, "éclair", "a b c d", None, None) for i in range(30)]
    rows += [(2000, "tiny", "one two three", None, None), (2001, "void", None, None, None), (2001, "void", "", None, None)]
    rows += [(3000 + i, None, "x y z " * 40, None, None) for i in range(20)]
    rows += [(4000, "long", "word " * 9000, None, None), (4000, "long", "word " * 9000, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_targets_and_takes(docs):
    rows = taken_words(sized_documents(docs)).collect()
    sources = {r.doc_id: r.source for r in docs.select("doc_id", "source").collect()}
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        sizes[sources[r.doc_id]] += r.size
        taken[sources[r.doc_id]] += r.taken
        target[sources[r.doc_id]] = r.target
        assert r.taken <= 3 * r.size
    expected = shared_out(sizes)
    assert len(rows) == docs.count()
    assert target == pytest.approx(expected)
    assert all(abs(taken[s] - expected[s]) <= 1 for s in expected)


def test_reruns_agree_and_positions_interleave(docs):
    sized = sized_documents(docs)
    _, takes = mix_sources(sized, slots=200)
    _, again = mix_sources(sized.repartition(7), slots=200)
    columns = ["position", "doc_id", "first_word", "n_words"]
    assert sorted(map(tuple, takes.select(columns).collect())) == sorted(map(tuple, again.select(columns).collect()))
    early = takes.filter("position < 60").select("source").distinct().count()
    assert early >= 3


def test_tables_without_words(spark, docs):
    assert taken_words(sized_documents(docs.limit(0))).count() == 0
    blank = spark.createDataFrame([(1, "s", None, None, None)], SCHEMA)
    assert [(r.size, r.target, r.taken) for r in taken_words(sized_documents(blank)).collect()] == [(0, 0.0, 0)]
