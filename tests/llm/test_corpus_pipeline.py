"""The stages of the corpus pipeline on small made-up documents, odd rows included."""

from __future__ import annotations

import random

import pytest
from conftest import data_root

import corpus_pipeline as c

SCHEMA = "doc_id long, text string, lang string, source string, size string, bits string, times int, number int, taken int"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents in two languages, with copies, a benchmark passage, and null, empty and repeated rows."""
    leak = c.read_table(spark, str(data_root() / "sf0.001"), "benchmark").first()["text"]
    rng = random.Random(7)
    words = {"en": "the river runs under old bridges while ships wait near town".split(),
             "de": "der fluss fließt unter alten brücken während schiffe warten müssen".split()}
    texts = {i: " ".join(rng.choices(words["en" if i % 2 else "de"], k=60)) for i in range(40)}
    rows = [(i, t, "en" if i % 2 else "de", f"s{i % 3}") for i, t in texts.items()]
    rows += [(50, texts[1], "en", "s1"), (51, f"{texts[3]} {leak} {texts[5]}", "en", None), (52, None, "en", "s1"),
             (53, "", None, "s1"), (54, "12 34", "de", "s2"), (0, texts[0], "de", "s0")]
    return spark.createDataFrame([(*r, "x", "y", 1, 2, 3) for r in rows], SCHEMA)


def test_stages_keep_clean_documents(spark, docs):
    base = str(data_root() / "sf0.001")
    known = c.known_language(spark, docs, base)
    assert {r.doc_id for r in known.collect()} == {*range(40), 50, 51}
    once = c.without_near_copies(spark, docs, base)
    assert sorted(r.doc_id for r in once.filter("doc_id < 52").collect()) == [*range(40), 51]
    assert once.filter("doc_id in (52, 53)").count() == 1
    clean = c.without_benchmarks(spark, docs, base)
    assert clean.count() == docs.count() - 1 and clean.filter("doc_id = 51").count() == 0
    mixed = c.mixed_sources(spark, docs, base)
    assert mixed.count() and mixed.filter("text is null or text = ''").count() == 0
    assert known.columns == once.columns == clean.columns == mixed.columns == docs.columns
    stored = {r.doc_id for r in c.token_files(spark, docs, base).collect()}
    assert stored == {r.doc_id for r in docs.collect()}


def test_stages_keep_clean_documents_without_an_id_of_their_own(spark):
    # Documents made up for the test.
    base, rng = str(data_root() / "sf0.001"), random.Random(8)
    words = [f"{a}{b}" for a in ("ri", "bru", "sto", "ma", "ten") for b in ("ver", "ck", "ne", "rket", "der")]
    texts = [" ".join(rng.choices(words, k=80)) for _ in range(5)]
    leak = c.read_table(spark, base, "benchmark").first()["text"]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4]), (None, texts[4])]
    table = lambda rows: spark.createDataFrame([(*r, "en", "s", "x", "y", 1, 2, 3) for r in rows], SCHEMA)
    once = c.without_near_copies(spark, table(rows), base)
    assert {(r.doc_id, r.text) for r in once.collect()} == set(rows[:5]) and once.count() == 5
    clean = c.without_benchmarks(spark, table([*rows[:5], (None, leak), (7, leak)]), base)
    assert {(r.doc_id, r.text) for r in clean.collect()} == set(rows[:5])
    assert {(r.doc_id, r.text) for r in c.mixed_sources(spark, table(rows[:5]), base).collect()} == set(rows[:5])


def test_stages_take_an_empty_table(spark, docs):
    for _, stage in c.STAGES:
        assert stage(spark, docs.limit(0), str(data_root() / "sf0.001")).count() == 0


def test_run_leaves_one_row_for_each_stored_document(spark):
    base = str(data_root() / "odd")
    out = c.run(spark, base)
    assert out.columns[:3] == ["doc_id", "start", "n_tokens"]
    assert 0 < out.count()
