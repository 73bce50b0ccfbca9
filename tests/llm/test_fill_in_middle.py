"""Fill-in-the-middle texts against cutting each text with a plain regular expression."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from clickpulse.llm.fill_in_middle import LineIndex, fill_in_middle, original

SCHEMA = "doc_id long, text string, n string, form string"


def plain_version(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    name = f"7:{'' if doc_id is None else doc_id}"
    h = [int(hashlib.sha256(name.encode()).hexdigest()[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def odd_texts() -> list[str | None]:
    rng = random.Random(1)
    made = ["".join(rng.choices("ab é\n\r漢😀<P", k=rng.choice([1, 5, 60, 9000]))) for _ in range(60)]
    return [*made, None, "", "\n", "\n\n", "no end", "one\n", "a <M> b", "<<S", "x y\n" * 5000, "w" * 300_000]


def test_equals_plain_version_and_can_be_undone(spark):
    rows = [(i, t, "x", "y") for i, t in enumerate(odd_texts())] + [(None, "a\nb\nc", "x", "y"), (3, "a\nb", "x", "y"), (3, "a\nb", "x", "y")]
    made = fill_in_middle(spark.createDataFrame(rows, SCHEMA))
    got = made.withColumn("back", original(F.col("output"), F.col("form"))).collect()
    assert len(got) == len(rows)
    for (doc_id, text, *_), r in zip(rows, got, strict=True):
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plain_version(doc_id, text)
        assert r.back == (text or "")
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_index_finds_every_line_end_for_any_block_size():
    for text in odd_texts()[:40]:
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        for block in (1, 3, 64, 4096):
            index = LineIndex(text.encode(), block)
            assert index.lines == len(lines)
            wanted = range(len(lines) + 1) if len(lines) < 50 else (0, 1, len(lines) // 2, len(lines))
            assert [index.end(k) for k in wanted] == [len("".join(lines[:k])) for k in wanted]


def test_shares_and_empty_table(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("a\nb\nc\n").alias("text"))
    forms = {r.form: r["count"] for r in fill_in_middle(docs, 1, 40, 25).groupBy("form").count().collect()}
    assert 1100 < forms["plain"] < 1300 and 140 < forms["spm"] < 260
    assert fill_in_middle(docs.limit(0)).count() == 0
