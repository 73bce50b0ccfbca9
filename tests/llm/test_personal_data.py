"""Personal data against plain patterns, and words that give values away. All data here is made up for the test."""

from __future__ import annotations

import random
import re

from clickpulse.llm.personal_data import KINDS, document_personal_data, personal_data, without_personal_data

SCHEMA = "doc_id long, text string, spans string, row string"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def valid(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    return {
        "email": True,
        "ip": all(int(p or 0) <= 255 for p in value.split(".")) if kind == "ip" else True,
        "card": 14 <= len(digits) <= 19 and luhn(digits),
        "phone": 10 <= len(digits) <= 15,
    }[kind]


def plain_version(text: str | None) -> list[tuple]:
    found = [
        (m.start(), i, m.end())
        for i, (kind, pattern) in enumerate(PATTERNS.items())
        for m in re.finditer(pattern, text or "")
        if valid(kind, m[0])
    ]
    return sorted(found)


def spans(df) -> list[list[tuple]]:
    return [[tuple(s) for s in r.spans] for r in df.collect()]


def test_values_equal_plain_patterns(spark):
    rng = random.Random(8)
    parts = ["a.b@c.de", "x@y", "@", ".", "1.2.3.4", "256.1.1.1", "007.0.0.255", "4539 1488 0343 6467", "4539148803436467", "+1 (212) 555-0100",
             "+", "12", "-", " ", "\n", "é", "漢😀", "_q@r.s-t.u", "1234567890123456", "+44.20.7946.0958", "word", "(", ")"]
    texts = ["".join(rng.choices(parts, k=rng.choice([2, 5, 12, 40]))) for _ in range(300)]
    texts += [None, "", "a@b.c " * 1500, "a@b" + ".c" * 900, "x@y.z" * 300]
    # The plain patterns take too long for these texts, which hold no value.
    long = ["a" * 200_000, "1" * 100_000, "9" * 50_000 + "." + "9" * 50_000, "+1" + " " * 50_000, "-a" * 90_000]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts + long)], SCHEMA).repartition(8)
    got = spans(personal_data(docs, contexts=10**9).orderBy("doc_id"))
    assert got == [plain_version(t) for t in texts] + [[] for _ in long]


def made_docs(spark):
    fill = ["the weather was fine", "a long day came to its end", "prices rose again", "nobody knew why", "rain fell on the town"]
    rng = random.Random(2)
    rows = [(i, f"{rng.choice(fill)} {i}. Write to Ossian (Quill) at oq@mail.example about {rng.choice(fill)} now", "x", "y") for i in range(12)]
    rows += [(100 + i, f"{rng.choice(fill)} Write to us at noon about it now {rng.choice(fill)}", "x", "y") for i in range(60)]
    copied = "Unique words surround zed@mail.example in this copied text"
    rows += [(200 + i, copied, "x", "y") for i in range(9)]
    return spark.createDataFrame([*rows, rows[0], (None, None, "x", "y")], SCHEMA).repartition(8)


def test_words_that_give_a_value_away(spark):
    docs = made_docs(spark)
    found = personal_data(docs).join(docs.select("doc_id", "text").distinct(), "doc_id")
    word = KINDS.index("word")
    for r in found.collect():
        named = [r.text[s.start : s.end] for s in r.spans if s.kind == word]
        assert named == (["Ossian", "Quill"] if r.doc_id < 100 else [])
    assert personal_data(docs).count() == docs.count()


def test_words_far_from_the_value_are_judged_too(spark):
    rng = random.Random(5)
    gap = lambda: " ".join(rng.choices(["rain", "sun", "wind", "snow", "and"], k=400))
    texts = [f"Ossian {gap()} oq@mail.example {gap()} Quill, {gap()}" for _ in range(4)] + [gap() for _ in range(30)]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)
    for t, found in zip(texts, spans(personal_data(docs).orderBy("doc_id"))):
        assert [t[start:end] for start, _, end in found] == (["Ossian", "oq@mail.example", "Quill"] if "@" in t else [])


def test_replaced_texts(spark):
    docs = made_docs(spark)
    got = without_personal_data(docs)
    assert got.columns == docs.columns and got.count() == docs.count()
    texts = {r.doc_id: r.text for r in got.collect()}
    original = {r.doc_id: r.text for r in docs.collect()}
    assert texts[3] == original[3].replace("Ossian (Quill)", "[NAME] ([NAME])").replace("oq@mail.example", "[EMAIL]")
    assert texts[200] == "Unique words surround [EMAIL] in this copied text"
    assert texts[100] == original[100] and texts[None] is None


def test_stays_in_the_jvm_and_takes_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    found = personal_data(docs)
    assert found.count() == 0 and without_personal_data(docs).count() == 0
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()


def test_counts_of_each_kind(spark, tmp_path):
    texts = ["a@b.de and c@d.de, call +1 212 555 0100", "4539148803436467 from 1.2.3.4, 1.2.3.5 or 1.2.3.6", None]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = document_personal_data(spark, str(tmp_path)).orderBy("doc_id")
    counts = [tuple(r) for r in found.select("n_email", "n_ip", "n_card", "n_phone").collect()]
    assert counts == [(2, 0, 0, 1), (0, 3, 1, 0), (0, 0, 0, 0)]
