"""Repetition measures and common lines against plain Python."""

from __future__ import annotations

import re
from collections import Counter

from clickpulse.llm.line_quality import judge_documents

SCHEMA = "doc_id long, source string, text string, parts string, content string"
PROSE = "one two three four five six seven eight nine ten eleven twelve"


def measures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(runs)
    covered = {j for i, r in enumerate(runs) if times[r] > 1 for j in range(i, i + 5)}
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_measures_equal_plain_python(spark):
    texts = [
        None, "", " \n\t ", "word", PROSE, f"{PROSE}\n{PROSE}", "a b c d e a b c d e", "x " * 9, "é# ü* | <b>\r\nA\n\nA\n A",
        "a b c d e f a b c d e g b c d e f", f"{PROSE} joined " * 2000,
    ]
    rows = [(i, "s", t, "p", "c") for i, t in enumerate(texts)]
    found = {r.doc_id: tuple(r)[1:6] for r in judge_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: measures(t) for i, t in enumerate(texts)}


def test_documents_made_of_common_lines_are_rejected(spark):
    menu = "Home  news sport weather travel contact about us help login and imprint"
    own = lambda i: " ".join(f"word{i}of{k}" for k in range(30))
    rows = [(i, "host", f"{menu}\n{own(i)}", None, None) for i in range(40)]
    rows += [(100, "host", f"{menu.lower()}\nshort end{0}", None, None), (101, "other", menu, None, None)]
    rows += [(200 + i, "host", f"{PROSE} copied from one place", None, None) for i in range(50)]
    rows += [(300, None, PROSE, None, None)]
    found = {r.doc_id: r for r in judge_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [i for i, r in found.items() if not r.kept] == [100]
    assert not found[100].base_failed
    assert found[0].common_words == 12


def test_common_lines_of_tiny_and_very_large_hosts(spark):
    menu = "Home news sport weather travel contact about us help login and imprint"
    rows = [(i, "tiny", f"{menu}\nend{i}", None, None) for i in range(5)]
    rows += [(10 + i, "two pages", f"{menu}\nend{i}", None, None) for i in range(2)]
    rows += [(100 + i, "large", f"{menu}\nend{i}", None, None) for i in range(30)]
    rows += [(1000 + i, "large", f"{PROSE} number{i}", None, None) for i in range(20_000)]
    judged = judge_documents(spark.createDataFrame(rows, SCHEMA))
    rejected = {r.doc_id for r in judged.filter("not kept").collect()}
    assert rejected == {*range(5), *range(100, 130)}


def test_empty_table(spark):
    assert judge_documents(spark.createDataFrame([], SCHEMA)).count() == 0
