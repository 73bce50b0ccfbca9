"""Cohort overlaps against exact sets, and keyword groups against comparing all pairs."""

from __future__ import annotations

from itertools import combinations

import pytest
from conftest import data_root

from clickpulse.operators.keywords import close_keywords
from clickpulse.operators.visitors import valid_entries
from clickpulse.plans import log_queries as q
from clickpulse.sources.tables import visit_log


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_cohort_overlap_is_near_the_exact_counts(spark, name):
    base = str(data_root() / name)
    members = {}
    for r in valid_entries(visit_log(spark, base)).select("mid", "day", "ch").distinct().collect():
        for key in (("day", r.day), ("ch", r.ch)):
            if key[1] is not None:
                members.setdefault(key, set()).add(r.mid)
    pairs = {(a[0], a[1], b[1]) for a, b in combinations(sorted(members), 2) if a[0] == b[0]}
    got = q.cohort_overlap(spark, base).collect()
    assert {(r.kind, r.a, r.b) for r in got} == pairs and len(got) == len(pairs)
    for r in got:
        a, b = members[r.kind, r.a], members[r.kind, r.b]
        allowed = 0.05 * len(a | b) if len(a | b) >= 40 else 2
        for found, exact in ((r.shared, a & b), (r.only_a, a - b), (r.only_b, b - a)):
            assert abs(found - len(exact)) <= allowed


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def is_close(a: str, b: str) -> bool:
    shorter = min(len(a), len(b))
    return edits(a, b) <= (2 if shorter >= 8 else 1 if shorter >= 4 else 0)


def test_close_keywords_equal_comparing_all_pairs(spark):
    words = ["shoe", "shoes", "shoees", "sho", "shoe s", "sneakers", "snaekers", "sneaker", "sneekars", "snaekars", "小米手机壳", "小米手机", "a", "b",
             "running shoes", "runing shoe", "runing sho", "red dress", "red  dress", "read dres", "aaaaaaaa", "aaaaaaaaaa", "aaaaaaa"]
    got = close_keywords(spark.createDataFrame([(w,) for w in words], "keyword string")).collect()
    assert sorted(map(tuple, got)) == sorted((a, b) for a, b in combinations(sorted(words), 2) if is_close(a, b))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_keyword_groups(spark, name):
    got = {r.keyword: (r.searches, r.spelling) for r in q.keyword_spelling_groups(spark, str(data_root() / name)).collect()}
    group = {word: {word} for word in got}
    for a, b in combinations(got, 2):
        if group[a] is not group[b] and is_close(a, b):
            group[a] |= group[b]
            for word in group[a]:
                group[word] = group[a]
    assert got and all(
        spelling == min(group[word], key=lambda w: (-got[w][0], w.encode())) for word, (_, spelling) in got.items()
    )
