"""Near-copy groups against comparing every pair."""

from __future__ import annotations

import random
import re

import numpy as np
import pandas as pd
import xxhash

from clickpulse.llm.near_copies import _tile_links, close_pairs, near_copy_groups, one_of_each_group
from clickpulse.operators.components import connected_components

SCHEMA = "doc_id long, text string, bits string, component string"


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def least_reachable(bits: dict[int, int], most: int = 3) -> dict[int, int]:
    group = {i: i for i in bits}
    changed = True
    while changed:
        changed = False
        for a in bits:
            for b in bits:
                if (bits[a] ^ bits[b]).bit_count() <= most and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_groups_equal_brute_force(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 2, 3, 40, 400]))) for _ in range(60)]
    for text in texts[:20]:
        parts = text.split()
        parts[rng.randrange(len(parts))] = "Changed"
        texts += [text.upper(), " \n".join(parts)]
    texts += [None, "", " \t ", "É é", "word " * 30_000]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    found = near_copy_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.fingerprint for r in found} == {i: f"{b:016x}" for i, b in expected.items()}
    assert {r.doc_id: r.component_id for r in found} == least_reachable(expected)


def test_crowded_blocks_lose_no_link(spark):
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    near = {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for _ in range(400)}
    signed = {i: int(np.uint64(v).view(np.int64)) for i, v in enumerate(sorted(near))}
    links = close_pairs(spark.createDataFrame([(v,) for v in signed.values()], "bits long"))
    found = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    groups = least_reachable(dict(enumerate(sorted(near))))
    together = lambda named: sorted(sorted(k for k in named if named[k] == g) for g in set(named.values()))
    assert together({i: found.get(v, v) for i, v in signed.items()}) == together(groups)


def test_tile_links_are_close_and_few():
    bits = pd.DataFrame({"bits": [0, 1, 3, 7, 255, 0]})
    links = _tile_links(3)(bits)
    assert len(links) == 3
    assert all((a ^ b).bit_count() <= 3 for a, b in links.itertuples(index=False))


def test_one_of_each_group_and_empty_table(spark):
    rows = [(1, "a b c d", "x", "y"), (2, "A b c  d", "x", "y"), (3, "other words here", "x", "y"), (3, "other words here", "x", "y")]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]
    assert near_copy_groups(docs.limit(0)).count() == 0
