"""Similar products against comparing the viewers of every pair."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from clickpulse.operators import products
from clickpulse.operators.products import similar_skus


def views(spark, pairs):
    """A log made up for the test, with one product page per device and product."""
    rows = [(n, mid, sku) for n, (sku, mid) in enumerate(pairs)]
    return spark.createDataFrame(rows, "seq long, mid string, sku string").selectExpr(
        "seq", "1L AS ts", "named_struct('mid', mid) AS common",
        "named_struct('page_id', 'good_detail', 'item_type', 'sku_id', 'item', sku) AS page", "null AS start",
    )


@pytest.mark.parametrize("min_similarity", [0.07, 0.3, 0.5, 0.75, 1.0])
def test_no_pair_is_missed(spark, min_similarity):
    rng = random.Random(5)
    devices = [f"d{i}" for i in range(60)]
    viewers = {"copy a": set(devices[:7]), "copy b": set(devices[:7]), "all": set(devices), "none alike": {"x", "y", "z"}}
    for i in range(40):
        base = rng.choice(list(viewers.values()))
        viewers[f"p{i}"] = {d for d in base if rng.random() < 0.85} | set(rng.sample(devices, rng.choice([0, 1, 3]))) | {"busy"}
    log = views(spark, [(sku, mid) for sku, mids in viewers.items() for mid in sorted(mids) * 2])
    expected = {}
    for a, b in combinations(sorted(s for s, mids in viewers.items() if len(mids) >= 3), 2):
        shared = len(viewers[a] & viewers[b])
        if shared / len(viewers[a] | viewers[b]) >= min_similarity:
            expected[a, b] = (shared, shared / len(viewers[a] | viewers[b]))
    got = similar_skus(log, min_similarity=min_similarity).collect()
    assert {(r.sku_a, r.sku_b): (r.shared, r.similarity) for r in got} == expected and len(got) == len(expected) > 0


def test_popular_products_are_compared_by_shared_devices_only(spark):
    pairs = [(f"p{i}", f"d{i}-{j}") for i in range(40) for j in range(50)] + [(f"p{i}", "busy") for i in range(40)]
    pairs += [("p0 copy", mid) for sku, mid in pairs if sku == "p0"]
    found = similar_skus(views(spark, pairs))
    assert [tuple(r) for r in found.collect()] == [("p0", "p0 copy", 51, 1.0)]
    # One join pairs the products; none brings the viewers of both to each pair.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1


def test_products_of_a_busy_device_are_dealt_to_parts(spark, monkeypatch):
    monkeypatch.setattr(products, "TOGETHER", 3)
    log = views(spark, [(f"p{i:02}", mid) for i in range(20) for mid in ("a", "b", "c")])
    assert {(r.sku_a, r.sku_b, r.shared) for r in similar_skus(log).collect()} == {
        (f"p{i:02}", f"p{j:02}", 3) for i in range(20) for j in range(i + 1, 20)
    }


def test_similarity_must_be_positive(spark):
    with pytest.raises(ValueError):
        similar_skus(views(spark, [("a", "d")]), min_similarity=0)
