"""Connected groups of linked values, found by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.session import cut_lineage


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every linked value; ``component`` is the least of its group.

    Each pass links a node's larger neighbours to its least neighbour, then the
    smaller ones, so that every group shrinks to a star around its least value
    in a logarithmic number of passes. Nulls link nothing.
    """
    pairs = links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
    pairs = cut_lineage(pairs.filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("hi") != F.col("lo"))).distinct())
    state = _state(pairs)
    while state[0]:
        both = pairs.union(pairs.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy("hi").agg(F.min("lo").alias("least"))
        least = least.select(F.col("hi").alias("lo"), F.least("hi", "least").alias("least"))
        wide = pairs.join(least, "lo").select("hi", F.col("least").alias("lo")).distinct()
        least = wide.groupBy("hi").agg(F.min("lo").alias("least"))
        near = wide.join(least, "hi").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
        near = near.filter("hi != lo").union(least.select("hi", F.col("least").alias("lo")))
        pairs = cut_lineage(near.distinct())
        before, state = state, _state(pairs)
        if state == before:
            break
    stars = pairs.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return stars.union(pairs.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct())


def _state(pairs: DataFrame) -> tuple:
    """Number of pairs and an order-free checksum of them."""
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())
