"""Near-copy detection: SimHash fingerprints, pigeonhole blocks, connected groups."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.files import written_once
from clickpulse.llm.text import bit_majority, row_key
from clickpulse.operators.components import connected_components
from clickpulse.session import cut_lineage
from clickpulse.sources.tables import read_table

SEED = 42
#: Blocks that more fingerprints share are compared tile by tile instead of being joined.
TILE = 2048

_ASCII_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text's word shingles as an unsigned 64-bit number.

    A-Z are lower-cased, words are cut at ASCII white space, and every run of
    ``shingle`` words, repeats included, votes with its XXH64. A shorter text
    votes once with all its words; a text without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_ASCII_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    xxh = xxhash.xxh64_intdigest
    spans = zip(starts, ends[min(shingle, len(words)) - 1 :].tolist(), strict=False)
    return bit_majority(np.fromiter((xxh(joined[a:b], SEED) for a, b in spans), np.uint64))


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, bits)`` for every document; ``bits`` is the fingerprint as a signed long."""

    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return docs.select("doc_id", F.pandas_udf(run, "long")("text").alias("bits"))


def _block_keys(max_bits: int) -> list[tuple[int, int]]:
    """Masks of all halves of ``2 * max_bits`` blocks, as (number, signed mask).

    ``max_bits`` differing bits touch at most half of the blocks, so two close
    fingerprints agree on at least one of these masks.
    """
    n = max(2, 2 * max_bits)
    cuts = [round(64 * i / n) for i in range(n + 1)]
    masks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(cuts, cuts[1:], strict=False)]
    keys = [sum(chosen) for chosen in combinations(masks, n // 2)]
    return [(i, k - (1 << 64) if k >> 63 else k) for i, k in enumerate(keys)]


def _tile_links(max_bits: int):
    """Links that join the same groups as all close pairs of a tile would, but fewer."""

    def run(tile: pd.DataFrame) -> pd.DataFrame:
        bits = np.sort(tile["bits"].unique()).view(np.uint64)
        waiting, found = np.ones(len(bits), bool), []
        for first in range(len(bits)):
            if not waiting[first]:
                continue
            waiting[first], todo = False, [first]
            while todo:
                at = todo.pop()
                near = np.flatnonzero(waiting & (np.bitwise_count(bits ^ bits[at]) <= max_bits))
                waiting[near] = False
                todo += near.tolist()
                found += [(at, x) for x in near.tolist()]
        pairs = np.array(found, np.int64).reshape(-1, 2)
        signed = bits.view(np.int64)
        return pd.DataFrame({"a": signed[pairs[:, 0]], "b": signed[pairs[:, 1]]})

    return run


def close_pairs(bits: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints that connect all within ``max_bits``.

    ``bits`` holds each fingerprint once. Fingerprints that agree on a block
    mask are compared there. Small blocks are joined with themselves. A block
    of many near fingerprints is cut into tiles; each pair of tiles is compared
    in one bounded task, which returns only links that hold its groups together.
    """
    keys = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(m).alias("m")) for i, m in _block_keys(max_bits)])
    keyed = bits.select("bits", F.explode(keys).alias("k")).select(
        "bits", F.xxhash64("k.i", F.col("bits").bitwiseAND(F.col("k.m"))).alias("block")
    )
    shared = keyed.groupBy("block").agg(F.count("*").alias("n")).filter("n > 1")
    keyed = cut_lineage(keyed.join(shared, "block"))
    small = keyed.filter(F.col("n") <= 64)
    joined = (
        small.select("block", F.col("bits").alias("a"))
        .join(small.select("block", F.col("bits").alias("b")), "block")
        .filter((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
        .select("a", "b")
    )
    tiles = F.ceil(F.col("n") / TILE).cast("long")
    tiled = (
        keyed.filter(F.col("n") > 64)
        .select("block", "bits", tiles.alias("tiles"), F.pmod(F.xxhash64("bits"), tiles).alias("own"))
        .select("block", "bits", "own", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"))
        .groupBy("block", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        .applyInPandas(_tile_links(max_bits), "a long, b long")
    )
    return joined.union(tiled).distinct()


def near_copy_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: each document with the group of its near copies.

    Fingerprints link when at most ``max_bits`` bits differ; ``component_id`` is
    the least ``doc_id`` that links lead to. Null, empty and blank texts share
    fingerprint zero and link like any other. Repeated rows are all returned.
    An empty table gives an empty result; other columns are ignored.
    """
    marked = cut_lineage(fingerprints(docs, shingle))
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    linked = connected_components(close_pairs(distinct.select("bits"), max_bits), "a", "b")
    merged = distinct.join(linked.withColumnRenamed("node", "bits"), "bits", "left").withColumn(
        "component", F.coalesce("component", "bits")
    )
    least = merged.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = merged.join(least, "component").select("bits", "component_id")
    return marked.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each_group(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with only one row of each group of near copies: that of the least ``doc_id``.

    Of repeated rows one stays. Rows that share a ``doc_id``, or have none, are
    told apart by their texts.
    """
    key, name = row_key(), "_".join(docs.columns) + "_key"
    groups = near_copy_groups(docs.select(key.alias("doc_id"), "text"), shingle, max_bits)
    first = F.max(F.col("doc_id") == F.col("component_id")).alias("first")
    ids = groups.groupBy("doc_id").agg(first, F.count("*").alias("rows"))
    listed = ids.filter("rows > 1 or not first").select(F.col("doc_id").alias(name), "first", F.expr("rows > 1").alias("repeated"))
    listed = written_once(docs.sparkSession, listed, "near-copies").select(name, F.struct("first", "repeated").alias(f"{name}_row"))
    # The list grows with the documents, so it is never broadcast: the texts move once, whatever its size.
    joined = docs.join(listed.hint("shuffle_hash"), key == F.col(name), "left")
    kept = joined.filter(F.coalesce(F.col(f"{name}_row.first"), F.lit(True)))
    repeated = F.coalesce(F.col(f"{name}_row.repeated"), F.lit(False))
    if listed.filter(repeated).isEmpty():
        return kept.select(*docs.columns)
    once = kept.filter(repeated).dropDuplicates([name])
    return kept.filter(~repeated).union(once).select(*docs.columns)


def document_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-equal documents: three-word shingles, at most three differing bits."""
    return near_copy_groups(read_table(spark, base_dir, "documents"))
