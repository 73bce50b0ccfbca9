"""Word splitting shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

#: One or more of the six ASCII white-space characters; everything else is part of a word.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def row_key() -> Column:
    """A row's ``doc_id`` with a hash of its text, never null; rows without an id come last, and equal keys are copies."""
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        F.coalesce("doc_id", F.lit(0)).alias("id"),
        F.xxhash64("text").alias("text_hash"),
    )


def words(text: Column) -> Column:
    """The words of a text in order; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def held(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def runs(parts: Column, length: int) -> Column:
    """One hash for each run of ``length`` neighbours in an array, in order; none if it is shorter."""
    starts = F.sequence(F.lit(0), F.size(parts) - length)
    hashed = F.transform(starts, lambda i: F.xxhash64(*[F.get(parts, i + k) for k in range(length)]))
    return F.when(F.size(parts) >= length, hashed).otherwise(F.array().cast("array<bigint>"))


def word_count(text: Column) -> Column:
    """Number of words in a text, 0 for null."""
    return F.size(words(text)).cast("long")


def bit_majority(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are those set in over half of the unsigned ``hashes``."""
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at : at + 65536].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")
