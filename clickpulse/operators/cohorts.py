"""Overlaps of device cohorts, estimated from one small stored sketch per cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.operators.visitors import valid_entries

#: The sketches keep up to 2**14 hashes, for a standard error under 1% of the devices in both cohorts together.
LOG_ENTRIES = 14


def cohort_sketches(log: DataFrame) -> DataFrame:
    """``(kind, name, sketch)``: theta sketches of the devices with an entry on each day and through each channel.

    Sketches of one cohort from several logs can be merged with ``theta_union_agg``.
    """
    kinds = F.array(
        F.struct(F.lit("day").alias("kind"), F.col("day").alias("name")), F.struct(F.lit("ch").alias("kind"), F.col("ch").alias("name"))
    )
    members = valid_entries(log).select("mid", F.inline(kinds)).where("name is not null")
    return members.groupBy("kind", "name").agg(F.expr(f"theta_sketch_agg(mid, {LOG_ENTRIES})").alias("sketch"))


def cohort_overlaps(sketches: DataFrame) -> DataFrame:
    """``(kind, a, b, shared, only_a, only_b)`` for every two cohorts of a kind, from their sketches alone."""
    a = sketches.select("kind", F.col("name").alias("a"), F.col("sketch").alias("sketch_a"))
    b = sketches.select("kind", F.col("name").alias("b"), F.col("sketch").alias("sketch_b"))
    estimates = {
        "shared": "theta_intersection(sketch_a, sketch_b)",
        "only_a": "theta_difference(sketch_a, sketch_b)",
        "only_b": "theta_difference(sketch_b, sketch_a)",
    }
    counted = [F.expr(f"theta_sketch_estimate({sketch})").cast("bigint").alias(name) for name, sketch in estimates.items()]
    return a.join(b, "kind").where("a < b").select("kind", "a", "b", *counted)
