"""Arrival lateness of log records, to choose watermark delays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.columns import utc_day
from clickpulse.operators.records import one_per_seq
from clickpulse.operators.sequence import prefix_max_before

HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def lateness(log: DataFrame) -> DataFrame:
    """``(seq, ts, lateness)``: how far each record's time lags the latest earlier arrival.

    In ``seq`` (arrival) order, lateness is the greatest ``ts`` of all
    earlier records minus the record's own ``ts``, or 0 when not positive.
    The running maximum is taken in blocks, never in a single-task window.
    """
    recs = one_per_seq(log.where(F.col("ts").isNotNull()).select("seq", "ts"))
    marked = prefix_max_before(recs, "seq", "ts", "_max_before")
    late = F.greatest(F.coalesce(F.col("_max_before") - F.col("ts"), F.lit(0)), F.lit(0))
    return marked.select("seq", "ts", late.alias("lateness"))


def late_arrivals(log: DataFrame) -> DataFrame:
    """Per UTC day: records, late ones, late by over an hour and a day, and the maximum."""
    lat = lateness(log)
    return lat.groupBy(utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("lateness") > 0, 1)).alias("late"),
        F.count(F.when(F.col("lateness") > HOUR_MS, 1)).alias("late_1h"),
        F.count(F.when(F.col("lateness") > DAY_MS, 1)).alias("late_1d"),
        F.max("lateness").cast("bigint").alias("max_lateness_ms"),
    )
