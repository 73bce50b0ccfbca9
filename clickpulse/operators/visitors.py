"""Visitor analytics: new-visitor repair, daily first visits and unique visitors.

The order of records is ``(ts, seq)`` by default: event time, ties broken
by arrival. Every per-device step is written as an aggregate (which Spark
pre-aggregates per partition) or a join keyed by ``seq`` (spread evenly),
never as a window over a device, because one device may hold a large share
of the log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.columns import is_entry_page, is_valid_record, utc_day
from clickpulse.operators.records import valid_records
from clickpulse.operators.sequence import lag_within_key, number_rows

DEFAULT_ORDER = ("ts", "seq")
UV_TAG = "uv"


def _ordered(order_by: Sequence[str]) -> F.Column:
    """A struct that sorts by ``order_by`` and carries ``ts`` and ``seq``."""
    keys = [F.col(c).alias(f"k{i}") for i, c in enumerate(order_by)]
    return F.struct(*keys, "ts", "seq")


def valid_entries(log: DataFrame) -> DataFrame:
    """Valid entry pages as ``(seq, ts, mid, ch, day)``; copies are kept."""
    return log.where(is_valid_record() & is_entry_page()).select(
        "seq",
        "ts",
        F.col("common.mid").alias("mid"),
        F.col("common.ch").alias("ch"),
        utc_day("ts").alias("day"),
    )


def first_flags(records: DataFrame, order_by: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """Per device, the ``seq`` and ``ts`` of its first record flagged ``is_new = "1"``."""
    flagged = records.where(F.col("is_new") == "1")
    first = flagged.groupBy("mid").agg(F.min(_ordered(order_by)).alias("f"))
    return first.select("mid", F.col("f.seq").alias("seq"), F.col("f.ts").alias("ts"))


def fix_new_visitor(log: DataFrame, order_by: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """Repair the client's new-visitor flag: ``(seq, mid, ts, is_new)`` per valid record.

    Per device only the first record flagged ``"1"`` keeps it; later ``"1"``
    become ``"0"``; other values pass unchanged. The record that keeps its flag
    is added once more with a mark; grouping equal records then removes copies
    and finds the mark in one shuffle, whose keys spread a hot device.
    """
    records = log.where(is_valid_record()).select(
        "seq", F.col("common.mid").alias("mid"), "ts", F.col("common.is_new").alias("is_new")
    )
    marked = first_flags(records, order_by).select("seq", "mid", "ts", F.lit("1").alias("is_new"), F.lit(True).alias("keep"))
    once = records.withColumn("keep", F.lit(False)).unionByName(marked).groupBy("seq", "mid", "ts", "is_new")
    repaired = F.when((F.col("is_new") == "1") & ~F.col("keep"), "0").otherwise(F.col("is_new"))
    return once.agg(F.max("keep").alias("keep")).select("seq", "mid", "ts", repaired.alias("is_new"))


def new_devices_per_day(log: DataFrame, order_by: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """Devices whose kept new-visitor flag falls on each UTC day: ``(day, new_devices)``."""
    records = valid_records(
        log, F.col("common.mid").alias("mid"), "ts", F.col("common.is_new").alias("is_new")
    )
    firsts = first_flags(records, order_by)
    return firsts.groupBy(utc_day("ts").alias("day")).agg(F.count(F.lit(1)).alias("new_devices"))


def daily_first_visit(log: DataFrame, order_by: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """Each device-day's first valid entry: ``(mid, day, seq, ts)``.

    The least entry per ``(mid, day)`` is an aggregate, so late arrival and
    copies make no difference.
    """
    entries = valid_entries(log)
    first = entries.groupBy("mid", "day").agg(F.min(_ordered(order_by)).alias("f"))
    return first.select("mid", "day", F.col("f.seq").alias("seq"), F.col("f.ts").alias("ts"))


def daily_first_visit_arrival(log: DataFrame) -> DataFrame:
    """Entries whose day differs from the device's previous entry in arrival order.

    Output ``(seq, mid, day)``; a device's first entry always passes, so
    entries arriving as day 1, day 2, day 1 all pass. The previous entry is
    found in blocks, which split a hot device's entries.
    """
    entries = valid_records(log.where(is_entry_page()), F.col("common.mid").alias("mid"), "ts")
    entries = entries.select("seq", "mid", utc_day("ts").alias("day"))
    with_prev = lag_within_key(entries, "mid", "seq", "day", "prev_day")
    passing = with_prev.where(~F.col("has_prev") | (F.col("day") != F.col("prev_day")))
    return passing.select("seq", "mid", "day")


def running_uv(log: DataFrame) -> DataFrame:
    """The full trace of the running first-visit total: ``(tag, mid, uv)``.

    First visits are numbered in ``(ts, seq)`` order across all days; the
    total never resets.
    """
    firsts = daily_first_visit(log).select("ts", "seq", "mid")
    numbered = number_rows(firsts, ["ts", "seq"], pos_col="uv")
    return numbered.select(F.lit(UV_TAG).alias("tag"), "mid", "uv")


def uv_total_from_firsts(firsts: DataFrame) -> DataFrame:
    """The latest running total over first visits ``(mid, seq, ts)``: ``(tag, mid, uv)``."""
    return firsts.agg(
        F.max_by("mid", F.struct("ts", "seq")).alias("mid"), F.count(F.lit(1)).alias("uv")
    ).select(F.lit(UV_TAG).alias("tag"), "mid", "uv")


def uv_total(log: DataFrame) -> DataFrame:
    """The latest value of the running daily-visit total and the device that last raised it."""
    return uv_total_from_firsts(daily_first_visit(log))


def daily_unique_devices(log: DataFrame) -> DataFrame:
    """Distinct devices with a valid entry per UTC day: ``(day, devices)``."""
    return valid_entries(log).groupBy("day").agg(F.countDistinct("mid").alias("devices"))


def daily_unique_devices_by_channel(log: DataFrame) -> DataFrame:
    """Distinct visiting devices per day and install channel: ``(day, ch, devices)``."""
    entries = valid_entries(log).where(F.col("ch").isNotNull())
    return entries.groupBy("day", "ch").agg(F.countDistinct("mid").alias("devices"))


def device_retention(log: DataFrame, offsets: tuple[int, ...] = (1, 3, 7)) -> DataFrame:
    """Devices first seen on each day and how many visit again exactly N days later.

    Output ``(day, new_devices, returned_<N>d ...)`` per first-visit day. A
    visit is a valid entry page; a device's first day is its earliest
    visit day. Work is on distinct device-days, so a hot device contributes
    one row per day and the join by device cannot skew.
    """
    visits = valid_entries(log).select("mid", "day").distinct()
    first = visits.groupBy("mid").agg(F.min("day").alias("first_day"))
    gap = F.datediff(F.to_date("day", "yyyyMMdd"), F.to_date("first_day", "yyyyMMdd"))
    joined = visits.join(first, "mid").withColumn("gap", gap)
    aggs = [F.count(F.when(F.col("gap") == 0, 1)).alias("new_devices")]
    aggs += [F.count(F.when(F.col("gap") == n, 1)).alias(f"returned_{n}d") for n in offsets]
    return joined.groupBy(F.col("first_day").alias("day")).agg(*aggs)
