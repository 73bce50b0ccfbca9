"""Traffic per day, app version, channel, area and new or returning device."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.columns import is_entry_page, is_page_record, utc_day
from clickpulse.operators.records import one_per_seq
from clickpulse.session import cut_lineage

GROUP = ["day", "vc", "ch", "ar"]


def traffic_report(log: DataFrame) -> DataFrame:
    """``(day, vc, ch, ar, is_new, devices, entries, views, during_ms)`` over page records.

    A device is new on the day of its first record flagged as new, whatever its
    other records claim. Records are first summed per device, day and context,
    so a busy device brings few rows to the join with its first day.
    """
    records = one_per_seq(
        log.where(F.col("common.mid").isNotNull()).select(
            "seq",
            "ts",
            *[F.col(f"common.{name}").alias(name) for name in ("mid", "vc", "ch", "ar", "is_new")],
            is_page_record().alias("is_page"),
            is_entry_page().alias("is_entry"),
            F.col("page.during_time").alias("during_time"),
        )
    )
    sums = records.groupBy("mid", utc_day("ts").alias("day"), "vc", "ch", "ar").agg(
        F.min(F.when(F.col("is_new") == "1", F.col("ts"))).alias("flagged"),
        F.count_if("is_page").alias("views"),
        F.count_if("is_entry").alias("entries"),
        F.sum(F.when(F.col("is_page"), F.col("during_time"))).alias("during"),
    )
    sums = cut_lineage(sums)
    first = sums.groupBy("mid").agg(utc_day(F.min("flagged")).alias("first_day"))
    is_new = F.when(F.col("day") == F.col("first_day"), "1").otherwise("0")
    return sums.where("views > 0").join(first, "mid").groupBy(*GROUP, is_new.alias("is_new")).agg(
        F.count(F.lit(1)).alias("devices"),
        F.sum("entries").alias("entries"),
        F.sum("views").alias("views"),
        F.coalesce(F.sum("during"), F.lit(0)).cast("bigint").alias("during_ms"),
    )
