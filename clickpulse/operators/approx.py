"""Estimated counts with bounded memory per key.

Distinct counts use HyperLogLog sketches, quantiles Spark's mergeable
percentile sketch and hot devices its frequent-items sketch. Every sketch is a
partial aggregate, so a hot key never holds its raw values in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.operators.counts import valid_pages
from clickpulse.operators.distinct import device_areas
from clickpulse.operators.orders import order_day
from clickpulse.operators.visitors import valid_entries

def approx_distinct_areas(log: DataFrame) -> DataFrame:
    """Estimated distinct non-null areas per device: ``(mid, ar_difcount)``.

    The sketch of a device with few areas takes a few bytes.
    """
    return device_areas(log).groupBy("mid").agg(F.hll_sketch_estimate(F.hll_sketch_agg("ar")).alias("ar_difcount"))


def approx_daily_unique_devices(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct visiting devices per UTC day: ``(day, devices)``."""
    return valid_entries(log).groupBy("day").agg(F.approx_count_distinct("mid", rsd).alias("devices"))


def approx_daily_buyers(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buyers per UTC day of order time: ``(day, buyers)``."""
    return orders.groupBy(order_day().alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).alias("buyers")
    )


def approx_during_time_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated median, 90th and 99th percentile of time spent per page.

    Output ``(page_id, p50, p90, p99)``; each value is one of the observed
    times, with a rank error of at most ``1 / accuracy`` of the count.
    """
    pages = valid_pages(
        log, F.col("page.page_id").alias("page_id"), F.col("page.during_time").alias("during_time")
    ).where(F.col("page_id").isNotNull() & F.col("during_time").isNotNull())
    q = F.percentile_approx("during_time", [0.5, 0.9, 0.99], accuracy)
    return pages.groupBy("page_id").agg(q.alias("q")).select(
        "page_id",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def approx_top_devices(log: DataFrame, share: float = 0.01, tracked: int = 20_000) -> DataFrame:
    """Devices with at least ``share`` of all valid page views, with estimated counts: ``(mid, cnt)``.

    One pass keeps ``tracked`` counters, whose counts are off by at most
    3.5 / ``tracked`` of all page views. A device is reported when its count
    comes within that bound of the share.
    """
    bound = 3.5 / tracked
    most = int(1 / (share - 2 * bound)) + 1
    pages = valid_pages(log, F.col("common.mid").alias("mid"))
    found = pages.agg(
        F.call_function("approx_top_k", F.col("mid"), F.lit(most), F.lit(tracked)).alias("top"), F.count("*").alias("views")
    )
    devices = found.select("views", F.explode("top").alias("device"))
    reported = devices.where(F.col("device.count") >= (share - bound) * F.col("views"))
    return reported.select(F.col("device.item").alias("mid"), F.col("device.count").alias("cnt"))
