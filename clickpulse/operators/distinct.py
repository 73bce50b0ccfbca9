"""Exact and conditional distinct counts of areas per device.

Copies of a record cannot change a distinct count, so these operators skip
the ``seq`` deduplication. For ``count(DISTINCT ar)`` per device Spark first
aggregates by ``(mid, ar)``, which already spreads a hot device's values
over many tasks; ``distinct_areas_split`` states that bucketing explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.columns import is_valid_record

WEB_CHANNEL = "web"
WANDOUJIA_CHANNEL = "wandoujia"

# The conditional distinct counts as filtered aggregates over the common table.
DISTINCT_AREAS_FILTER_AGGS = [
    "count(DISTINCT ar) AS ar_difcount",
    f"count(DISTINCT ar) FILTER (WHERE ch = '{WEB_CHANNEL}') AS web_ar_difcount",
    f"count(DISTINCT ar) FILTER (WHERE ch = '{WANDOUJIA_CHANNEL}') AS wdj_ar_difcount",
]


def device_areas(log: DataFrame) -> DataFrame:
    """``(mid, ch, ar)`` of every valid record; copies are harmless here."""
    return log.where(is_valid_record()).select(
        F.col("common.mid").alias("mid"), F.col("common.ch").alias("ch"), F.col("common.ar").alias("ar")
    )


def distinct_areas(common: DataFrame) -> DataFrame:
    """Distinct non-null areas per device: ``(mid, ar_difcount)``; 0 when all are null.

    ``common`` has ``mid`` and ``ar`` columns, such as the common table.
    """
    return common.groupBy("mid").agg(F.countDistinct("ar").alias("ar_difcount"))


def distinct_areas_case(common: DataFrame) -> DataFrame:
    """Distinct areas overall, on channel web and on wandoujia, via conditional expressions."""
    return common.groupBy("mid").agg(
        F.countDistinct("ar").alias("ar_difcount"),
        F.countDistinct(F.when(F.col("ch") == WEB_CHANNEL, F.col("ar"))).alias("web_ar_difcount"),
        F.countDistinct(F.when(F.col("ch") == WANDOUJIA_CHANNEL, F.col("ar"))).alias("wdj_ar_difcount"),
    )


def distinct_areas_filter(common: DataFrame) -> DataFrame:
    """The same counts as ``distinct_areas_case`` written as filtered aggregates."""
    return common.groupBy("mid").agg(*[F.expr(a) for a in DISTINCT_AREAS_FILTER_AGGS])


def distinct_areas_split(common: DataFrame, buckets: int = 1024) -> DataFrame:
    """Exact distinct areas per device, counted within hash buckets of the area.

    Each ``(mid, bucket)`` holds a disjoint slice of a device's areas, so the
    per-bucket distinct counts add up exactly; the bucket count never
    changes the result. Null areas land in a bucket of their own and count 0.
    """
    bucket = F.pmod(F.xxhash64("ar"), F.lit(buckets))
    per_bucket = common.groupBy("mid", bucket.alias("bucket")).agg(F.countDistinct("ar").alias("n"))
    return per_bucket.groupBy("mid").agg(F.sum("n").cast("bigint").alias("ar_difcount"))
