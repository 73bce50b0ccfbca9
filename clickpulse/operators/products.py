"""Products viewed by largely the same devices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.columns import is_page_record, is_valid_record
from clickpulse.session import cut_lineage

#: Keeps rounding from raising a bound that a similarity meets exactly.
ROUNDING = 1e-6
#: Products of one device that are paired with its others in one go.
TOGETHER = 1024


def product_viewers(log: DataFrame) -> DataFrame:
    """``(sku, mid)`` for each product and device that opened its page."""
    opened = (F.col("page.page_id") == "good_detail") & (F.col("page.item_type") == "sku_id") & F.col("page.item").isNotNull()
    pages = log.where(is_valid_record() & is_page_record() & opened)
    return pages.select(F.col("page.item").alias("sku"), F.col("common.mid").alias("mid")).distinct()


def similar_skus(log: DataFrame, min_devices: int = 3, min_similarity: float = 0.5) -> DataFrame:
    """``(sku_a, sku_b, shared, similarity)``: products whose devices overlap by at least ``min_similarity``.

    The similarity is the share of devices that viewed both among those that
    viewed either. Products under ``min_devices`` are left out. Shared devices are
    counted by pairing each device's products that are near enough in size, so
    the work grows with the devices that pairs share, not with all their viewers. A
    busy device's products are dealt to several parts.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    viewers = cut_lineage(product_viewers(log))
    sizes = viewers.groupBy("sku").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_devices)
    viewers = viewers.join(sizes, "sku")
    parts = viewers.groupBy("mid").agg(F.count(F.lit(1)).alias("products")).where(F.col("products") > 1)
    parts = parts.select("mid", F.ceil(F.col("products") / TOGETHER).alias("parts"))
    viewers = cut_lineage(viewers.join(parts, "mid"))
    part = {"a": F.pmod(F.xxhash64("sku"), F.col("parts")), "b": F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1))}
    a, b = (viewers.select("mid", F.col("sku").alias(f"sku_{x}"), F.col("n").alias(f"n_{x}"), part[x].alias("part")) for x in "ab")
    near_size = F.least("n_a", "n_b") >= min_similarity * F.greatest("n_a", "n_b") - ROUNDING
    both = a.join(b, ["mid", "part"]).where((F.col("sku_a") < F.col("sku_b")) & near_size)
    shared = both.groupBy("sku_a", "sku_b", "n_a", "n_b").agg(F.count(F.lit(1)).alias("shared"))
    similarity = F.col("shared") / (F.col("n_a") + F.col("n_b") - F.col("shared"))
    return shared.select("sku_a", "sku_b", "shared", similarity.alias("similarity")).where(F.col("similarity") >= min_similarity)
