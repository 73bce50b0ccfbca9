"""Order analytics over ``order_info`` and ``user_info``.

Orders repeated with the same ``id`` are copies. One buyer places a large
share of the orders, so per-user figures are pre-aggregated before the
profile join: the join then sees one row per user and cannot skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.columns import utc_day
from clickpulse.operators.sequence import prefix_max_before


def one_per_order(orders: DataFrame, *columns: str) -> DataFrame:
    """One row per order ``id``, projected to ``id`` plus ``columns``."""
    return orders.select("id", *columns).dropDuplicates(["id"])


def order_day(create_time: str = "create_time") -> F.Column:
    """UTC day of an order time as ``yyyyMMdd``."""
    return utc_day(F.floor(F.unix_micros(F.col(create_time)) / 1000))


def orders_per_user(orders: DataFrame) -> DataFrame:
    """Orders, spend and first and last order time per buyer.

    Output ``(user_id, orders, amount, first_order, last_order)`` for every
    non-null ``user_id``, known to ``user_info`` or not.
    """
    o = one_per_order(orders, "user_id", "total_amount", "create_time").where(F.col("user_id").isNotNull())
    return o.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").alias("amount"),
        F.min("create_time").alias("first_order"),
        F.max("create_time").alias("last_order"),
    )


def age_band(age: str = "age") -> F.Column:
    """Age rounded down to a multiple of 10 for ages 1..100, else null."""
    a = F.col(age)
    return F.when((a >= 1) & (a <= 100), (F.floor(a / 10) * 10).cast("int"))


def orders_by_age_band(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Orders and spend per age band and sex of known buyers: ``(age_band, sex, orders, amount)``."""
    o = one_per_order(orders, "user_id", "total_amount").where(F.col("user_id").isNotNull())
    per_user = o.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("spent")
    )
    profiles = users.select("user_id", age_band("age").alias("age_band"), "sex")
    joined = per_user.join(profiles, "user_id")
    return joined.groupBy("age_band", "sex").agg(
        F.sum("n").cast("bigint").alias("orders"), F.sum("spent").alias("amount")
    )


def orders_per_minute(orders: DataFrame) -> DataFrame:
    """Orders and order value per UTC minute of order time, late orders included."""
    o = one_per_order(orders, "total_amount", "create_time")
    return o.groupBy(F.window("create_time", "1 minute").alias("w")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("amount")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "orders", "amount")


def daily_buyers(orders: DataFrame) -> DataFrame:
    """Orders and distinct buyers per UTC day of order time: ``(day, orders, buyers)``."""
    o = one_per_order(orders, "user_id", "create_time")
    return o.groupBy(order_day().alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.countDistinct("user_id").alias("buyers")
    )


def orders_event_time(orders: DataFrame, watermark_us: int | None = None) -> DataFrame:
    """Per-minute orders under a zero-delay watermark that advances after every order.

    Orders are taken in ``id`` order; an order is dropped when its minute
    ends at or before the latest ``create_time`` of any earlier order, or
    ``watermark_us``, the latest one before these orders in epoch microseconds.
    This is the exact outcome of replaying the stream one order per trigger, and
    is computed with a running maximum taken in blocks.
    """
    o = one_per_order(orders, "total_amount", "create_time")
    o = o.withColumn("_t", F.unix_micros("create_time"))
    marked = prefix_max_before(o, "id", "_t", "_watermark")
    watermark = F.greatest("_watermark", F.lit(watermark_us).cast("bigint"))
    minute_us = 60 * 1_000_000
    window_end = F.col("_t") - F.pmod(F.col("_t"), F.lit(minute_us)) + minute_us
    kept = marked.where(watermark.isNull() | (window_end > watermark))
    return kept.groupBy(F.window("create_time", "1 minute").alias("w")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("amount")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "orders", "amount")


def orders_by_source(orders: DataFrame, log: DataFrame, block_minutes: int = 10) -> DataFrame:
    """``(day, source_type, orders, buyers, amount)``: orders by what last led their buyer to a product.

    An order is credited to the source of its buyer's last product view at or
    before it, however long ago; without one, or without a buyer, to null.
    Views and orders meet in blocks of time of one buyer, so a busy buyer is
    spread over many tasks; only the last view of each block passes to later ones.
    """
    views = log.where(
        F.col("start").isNull() & F.col("ts").isNotNull() & F.col("common.uid").isNotNull()
        & F.col("page.source_type").isNotNull()
    )
    views = views.select(
        F.col("common.uid").alias("buyer"),
        (F.col("ts") * 1000).alias("at"),
        F.struct("ts", "seq", F.col("page.source_type").alias("source_type")).alias("view"),
    )
    once = one_per_order(orders, "user_id", "total_amount", "create_time").withColumn("order_day", order_day())
    bought = once.where(F.col("user_id").isNotNull()).select(
        F.col("user_id").cast("string").alias("buyer"), F.unix_micros("create_time").alias("at"),
        F.struct("order_day", "user_id", "total_amount").alias("bought"),
    )
    block = F.floor(F.col("at") / (block_minutes * 60_000_000)).alias("block")
    both = views.join(bought.select("buyer").distinct(), "buyer", "left_semi").unionByName(bought, allowMissingColumns=True)
    both = both.select("*", block)
    # Without a frame of rows, the window takes in everything at the same time too.
    so_far = Window.partitionBy("buyer", "block").orderBy("at")
    earlier_blocks = Window.partitionBy("buyer").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy("buyer", "block").agg(F.max("view").alias("view"))
    carried = carried.select("buyer", "block", F.max("view").over(earlier_blocks).alias("carried"))
    seen = both.withColumn("seen", F.max("view").over(so_far)).where(F.col("bought").isNotNull())
    credited = seen.join(carried, ["buyer", "block"]).select(
        "bought.*", F.coalesce("seen", "carried")["source_type"].alias("source_type")
    )
    unknown = once.where(F.col("user_id").isNull()).select(
        "order_day", "user_id", "total_amount", F.lit(None).cast("string").alias("source_type")
    )
    return credited.unionByName(unknown).groupBy(F.col("order_day").alias("day"), "source_type").agg(
        F.count(F.lit(1)).alias("orders"),
        F.countDistinct("user_id").alias("buyers"),
        F.sum("total_amount").alias("amount"),
    )
