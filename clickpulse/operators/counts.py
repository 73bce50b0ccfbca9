"""Per-key counts over the app log and text.

Spark plans every ``groupBy(...).count()`` as a partial aggregate before the
shuffle and a final one after it, so a device holding a large share of the
log sends one pre-counted row per input partition, not its raw rows. The
explicit local pre-aggregation of the original job is therefore built in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.columns import is_page_record, is_valid_record, space_words, utc_day
from clickpulse.operators.records import one_per_seq, valid_records


def valid_pages(log: DataFrame, *columns: str | F.Column) -> DataFrame:
    """Valid page records, one per ``seq``, projected to ``seq`` plus ``columns``."""
    return valid_records(log.where(is_page_record()), *columns)


def page_count_by_mid(log: DataFrame) -> DataFrame:
    """Page views per device: ``(mid, cnt)``."""
    pages = valid_pages(log, F.col("common.mid").alias("mid"))
    return pages.groupBy("mid").agg(F.count(F.lit(1)).alias("cnt"))


def count_by_day_mid(log: DataFrame) -> DataFrame:
    """Valid records per UTC day and device, launches included: ``(day, mid, mid_count)``."""
    recs = valid_records(log, utc_day("ts").alias("day"), F.col("common.mid").alias("mid"))
    return recs.groupBy("day", "mid").agg(F.count(F.lit(1)).alias("mid_count"))


def word_count(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Occurrences per word, words split on single spaces: ``(word, cnt)``.

    Every line counts, repeated lines included; null lines give nothing.
    """
    words = lines.select(F.explode(space_words(text_col)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def action_counts(log: DataFrame) -> DataFrame:
    """Actions per record day, page and action type: ``(day, page_id, action_id, cnt)``.

    The action lists are exploded before copies are removed, so the
    deduplication shuffle carries one narrow row per action.
    """
    acts = log.where(is_valid_record() & is_page_record() & F.col("actions").isNotNull()).select(
        "seq",
        utc_day("ts").alias("day"),
        F.col("page.page_id").alias("page_id"),
        F.posexplode("actions").alias("pos", "action"),
    )
    acts = acts.select("seq", "pos", "day", "page_id", F.col("action.action_id").alias("action_id"))
    acts = acts.where(F.col("action_id").isNotNull()).distinct()
    return acts.groupBy("day", "page_id", "action_id").agg(F.count(F.lit(1)).alias("cnt"))


def display_counts(log: DataFrame) -> DataFrame:
    """Impressions per day, display type and item type, with distinct items.

    Output ``(day, display_type, item_type, cnt, items)``; a null display or
    item type forms its own group.
    """
    shown = log.where(is_valid_record() & is_page_record() & F.col("displays").isNotNull()).select(
        "seq", utc_day("ts").alias("day"), F.posexplode("displays").alias("pos", "d")
    )
    shown = shown.select(
        "seq",
        "pos",
        "day",
        F.col("d.display_type").alias("display_type"),
        F.col("d.item_type").alias("item_type"),
        F.col("d.item").alias("item"),
    ).distinct()
    return shown.groupBy("day", "display_type", "item_type").agg(
        F.count(F.lit(1)).alias("cnt"), F.countDistinct("item").alias("items")
    )


def error_counts(log: DataFrame) -> DataFrame:
    """Client errors per day and code, crash-only records included.

    Output ``(day, error_code, records, devices)``: records with an error
    block and a time, and the distinct devices among them.
    """
    errs = log.where(F.col("err").isNotNull() & F.col("ts").isNotNull()).select(
        "seq",
        utc_day("ts").alias("day"),
        F.col("err.error_code").alias("error_code"),
        F.col("common.mid").alias("mid"),
    )
    errs = one_per_seq(errs)
    return errs.groupBy("day", "error_code").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("mid").alias("devices")
    )


def page_transitions(log: DataFrame) -> DataFrame:
    """How often a page view follows a given previous page: ``(last_page_id, page_id, cnt)``."""
    pages = valid_pages(
        log, F.col("page.last_page_id").alias("last_page_id"), F.col("page.page_id").alias("page_id")
    )
    moves = pages.where(
        F.col("last_page_id").isNotNull() & (F.col("last_page_id") != "") & F.col("page_id").isNotNull()
    )
    return moves.groupBy("last_page_id", "page_id").agg(F.count(F.lit(1)).alias("cnt"))


def top_devices_by_views(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` devices with the most page views and their share of all views.

    Output ``(rank, mid, cnt, share)``, ties broken by ``mid``. The top-k is
    taken per partition and merged (no global sort), and the total is a
    scalar subquery over the per-device counts.
    """
    counts = page_count_by_mid(log)
    total = counts.select(F.sum("cnt")).scalar()
    top = counts.orderBy(F.col("cnt").desc(), F.col("mid").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("cnt").desc(), F.col("mid").asc())).cast("int")
    )
    return ranked.select("rank", "mid", "cnt", (F.col("cnt") / total).cast("double").alias("share"))


def sku_daily_activity(log: DataFrame) -> DataFrame:
    """Page views, impressions and cart adds per SKU and UTC day.

    Output ``(day, sku_id, page_views, impressions, cart_adds)``. A page
    naming several comma-joined SKUs counts a view for each; impressions are
    displayed items of type ``sku_id``; cart adds are ``cart_add`` actions on
    a SKU. Each page record lists its own, so the log is read and copies are
    removed once; a hot SKU is absorbed by the partial aggregate.
    """

    def listed(kind: str, items: F.Column) -> F.Column:
        named = F.transform(items, lambda item: F.struct(F.lit(kind).alias("kind"), item.alias("sku_id")))
        return F.coalesce(named, F.array())

    viewed = F.when(F.col("page.item_type").isin("sku_id", "sku_ids"), F.split("page.item", ","))
    shown = F.filter("displays", lambda d: d["item_type"] == "sku_id")
    carted = F.filter("actions", lambda a: (a["action_id"] == "cart_add") & (a["item_type"] == "sku_id"))
    events = F.concat(
        listed("view", viewed),
        listed("impression", F.transform(shown, lambda d: d["item"])),
        listed("cart_add", F.transform(carted, lambda a: a["item"])),
    )
    pages = valid_pages(log, utc_day("ts").alias("day"), events.alias("events"))
    each = pages.select("day", F.explode("events").alias("event")).select("day", "event.*").where(F.col("sku_id") != "")
    return each.groupBy("day", "sku_id").agg(
        F.count_if(F.col("kind") == "view").alias("page_views"),
        F.count_if(F.col("kind") == "impression").alias("impressions"),
        F.count_if(F.col("kind") == "cart_add").alias("cart_adds"),
    )
