"""What people do inside their sessions: the paths they share, and the shown items that they open."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.columns import is_page_record, utc_day
from clickpulse.operators.records import one_per_seq
from clickpulse.operators.sessions import linked_pages, session_pages
from clickpulse.session import cut_lineage


def frequent_page_paths(log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """``(path, pages, sessions)``: sequences of two or more pages that at least ``min_share`` of all sessions contain.

    A session contains a path if it has the path's pages in that order, with or
    without others between them, and counts once. Paths are grown page by page, and
    only from those that enough sessions share.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1")
    in_order = F.sort_array(F.collect_list(F.when(F.col("page_id").isNotNull(), F.struct("ts", "seq", "page_id"))))
    sequence = F.transform(in_order, lambda page: F.array(page["page_id"]))
    sessions = cut_lineage(session_pages(log).groupBy("first_seq").agg(sequence.alias("sequence")).select("sequence"))
    total, longest = sessions.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("sequence")), F.lit(0))).first()
    # A little less than the share asked for, as rounding must not lose a path that just meets it.
    span = PrefixSpan(minSupport=min_share * (1 - 1e-9), maxPatternLength=max(longest, 1), sequenceCol="sequence")
    found = span.findFrequentSequentialPatterns(sessions).where(F.size("sequence") > 1)
    path = F.array_join(F.flatten("sequence"), " > ").alias("path")
    return found.where(F.col("freq") / F.lit(max(total, 1)) >= min_share).select(
        path, F.size("sequence").alias("pages"), F.col("freq").alias("sessions")
    )


def impression_report(log: DataFrame) -> DataFrame:
    """Impressions and clicks per day, showing page, display type and place.

    A shown item is clicked if a page that directly follows the showing one is
    about the same item.
    """
    pages = log.where(is_page_record() & F.col("ts").isNotNull() & F.col("common.mid").isNotNull() & (F.size("displays") > 0))
    pages = one_per_seq(pages.select("seq", utc_day("ts").alias("day"), "page.page_id", "displays"))
    shown = pages.select("seq", "day", "page_id", F.explode("displays").alias("shown")).where(F.col("shown").isNotNull())
    shown = shown.select(
        "seq", "day", "page_id", "shown.display_type", F.col("shown.order").cast("int").alias("place"), "shown.item_type", "shown.item"
    )
    opened = linked_pages(log, ["item_type", "item"]).where(F.col("up").isNotNull())
    opened = opened.select(F.col("up").alias("seq"), "item_type", "item").distinct().withColumn("clicked", F.lit(1))
    return shown.join(opened, ["seq", "item_type", "item"], "left").groupBy("day", "page_id", "display_type", "place").agg(
        F.count(F.lit(1)).alias("impressions"), F.count("clicked").alias("clicks")
    )
