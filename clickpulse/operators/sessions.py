"""Sessions rebuilt from page records, and how far each gets in a funnel.

The log has no session id. A page follows the page that ended when it began,
named it as the last page and was sent in the same device and user context.
Such links form trees, whose roots begin the sessions. Each record finds its
root by doubling: a pass joins every record with the one it points at and
takes over that one's pointer, so a chain of n pages needs log2(n) passes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.columns import is_page_record, utc_day
from clickpulse.operators.records import one_per_seq
from clickpulse.session import cut_lineage

FUNNEL_PAGES = ("good_detail", "cart", "trade", "payment")


def linked_pages(log: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Page records ``(seq, ts, mid, page_id, during_time, up)``; ``up`` is the page that each follows.

    Further ``fields`` of the page may be added. If several pages qualify, the one with the least ``seq`` is followed. A
    page without a time spent is followed by none.
    """
    pages = one_per_seq(
        log.where(is_page_record() & F.col("ts").isNotNull() & F.col("common.mid").isNotNull()).select(
            "seq", "ts", "common", "page.page_id", "page.last_page_id", "page.during_time",
            *[f"page.{f}" for f in fields],
        )
    )
    ended = pages.where((F.col("during_time") > 0) & (F.col("page_id") != ""))
    ended = ended.groupBy(
        "common", F.try_add("ts", "during_time").alias("ts"), F.col("page_id").alias("last_page_id")
    ).agg(F.min("seq").alias("up"))
    linked = pages.join(ended, ["common", "ts", "last_page_id"], "left")
    return linked.select("seq", "ts", F.col("common.mid").alias("mid"), "page_id", "during_time", "up", *fields)


def _steps_after(page: Column, steps: Sequence[str]) -> Column:
    """For each number of steps reached before a page, the number reached with it."""
    reached = [F.when(page == step, n + 1).otherwise(n) for n, step in enumerate(steps)]
    return F.array(*reached, F.lit(len(steps)))


def session_pages(log: DataFrame, steps: Sequence[str] = ()) -> DataFrame:
    """Page records with ``first_seq``, the ``seq`` that began their session, and ``reached``.

    ``reached`` counts the ``steps`` that the pages from the session's first up
    to this one hold in that order, other pages between them aside.
    """
    pages = cut_lineage(linked_pages(log))
    walk = pages.select(
        "seq", "up", F.col("seq").alias("first_seq"), _steps_after(F.col("page_id"), steps).alias("after")
    )
    while not walk.where(F.col("up").isNotNull()).isEmpty():
        above = walk.select(
            F.col("seq").alias("up"),
            F.col("up").alias("next"),
            F.col("first_seq").alias("first"),
            F.col("after").alias("before"),
        )
        moved = walk.where(F.col("up").isNotNull()).join(above, "up").select(
            "seq",
            F.col("next").alias("up"),
            F.col("first").alias("first_seq"),
            F.transform("before", lambda n: F.get("after", n)).alias("after"),
        )
        walk = cut_lineage(walk.where(F.col("up").isNull()).unionByName(moved))
    found = walk.select("seq", "first_seq", F.get("after", F.lit(0)).alias("reached"))
    return pages.join(found, "seq")


def session_table(log: DataFrame) -> DataFrame:
    """One row per session: first record, entry and exit page, number of pages and time spent."""
    first = F.max(F.when(F.col("seq") == F.col("first_seq"), F.struct("mid", "ts", "page_id")))
    sessions = session_pages(log).groupBy("first_seq").agg(
        first.alias("first"),
        F.max_by("page_id", F.struct("ts", "seq")).alias("exit_page"),
        F.count(F.lit(1)).alias("pages"),
        F.coalesce(F.sum("during_time"), F.lit(0)).cast("bigint").alias("during_ms"),
    )
    return sessions.select(
        "first_seq",
        "first.mid",
        F.col("first.ts").alias("start_ts"),
        F.col("first.page_id").alias("entry_page"),
        "exit_page",
        "pages",
        "during_ms",
    )


def session_funnel(log: DataFrame, steps: Sequence[str] = FUNNEL_PAGES) -> DataFrame:
    """Per day of their first record, the number of sessions and how many reach each of ``steps`` in order."""
    sessions = session_pages(log, steps).groupBy("first_seq").agg(
        F.max(F.when(F.col("seq") == F.col("first_seq"), F.col("ts"))).alias("ts"), F.max("reached").alias("reached")
    )
    reach = [F.count(F.when(F.col("reached") > n, 1)).alias(step) for n, step in enumerate(steps)]
    return sessions.groupBy(utc_day("ts").alias("day")).agg(F.count(F.lit(1)).alias("sessions"), *reach)
