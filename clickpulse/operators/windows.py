"""Time windows over epoch-ms event time.

Tumbling windows are epoch-aligned ``[k*size, (k+1)*size)`` and computed
arithmetically, so a record exactly on a boundary belongs to the later
window and no session time zone is involved. Sliding sums are built from
one-second panes: a one-hour window sliding by one second would otherwise
copy every record 3,600 times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.columns import utc_text, window_floor
from clickpulse.operators.counts import valid_pages
from clickpulse.operators.records import valid_records
from clickpulse.operators.sequence import number_rows
from clickpulse.session import cut_lineage

SECOND_MS = 1_000
HOUR_S = 3_600
DAY_MS = 86_400_000


def _page_times(log: DataFrame) -> DataFrame:
    return valid_pages(log, F.col("common.mid").alias("mid"), "ts")


def tumbling_count(log: DataFrame, size_ms: int = 10_000) -> DataFrame:
    """Page views per device per tumbling window: ``(mid, cnt, window_end)``."""
    pages = _page_times(log).withColumn("window_end", window_floor("ts", size_ms) + size_ms)
    return pages.groupBy("mid", "window_end").agg(F.count(F.lit(1)).alias("cnt")).select(
        "mid", "cnt", "window_end"
    )


def tumbling_count_salted(log: DataFrame, size_ms: int = 10_000, salts: int = 5) -> DataFrame:
    """The same counts with each device split over ``salts`` sub-keys, then merged.

    The salt is its own column (a hash of ``seq``), so device ids with
    hyphens stay intact, and the second stage emits exactly one row per
    device and window. The salt count never changes the result.
    """
    pages = _page_times(log).select(
        "mid",
        (window_floor("ts", size_ms) + size_ms).alias("window_end"),
        F.pmod(F.xxhash64("seq"), F.lit(salts)).alias("salt"),
    )
    partial = pages.groupBy("mid", "window_end", "salt").agg(F.count(F.lit(1)).alias("n"))
    merged = partial.groupBy("mid", "window_end").agg(F.sum("n").cast("bigint").alias("cnt"))
    return merged.select("mid", "cnt", "window_end")


def pane_starts(times: DataFrame, pane_ms: int = SECOND_MS) -> DataFrame:
    """Counts per epoch-aligned pane of ``times.ts``: ``(pane_start, cnt)`` in epoch ms."""
    return times.groupBy(window_floor("ts", pane_ms).alias("pane_start")).agg(
        F.count(F.lit(1)).alias("cnt")
    )


def label_panes(panes: DataFrame, pane_ms: int = SECOND_MS) -> DataFrame:
    """``(pane_start, cnt)`` labelled with UTC text bounds ``(window_start, window_end, cnt)``."""
    return panes.select(
        utc_text("pane_start").alias("window_start"),
        utc_text(F.col("pane_start") + pane_ms).alias("window_end"),
        "cnt",
    )


def pane_counts(log: DataFrame, pane_ms: int = SECOND_MS) -> DataFrame:
    """Page views of all devices per pane, labelled with formatted bounds."""
    return label_panes(pane_starts(_page_times(log), pane_ms), pane_ms)


def rolling_pane_sum_ms(panes: DataFrame, n: int = 3_600, pane_ms: int = SECOND_MS) -> DataFrame:
    """Sums over the last ``n`` non-empty panes, from ``(pane_start, cnt)`` in epoch ms.

    Output ``(start_ms, end_ms, cnt)``: for the i-th pane in time order
    (i >= n), the start of pane i-n+1, the end of pane i, and the sum of
    panes i-n+1..i. Gaps stretch a window; fewer than ``n`` panes give no
    rows. Panes are numbered with running sums, and each window is one
    equi-join between pane i and pane i-n+1.
    """
    numbered = number_rows(panes, ["pane_start"], pos_col="i", sum_col="cnt", running_col="cum")
    last = numbered.where(F.col("i") >= n).select(
        (F.col("i") - (n - 1)).alias("first_i"), F.col("pane_start").alias("last_start"), F.col("cum")
    )
    first = numbered.select(
        F.col("i").alias("first_i"),
        F.col("pane_start").alias("first_start"),
        (F.col("cum") - F.col("cnt")).alias("cum_before"),
    )
    joined = last.join(first, "first_i")
    return joined.select(
        F.col("first_start").alias("start_ms"),
        (F.col("last_start") + pane_ms).alias("end_ms"),
        (F.col("cum") - F.col("cum_before")).cast("bigint").alias("cnt"),
    )


def rolling_pane_sum(panes: DataFrame, n: int = 3_600, pane_ms: int = SECOND_MS) -> DataFrame:
    """``rolling_pane_sum_ms`` with UTC text bounds ``(window_start, window_end, cnt)``."""
    out = rolling_pane_sum_ms(panes, n, pane_ms)
    return out.select(
        utc_text("start_ms").alias("window_start"), utc_text("end_ms").alias("window_end"), "cnt"
    )


def sliding_counts(times: DataFrame, size_s: int = HOUR_S) -> DataFrame:
    """Records in every window ``[s, s + size_s)`` over whole seconds ``s``.

    Output ``(start_s, cnt)`` for each window holding at least one record.
    Seconds are grouped in blocks of ``size_s``; a window starting at offset
    ``o`` of block ``b`` is the tail of block ``b`` from ``o`` plus the head
    of block ``b + 1`` before ``o``. Both come from per-block prefix sums, so
    each window partition holds at most ``size_s`` rows and the work grows
    with the time span, not with the number of records.
    """
    per_second = times.groupBy(F.floor(F.col("ts") / SECOND_MS).alias("sec")).agg(
        F.count(F.lit(1)).alias("n")
    )
    # Read four times below, so the log is counted once and the counts are stored.
    per_second = cut_lineage(
        per_second.select(F.floor(F.col("sec") / size_s).alias("block"), F.pmod("sec", F.lit(size_s)).alias("off"), "n")
    )
    # A block needs dense offsets when it or the block after it has records.
    blocks = per_second.select("block").union(per_second.select((F.col("block") - 1).alias("block")))
    dense = blocks.distinct().select("block", F.explode(F.sequence(F.lit(0), F.lit(size_s - 1))).alias("off"))
    dense = dense.join(per_second, ["block", "off"], "left").fillna(0, ["n"])
    upto = Window.partitionBy("block").orderBy("off").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("block")
    sums = dense.select(
        "block",
        "off",
        F.coalesce(F.sum("n").over(upto), F.lit(0)).alias("before"),
        F.sum("n").over(whole).alias("total"),
    )
    nxt = sums.select((F.col("block") - 1).alias("block"), "off", F.col("before").alias("next_before"))
    windows = sums.join(nxt, ["block", "off"], "left").select(
        (F.col("block") * size_s + F.col("off")).alias("start_s"),
        (F.col("total") - F.col("before") + F.coalesce(F.col("next_before"), F.lit(0))).cast("bigint").alias("cnt"),
    )
    return windows.where(F.col("cnt") > 0)


def rolling_pane_sum_timed(log: DataFrame, size_s: int = HOUR_S) -> DataFrame:
    """Page views in every ``size_s`` window sliding by one second, with UTC text bounds."""
    out = sliding_counts(_page_times(log), size_s)
    return out.select(
        utc_text(F.col("start_s") * SECOND_MS).alias("window_start"),
        utc_text((F.col("start_s") + size_s) * SECOND_MS).alias("window_end"),
        "cnt",
    )


def count_with_idle_expiry(log: DataFrame, idle_ms: int = DAY_MS) -> DataFrame:
    """A running record count per device that restarts after more than ``idle_ms`` idle.

    Output ``(mid, cnt, since_ts)`` for the current run of each device. Records
    less than ``idle_ms`` apart never restart a count, so they are first counted
    per device and stretch of that length; restarts lie between stretches.
    """
    recs = valid_records(log, F.col("common.mid").alias("mid"), "ts")
    stretches = recs.groupBy("mid", F.floor(F.col("ts") / idle_ms).alias("stretch")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("n")
    )
    return current_runs(stretches, idle_ms)


def current_runs(stretches: DataFrame, idle_ms: int) -> DataFrame:
    """``(mid, cnt, since_ts)`` from ``(mid, stretch, first, last, n)``, counts per device and ``idle_ms``."""
    device = Window.partitionBy("mid")
    before = F.lag("last").over(device.orderBy("stretch"))
    marked = stretches.withColumn("restart", F.when(before.isNull() | (F.col("first") - before > idle_ms), F.col("first")))
    current = marked.withColumn("since_ts", F.max("restart").over(device)).where(F.col("first") >= F.col("since_ts"))
    return current.groupBy("mid", "since_ts").agg(F.sum("n").alias("cnt")).select("mid", "cnt", "since_ts")
