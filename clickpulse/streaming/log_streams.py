"""Structured Streaming jobs over the stored app log replayed as a stream.

Each job reads ``app_log`` as a file stream, keeps its state in a
checkpoint folder and upserts changed keys into a keyed result table, so a
restart resumes without double counting. ``out_dir`` holds the result
tables and checkpoints; by default a fresh folder under the session's
shared checkpoint folder is used.

Redelivered copies are removed by ``seq``. Jobs with a watermark forget each
``seq`` behind it; the others hold every ``seq`` seen (the RocksDB state store
keeps them off-heap). Jobs whose result cannot change under copies skip it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.columns import is_entry_page, is_page_record, is_valid_record, utc_day, utc_text
from clickpulse.operators.distinct import WANDOUJIA_CHANNEL, WEB_CHANNEL
from clickpulse.operators.visitors import first_flags
from clickpulse.operators.windows import DAY_MS, current_runs, rolling_pane_sum_ms
from clickpulse.schemas import LOG_DDL
from clickpulse.session import scratch_path
from clickpulse.sources.sinks import BATCH_COL, KeyedResultTable
from clickpulse.streaming.event_time import with_event_time
from clickpulse.streaming.runner import run_until_caught_up, stream_table
from clickpulse.streaming.uv_state import RunningUvTable


def _folder(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return f"{out_dir.rstrip('/')}/{name}" if out_dir else scratch_path(spark, name)


def log_stream(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stored app log as a stream."""
    return stream_table(spark, base_dir, "app_log", LOG_DDL, max_files_per_trigger)


def upsert_stream(result: DataFrame, keys: list[str], folder: str, timeout_s: float | None = None) -> KeyedResultTable:
    """Run an update-mode streaming result into a keyed table until caught up."""
    table = KeyedResultTable(f"{folder}/table", keys)
    writer = (
        result.writeStream.outputMode("update")
        .foreachBatch(table.write_batch)
        .option("checkpointLocation", f"{folder}/checkpoint")
    )
    run_until_caught_up(writer, timeout_s)
    return table


def valid_stream_records(log: DataFrame, *columns) -> DataFrame:
    """Valid records of a log stream, one per ``seq``, projected to ``seq`` plus ``columns``."""
    return log.where(is_valid_record()).select("seq", *columns).dropDuplicates(["seq"])


def timely_records(log: DataFrame, delay: str, *columns) -> DataFrame:
    """``seq, ts, event_time`` and ``columns``, one per ``seq``, under a watermark that lets state expire."""
    timed = with_event_time(log.select("seq", "ts", *columns), "ts", delay=delay)
    return timed.dropDuplicatesWithinWatermark(["seq"])


def stream_page_count_by_mid(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Page views per device, upserted per device as the log streams in."""
    log = log_stream(spark, base_dir, max_files_per_trigger)
    pages = valid_stream_records(log.where(is_page_record()), F.col("common.mid").alias("mid"))
    result = pages.groupBy("mid").agg(F.count(F.lit(1)).alias("cnt"))
    return upsert_stream(result, ["mid"], _folder(spark, "stream_page_count_by_mid", out_dir)).read(spark)


def stream_count_by_day_mid(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Valid records per day and device, upserted per key as the log streams in."""
    log = log_stream(spark, base_dir, max_files_per_trigger)
    recs = valid_stream_records(log, utc_day("ts").alias("day"), F.col("common.mid").alias("mid"))
    result = recs.groupBy("day", "mid").agg(F.count(F.lit(1)).alias("mid_count"))
    return upsert_stream(result, ["day", "mid"], _folder(spark, "stream_count_by_day_mid", out_dir)).read(spark)


def stream_distinct_areas(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Exact distinct areas per device over a stream.

    State is keyed by ``(mid, ar)`` pairs, so a hot device's areas are
    spread over many state rows instead of one growing set.
    """
    log = log_stream(spark, base_dir, max_files_per_trigger)
    pairs = log.where(is_valid_record()).select(F.col("common.mid").alias("mid"), F.col("common.ar").alias("ar"))
    result = pairs.dropDuplicates(["mid", "ar"]).groupBy("mid").agg(F.count("ar").alias("ar_difcount"))
    return upsert_stream(result, ["mid"], _folder(spark, "stream_distinct_areas", out_dir)).read(spark)


def stream_distinct_areas_case(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Distinct areas per device overall, on web and on wandoujia, over a stream.

    Each record is tagged with the scopes it counts in (all, and web or
    wandoujia); deduplicating ``(mid, scope, ar)`` makes plain counts exact
    distinct counts.
    """
    log = log_stream(spark, base_dir, max_files_per_trigger)
    recs = log.where(is_valid_record()).select(
        F.col("common.mid").alias("mid"), F.col("common.ch").alias("ch"), F.col("common.ar").alias("ar")
    )
    scopes = F.array(
        F.lit("all"),
        F.when(F.col("ch") == WEB_CHANNEL, F.lit("web")),
        F.when(F.col("ch") == WANDOUJIA_CHANNEL, F.lit("wdj")),
    )
    tagged = recs.select("mid", "ar", F.explode(F.filter(scopes, lambda s: s.isNotNull())).alias("scope"))
    unique = tagged.dropDuplicates(["mid", "scope", "ar"])
    result = unique.groupBy("mid").agg(
        F.count(F.when(F.col("scope") == "all", F.col("ar"))).alias("ar_difcount"),
        F.count(F.when(F.col("scope") == "web", F.col("ar"))).alias("web_ar_difcount"),
        F.count(F.when(F.col("scope") == "wdj", F.col("ar"))).alias("wdj_ar_difcount"),
    )
    return upsert_stream(result, ["mid"], _folder(spark, "stream_distinct_areas_case", out_dir)).read(spark)


def first_visit_changes(entries: DataFrame) -> DataFrame:
    """Per device-day, the least ``(ts, seq)`` entry so far (update mode emits changes)."""
    first = entries.groupBy("mid", "day").agg(F.min(F.struct("ts", "seq")).alias("f"))
    return first.select("mid", "day", F.col("f.ts").alias("ts"), F.col("f.seq").alias("seq"))


def run_uv_totals(changes: DataFrame, folder: str, timeout_s: float | None = None) -> RunningUvTable:
    """Fold a stream of first-visit changes into the running total until caught up."""
    table = RunningUvTable(f"{folder}/uv")
    writer = (
        changes.writeStream.outputMode("update")
        .foreachBatch(table.write_batch)
        .option("checkpointLocation", f"{folder}/checkpoint")
    )
    run_until_caught_up(writer, timeout_s)
    return table


def stream_uv_total(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The running daily-visit total over the log replayed as a stream; no late row is dropped."""
    log = log_stream(spark, base_dir, max_files_per_trigger)
    entries = log.where(is_valid_record() & is_entry_page()).select(
        "seq", "ts", F.col("common.mid").alias("mid"), utc_day("ts").alias("day")
    )
    folder = _folder(spark, "stream_uv_total", out_dir)
    return run_uv_totals(first_visit_changes(entries), folder).read(spark)


def stream_daily_first_visit(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, delay: str = "1 day"
) -> DataFrame:
    """One entry per device and day from a stream, with state expiring behind a watermark.

    Entries arriving later than ``delay`` behind the latest event time are
    dropped, and a device-day's state is cleared once the watermark passes
    it. Output ``(seq, mid, day, ts)``; which entry of a device-day is kept
    depends on arrival.
    """
    log = log_stream(spark, base_dir)
    entries = log.where(is_valid_record() & is_entry_page()).select(
        "seq", "ts", F.col("common.mid").alias("mid"), utc_day("ts").alias("day")
    )
    kept = with_event_time(entries, "ts", delay=delay).dropDuplicatesWithinWatermark(["mid", "day"])
    folder = _folder(spark, "stream_daily_first_visit", out_dir)
    writer = (
        kept.select("seq", "mid", "day", "ts").writeStream.format("parquet").outputMode("append")
        .option("path", f"{folder}/table").option("checkpointLocation", f"{folder}/checkpoint")
    )
    run_until_caught_up(writer)
    return spark.read.parquet(f"{folder}/table")


def stream_tumbling_count_salted(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, size: str = "10 seconds",
    salts: int = 5, delay: str = "1 hour",
) -> DataFrame:
    """Salted per-device page views per tumbling window, each emitted once the window closes.

    Stage one counts per ``(window, mid, salt)``; stage two merges the salts
    per ``(window, mid)``. Both run in append mode under one watermark, so
    each device and window yields one final row. Output ``(mid, cnt, window_end)``.
    """
    log = log_stream(spark, base_dir).where(is_valid_record() & is_page_record())
    pages = timely_records(log, delay, F.col("common.mid").alias("mid"))
    salted = pages.withColumn("salt", F.pmod(F.xxhash64("seq"), F.lit(salts)))
    partial = salted.groupBy(F.window("event_time", size).alias("w"), "mid", "salt").agg(F.count(F.lit(1)).alias("n"))
    merged = partial.groupBy("w", "mid").agg(F.sum("n").alias("cnt"))
    result = merged.select("mid", F.col("cnt").cast("bigint").alias("cnt"), F.unix_millis(F.col("w.end")).alias("window_end"))
    folder = _folder(spark, "stream_tumbling_count_salted", out_dir)
    writer = (
        result.writeStream.format("parquet").outputMode("append")
        .option("path", f"{folder}/table").option("checkpointLocation", f"{folder}/checkpoint")
    )
    run_until_caught_up(writer)
    return spark.read.parquet(f"{folder}/table")


#: Set on the rows that stand for a device's first flag, beside those of the records.
FIRST_FLAG = "_first_flag_of"


def with_first_flags(records: DataFrame, keys: Sequence[str] = ("seq",)) -> DataFrame:
    """A stream's records, one for each value of ``keys``, and one more row when a device is first flagged.

    That row has only the device, as ``_first_flag_of``. Both are told apart from
    earlier ones by one deduplication, whose state has an entry per device.
    """
    flagged = (F.col("is_new") == "1") & F.col("mid").isNotNull()
    rows = F.when(flagged, F.array(F.lit(None), F.col("mid"))).otherwise(F.array(F.lit(None).cast("string")))
    marked = records.select("*", F.explode(rows).alias(FIRST_FLAG))
    own = [F.when(F.col(FIRST_FLAG).isNull(), F.col(c)).alias(c) for c in records.columns]
    return marked.select(*own, FIRST_FLAG).dropDuplicates([*keys, FIRST_FLAG])


class FlagRepair:
    """A ``foreachBatch`` sink that leaves ``is_new = "1"`` on each device's first flagged record only.

    It takes the rows of ``with_first_flags``. A device keeps its flag in the
    micro-batch that brings its first one, on the record with the least ``(ts,
    seq)``; so no earlier batch is read again. Other columns and records without
    a device pass unchanged. A replayed batch replaces its own repaired records.
    """

    def __init__(self, path: str):
        self.received = f"{path}/received"
        self.repaired = f"{path}/repaired"

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Repair one micro-batch, which is written once and then read from its files."""
        batch.write.mode("overwrite").parquet(self.received)
        rows = batch.sparkSession.read.schema(batch.schema).parquet(self.received)
        records = rows.where(F.col(FIRST_FLAG).isNull()).drop(FIRST_FLAG)
        free = rows.where(F.col(FIRST_FLAG).isNotNull()).select(F.col(FIRST_FLAG).alias("mid"))
        first = first_flags(records.where(F.col("mid").isNotNull())).join(free, "mid", "left_semi")
        records = records.join(first.select("seq", F.lit(True).alias("_kept")), "seq", "left")
        loses = (F.col("is_new") == "1") & F.col("mid").isNotNull() & F.col("_kept").isNull()
        repaired = records.withColumn("is_new", F.when(loses, "0").otherwise(F.col("is_new"))).drop("_kept")
        repaired.write.mode("overwrite").parquet(f"{self.repaired}/{BATCH_COL}={batch_id}")


def repair_new_visitor_stream(records: DataFrame, folder: str, keys: Sequence[str] = ("seq",)) -> str:
    """Repair the flags of a stream of records until caught up; return the path of the repaired ones.

    Of records that are equal in ``keys``, one is kept.
    """
    repair, rows = FlagRepair(folder), with_first_flags(records, keys)
    run_until_caught_up(
        rows.writeStream.foreachBatch(repair.write_batch).option("checkpointLocation", f"{folder}/checkpoint")
    )
    return repair.repaired


def stream_fix_new_visitor(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Repaired new-visitor flags over a stream, written to a table: ``(seq, mid, ts, is_new)``."""
    log = log_stream(spark, base_dir, max_files_per_trigger).where(is_valid_record())
    recs = log.select("seq", F.col("common.mid").alias("mid"), "ts", F.col("common.is_new").alias("is_new"))
    path = repair_new_visitor_stream(recs, _folder(spark, "stream_fix_new_visitor", out_dir))
    return spark.read.parquet(path).select("seq", "mid", "ts", "is_new")


def stream_idle_expiry_count(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, idle_ms: int = DAY_MS, delay: str = "1 day",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running per-device record counts over a stream, restarted after a day without input.

    Output ``(mid, cnt, since_ts)`` per device. The stream counts per device and
    stretch of ``idle_ms``, whose state is cleared once the watermark passes it;
    reading the result joins the stretches into runs.
    """
    log = log_stream(spark, base_dir, max_files_per_trigger).where(is_valid_record())
    recs = timely_records(log, delay, F.col("common.mid").alias("mid"))
    stretches = recs.groupBy("mid", F.window("event_time", f"{idle_ms} milliseconds").alias("w")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("n")
    )
    stretches = stretches.select("mid", F.unix_millis("w.start").alias("stretch"), "first", "last", "n")
    table = upsert_stream(stretches, ["mid", "stretch"], _folder(spark, "stream_idle_expiry_count", out_dir))
    return current_runs(table.read(spark), idle_ms)


class RollingPanes:
    """A ``foreachBatch`` sink that sums every ``n`` panes in a row as closed panes arrive in time order.

    Each micro-batch leaves the last ``n - 1`` panes so far in one of two folders
    that take turns. The next one reads only these, and a replayed batch gives
    the same panes and sums.
    """

    def __init__(self, path: str, n: int, pane_ms: int):
        self.last = f"{path}/last-panes"
        self.sums = f"{path}/sums"
        self.n = n
        self.pane_ms = pane_ms

    def write_batch(self, panes: DataFrame, batch_id: int) -> None:
        """Write the sums that end in the closed panes ``(pane_start, cnt)`` of one micro-batch."""
        spark, received = panes.sparkSession, f"{self.last}-received"
        panes.write.mode("overwrite").parquet(received)
        needed = spark.read.schema(panes.schema).parquet(received)
        if batch_id:
            needed = needed.unionByName(spark.read.schema(panes.schema).parquet(f"{self.last}-{(batch_id - 1) % 2}"))
        last = needed.orderBy(F.col("pane_start").desc()).limit(self.n - 1)
        last.write.mode("overwrite").parquet(f"{self.last}-{batch_id % 2}")
        sums = rolling_pane_sum_ms(needed, self.n, self.pane_ms)
        sums.write.mode("overwrite").parquet(f"{self.sums}/{BATCH_COL}={batch_id}")


def stream_rolling_pane_sum(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, n: int = 3_600, pane_ms: int = 1_000,
    delay: str = "10 minutes", max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Sliding sums over the last ``n`` one-second page-view panes, maintained over a stream.

    A pane counts once the watermark closes it. Output ``(window_start,
    window_end, cnt)`` with UTC text bounds.
    """
    folder = _folder(spark, "stream_rolling_pane_sum", out_dir)
    log = log_stream(spark, base_dir, max_files_per_trigger).where(is_valid_record() & is_page_record())
    panes = (
        timely_records(log, delay).groupBy(F.window("event_time", f"{pane_ms} milliseconds").alias("w"))
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select(F.unix_millis(F.col("w.start")).alias("pane_start"), "cnt")
    )
    sink = RollingPanes(folder, n, pane_ms)
    run_until_caught_up(
        panes.writeStream.outputMode("append").foreachBatch(sink.write_batch)
        .option("checkpointLocation", f"{folder}/checkpoint")
    )
    sums = spark.read.parquet(sink.sums)
    return sums.select(utc_text("start_ms").alias("window_start"), utc_text("end_ms").alias("window_end"), "cnt")
