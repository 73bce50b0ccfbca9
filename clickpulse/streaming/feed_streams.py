"""Structured Streaming jobs over the raw JSON feed and the free-text lines.

The flagship visitor job runs as two chained streaming queries sharing a
folder: the first parses and validates lines, quarantines invalid ones,
drops redelivered copies and repairs new-visitor flags, writing repaired
records to a table; the second streams that table, keeps each device-day's
first entry and folds changes into the running total. Both keep their
progress and state in checkpoints, so a stopped job resumes where it left
off without losing or double counting visits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.columns import is_entry_page, is_page_record, space_words, utc_day, window_floor
from clickpulse.plans.feed_jobs import COMMON_TABLE_JOB_SQL, FEED_RECORDS_SQL
from clickpulse.schemas import FEED_SCHEMA, LOG_COLUMNS
from clickpulse.session import scratch_path
from clickpulse.sources.feed import parse_feed, valid_feed_records
from clickpulse.sources.tables import log_lines
from clickpulse.streaming.log_streams import (
    first_visit_changes,
    repair_new_visitor_stream,
    run_uv_totals,
    upsert_stream,
)
from clickpulse.streaming.runner import run_until_caught_up, stream_folder, stream_table
from clickpulse.streaming.uv_state import RunningUvTable

# Reference SQL for DuckDB over the feed's records.
UV_JOB_SQL = f"""
WITH e AS (
  SELECT * FROM ({FEED_RECORDS_SQL})
  WHERE has_page AND NOT has_start AND coalesce(last_page_id, '') = '' AND mid IS NOT NULL
), f AS (
  SELECT mid, ts, seq,
         row_number() OVER (PARTITION BY mid, strftime(epoch_ms(ts), '%Y%m%d') ORDER BY ts, seq) AS rn
  FROM e
)
SELECT 'uv' AS tag, (SELECT mid FROM f WHERE rn = 1 ORDER BY ts DESC, seq DESC LIMIT 1) AS mid,
       (SELECT count(*) FROM f WHERE rn = 1) AS uv
"""
DEVICE_VIEWS_JOB_SQL = f"""
SELECT mid, count(*) AS cnt FROM ({FEED_RECORDS_SQL})
WHERE has_page AND NOT has_start AND mid IS NOT NULL GROUP BY mid
"""
DEVICE_WINDOW_VIEWS_JOB_SQL = f"""
SELECT mid, count(*) AS cnt, ts - (ts % 10000) + 10000 AS window_end FROM ({FEED_RECORDS_SQL})
WHERE has_page AND NOT has_start AND mid IS NOT NULL GROUP BY mid, window_end
"""
WORD_COUNT_JOB_SQL = """
SELECT word, count(*) AS cnt FROM (
  SELECT unnest(string_split(value, ' ')) AS word FROM text_lines WHERE value IS NOT NULL
) WHERE word <> '' GROUP BY word
"""

PROFILE_FIELDS = ["uid", "vc", "ch", "os", "ar", "md", "ba"]
DEVICE_PROFILE_JOB_SQL = f"""
SELECT r.mid, min(ts) AS first_ts, max(ts) AS last_ts,
       {", ".join(f"arg_max({name}, (ts, r.seq)) AS {name}" for name in PROFILE_FIELDS)}
FROM ({FEED_RECORDS_SQL}) r JOIN ({COMMON_TABLE_JOB_SQL}) c ON r.seq = c.seq
WHERE r.mid IS NOT NULL GROUP BY r.mid
"""

QUARANTINE_COLUMNS = ["line_id", "value", "reason"]
REPAIRED_DDL = "seq bigint, ts bigint, mid string, is_new string, day string, entry boolean"


def _folder(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return f"{out_dir.rstrip('/')}/{name}" if out_dir else scratch_path(spark, name)


def feed_stream(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stored ``log_lines`` table as a stream of feed lines."""
    return stream_table(spark, base_dir, "log_lines", FEED_SCHEMA, max_files_per_trigger)


def feed_folder_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of feed-line Parquet files as a stream; files added later are picked up."""
    return stream_folder(spark, path, FEED_SCHEMA, max_files_per_trigger)


def feed_rows(lines: DataFrame, keep: Column | None = None) -> DataFrame:
    """Records and quarantined lines of a feed stream in one, so that each line is parsed once.

    Records have the columns of the log, quarantined lines ``line_id``, ``value``
    and ``reason``; the others are null. ``keep`` is an optional stateless filter
    on the parsed lines; adding one between runs does not disturb the
    checkpointed state.
    """
    parsed = parse_feed(lines)
    if keep is not None:
        parsed = parsed.where(keep)
    valid = F.col("reason").isNull()
    record = [F.when(valid, F.col(c)).alias(c) for c in LOG_COLUMNS]
    return parsed.select(*record, *[F.when(~valid, F.col(c)).alias(c) for c in QUARANTINE_COLUMNS])


def run_uv_job(lines: DataFrame, folder: str, keep: Column | None = None) -> RunningUvTable:
    """Run the flagship visitor job on a feed stream until caught up; return its total table.

    The table of repaired records also holds the quarantined lines, those with a ``reason``.
    """
    spark = lines.sparkSession
    narrow = feed_rows(lines, keep).select(
        "seq",
        "ts",
        F.col("common.mid").alias("mid"),
        F.col("common.is_new").alias("is_new"),
        utc_day("ts").alias("day"),
        is_entry_page().alias("entry"),
        *QUARANTINE_COLUMNS,
    )
    path = repair_new_visitor_stream(narrow, f"{folder}/flags", keys=["seq", "line_id"])
    entries = stream_folder(spark, path, REPAIRED_DDL).where(F.col("entry") & F.col("mid").isNotNull())
    return run_uv_totals(first_visit_changes(entries), f"{folder}/visits")


def uv_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flagship: the running count of daily first visits from the raw feed, as ``(tag, mid, uv)``."""
    folder = _folder(spark, "uv_job", out_dir)
    return run_uv_job(feed_stream(spark, base_dir), folder).read(spark)


def log_ingest_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the feed into an append-only log table, one record per ``seq``, and quarantine the rest.

    Both are parts of one table, split by ``kind``, so that each line is parsed once.
    Run again with the same ``out_dir``, it appends only what new lines bring.
    """
    folder = _folder(spark, "log_ingest_job", out_dir)
    once = feed_rows(feed_stream(spark, base_dir)).dropDuplicates(["seq", "line_id"])
    kind = F.when(F.col("reason").isNull(), "record").otherwise("quarantined")
    run_until_caught_up(
        once.withColumn("kind", kind).writeStream.partitionBy("kind").format("parquet")
        .outputMode("append").option("path", f"{folder}/lines").option("checkpointLocation", f"{folder}/checkpoint")
    )
    return spark.read.parquet(f"{folder}/lines").where("kind = 'record'").select(*LOG_COLUMNS)


def uv_job_restart(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The visitor job stopped halfway and restarted with one more filter; ends with the same total.

    The first run sees the feed up to about its median ``line_id``. The second
    resumes from the same checkpoints over the rest, with a filter on the parsed
    lines that the first didn't have and that keeps every row.
    """
    folder = _folder(spark, "uv_job_restart", out_dir)
    lines = log_lines(spark, base_dir)
    median = F.lit(lines.select(F.percentile_approx("line_id", 0.5)).first()[0])
    staged = f"{folder}/feed"
    lines.where(F.col("line_id") <= median).write.mode("append").parquet(staged)
    run_uv_job(feed_folder_stream(spark, staged), folder)
    lines.where(F.col("line_id") > median).write.mode("append").parquet(staged)
    return run_uv_job(feed_folder_stream(spark, staged), folder, keep=F.col("line_id").isNotNull()).read(spark)


def _page_records(spark: SparkSession, base_dir: str) -> DataFrame:
    records = valid_feed_records(parse_feed(feed_stream(spark, base_dir))).dropDuplicates(["seq"])
    pages = records.where(is_page_record() & F.col("common.mid").isNotNull())
    return pages.select("seq", "ts", F.col("common.mid").alias("mid"))


def device_views_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Page views per device from the feed stream, upserted per device."""
    result = _page_records(spark, base_dir).groupBy("mid").agg(F.count(F.lit(1)).alias("cnt"))
    return upsert_stream(result, ["mid"], _folder(spark, "device_views_job", out_dir)).read(spark)


def device_profiles(records: DataFrame) -> DataFrame:
    """Per device its first and last time and, field by field, the latest context that is not null."""
    device = records.where(F.col("common.mid").isNotNull()).select("seq", "ts", "common.*")

    def latest(name: str) -> Column:
        return F.max(F.when(F.col(name).isNotNull(), F.struct("ts", "seq", name)))[name].alias(name)

    return device.groupBy("mid").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), *[latest(name) for name in PROFILE_FIELDS]
    )


def device_profile_job(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Each device's latest known user, version, channel and area from the feed stream, upserted per device.

    Copies change nothing, so none are looked for, and the state is one row per device.
    """
    records = valid_feed_records(parse_feed(feed_stream(spark, base_dir, max_files_per_trigger)))
    return upsert_stream(device_profiles(records), ["mid"], _folder(spark, "device_profile_job", out_dir)).read(spark)


def merge_salts(salted: DataFrame) -> DataFrame:
    """Sum salted partial counts ``(mid, window_end, salt, n)`` into ``(mid, cnt, window_end)``."""
    merged = salted.groupBy("mid", "window_end").agg(F.sum("n").cast("bigint").alias("cnt"))
    return merged.select("mid", "cnt", "window_end")


def device_window_views_job(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, size_ms: int = 10_000, salts: int = 5
) -> DataFrame:
    """Page views per device per 10-second window from the feed stream, salted and merged.

    The stream keeps counts per ``(mid, window, salt)``, so a hot device is
    spread over ``salts`` state rows and tasks; reading the result merges
    the salts into one row per device and window. Late lines still count.
    """
    pages = _page_records(spark, base_dir)
    salted = pages.select(
        "mid",
        (window_floor("ts", size_ms) + size_ms).alias("window_end"),
        F.pmod(F.xxhash64("seq"), F.lit(salts)).alias("salt"),
    ).groupBy("mid", "window_end", "salt").agg(F.count(F.lit(1)).alias("n"))
    table = upsert_stream(salted, ["mid", "window_end", "salt"], _folder(spark, "device_window_views_job", out_dir))
    return merge_salts(table.read(spark))


def word_count_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running count per word over the text lines read as a stream, upserted per word."""
    lines = stream_table(spark, base_dir, "text_lines", "line_id bigint, value string")
    words = lines.select(F.explode(space_words("value")).alias("word"))
    result = words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    return upsert_stream(result, ["word"], _folder(spark, "word_count_job", out_dir)).read(spark)
