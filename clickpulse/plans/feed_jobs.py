"""Jobs over the raw JSON feed: quarantine, the common table and its SQL demos.

Each job reads ``log_lines`` from ``base_dir``, writes its tables under a
fresh folder inside the session's shared checkpoint folder (or under
``out_dir`` when given) and returns the written result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.operators.records import flatten_common, one_per_seq
from clickpulse.operators.traffic import traffic_report
from clickpulse.schemas import COMMON_TABLE_COLUMNS
from clickpulse.session import scratch_path
from clickpulse.sources.feed import (
    fail_on_invalid,
    ingest_feed,
    parse_feed,
    quarantined_lines,
)
from clickpulse.sources.sinks import KeyedResultTable, bind_by_position, write_table
from clickpulse.sources.tables import log_lines, spread_for_cpu

COMMON_TABLE_VIEW = "common_table"

# The SQL demos over the common table, as the original SQL job states them.
# Column names of the queries differ from the sinks on purpose: results are
# bound to the sink columns by position, as an INSERT INTO does.
AREA_COUNT_QUERY = f"""
SELECT mid, count(DISTINCT ar) AS ar_discount
FROM {COMMON_TABLE_VIEW} WHERE mid IS NOT NULL GROUP BY mid
"""
CHANNEL_AREA_COUNT_QUERY = f"""
SELECT mid,
       count(DISTINCT ar) AS ar_discount,
       count(DISTINCT ar) FILTER (WHERE ch = 'web') AS web_ar_discount,
       count(DISTINCT ar) FILTER (WHERE ch = 'wandoujia') AS wdj_ar_discount
FROM {COMMON_TABLE_VIEW} WHERE mid IS NOT NULL GROUP BY mid
"""
CHANNEL_AREA_COUNT_CASE_QUERY = f"""
SELECT mid,
       count(DISTINCT ar) AS ar_discount,
       count(DISTINCT CASE WHEN ch = 'web' THEN ar END) AS web_ar_discount,
       count(DISTINCT CASE WHEN ch = 'wandoujia' THEN ar END) AS wdj_ar_discount
FROM {COMMON_TABLE_VIEW} WHERE mid IS NOT NULL GROUP BY mid
"""
DAY_DEVICE_COUNT_QUERY = f"""
SELECT day, mid, count(1) AS mid_count
FROM {COMMON_TABLE_VIEW} WHERE mid IS NOT NULL GROUP BY day, mid
"""

AREA_COUNT_SINK = [("mid", "string"), ("ar_difcount", "bigint")]
CHANNEL_AREA_COUNT_SINK = [
    ("mid", "string"),
    ("ar_difcount", "bigint"),
    ("web_ar_difcount", "bigint"),
    ("wdj_ar_difcount", "bigint"),
]
DAY_DEVICE_COUNT_SINK = [("day", "string"), ("mid", "string"), ("mid_count", "bigint")]

# Reference SQL for DuckDB: feed lines kept by the ingest rules.
_TRIMMED = r"regexp_replace(value, '^\s+|\s+$', '', 'g')"
_FEED_OK = f"""
  coalesce(CASE WHEN {_TRIMMED} <> '' AND json_valid({_TRIMMED}) THEN
    json_type({_TRIMMED}) = 'OBJECT'
    AND coalesce(json_type({_TRIMMED}, '$.seq') IN ('BIGINT', 'UBIGINT'), false)
    AND coalesce(json_type({_TRIMMED}, '$.ts') IN ('BIGINT', 'UBIGINT'), false)
    AND coalesce(json_type({_TRIMMED}, '$.common') = 'OBJECT', false)
    AND (coalesce(json_type({_TRIMMED}, '$.page') = 'OBJECT', false)
         OR coalesce(json_type({_TRIMMED}, '$.start') = 'OBJECT'
                     AND len(json_keys({_TRIMMED}, '$.start')) > 0, false))
  END, false)
"""
FEED_RECORD_KEYS_SQL = f"""
SELECT DISTINCT CAST({_TRIMMED} ->> '$.seq' AS BIGINT) AS seq
FROM log_lines WHERE value IS NOT NULL AND {_FEED_OK}
"""
LOG_QUARANTINE_JOB_SQL = f"""
SELECT line_id, value FROM log_lines
WHERE value IS NULL OR NOT {_FEED_OK}
"""
COMMON_TABLE_JOB_SQL = f"""
WITH j AS (
  SELECT DISTINCT ON (seq) CAST(v ->> '$.seq' AS BIGINT) AS seq, CAST(v ->> '$.ts' AS BIGINT) AS ts,
         v -> '$.common' AS c
  FROM (SELECT {_TRIMMED} AS v FROM log_lines WHERE value IS NOT NULL AND {_FEED_OK})
)
SELECT seq, c ->> '$.mid' AS mid, c ->> '$.uid' AS uid, c ->> '$.vc' AS vc, c ->> '$.ch' AS ch,
       c ->> '$.os' AS os, c ->> '$.ar' AS ar, c ->> '$.md' AS md, c ->> '$.ba' AS ba,
       c ->> '$.is_new' AS is_new, strftime(epoch_ms(ts), '%Y%m%d') AS day
FROM j
"""
# Feed records kept by the ingest rules, one per seq, with the fields the
# visitor and view jobs read.
FEED_RECORDS_SQL = f"""
SELECT DISTINCT ON (seq) CAST(v ->> '$.seq' AS BIGINT) AS seq, CAST(v ->> '$.ts' AS BIGINT) AS ts,
       v ->> '$.common.mid' AS mid,
       coalesce(json_type(v, '$.page') = 'OBJECT', false) AS has_page,
       coalesce(json_type(v, '$.start') = 'OBJECT' AND len(json_keys(v, '$.start')) > 0, false) AS has_start,
       v ->> '$.page.last_page_id' AS last_page_id,
       TRY_CAST(v ->> '$.page.during_time' AS BIGINT) AS during_time
FROM (SELECT {_TRIMMED} AS v FROM log_lines WHERE value IS NOT NULL AND {_FEED_OK})
"""
AREA_COUNT_JOB_SQL = f"""
SELECT mid, count(DISTINCT ar) AS ar_difcount FROM ({COMMON_TABLE_JOB_SQL}) WHERE mid IS NOT NULL GROUP BY mid
"""
CHANNEL_AREA_COUNT_JOB_SQL = f"""
SELECT mid, count(DISTINCT ar) AS ar_difcount,
       count(DISTINCT ar) FILTER (WHERE ch = 'web') AS web_ar_difcount,
       count(DISTINCT ar) FILTER (WHERE ch = 'wandoujia') AS wdj_ar_difcount
FROM ({COMMON_TABLE_JOB_SQL}) WHERE mid IS NOT NULL GROUP BY mid
"""
DAY_DEVICE_COUNT_JOB_SQL = f"""
SELECT day, mid, count(*) AS mid_count FROM ({COMMON_TABLE_JOB_SQL}) WHERE mid IS NOT NULL GROUP BY day, mid
"""


def _feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread_for_cpu(log_lines(spark, base_dir))


def _out(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return f"{out_dir.rstrip('/')}/{name}" if out_dir else scratch_path(spark, name)


def log_quarantine_job(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, fail_fast: bool = False
) -> DataFrame:
    """Write the feed lines that cannot become log records, each with a reason.

    With ``fail_fast`` the first such line stops the job instead.
    """
    parsed = parse_feed(_feed(spark, base_dir))
    path = _out(spark, "quarantine", out_dir)
    write_table(quarantined_lines(fail_on_invalid(parsed) if fail_fast else parsed), path)
    return spark.read.parquet(path)


def build_common_table(lines: DataFrame, path: str) -> DataFrame:
    """Write the flat common table of the feed's records and register it as a view."""
    recs, _ = ingest_feed(lines)
    table = one_per_seq(flatten_common(recs)).select(*COMMON_TABLE_COLUMNS)
    write_table(table, path)
    stored = lines.sparkSession.read.parquet(path)
    stored.createOrReplaceTempView(COMMON_TABLE_VIEW)
    return stored


def common_table_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The feed's flat common table: seq, the nine context fields and the day."""
    return build_common_table(_feed(spark, base_dir), _out(spark, "common_table", out_dir))


def _sql_demo(
    spark: SparkSession, base_dir: str, query: str, sink: list[tuple[str, str]], keys: list[str], name: str,
    out_dir: str | None,
) -> DataFrame:
    build_common_table(_feed(spark, base_dir), _out(spark, "common_table", out_dir))
    result = bind_by_position(spark.sql(query), sink)
    table = KeyedResultTable(_out(spark, name, out_dir), keys)
    table.upsert(result, version=0)
    return table.read(spark)


def area_count_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct areas per device over the feed's common table, upserted by device."""
    return _sql_demo(spark, base_dir, AREA_COUNT_QUERY, AREA_COUNT_SINK, ["mid"], "area_count", out_dir)


def channel_area_count_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct areas per device overall, on web and on wandoujia, upserted by device."""
    return _sql_demo(
        spark, base_dir, CHANNEL_AREA_COUNT_QUERY, CHANNEL_AREA_COUNT_SINK, ["mid"], "channel_area_count", out_dir
    )


def day_device_count_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Records per day and device over the feed's common table, upserted by (day, mid)."""
    return _sql_demo(
        spark, base_dir, DAY_DEVICE_COUNT_QUERY, DAY_DEVICE_COUNT_SINK, ["day", "mid"], "day_device_count", out_dir
    )


TRAFFIC_REPORT_JOB_SQL = f"""
WITH c AS ({COMMON_TABLE_JOB_SQL}), r AS (
  SELECT r.*, c.* EXCLUDE (seq, mid) FROM ({FEED_RECORDS_SQL}) r JOIN c ON r.seq = c.seq WHERE r.mid IS NOT NULL
), f AS (SELECT mid, arg_min(day, (ts, seq)) AS first_day FROM r WHERE is_new = '1' GROUP BY mid)
SELECT day, vc, ch, ar, CASE WHEN day = first_day THEN '1' ELSE '0' END AS is_new, count(DISTINCT mid) AS devices,
       count(*) FILTER (coalesce(last_page_id, '') = '') AS entries, count(*) AS views,
       CAST(coalesce(sum(during_time), 0) AS BIGINT) AS during_ms
FROM r LEFT JOIN f USING (mid) WHERE has_page AND NOT has_start GROUP BY 1, 2, 3, 4, 5
"""


def traffic_report_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the feed's daily traffic per version, channel, area and new or returning device as a table."""
    recs, _ = ingest_feed(_feed(spark, base_dir))
    path = _out(spark, "traffic_report", out_dir)
    write_table(traffic_report(recs), path)
    return spark.read.parquet(path)
