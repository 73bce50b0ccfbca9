"""Queries over the stored app log, one function of ``(spark, base_dir)`` each.

``base_dir`` is the folder holding the tables. Where a query's result can
be stated exactly in SQL, a reference query for DuckDB sits beside it as a
``*_SQL`` constant, written over views named after the tables; the tests
run both and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators import (
    approx,
    arrivals,
    audience,
    cohorts,
    counts,
    distinct,
    keywords,
    paths,
    people,
    products,
    records,
    sessions,
    visitors,
    windows,
)
from clickpulse.session import scratch_path
from clickpulse.sources.sinks import write_table
from clickpulse.sources.tables import app_log, visit_log

# Valid records, one per seq: a time, a device, and a launch or a page.
VALID_RECORDS_SQL = """
SELECT DISTINCT ON (seq) * FROM app_log
WHERE ts IS NOT NULL AND common IS NOT NULL AND common.mid IS NOT NULL
  AND (start IS NOT NULL OR page IS NOT NULL)
"""
_V = f"({VALID_RECORDS_SQL}) v"
_DAY = "strftime(epoch_ms(ts), '%Y%m%d')"
_PAGE = "(start IS NULL AND page IS NOT NULL)"
_ENTRY = f"({_PAGE} AND coalesce(page.last_page_id, '') = '')"


# --- records -----------------------------------------------------------------

PAGE_EVENTS_SQL = "SELECT DISTINCT ON (seq) * FROM app_log WHERE start IS NULL AND page IS NOT NULL"


def page_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page-view records, whole, one per seq; launch and crash records dropped."""
    return records.page_events(app_log(spark, base_dir))


ENTRY_PAGES_SQL = (
    "SELECT DISTINCT ON (seq) * FROM app_log WHERE start IS NULL AND page IS NOT NULL "
    "AND coalesce(page.last_page_id, '') = ''"
)


def entry_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views that begin a session, whole, one per seq."""
    return records.entry_pages(app_log(spark, base_dir))


DEDUP_LOG_SQL = "SELECT DISTINCT ON (seq) * FROM app_log"


def _out(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return f"{out_dir.rstrip('/')}/{name}" if out_dir else scratch_path(spark, name)


def dedup_log(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the log once per record to a table and read it back; a rerun with the same ``out_dir`` replaces it."""
    path = _out(spark, "dedup_log", out_dir)
    write_table(records.dedup_log(app_log(spark, base_dir)), path)
    return spark.read.parquet(path)


COMMON_WITH_DAY_SQL = f"""
SELECT seq, common.mid AS mid, common.uid AS uid, common.vc AS vc, common.ch AS ch,
       common.os AS os, common.ar AS ar, common.md AS md, common.ba AS ba,
       common.is_new AS is_new, {_DAY} AS day
FROM {_V}
"""


def common_with_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """The flat common table of valid records, registered as the SQL view common_table."""
    return records.common_with_day(visit_log(spark, base_dir), view_name="common_table")


LOG_SPLIT_SQL = f"""
WITH r AS (SELECT DISTINCT ON (seq) *, {_DAY} AS day FROM app_log), k AS (
  SELECT 'start' AS kind, day, seq FROM r WHERE start IS NOT NULL
  UNION ALL SELECT 'page', day, seq FROM r WHERE {_PAGE}
  UNION ALL SELECT 'display', day, seq FROM (SELECT day, seq, unnest(displays) AS e FROM r) WHERE e IS NOT NULL
  UNION ALL SELECT 'action', day, seq FROM (SELECT day, seq, unnest(actions) AS e FROM r) WHERE e IS NOT NULL
  UNION ALL SELECT 'error', day, seq FROM r WHERE err IS NOT NULL
)
SELECT kind, day, count(*) AS cnt, count(DISTINCT seq) AS records FROM k GROUP BY kind, day
"""


def log_split(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write launches, pages, impressions, actions and errors as tables; count their rows and records per day.

    The tables are named after their kind; a rerun with the same ``out_dir`` replaces them.
    """
    folder = _out(spark, "log_split", out_dir)
    written = None
    for kind, rows in records.split_log(app_log(spark, base_dir)).items():
        write_table(rows, f"{folder}/{kind}")
        stored = spark.read.parquet(f"{folder}/{kind}").groupBy("day", "seq").agg(F.count("*").alias("n"))
        daily = stored.groupBy(F.lit(kind).alias("kind"), "day").agg(F.sum("n").alias("cnt"), F.count("*").alias("records"))
        written = daily if written is None else written.unionByName(daily)
    return written


# --- sessions and persons --------------------------------------------------------

# Each page record with the one it follows, then with the first of its session and
# the funnel pages reached so far.
_SESSION_PAGES = f"""
WITH RECURSIVE p AS (
  SELECT DISTINCT ON (seq) seq, ts, common, page.page_id AS page_id, page.last_page_id AS last_page_id,
         page.during_time AS during_time
  FROM app_log WHERE {_PAGE} AND ts IS NOT NULL AND common.mid IS NOT NULL
), linked AS (
  SELECT p.seq, any_value(p.page_id) AS page_id, min(q.seq) AS up
  FROM p LEFT JOIN p q ON q.common IS NOT DISTINCT FROM p.common AND q.during_time > 0
    AND q.ts + q.during_time = p.ts AND q.page_id = p.last_page_id AND q.page_id <> ''
  GROUP BY p.seq
), walk AS (
  SELECT seq, seq AS first_seq, CASE WHEN page_id = 'good_detail' THEN 1 ELSE 0 END AS reached
  FROM linked WHERE up IS NULL
  UNION ALL
  SELECT l.seq, w.first_seq,
         w.reached + CASE WHEN l.page_id = ['good_detail', 'cart', 'trade', 'payment'][w.reached + 1] THEN 1 ELSE 0 END
  FROM walk w JOIN linked l ON l.up = w.seq
)
"""
SESSION_TABLE_SQL = f"""{_SESSION_PAGES}
SELECT first_seq, any_value(common.mid) AS mid, min(ts) AS start_ts, arg_min(coalesce(page_id, ''), ts) AS entry_page,
       arg_max(coalesce(page_id, ''), (ts, seq)) AS exit_page, count(*) AS pages,
       CAST(coalesce(sum(during_time), 0) AS BIGINT) AS during_ms
FROM walk JOIN p USING (seq) GROUP BY first_seq
"""
SESSION_FUNNEL_SQL = f"""{_SESSION_PAGES},
s AS (SELECT first_seq, min(ts) AS ts, max(reached) AS reached FROM walk JOIN p USING (seq) GROUP BY first_seq)
SELECT {_DAY} AS day, count(*) AS sessions, count(*) FILTER (reached >= 1) AS good_detail,
       count(*) FILTER (reached >= 2) AS cart, count(*) FILTER (reached >= 3) AS trade,
       count(*) FILTER (reached >= 4) AS payment
FROM s GROUP BY 1
"""


def session_table(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the sessions of the log as a table and read it back."""
    path = _out(spark, "sessions", out_dir)
    write_table(sessions.session_table(app_log(spark, base_dir)), path)
    return spark.read.parquet(path)


def session_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions per day that reach product detail, cart, checkout and payment in that order."""
    return sessions.session_funnel(app_log(spark, base_dir))


FREQUENT_PAGE_PATHS_SQL = f"""{_SESSION_PAGES},
s AS (
  SELECT first_seq, coalesce(list(page_id ORDER BY ts, seq) FILTER (page_id IS NOT NULL), []) AS pages
  FROM walk JOIN p USING (seq) GROUP BY first_seq
), grown AS (
  SELECT first_seq, pages, 0 AS pos, CAST([] AS VARCHAR[]) AS path FROM s
  UNION
  SELECT first_seq, pages, n, list_append(path, pages[n])
  FROM (SELECT *, unnest(range(pos + 1, len(pages) + 1)) AS n FROM grown)
)
SELECT array_to_string(path, ' > ') AS path, CAST(len(path) AS INT) AS pages, count(DISTINCT first_seq) AS sessions
FROM grown WHERE len(path) > 1 GROUP BY grown.path HAVING count(DISTINCT first_seq) >= 0.01 * (SELECT count(*) FROM s)
"""


def frequent_page_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page sequences that at least one in a hundred sessions contains."""
    return paths.frequent_page_paths(app_log(spark, base_dir))


IMPRESSION_REPORT_JOB_SQL = f"""
WITH p AS (
  SELECT DISTINCT ON (seq) * FROM app_log WHERE {_PAGE} AND ts IS NOT NULL AND common.mid IS NOT NULL
), opened AS (
  SELECT p.page.item_type AS item_type, p.page.item AS item, min(q.seq) AS seq
  FROM p JOIN p q ON q.common IS NOT DISTINCT FROM p.common AND q.page.during_time > 0
    AND q.ts + q.page.during_time = p.ts AND q.page.page_id = p.page.last_page_id AND q.page.page_id <> ''
  GROUP BY p.seq, 1, 2
), d AS (SELECT seq, {_DAY} AS day, page.page_id AS page_id, unnest(displays) AS shown FROM p)
SELECT day, page_id, shown.display_type AS display_type, CAST(shown."order" AS INT) AS place, count(*) AS impressions,
       count(o.seq) AS clicks
FROM d LEFT JOIN (SELECT DISTINCT * FROM opened) o
  ON o.seq = d.seq AND o.item_type = shown.item_type AND o.item = shown.item
WHERE shown IS NOT NULL GROUP BY 1, 2, 3, 4
"""


def impression_report_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the impressions and clicks of each day, page, display type and place as a table."""
    path = _out(spark, "impression_report", out_dir)
    write_table(paths.impression_report(app_log(spark, base_dir)), path)
    return spark.read.parquet(path)


PERSON_DEVICES_SQL = f"""
WITH RECURSIVE d AS (SELECT DISTINCT common.mid AS mid, common.uid AS uid FROM {_V}),
links AS (SELECT DISTINCT a.mid, b.mid AS other FROM d a JOIN d b ON a.uid = b.uid AND a.uid <> ''),
reach AS (
  SELECT DISTINCT mid, mid AS other FROM d
  UNION
  SELECT r.mid, l.other FROM reach r JOIN links l ON l.mid = r.other
)
SELECT mid, min(other) AS person FROM reach GROUP BY mid
"""


def person_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each device with the person that shared logins make it part of."""
    return people.person_devices(visit_log(spark, base_dir))


# --- counts --------------------------------------------------------------------

PAGE_COUNT_BY_MID_SQL = f"SELECT common.mid AS mid, count(*) AS cnt FROM {_V} WHERE {_PAGE} GROUP BY 1"


def page_count_by_mid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views per device."""
    return counts.page_count_by_mid(visit_log(spark, base_dir))


COUNT_BY_DAY_MID_SQL = f"SELECT {_DAY} AS day, common.mid AS mid, count(*) AS mid_count FROM {_V} GROUP BY 1, 2"


def count_by_day_mid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid records per day and device, launches included."""
    return counts.count_by_day_mid(visit_log(spark, base_dir))


PAGE_TRANSITIONS_SQL = f"""
SELECT page.last_page_id AS last_page_id, page.page_id AS page_id, count(*) AS cnt FROM {_V}
WHERE {_PAGE} AND page.last_page_id IS NOT NULL AND page.last_page_id <> '' AND page.page_id IS NOT NULL
GROUP BY 1, 2
"""


def page_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each previous page leads to each page."""
    return counts.page_transitions(app_log(spark, base_dir))


ACTION_COUNTS_SQL = f"""
SELECT day, page_id, a.action_id AS action_id, count(*) AS cnt FROM (
  SELECT {_DAY} AS day, page.page_id AS page_id, unnest(actions) AS a FROM {_V} WHERE {_PAGE}
) WHERE a.action_id IS NOT NULL GROUP BY 1, 2, 3
"""


def action_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """User actions per day, page and action type."""
    return counts.action_counts(app_log(spark, base_dir))


DISPLAY_COUNTS_SQL = f"""
SELECT day, d.display_type AS display_type, d.item_type AS item_type, count(*) AS cnt,
       count(DISTINCT d.item) AS items FROM (
  SELECT {_DAY} AS day, unnest(displays) AS d FROM {_V} WHERE {_PAGE}
) GROUP BY 1, 2, 3
"""


def display_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item impressions per day, display type and item type."""
    return counts.display_counts(app_log(spark, base_dir))


ERROR_COUNTS_SQL = f"""
SELECT {_DAY} AS day, err.error_code AS error_code, count(*) AS records,
       count(DISTINCT common.mid) AS devices
FROM (SELECT DISTINCT ON (seq) * FROM app_log WHERE err IS NOT NULL AND ts IS NOT NULL)
GROUP BY 1, 2
"""


def error_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Client errors per day and error code, with affected devices."""
    return counts.error_counts(app_log(spark, base_dir))


TOP_DEVICES_BY_VIEWS_SQL = f"""
WITH c AS (SELECT common.mid AS mid, count(*) AS cnt FROM {_V} WHERE {_PAGE} GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, mid) AS INTEGER) AS rank, mid, cnt,
       cnt / (SELECT sum(cnt) FROM c) AS share
FROM c ORDER BY cnt DESC, mid LIMIT 10
"""


def top_devices_by_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten devices with the most page views and their share of all views."""
    return counts.top_devices_by_views(visit_log(spark, base_dir), k=10)


SKU_DAILY_ACTIVITY_SQL = f"""
WITH v AS (SELECT seq, {_DAY} AS day, page, displays, actions FROM {_V} WHERE {_PAGE}),
e AS (
  SELECT day, unnest(string_split(page.item, ',')) AS sku_id, 'view' AS kind FROM v
  WHERE page.item_type IN ('sku_id', 'sku_ids') AND page.item IS NOT NULL
  UNION ALL
  SELECT day, d.item, 'impression' FROM (SELECT day, unnest(displays) AS d FROM v) WHERE d.item_type = 'sku_id'
  UNION ALL
  SELECT day, a.item, 'cart_add' FROM (SELECT day, unnest(actions) AS a FROM v)
  WHERE a.action_id = 'cart_add' AND a.item_type = 'sku_id'
)
SELECT day, sku_id, count(*) FILTER (WHERE kind = 'view') AS page_views,
       count(*) FILTER (WHERE kind = 'impression') AS impressions,
       count(*) FILTER (WHERE kind = 'cart_add') AS cart_adds
FROM e WHERE sku_id IS NOT NULL AND sku_id <> '' GROUP BY 1, 2
"""


def sku_daily_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views, impressions and cart adds per SKU and day."""
    return counts.sku_daily_activity(app_log(spark, base_dir))


SIMILAR_SKUS_SQL = f"""
WITH v AS (
  SELECT DISTINCT common.mid AS mid, page.item AS sku FROM {_V}
  WHERE {_PAGE} AND page.page_id = 'good_detail' AND page.item_type = 'sku_id' AND page.item IS NOT NULL
), n AS (SELECT sku, count(*) AS n FROM v GROUP BY sku HAVING count(*) >= 3),
p AS (
  SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS shared
  FROM v a JOIN v b ON a.mid = b.mid AND a.sku < b.sku GROUP BY ALL
)
SELECT sku_a, sku_b, shared, shared / (a.n + b.n - shared) AS similarity
FROM p JOIN n a ON a.sku = sku_a JOIN n b ON b.sku = sku_b WHERE 2 * shared >= a.n + b.n - shared
"""


def similar_skus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of products of which at least half of all viewing devices viewed both."""
    return products.similar_skus(app_log(spark, base_dir))


# --- distinct counts -------------------------------------------------------------

DISTINCT_AREAS_SQL = f"SELECT common.mid AS mid, count(DISTINCT common.ar) AS ar_difcount FROM {_V} GROUP BY 1"

DISTINCT_AREAS_CASE_SQL = f"""
SELECT common.mid AS mid, count(DISTINCT common.ar) AS ar_difcount,
       count(DISTINCT CASE WHEN common.ch = 'web' THEN common.ar END) AS web_ar_difcount,
       count(DISTINCT CASE WHEN common.ch = 'wandoujia' THEN common.ar END) AS wdj_ar_difcount
FROM {_V} GROUP BY 1
"""


def _areas(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct.device_areas(visit_log(spark, base_dir))


def distinct_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct areas per device."""
    return distinct.distinct_areas(_areas(spark, base_dir))


def distinct_areas_case(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct areas per device overall, on web and on wandoujia, as conditional expressions."""
    return distinct.distinct_areas_case(_areas(spark, base_dir))


def distinct_areas_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same conditional distinct counts as filtered aggregates."""
    return distinct.distinct_areas_filter(_areas(spark, base_dir))


def distinct_areas_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct areas per device, counted in 1,024 hash buckets of the area."""
    return distinct.distinct_areas_split(_areas(spark, base_dir), buckets=1024)


# --- visitors ----------------------------------------------------------------------

FIX_NEW_VISITOR_SQL = f"""
SELECT seq, common.mid AS mid, ts,
  CASE WHEN common.is_new = '1' THEN
    CASE WHEN row_number() OVER (PARTITION BY common.mid, common.is_new = '1' ORDER BY ts, seq) = 1
         THEN '1' ELSE '0' END
  ELSE common.is_new END AS is_new
FROM {_V}
"""


def fix_new_visitor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid record with its repaired new-visitor flag."""
    return visitors.fix_new_visitor(visit_log(spark, base_dir))


NEW_DEVICES_PER_DAY_SQL = f"""
SELECT strftime(epoch_ms(ts), '%Y%m%d') AS day, count(*) AS new_devices
FROM ({FIX_NEW_VISITOR_SQL}) WHERE is_new = '1' GROUP BY 1
"""


def new_devices_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Devices counted as new per day after the flag repair."""
    return visitors.new_devices_per_day(visit_log(spark, base_dir))


DAILY_FIRST_VISIT_SQL = f"""
SELECT mid, day, seq, ts FROM (
  SELECT common.mid AS mid, {_DAY} AS day, seq, ts,
         row_number() OVER (PARTITION BY common.mid, {_DAY} ORDER BY ts, seq) AS rn
  FROM {_V} WHERE {_ENTRY}
) WHERE rn = 1
"""


def daily_first_visit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each device's first session entry of each day."""
    return visitors.daily_first_visit(visit_log(spark, base_dir))


DAILY_FIRST_VISIT_ARRIVAL_SQL = f"""
SELECT seq, mid, day FROM (
  SELECT seq, common.mid AS mid, {_DAY} AS day,
         lag({_DAY}) OVER (PARTITION BY common.mid ORDER BY seq) AS prev_day
  FROM {_V} WHERE {_ENTRY}
) WHERE prev_day IS NULL OR prev_day <> day
"""


def daily_first_visit_arrival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries whose day differs from the device's previous entry in arrival order."""
    return visitors.daily_first_visit_arrival(visit_log(spark, base_dir))


RUNNING_UV_SQL = f"""
SELECT 'uv' AS tag, mid, row_number() OVER (ORDER BY ts, seq) AS uv FROM ({DAILY_FIRST_VISIT_SQL})
"""


def running_uv(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each first visit, its device and the number of first visits so far."""
    return visitors.running_uv(visit_log(spark, base_dir))


UV_TOTAL_SQL = f"""
WITH f AS ({DAILY_FIRST_VISIT_SQL})
SELECT 'uv' AS tag, (SELECT mid FROM f ORDER BY ts DESC, seq DESC LIMIT 1) AS mid,
       (SELECT count(*) FROM f) AS uv
"""


def uv_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest running daily-visit total and the device that last raised it."""
    return visitors.uv_total(visit_log(spark, base_dir))


DAILY_UNIQUE_DEVICES_SQL = f"SELECT {_DAY} AS day, count(DISTINCT common.mid) AS devices FROM {_V} WHERE {_ENTRY} GROUP BY 1"


def daily_unique_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct visiting devices per day."""
    return visitors.daily_unique_devices(visit_log(spark, base_dir))


DAILY_UNIQUE_DEVICES_BY_CHANNEL_SQL = f"""
SELECT {_DAY} AS day, common.ch AS ch, count(DISTINCT common.mid) AS devices FROM {_V}
WHERE {_ENTRY} AND common.ch IS NOT NULL GROUP BY 1, 2
"""


def daily_unique_devices_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct visiting devices per day and install channel."""
    return visitors.daily_unique_devices_by_channel(visit_log(spark, base_dir))


DEVICE_RETENTION_SQL = f"""
WITH v AS (SELECT DISTINCT common.mid AS mid, {_DAY} AS day FROM {_V} WHERE {_ENTRY}),
f AS (SELECT mid, min(day) AS first_day FROM v GROUP BY mid),
j AS (SELECT f.first_day, date_diff('day', strptime(f.first_day, '%Y%m%d'), strptime(v.day, '%Y%m%d')) AS gap
      FROM v JOIN f USING (mid))
SELECT first_day AS day, count(*) FILTER (WHERE gap = 0) AS new_devices,
       count(*) FILTER (WHERE gap = 1) AS returned_1d, count(*) FILTER (WHERE gap = 3) AS returned_3d,
       count(*) FILTER (WHERE gap = 7) AS returned_7d
FROM j GROUP BY 1
"""


def device_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Devices first seen per day and how many return exactly 1, 3 and 7 days later."""
    return visitors.device_retention(visit_log(spark, base_dir))


# --- audience -----------------------------------------------------------------------

_VISIT_DAYS = f"SELECT DISTINCT common.mid AS mid, CAST(epoch_ms(ts) AS DATE) AS d FROM {_V} WHERE {_ENTRY}"
TRAILING_UNIQUE_DEVICES_SQL = f"""
WITH v AS ({_VISIT_DAYS}),
c AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM v)
SELECT strftime(day, '%Y%m%d') AS day, count(DISTINCT mid) AS devices
FROM c LEFT JOIN v ON v.d BETWEEN c.day - 6 AND c.day GROUP BY c.day
"""


def trailing_unique_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct visiting devices over the last seven days, for each day."""
    return audience.trailing_unique_devices(visit_log(spark, base_dir), n=7)


RETURN_TIME_CURVE_SQL = f"""
WITH v AS ({_VISIT_DAYS}),
f AS (SELECT mid, min(d) AS first FROM v GROUP BY mid),
g AS (SELECT f.mid, (SELECT max(d) FROM v) - any_value(first) AS watched, min(v.d) - any_value(first) AS gap
      FROM f LEFT JOIN v ON v.mid = f.mid AND v.d > f.first GROUP BY f.mid),
n AS (SELECT unnest(range(1, 1 + (SELECT max(coalesce(gap, watched)) FROM g))) AS n),
c AS (SELECT n, count(*) AS at_risk, count(*) FILTER (gap = n) AS returned
      FROM n JOIN g ON coalesce(gap, watched) >= n GROUP BY n)
SELECT CAST(n AS INTEGER) AS n, at_risk, returned,
       (SELECT product(1 - b.returned / b.at_risk) FROM c b WHERE b.n <= c.n) AS share
FROM c
"""


def return_time_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """The share of devices not yet back each number of days after their first visit."""
    return audience.return_time_curve(visit_log(spark, base_dir))


CONCURRENT_SESSIONS_SQL = f"""{_SESSION_PAGES},
s AS (SELECT min(ts) AS a, max(greatest(ts, ts + coalesce(during_time, 0))) AS b
      FROM walk JOIN p USING (seq) GROUP BY first_seq),
t AS (SELECT a AS t FROM s UNION SELECT b - b % 86400000 FROM s WHERE b - b % 86400000 > a),
o AS (SELECT t, count(*) AS n FROM t JOIN s ON t BETWEEN a AND b GROUP BY t)
SELECT strftime(epoch_ms(t), '%Y%m%d') AS day, max(n) AS peak, arg_max(t, (n, -t)) AS peak_ts FROM o GROUP BY 1
"""


def concurrent_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most sessions open at the same moment on each day."""
    return audience.concurrent_sessions(app_log(spark, base_dir))


def cohort_overlap(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Estimated devices that any two days, or any two channels, have in common, from stored sketches."""
    path = _out(spark, "cohort_sketches", out_dir)
    write_table(cohorts.cohort_sketches(visit_log(spark, base_dir)), path)
    return cohorts.cohort_overlaps(spark.read.parquet(path))


def keyword_spelling_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Search keywords with the most searched spelling of each."""
    return keywords.keyword_spelling_groups(app_log(spark, base_dir))


# --- windows ------------------------------------------------------------------------

TUMBLING_COUNT_SQL = f"""
SELECT common.mid AS mid, count(*) AS cnt, ts - (ts % 10000) + 10000 AS window_end
FROM {_V} WHERE {_PAGE} GROUP BY 1, 3
"""


def tumbling_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views per device per 10-second event-time window."""
    return windows.tumbling_count(visit_log(spark, base_dir), size_ms=10_000)


def tumbling_count_salted(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10-second counts computed over 5 salts per device and merged."""
    return windows.tumbling_count_salted(visit_log(spark, base_dir), size_ms=10_000, salts=5)


_FMT = "'%Y-%m-%d %H:%M:%S'"
PANE_COUNTS_SQL = f"""
SELECT strftime(epoch_ms(p), {_FMT}) AS window_start, strftime(epoch_ms(p + 1000), {_FMT}) AS window_end,
       count(*) AS cnt
FROM (SELECT ts - (ts % 1000) AS p FROM {_V} WHERE {_PAGE}) GROUP BY p
"""


def pane_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views per one-second pane, labelled with formatted bounds."""
    return windows.pane_counts(visit_log(spark, base_dir), pane_ms=1_000)


def _rolling_sql(panes_sql: str, n: int = 3600) -> str:
    return f"""
WITH p AS ({panes_sql}),
q AS (
  SELECT p0, row_number() OVER w AS i,
         sum(cnt) OVER (w ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) AS s,
         first_value(p0) OVER (w ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) AS f
  FROM p WINDOW w AS (ORDER BY p0)
)
SELECT strftime(epoch_ms(f), {_FMT}) AS window_start, strftime(epoch_ms(p0 + 1000), {_FMT}) AS window_end,
       CAST(s AS BIGINT) AS cnt
FROM q WHERE i >= {n}
"""


ROLLING_PANE_SUM_SQL = _rolling_sql(
    f"SELECT ts - (ts % 1000) AS p0, count(*) AS cnt FROM {_V} WHERE {_PAGE} GROUP BY 1"
)


def _page_panes(spark: SparkSession, base_dir: str) -> DataFrame:
    pages = counts.valid_pages(visit_log(spark, base_dir), "ts")
    return windows.pane_starts(pages, 1_000)


def rolling_pane_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sums over the last 3,600 non-empty one-second page-view panes."""
    return windows.rolling_pane_sum(_page_panes(spark, base_dir), n=3_600)


ROLLING_PANE_SUM_TIMED_SQL = f"""
WITH c AS (SELECT ts // 1000 AS sec, count(*) AS n FROM {_V} WHERE {_PAGE} GROUP BY 1),
s AS (SELECT range AS sec FROM range((SELECT min(sec) - 3599 FROM c), (SELECT max(sec) + 1 FROM c))),
d AS (SELECT s.sec, coalesce(c.n, 0) AS n FROM s LEFT JOIN c USING (sec)),
w AS (SELECT sec, sum(n) OVER (ORDER BY sec ROWS BETWEEN CURRENT ROW AND 3599 FOLLOWING) AS cnt FROM d)
SELECT strftime(epoch_ms(sec * 1000), {_FMT}) AS window_start,
       strftime(epoch_ms((sec + 3600) * 1000), {_FMT}) AS window_end, CAST(cnt AS BIGINT) AS cnt
FROM w WHERE cnt > 0
"""


def rolling_pane_sum_timed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views in every one-hour window sliding by one second."""
    return windows.rolling_pane_sum_timed(visit_log(spark, base_dir), size_s=3_600)


UV_PANE_COUNTS_SQL = f"""
SELECT strftime(epoch_ms(p), {_FMT}) AS window_start, strftime(epoch_ms(p + 1000), {_FMT}) AS window_end,
       count(*) AS cnt
FROM (SELECT ts - (ts % 1000) AS p FROM ({DAILY_FIRST_VISIT_SQL})) GROUP BY p
"""


def _uv_panes(spark: SparkSession, base_dir: str) -> DataFrame:
    firsts = visitors.daily_first_visit(visit_log(spark, base_dir))
    return windows.pane_starts(firsts, 1_000)


def uv_pane_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily first visits per one-second pane."""
    return windows.label_panes(_uv_panes(spark, base_dir), 1_000)


ROLLING_HOUR_UV_SQL = _rolling_sql(
    f"SELECT ts - (ts % 1000) AS p0, count(*) AS cnt FROM ({DAILY_FIRST_VISIT_SQL}) GROUP BY 1"
)


def rolling_hour_uv(spark: SparkSession, base_dir: str) -> DataFrame:
    """First visits over the last 3,600 non-empty one-second first-visit panes."""
    return windows.rolling_pane_sum(_uv_panes(spark, base_dir), n=3_600)


COUNT_WITH_IDLE_EXPIRY_SQL = f"""
WITH r AS (
  SELECT common.mid AS mid, ts, seq,
         CASE WHEN ts - lag(ts) OVER (PARTITION BY common.mid ORDER BY ts, seq) <= 86400000
              THEN 0 ELSE 1 END AS restart
  FROM {_V}
), g AS (
  SELECT mid, ts, sum(restart) OVER (PARTITION BY mid ORDER BY ts, seq) AS run FROM r
), last_run AS (SELECT mid, max(run) AS run FROM g GROUP BY mid)
SELECT g.mid, count(*) AS cnt, min(g.ts) AS since_ts
FROM g JOIN last_run USING (mid, run) GROUP BY g.mid
"""


def count_with_idle_expiry(spark: SparkSession, base_dir: str) -> DataFrame:
    """A running record count per device that restarts after more than a day idle."""
    return windows.count_with_idle_expiry(visit_log(spark, base_dir), idle_ms=86_400_000)


LATE_ARRIVALS_SQL = """
WITH r AS (SELECT DISTINCT ON (seq) seq, ts FROM app_log WHERE ts IS NOT NULL),
l AS (
  SELECT ts, greatest(coalesce(max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - ts, 0), 0) AS lateness
  FROM r
)
SELECT strftime(epoch_ms(ts), '%Y%m%d') AS day, count(*) AS records,
       count(*) FILTER (WHERE lateness > 0) AS late,
       count(*) FILTER (WHERE lateness > 3600000) AS late_1h,
       count(*) FILTER (WHERE lateness > 86400000) AS late_1d,
       max(lateness) AS max_lateness_ms
FROM l GROUP BY 1
"""


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """How late records arrive relative to event time, per day."""
    return arrivals.late_arrivals(app_log(spark, base_dir))


# --- estimates --------------------------------------------------------------------


def approx_distinct_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct areas per device."""
    return approx.approx_distinct_areas(visit_log(spark, base_dir))


def approx_daily_unique_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct visiting devices per day."""
    return approx.approx_daily_unique_devices(visit_log(spark, base_dir))


def approx_top_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Devices with at least 1% of page views, with estimated counts."""
    return approx.approx_top_devices(visit_log(spark, base_dir), share=0.01)


def approx_during_time_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of time spent per page."""
    return approx.approx_during_time_quantiles(app_log(spark, base_dir))
