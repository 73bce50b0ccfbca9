"""Queries over orders, users and free text, one function of ``(spark, base_dir)`` each.

DuckDB reference SQL sits beside each query whose result can be stated
exactly, written over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.operators import approx, counts, orders, profiles
from clickpulse.plans.log_queries import VALID_RECORDS_SQL
from clickpulse.session import scratch_path
from clickpulse.sources.sinks import write_table
from clickpulse.sources.tables import app_log, order_info, read_table, spread_for_cpu, user_info

_ORDERS = "(SELECT DISTINCT ON (id) * FROM order_info) o"
_ORDER_DAY = "strftime(create_time AT TIME ZONE 'UTC', '%Y%m%d')"

ORDERS_PER_USER_SQL = f"""
SELECT user_id, count(*) AS orders, sum(total_amount) AS amount,
       min(create_time) AS first_order, max(create_time) AS last_order
FROM {_ORDERS} WHERE user_id IS NOT NULL GROUP BY user_id
"""


def orders_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, spend and first and last order time per buyer."""
    return orders.orders_per_user(order_info(spark, base_dir))


ORDERS_BY_AGE_BAND_SQL = f"""
SELECT CASE WHEN u.age BETWEEN 1 AND 100 THEN CAST(floor(u.age / 10) * 10 AS INTEGER) END AS age_band,
       u.sex AS sex, count(*) AS orders, sum(o.total_amount) AS amount
FROM {_ORDERS} JOIN user_info u ON o.user_id = u.user_id
GROUP BY 1, 2
"""


def orders_by_age_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and spend per age band and sex of known buyers."""
    return orders.orders_by_age_band(order_info(spark, base_dir), user_info(spark, base_dir))


ORDERS_PER_MINUTE_SQL = f"""
SELECT time_bucket(INTERVAL 1 minute, create_time) AS window_start,
       time_bucket(INTERVAL 1 minute, create_time) + INTERVAL 1 minute AS window_end,
       count(*) AS orders, sum(total_amount) AS amount
FROM {_ORDERS} GROUP BY 1
"""


def orders_per_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and order value per minute of order time, late orders included."""
    return orders.orders_per_minute(order_info(spark, base_dir))


DAILY_BUYERS_SQL = f"""
SELECT {_ORDER_DAY} AS day, count(*) AS orders, count(DISTINCT user_id) AS buyers
FROM {_ORDERS} GROUP BY 1
"""


def daily_buyers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and distinct buyers per day of order time."""
    return orders.daily_buyers(order_info(spark, base_dir))


ORDERS_EVENT_TIME_SQL = f"""
WITH o AS (SELECT * FROM {_ORDERS}),
w AS (
  SELECT *, max(create_time) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm,
         time_bucket(INTERVAL 1 minute, create_time) AS ws
  FROM o
)
SELECT ws AS window_start, ws + INTERVAL 1 minute AS window_end, count(*) AS orders,
       sum(total_amount) AS amount
FROM w WHERE wm IS NULL OR ws + INTERVAL 1 minute > wm GROUP BY ws
"""


def orders_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-minute orders under a zero-delay watermark advancing after every order."""
    return orders.orders_event_time(order_info(spark, base_dir))


def approx_daily_buyers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct buyers per day of order time."""
    return approx.approx_daily_buyers(order_info(spark, base_dir))


DOCUMENT_WORD_COUNT_SQL = """
SELECT word, count(*) AS cnt FROM (
  SELECT unnest(string_split(text, ' ')) AS word FROM documents WHERE text IS NOT NULL
) WHERE word <> '' GROUP BY word
"""


def document_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """The word count over the shared documents' text, split on single spaces."""
    return counts.word_count(spread_for_cpu(read_table(spark, base_dir, "documents").select("text")), text_col="text")


TEXT_WORD_COUNT_SQL = """
SELECT word, count(*) AS cnt FROM (
  SELECT unnest(string_split(value, ' ')) AS word FROM text_lines WHERE value IS NOT NULL
) WHERE word <> '' GROUP BY word
"""


def text_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """The word count over the app's free-text feedback lines."""
    return counts.word_count(spread_for_cpu(read_table(spark, base_dir, "text_lines").select("value")), text_col="value")


ORDERS_BY_SOURCE_SQL = f"""
WITH v AS (
  SELECT DISTINCT common.uid AS uid, ts, seq, page.source_type AS source_type FROM app_log
  WHERE start IS NULL AND ts IS NOT NULL AND common.uid IS NOT NULL AND page.source_type IS NOT NULL
), credited AS (
  SELECT o.id, arg_max(v.source_type, (v.ts, v.seq)) AS source_type
  FROM {_ORDERS} JOIN v ON v.uid = CAST(o.user_id AS VARCHAR) AND v.ts * 1000 <= epoch_us(o.create_time)
  GROUP BY o.id
)
SELECT {_ORDER_DAY} AS day, source_type, count(*) AS orders, count(DISTINCT user_id) AS buyers,
       sum(total_amount) AS amount
FROM {_ORDERS} LEFT JOIN credited USING (id) GROUP BY 1, 2
"""


def orders_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, buyers and spend per day and source of the buyer's last product view."""
    return orders.orders_by_source(order_info(spark, base_dir), app_log(spark, base_dir))


USER_PROFILE_JOB_SQL = f"""
WITH a AS (
  SELECT common.uid AS uid, count(DISTINCT common.mid) AS devices, count(DISTINCT ts // 86400000) AS active_days,
         count(*) FILTER (start IS NULL AND page IS NOT NULL) AS views,
         CAST(sum(coalesce(len(list_filter(actions, lambda x: x.action_id = 'cart_add')), 0)) AS BIGINT) AS cart_adds,
         max(ts) AS last_seen
  FROM ({VALID_RECORDS_SQL}) GROUP BY common.uid
), o AS (
  SELECT user_id, count(*) AS orders, sum(total_amount) AS amount, max(create_time) AS last_order FROM {_ORDERS} GROUP BY user_id
)
SELECT u.user_id, age, sex, coalesce(devices, 0) AS devices, coalesce(active_days, 0) AS active_days,
       coalesce(views, 0) AS views, coalesce(cart_adds, 0) AS cart_adds, last_seen, coalesce(orders, 0) AS orders, amount, last_order
FROM user_info u LEFT JOIN a ON a.uid = CAST(u.user_id AS VARCHAR) LEFT JOIN o ON o.user_id = u.user_id
"""


def user_profile_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write a table with a row per user from profiles, log and orders, and read it back."""
    path = f"{out_dir.rstrip('/')}/user_profiles" if out_dir else scratch_path(spark, "user_profiles")
    users, log, placed = user_info(spark, base_dir), app_log(spark, base_dir), order_info(spark, base_dir)
    write_table(profiles.user_profiles(users, log, placed), path)
    return spark.read.parquet(path)
