"""Schemas of the app log, its flat common table and the order tables."""

from pyspark.sql import types as T

COMMON_FIELDS = ["mid", "uid", "vc", "ch", "os", "ar", "md", "ba", "is_new"]

COMMON_DDL = "struct<" + ", ".join(f"{f}: string" for f in COMMON_FIELDS) + ">"
PAGE_DDL = (
    "struct<last_page_id: string, page_id: string, item_type: string, item: string, "
    "during_time: int, extend1: string, extend2: string, source_type: string>"
)
ERR_DDL = "struct<error_code: int, msg: string>"
NOTICE_DDL = "struct<notice_id: bigint>"
START_DDL = (
    "struct<entry: string, open_ad_id: bigint, open_ad_ms: int, open_ad_skip_ms: int, "
    "loading_time: int>"
)
DISPLAYS_DDL = (
    "array<struct<item_type: string, item: string, display_type: string, `order`: int, "
    "pos_id: int>>"
)
ACTIONS_DDL = (
    "array<struct<action_id: string, item_type: string, item: string, extend1: string, "
    "extend2: string, ts: bigint>>"
)

# Column order of a log record; every nested field is nullable.
LOG_FIELDS = [
    ("seq", "bigint"),
    ("ts", "bigint"),
    ("common", COMMON_DDL),
    ("page", PAGE_DDL),
    ("err", ERR_DDL),
    ("notice", NOTICE_DDL),
    ("start", START_DDL),
    ("displays", DISPLAYS_DDL),
    ("actions", ACTIONS_DDL),
]
LOG_COLUMNS = [name for name, _ in LOG_FIELDS]
LOG_DDL = ", ".join(f"{name} {ddl}" for name, ddl in LOG_FIELDS)
VISIT_LOG_DDL = (
    f"seq bigint, ts bigint, common {COMMON_DDL}, page struct<last_page_id: string>, start struct<entry: string>"
)

COMMON_TABLE_COLUMNS = ["seq", *COMMON_FIELDS, "day"]

FEED_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("value", T.StringType()),
])

ORDER_INFO_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("create_time", T.TimestampType()),
])

USER_INFO_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("sex", T.IntegerType()),
])
