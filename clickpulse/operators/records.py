"""Record-level operators over the app log: validity, copies, pages and entries.

Redelivered copies share ``seq`` and are identical, so deduplication only
needs the columns a job reads: project first, then drop copies. The shuffle
is keyed by ``seq``, which is spread evenly even when one device holds a
large share of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.columns import (
    is_entry_page,
    is_page_record,
    is_valid_record,
    utc_day,
)
from clickpulse.schemas import COMMON_FIELDS, COMMON_TABLE_COLUMNS, LOG_COLUMNS
from clickpulse.session import cut_lineage

#: Most repeated record numbers that are sent to every executor.
MAX_REPEATED = 4_000_000


def one_per_seq(df: DataFrame) -> DataFrame:
    """Keep one row per ``seq``; rows sharing a ``seq`` are identical copies of one record.

    Because copies are identical, removing duplicate rows removes them. This
    plans as a hash aggregate with map-side combining (copies that land in
    the same input partition vanish before the shuffle) instead of the
    sort-based aggregate ``dropDuplicates(["seq"])`` needs for its
    ``first()`` values.
    """
    return df.distinct()


def whole_records_once(log: DataFrame) -> DataFrame:
    """``log`` with one row per ``seq``, for rows that are kept whole.

    A whole record is many times larger than its ``seq``, so only the latter is
    grouped first. Records whose ``seq`` occurs once pass as they are read; just
    the others, and those without a ``seq``, are moved and compared as a whole.
    Above ``MAX_REPEATED`` repeated numbers, all records are.
    """
    seqs = log.where(F.col("seq").isNotNull()).groupBy("seq").agg(F.count(F.lit(1)).alias("copies"))
    repeated = cut_lineage(seqs.where(F.col("copies") > 1).select("seq"))
    if repeated.count() > MAX_REPEATED:
        return one_per_seq(log)
    known = F.broadcast(repeated)
    single = log.where(F.col("seq").isNotNull()).join(known, "seq", "left_anti")
    copied = log.join(known, "seq", "left_semi").unionByName(log.where(F.col("seq").isNull()))
    return single.unionByName(one_per_seq(copied))


def valid_records(log: DataFrame, *columns: str | F.Column) -> DataFrame:
    """Valid records, one per ``seq``, projected to ``seq`` plus ``columns``.

    A valid record has ``ts``, ``common`` and ``common.mid`` and is a launch
    or a page. Filtering and projecting before the copy removal keeps the
    shuffle narrow; with no ``columns`` the whole record is kept.
    """
    kept = log.where(is_valid_record())
    if columns:
        kept = kept.select("seq", *columns)
    return one_per_seq(kept)


def dedup_log(log: DataFrame) -> DataFrame:
    """The log with one row per distinct ``seq``, invalid records included."""
    return whole_records_once(log).select(*LOG_COLUMNS)


def page_events(log: DataFrame) -> DataFrame:
    """Page records (no launch block, a page block), whole, one per ``seq``."""
    return whole_records_once(log.where(is_page_record())).select(*LOG_COLUMNS)


def entry_pages(log: DataFrame) -> DataFrame:
    """Page records whose previous page is null or empty, whole, one per ``seq``.

    A previous page of one or more spaces is not empty.
    """
    return whole_records_once(log.where(is_entry_page())).select(*LOG_COLUMNS)


def flatten_common(records: DataFrame) -> DataFrame:
    """``seq``, the nine ``common`` fields as sent, and the record's UTC day."""
    return records.select(
        "seq",
        *[F.col(f"common.{f}").alias(f) for f in COMMON_FIELDS],
        utc_day("ts").alias("day"),
    )


def common_with_day(log: DataFrame, view_name: str | None = "common_table") -> DataFrame:
    """The flat common table of valid records, launches included.

    When ``view_name`` is given the result is also registered as a SQL view,
    so the SQL demos can query it by name.
    """
    records = log.where(is_valid_record()).select("seq", "ts", "common")
    table = one_per_seq(flatten_common(records)).select(*COMMON_TABLE_COLUMNS)
    if view_name:
        table.createOrReplaceTempView(view_name)
    return table


def split_log(log: DataFrame) -> dict[str, DataFrame]:
    """The log's launches, pages, impressions, actions and errors, each as rows of their own.

    Each row has its record's ``seq``, ``ts``, ``common`` and ``day`` and, under
    the name of its kind, the object itself. Every kind reads only its own
    column besides these; copies of a record count once, equal list elements all.
    """

    def rows(kind: str, column: str, kept: F.Column) -> DataFrame:
        records = log.where(kept).select("seq", "ts", "common", utc_day("ts").alias("day"), F.col(column).alias(kind))
        return one_per_seq(records)

    def elements(kind: str, column: str) -> DataFrame:
        each = rows(kind, column, F.size(column) > 0)
        return each.withColumn(kind, F.explode(kind)).where(F.col(kind).isNotNull())

    return {
        "start": rows("start", "start", F.col("start").isNotNull()),
        "page": rows("page", "page", is_page_record()),
        "display": elements("display", "displays"),
        "action": elements("action", "actions"),
        "error": rows("error", "err", F.col("err").isNotNull()),
    }
