"""Parse and validate the raw JSON feed of the app, batch or streaming.

Each line is parsed once into Spark's VARIANT type. Validation reads the
variant's own type information, so a quoted number is told apart from an
integer and ``"start": ""`` from a launch block, and typed fields are then
extracted from the same variant. Everything runs as built-in expressions
inside the JVM; the same code works on a static table and on a stream.

A line is valid when, after trimming surrounding white space, it is one
JSON object with an integer ``seq``, an integer ``ts``, an object
``common``, and an object ``page`` or a non-empty object ``start``.
Invalid lines get the first rule they break as ``reason``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.schemas import (
    ACTIONS_DDL,
    COMMON_DDL,
    DISPLAYS_DDL,
    ERR_DDL,
    LOG_COLUMNS,
    NOTICE_DDL,
    PAGE_DDL,
    START_DDL,
)

_INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]

# Quarantine reasons, in the order the rules are checked.
REASON_NULL = "null line"
REASON_BLANK = "empty or blank line"
REASON_NOT_JSON = "not valid JSON"
REASON_NOT_OBJECT = "not a JSON object"
REASON_SEQ = "seq missing or not an integer"
REASON_TS = "ts missing or not an integer"
REASON_COMMON = "common missing or not an object"
REASON_KIND = "neither a page object nor a non-empty start object"


def _type_of(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def _is_object(t: Column) -> Column:
    return F.coalesce(t.startswith("OBJECT<"), F.lit(False))


def parse_feed(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Parse feed lines into log columns plus ``reason`` (null for valid lines).

    All input columns are kept. Log columns of invalid lines may be partly
    filled and must not be used. Each line is parsed once: the variant comes
    out of a one-element generator, so a later filter on ``reason`` cannot be
    pushed below the parse and repeat it (which measured 2.5 times slower).
    """
    text = F.regexp_replace(F.col(value_col), r"^\s+|\s+$", "")
    # The parser stops after the first value. So the line is parsed as a list with its own
    # hash behind it, which is only found there if the line is one value and nothing more.
    listed = F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]"))
    parsed = lines.select("*", F.explode(F.array(F.try_parse_json(listed))).alias("_v"))
    exprs = _bind(F.col("_v"), value_col)
    return parsed.select(*lines.columns, *[e.alias(n) for n, e in exprs.items()])


def _bind(v: Column, value_col: str) -> dict[str, Column]:
    """The field and reason expressions over an already parsed variant column ``v``."""
    text = F.regexp_replace(F.col(value_col), r"^\s+|\s+$", "")
    whole = F.try_variant_get(v, "$[1]", "bigint").eqNullSafe(F.xxhash64(text))
    top, seq_t, ts_t = _type_of(v, "$[0]"), _type_of(v, "$[0].seq"), _type_of(v, "$[0].ts")
    common_t, page_t, start_t = _type_of(v, "$[0].common"), _type_of(v, "$[0].page"), _type_of(v, "$[0].start")
    has_start = _is_object(start_t) & (start_t != "OBJECT<>")
    has_page = _is_object(page_t)
    reason = (
        F.when(F.col(value_col).isNull(), REASON_NULL)
        .when(text == "", REASON_BLANK)
        .when(~whole, REASON_NOT_JSON)
        .when(~_is_object(top), REASON_NOT_OBJECT)
        .when(~F.coalesce(seq_t.isin(_INTEGER_TYPES), F.lit(False)), REASON_SEQ)
        .when(~F.coalesce(ts_t.isin(_INTEGER_TYPES), F.lit(False)), REASON_TS)
        .when(~_is_object(common_t), REASON_COMMON)
        .when(~(has_page | has_start), REASON_KIND)
    )
    return {
        "seq": F.try_variant_get(v, "$[0].seq", "bigint"),
        "ts": F.try_variant_get(v, "$[0].ts", "bigint"),
        "common": F.try_variant_get(v, "$[0].common", COMMON_DDL),
        "page": F.when(has_page, F.try_variant_get(v, "$[0].page", PAGE_DDL)),
        "err": F.try_variant_get(v, "$[0].err", ERR_DDL),
        "notice": F.try_variant_get(v, "$[0].notice", NOTICE_DDL),
        "start": F.when(has_start, F.try_variant_get(v, "$[0].start", START_DDL)),
        "displays": F.try_variant_get(v, "$[0].displays", DISPLAYS_DDL),
        "actions": F.try_variant_get(v, "$[0].actions", ACTIONS_DDL),
        "reason": reason,
    }


def valid_feed_records(parsed: DataFrame) -> DataFrame:
    """Valid parsed lines as log records (copies not yet removed)."""
    return parsed.where(F.col("reason").isNull()).select(*LOG_COLUMNS)


def fail_on_invalid(parsed: DataFrame) -> DataFrame:
    """Stop the job with an error at the first invalid line it meets."""
    message = F.concat(
        F.lit("invalid feed line "), F.col("line_id").cast("string"), F.lit(": "), F.col("reason")
    )
    return parsed.where(F.when(F.col("reason").isNotNull(), F.raise_error(message)).isNull())


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Invalid lines as ``(line_id, value, reason)``."""
    return parsed.where(F.col("reason").isNotNull()).select("line_id", "value", "reason")


def ingest_feed(lines: DataFrame, fail_fast: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split feed lines into ``(records, quarantine)``; records still hold copies.

    With ``fail_fast`` an invalid line stops the job instead of being
    quarantined.
    """
    parsed = parse_feed(lines)
    if fail_fast:
        parsed = fail_on_invalid(parsed)
    return valid_feed_records(parsed), quarantined_lines(parsed)
