"""Quality rules from repeated text: within a document and across a host's documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.text import WHITE_SPACE, held, runs, words
from clickpulse.sources.tables import read_table

#: Characters that markup, tables and masked text leave behind.
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5


def _worded_lines(text: Column) -> Column:
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    return F.filter(lines, lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def _covered(windows: Column) -> Column:
    """Number of words inside windows whose hash occurs at least twice."""

    def repeated(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda w, i: (F.get(ordered, i - 1)["h"] == w["h"]).eqNullSafe(True)
            | (F.get(ordered, i + 1)["h"] == w["h"]).eqNullSafe(True),
        )

    ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    starts = F.array_sort(F.transform(held(ordered, repeated), lambda w: w["i"]))
    return F.aggregate(
        starts,
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
        lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n")),
        lambda a: a["n"],
    )


def repetition_measures(docs: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts of each text, beside ``doc_id`` and ``source``.

    ``n_dup_lines`` counts lines with a word that equal an earlier line;
    ``n_repeat_words`` counts the words inside five-word runs found at least
    twice in the text. A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    repeats = held(
        runs(F.col("parts"), WINDOW),
        lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(_covered(w)),
    )
    return docs.withColumn("parts", words(F.col("text"))).select(
        "doc_id",
        _content().alias("content"),
        F.size("parts").cast("long").alias("n_words"),
        F.length(F.regexp_replace(text, WHITE_SPACE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        held(_worded_lines(F.col("text")), lambda x: F.size(x) - F.size(F.array_distinct(x)))
        .cast("long")
        .alias("n_dup_lines"),
        repeats.cast("long").alias("n_repeat_words"),
    )


def _content() -> Column:
    return F.xxhash64("source", F.coalesce("text", F.lit("")))


def common_line_words(docs: DataFrame, share: float = 0.5, above: int = 20) -> DataFrame:
    """``(content, common_words)``: words on lines that too many documents of a host share.

    Lines are compared in lower case with white space evened out. A line is
    common when more than ``above`` distinct texts of its host hold it, however
    large the host is, or, on a small host, three at least and more than
    ``share`` of all. Exact copies count as one text, since removing copies is
    not this rule's task. ``content`` is a hash of host and text.
    """
    evened = F.transform(
        _worded_lines(F.col("text")), lambda x: F.trim(F.regexp_replace(F.lower(x), WHITE_SPACE, " "))
    )
    host = F.xxhash64("source").alias("host")
    lines = (
        docs.select(host, _content().alias("content"), F.explode(evened).alias("line"))
        .select("host", "content", F.xxhash64("line").alias("line"), F.size(F.split("line", " ")).alias("n"))
        .groupBy("host", "content", "line")
        .agg(F.sum("n").alias("n"))
    )
    hosts = docs.select(host, _content().alias("content")).distinct().groupBy("host").agg(F.count("*").alias("texts"))
    common = (
        lines.groupBy("host", "line")
        .agg(F.count("*").alias("holders"))
        .filter(F.col("holders") > min(above, 2))
        .join(hosts, "host")
        .filter((F.col("holders") > above) | (F.col("holders") > share * F.col("texts")))
        .select("host", "line")
    )
    return lines.join(common, ["host", "line"]).groupBy("content").agg(F.sum("n").alias("common_words"))


def judge_documents(
    docs: DataFrame, share: float = 0.5, above: int = 20, min_words: int = 10, min_left: float = 0.3
) -> DataFrame:
    """Each document's measures, ``base_failed`` and ``kept``.

    A document fails the base rule with fewer than ``min_words`` words or when
    over a fifth of them repeat in five-word runs. Of the others, those are
    rejected that keep fewer than ``min_words`` words or less than ``min_left``
    of them once the common lines of their host (``source``) are taken out.
    Null and empty texts fail; a null source is a host of its own; repeated
    rows are all judged alike; further columns are ignored.
    """
    measured = repetition_measures(docs)
    left = F.col("n_words") - F.coalesce("common_words", F.lit(0))
    base_failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (
        measured.join(common_line_words(docs, share, above), "content", "left")
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & (left >= min_words) & (left >= min_left * F.col("n_words")))
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "base_failed", "kept", F.coalesce("common_words", F.lit(0)).alias("common_words"),
        )
    )


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures and verdict for every document."""
    return judge_documents(read_table(spark, base_dir, "documents"))
