"""Search keywords, and groups of those that are spellings of one another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.columns import is_page_record
from clickpulse.operators.components import connected_components
from clickpulse.operators.records import valid_records
from clickpulse.session import cut_lineage

#: Keywords of at least this many characters may differ by one edit, or by two.
ONE_EDIT, TWO_EDITS = 4, 8


def keyword_searches(log: DataFrame) -> DataFrame:
    """``(keyword, searches)``; case and outer spaces don't count."""
    searched = log.where(is_page_record() & (F.col("page.item_type") == "keyword"))
    searches = valid_records(searched, F.lower(F.trim("page.item")).alias("keyword")).where("keyword <> ''")
    return searches.groupBy("keyword").agg(F.count(F.lit(1)).alias("searches"))


def _one_less(word: Column) -> Column:
    """The word without each of its characters in turn."""
    places = F.sequence(F.lit(1), F.length(word))
    return F.transform(places, lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))))


def close_keywords(keywords: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of distinct keywords that are one edit apart, or two if both are long.

    Close words become equal once each has lost as many characters as they are
    edits apart. Words are joined on what is left of them, so that only likely
    pairs are ever compared.
    """
    word, length = F.col("keyword"), F.length("keyword")
    once = _one_less(word)
    less = F.when(length < ONE_EDIT, F.array().cast("array<string>")).when(length < TWO_EDITS, once)
    less = less.otherwise(F.concat(once, F.flatten(F.transform(once, _one_less))))
    left = F.array_distinct(F.transform(F.concat(F.array(word), less), lambda w: F.xxhash64(w)))
    index = keywords.where(length >= ONE_EDIT).select("keyword", F.explode(left).alias("left"))
    pairs = index.select("left", F.col("keyword").alias("a")).join(index.select("left", F.col("keyword").alias("b")), "left")
    most = F.when(F.least(F.length("a"), F.length("b")) >= TWO_EDITS, 2).otherwise(1)
    return pairs.where("a < b").select("a", "b").distinct().where(F.levenshtein("a", "b") <= most)


def keyword_spelling_groups(log: DataFrame) -> DataFrame:
    """``(keyword, searches, spelling)``: the most searched keyword among those a chain of close pairs leads to."""
    keywords = cut_lineage(keyword_searches(log))
    groups = connected_components(close_keywords(keywords), "a", "b").withColumnRenamed("node", "keyword")
    named = keywords.join(groups, "keyword", "left").withColumn("component", F.coalesce("component", "keyword"))
    best = F.min(F.struct(-F.col("searches"), "keyword"))["keyword"].alias("spelling")
    return named.join(named.groupBy("component").agg(best), "component").select("keyword", "searches", "spelling")
