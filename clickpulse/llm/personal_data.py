"""Personal data in texts: values found by their form, and words of the same texts that give them away.

E-mail and IP addresses, card and phone numbers are found by patterns. A word
anywhere in a text with such a value may reveal it as well, as its owner's name
does. How much it reveals is estimated from the whole corpus: a word that occurs
``total`` times, ``near`` of them in texts with the value, leaves
``log2(total / near)`` bits of the value's information hidden. Words that leave
next to nothing are personal data too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.files import written_once
from clickpulse.llm.text import held, row_key
from clickpulse.sources.tables import read_table

_NAME = "[A-Za-z0-9._%+-]"
#: Where each kind of value can stand. Possessive repeats and the looks behind keep long runs from being tried again and
#: again; they match what the plain patterns would.
PATTERNS = {
    "email": rf"(?:\G|(?<!{_NAME})){_NAME}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: The kind of words that give a value away.
WORD = "word"
KINDS = [*PATTERNS, WORD]
#: Code points on each side of a value that make up its surroundings, by which copied passages are known.
REACH = 80
#: Parts that a word and value found together all over the corpus are split into.
SALTS = 16
_BLOCK = 256
_SPACE = r"\x20\x09-\x0D"
#: A word without digits or @ between white space.
_PLAIN_WORD = rf"(?<![^{_SPACE}])[^{_SPACE}@0-9]++(?![^{_SPACE}])"
_LEADING_SIGNS = r"^[^\p{L}\p{M}]+"
_OUTER_SIGNS = _LEADING_SIGNS + r"|(?<![^\p{L}\p{M}])[^\p{L}\p{M}]++$"
_VALUES = "array<struct<start: int, kind: int, end: int, value: string, context: bigint>>"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(_digits(value)).between(14, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def _running(values: Column) -> Column:
    """Sums of an array up to each place, in blocks, so that long arrays aren't added up again from the start each time."""

    def total(part: Column) -> Column:
        return F.aggregate(part, F.lit(0), lambda a, b: a + b)

    def upto(blocks: Column) -> Column:
        return F.transform(
            values,
            lambda _, i: total(F.slice(blocks, F.lit(1), F.floor(i / _BLOCK).cast("int")))
            + total(F.slice(values, (i - i % _BLOCK + 1).cast("int"), i % _BLOCK + 1)),
        )

    starts = F.sequence(F.lit(0), F.floor(F.size(values) / _BLOCK).cast("int"))
    return held(F.transform(starts, lambda b: total(F.slice(values, b * _BLOCK + 1, F.lit(_BLOCK)))), upto)


def _placed(text: Column, pattern: str, use: Callable[[Column, Column, Column, Column], Column]) -> Column:
    """``use(match, start, before, after)`` for each match of a pattern, given the texts up to the matches beside it."""

    def joined(parts: Column) -> Column:
        gaps, matches = parts["gaps"], parts["matches"]
        steps = F.transform(
            matches, lambda _, i: F.length(F.get(gaps, i)) + F.coalesce(F.length(F.get(matches, i - 1)), F.lit(0))
        )
        return held(
            held(steps, _running),
            lambda starts: F.transform(matches, lambda m, i: use(m, F.get(starts, i), F.get(gaps, i), F.get(gaps, i + 1))),
        )

    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return held(F.struct(F.split(text, pattern, -1).alias("gaps"), matches.alias("matches")), joined)


def _words(text: Column) -> Column:
    """The words of a text with their places, lower-cased and without outer signs."""

    def trimmed(m: Column, at: Column, *_: Column) -> Column:
        core = F.regexp_replace(m, _OUTER_SIGNS, "")
        start = at + F.length(m) - F.length(F.regexp_replace(m, _LEADING_SIGNS, ""))
        return F.struct(F.lower(core).alias("word"), start.alias("start"), (start + F.length(core)).alias("end"))

    return F.filter(_placed(text, _PLAIN_WORD, trimmed), lambda w: w["word"] != "")


def _values_of(kind: str, text: Column) -> Column:
    """The valid values of one kind in a text, each with a hash of its surroundings."""

    def described(v: Column) -> Column:
        value = _digits(v["match"]) if kind in ("card", "phone") else F.lower(v["match"])
        end = v["start"] + F.length(v["match"])
        return F.struct(v["start"], F.lit(KINDS.index(kind)), end, value, F.xxhash64(v["before"], v["after"]))

    matches = _placed(text, PATTERNS[kind], lambda m, start, before, after: F.struct(
        m.alias("match"),
        start.alias("start"),
        F.right(before, F.lit(REACH)).alias("before"),
        F.substring(after, 1, REACH).alias("after"),
    ))
    found = F.transform(F.filter(matches, lambda v: _is_valid(kind, v["match"])), described).cast(_VALUES)
    possible = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9][ -]?[0-9]", "phone": r"\+[0-9]"}
    return F.when(text.rlike(possible[kind]), found).otherwise(F.array().cast(_VALUES))


def _word_counts(texts: DataFrame, *keys: str) -> DataFrame:
    """``(*keys, word, n)``: how often each word occurs for each combination of ``keys``."""
    raw = texts.select(*keys, F.explode(F.split("text", f"[{_SPACE}]+")).alias("raw")).groupBy(*keys, "raw").count()
    word = F.lower(F.regexp_replace("raw", _OUTER_SIGNS, "")).alias("word")
    plain = raw.where(F.col("raw").rlike(f"^{_PLAIN_WORD}$")).select(*keys, word, "count").where("word <> ''")
    return plain.groupBy(*keys, "word").agg(F.sum("count").alias("n"))


def _revealing_words(found: DataFrame, docs: DataFrame, hidden_bits: float, contexts: int) -> DataFrame:
    """``(row, words)``: the words of a text that hide at most ``hidden_bits`` of what one of its values says."""
    pair = ["kind", "value", "word"]

    def hides_little(near: str) -> Column:
        return F.log2(F.col("total") / F.col(near)) <= hidden_bits

    held_values = found.select("row", F.inline("values")).groupBy("row", "kind", "value").agg(F.min("context").alias("context"))
    # Only values and words found in enough surroundings can pass, and only words that hardly occur in texts without values.
    known = held_values.groupBy("kind", "value", "context").agg(F.lit(1)).groupBy("kind", "value").agg(F.count("*").alias("contexts"))
    known = held_values.join(known.where(F.col("contexts") >= contexts).drop("contexts"), ["kind", "value"])
    words = _word_counts(found.join(known, "row", "left_semi"), "row")
    possible = words.groupBy("word").agg(F.sum("n").alias("held"), F.count("*").alias("texts")).where(F.col("texts") >= contexts)
    total = _word_counts(docs).withColumnRenamed("n", "total")
    possible = possible.join(total, "word").where(hides_little("held")).select("word", "total")
    pairs = written_once(docs.sparkSession, words.join(possible, "word").join(known, "row"), "personal-data-words")

    near = pairs.groupBy(*pair, "total", "context").agg(F.sum("n").alias("near"))
    near = near.groupBy(*pair, "total").agg(F.sum("near").alias("near"), F.count("*").alias("contexts"))
    revealing = near.where((F.col("contexts") >= contexts) & hides_little("near")).select(*pair)
    salted = revealing.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    kept = pairs.withColumn("salt", F.pmod("row", F.lit(SALTS)).cast("int")).join(salted, [*pair, "salt"], "left_semi")
    return kept.groupBy("row").agg(F.collect_set("word").alias("words"))


def personal_data(docs: DataFrame, hidden_bits: float = 1.0, contexts: int = 3) -> DataFrame:
    """``(doc_id, text_hash, spans)`` for every document; a span has ``start``, ``kind`` and ``end`` in code points.

    ``kind`` is a place in ``KINDS``. E-mail addresses, IP addresses with parts up
    to 255, card numbers with a right check digit and phone numbers of 10 to 15
    digits are found by their form; spans of different kinds may overlap. Spans of
    kind ``word`` are words, anywhere in a text, that leave at most ``hidden_bits``
    of the information of one of its values hidden, over all texts, and that share
    texts with it in at least ``contexts`` different surroundings of the value, so
    that mere copies prove nothing.

    Null and empty texts hold nothing; repeated rows are all returned; an empty
    table gives an empty result; other columns are ignored.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    values = F.concat(*[_values_of(kind, F.col("text")) for kind in PATTERNS])
    found = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"), values.alias("values"), "text")
    found = found.withColumn("text", F.when(F.size("values") > 0, F.col("text")))
    found = written_once(docs.sparkSession, found, "personal-data")
    words = _revealing_words(found, docs, hidden_bits, contexts)

    def span(place: Column, kind: Column) -> Column:
        return F.struct(place["start"].alias("start"), kind.alias("kind"), place["end"].alias("end"))

    spans = F.transform("values", lambda v: span(v, v["kind"]))
    revealing = F.filter(_words(F.col("text")), lambda w: F.array_contains("words", w["word"]))
    more = F.transform(revealing, lambda w: span(w, F.lit(KINDS.index(WORD))))
    spans = F.when(F.col("words").isNull(), spans).otherwise(F.concat(spans, more))
    return found.join(words, "row", "left").select("doc_id", "text_hash", F.array_sort(spans).alias("spans"))


def without_personal_data(docs: DataFrame, hidden_bits: float = 1.0, contexts: int = 3) -> DataFrame:
    """``docs`` with each value replaced by its kind, as ``[EMAIL]``.

    Of the words that give a value away, names (in capitals) are generalised to
    ``[NAME]`` and others removed. Rows are kept as they are, null texts too.
    """
    key, name = row_key(), "_".join(docs.columns)
    found = personal_data(docs, hidden_bits, contexts).filter(F.size("spans") > 0)
    spans = found.groupBy(
        F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"), "text_hash").alias(f"{name}_key")
    ).agg(F.first("spans").alias(f"{name}_spans"))
    labels = F.array(*[F.lit(f"[{kind.upper()}]") for kind in PATTERNS])

    def replaced(done: Column, span: Column) -> Column:
        new = F.substring("text", done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        is_name = F.substring("text", span["start"] + 1, F.lit(1)).rlike(r"\p{Lu}")
        label = F.coalesce(F.get(labels, span["kind"]), F.when(is_name, "[NAME]").otherwise(""))
        # A span that overlaps the one before is part of its replacement.
        label = F.when(span["start"] >= done["at"], label).otherwise("")
        return F.struct(F.concat(done["out"], new, label).alias("out"), F.greatest(done["at"], span["end"]).alias("at"))

    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    rest = lambda done: F.concat(done["out"], F.substring("text", done["at"] + 1, F.lit(2**31 - 1)))
    text = F.coalesce(F.aggregate(f"{name}_spans", start, replaced, rest), F.col("text")).alias("text")
    joined = docs.join(spans, key == F.col(f"{name}_key"), "left")
    return joined.select(*[text if c == "text" else F.col(c) for c in docs.columns])


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many values of each kind every document holds, a digest of their places, and all spans."""
    found = personal_data(read_table(spark, base_dir, "documents"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, KINDS.index(kind)))).cast("long").alias(f"n_{kind}") for kind in PATTERNS
    ]
    values = F.filter("spans", lambda s: s["kind"] != KINDS.index(WORD))
    return found.select("doc_id", *counts, F.sha2(_listed(values), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
