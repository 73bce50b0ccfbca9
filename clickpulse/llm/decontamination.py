"""Finding benchmark passages in documents: windows at rare shingles, SimHash distance, exact check."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.llm.text import held, runs
from clickpulse.session import cut_lineage
from clickpulse.sources.tables import read_table

SHINGLE = 5
#: Benchmark shingles looked for in one pass over the documents, which bounds what is broadcast to some 50 MB.
#: More take further passes.
PASS_SHINGLES = 5_000_000


def _shingles(text: Column) -> Column:
    """Hashes of the five-word runs of a text, in order, letter case and punctuation aside."""
    plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+", " ")
    return held(F.split(F.trim(plain), " "), lambda parts: runs(parts, SHINGLE))


def _simhash(hashes: Column) -> Column:
    """The 64 bits that are set in over half of the hashes, as one long."""

    def voted(bit: Column) -> Column:
        ones = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, bit).cast("int"))
        return F.when(2 * ones > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("long"), bit)).otherwise(0)

    bits = F.sequence(F.lit(0), F.lit(63))
    return F.aggregate(bits, F.lit(0).cast("long"), lambda all_bits, b: all_bits.bitwiseOR(voted(b)))


def _similarity(a: Column, b: Column) -> Column:
    """Shared share of two lists of shingles, each weighted by how often it occurs."""

    def times(hashes: Column, h: Column) -> Column:
        return F.size(F.filter(hashes, lambda x: x == h))

    shared = F.aggregate(
        F.array_intersect(a, b), F.lit(0), lambda n, h: n + F.least(times(a, h), times(b, h))
    )
    return shared / (F.size(a) + F.size(b) - shared)


def _rare_shingles(items: DataFrame, min_similarity: float) -> DataFrame:
    """``(h, offset, item, n)``: so many of each item's rarest shingles that every passage near enough has one of them.

    Phrases that many items share, such as those of a task's wording, come last.
    """
    parts = items.select("item", "n", F.posexplode("shingles").alias("offset", "h"))
    times = parts.groupBy("h").agg(F.count(F.lit(1)).alias("times"))
    place = F.row_number().over(Window.partitionBy("item").orderBy("times", "h", "offset"))
    may_miss = F.floor(F.col("n") * ((1 - min_similarity) / (1 + min_similarity)) + 1e-6)
    ranked = parts.join(times, "h").withColumn("place", place)
    return ranked.where(F.col("place") <= may_miss + 1).select("h", "offset", "item", "n")


def _passages(docs: DataFrame, rare: DataFrame) -> DataFrame:
    """Parts of documents in which an item's rare shingle stands, with room for the whole item on both sides."""
    # Filters can't be moved below an explode, where they would compute the shingles again.
    hashed = docs.select("doc_id", F.explode(F.array(_shingles(F.col("text")))).alias("all"))
    places = hashed.select("doc_id", "all", F.posexplode("all").alias("at", "h")).join(F.broadcast(rare), "h")
    start = F.col("at") - F.col("offset")
    first = F.greatest(start - F.col("n"), F.lit(0))
    near = F.slice("all", first + 1, start + 2 * F.col("n") - first)
    return places.select("doc_id", "item", first.alias("first"), near.alias("near")).distinct()


def _windows(passages: DataFrame, items: DataFrame) -> DataFrame:
    """Item-sized windows of the passages, laid wherever a shingle lines up with its place in the item."""
    lined_up = F.transform("near", lambda h, i: i + 1 - F.array_position("shingles", h).cast("int"))
    shared = F.transform("near", lambda h: F.array_contains("shingles", h))
    starts = F.filter(F.arrays_zip(lined_up.alias("at"), shared.alias("shared")), lambda x: x["shared"])
    starts = F.array_distinct(F.transform(starts, lambda x: F.greatest(x["at"], F.lit(0))))
    laid = passages.join(F.broadcast(items), "item").select("*", F.explode(starts).alias("at"))
    return laid.select(
        "doc_id", "item_id", "n", "shingles", "item_bits",
        (F.col("first") + F.col("at")).alias("start"), F.slice("near", F.col("at") + 1, F.col("n")).alias("found"),
    )


def benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, min_similarity: float = 0.8, max_bits: int = 24
) -> DataFrame:
    """``(doc_id, item_id, similarity, first_word, n_words)``: benchmark items found in documents.

    Texts are compared as five-word shingles of lower-cased letters and digits.
    A passage as similar as asked for misses so few of an item's shingles that it
    has one of the item's rarest; windows as long as the item are laid there. Those
    whose SimHash is within ``max_bits`` of the item's are confirmed by the exact
    similarity of their shingles, weighted by count.

    Each document and item is returned once, with its best window. Items under
    five words, null and empty texts match nothing; repeated items of one
    ``item_id`` count as its versions, and rows of one ``doc_id``, which may be
    null, as parts of one document; further columns are ignored.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    items = benchmark.select("item_id", _shingles(F.col("text")).alias("shingles")).filter(F.size("shingles") > 0).distinct()
    items = items.withColumn("item", F.xxhash64("item_id", "shingles")).withColumn("n", F.size("shingles"))
    items = cut_lineage(items.withColumn("item_bits", _simhash(F.col("shingles"))))
    rare = cut_lineage(_rare_shingles(items, min_similarity))
    passes = items.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] // PASS_SHINGLES + 1
    found = None
    for number in range(passes):
        own = F.pmod("item", F.lit(passes)) == number
        leaks = _matches(_windows(_passages(docs, rare.where(own)), items.where(own)), min_similarity, max_bits)
        found = leaks if found is None else found.union(leaks)
    best = F.max(F.struct("similarity", -F.col("start"), "n")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id",
        "item_id",
        "best.similarity",
        (-F.col("best.col2")).alias("first_word"),
        (F.col("best.n") + SHINGLE - 1).alias("n_words"),
    )


def _matches(windows: DataFrame, min_similarity: float, max_bits: int) -> DataFrame:
    """Windows whose fingerprint, and then whose shingles, are near enough to their item's."""
    near = F.bit_count(_simhash(F.col("found")).bitwiseXOR(F.col("item_bits"))) <= max_bits
    similarity = F.when(near, _similarity(F.col("found"), F.col("shingles")))
    measured = windows.select("doc_id", "item_id", "start", "n", F.explode(F.array(similarity)).alias("similarity"))
    return measured.where(F.col("similarity") >= min_similarity)


def document_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items that occur in documents, at a shingle similarity of 0.8 or more."""
    return benchmark_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
