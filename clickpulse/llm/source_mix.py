"""Mixing sources to target weights with a low-discrepancy schedule of equal word blocks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.llm.text import word_count
from clickpulse.session import cut_lineage
from clickpulse.sources.tables import read_table

#: Fractional part of the golden ratio: its multiples fill the unit interval evenly.
GOLDEN = 0.6180339887498949
#: Hash ranges per source in which its documents are shuffled and laid end to end.
RANGES = 4096


def source_targets(sized: DataFrame, weights: Sequence[int] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """``(source, source_size, target)``: how many words the mix should take from each source.

    Sources in code-point order, null last, get ``weights`` in turn and share
    all words by them. A target stops at ``max_repeats`` times its source's
    size; what that leaves is shared among the others by weight again. The
    windows run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    fill = Window.orderBy("fill", "number").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod("number", F.lit(len(weights))))
    totals = (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("number", F.row_number().over(by_name) - 1)
        .withColumn("weight", weight)
        .withColumn("most", max_repeats * F.col("source_size").cast("double"))
        .withColumn("fill", F.col("most") / F.col("weight"))
        .withColumn("all_words", F.sum("source_size").over(every))
        .withColumn("all_weight", F.sum("weight").over(every))
    )
    left = F.col("all_words") - F.coalesce(F.sum("most").over(fill), F.lit(0.0))
    open_weight = F.col("all_weight") - F.coalesce(F.sum("weight").over(fill), F.lit(0.0))
    level = F.min(F.when(F.col("fill") > F.col("rate"), F.struct("fill", "rate"))).over(every)["rate"]
    return totals.withColumn("rate", left / open_weight).select(
        "source",
        "number",
        "source_size",
        F.coalesce(F.least("most", level * F.col("weight")), "most").alias("target"),
    )


def _laid_out(sized: DataFrame) -> DataFrame:
    """Each document's first word position when its source is shuffled and laid end to end."""
    place = F.xxhash64("doc_id", F.lit("order"))
    part = Window.partitionBy("number", "range")
    within = part.orderBy("place", "doc_id", "size", "row_id").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("number").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("place", place).withColumn("range", F.pmod("place", F.lit(RANGES)))
    bases = (
        placed.groupBy("number", "range")
        .agg(F.sum("size").alias("words"))
        .select("number", "range", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("base"))
    )
    return placed.withColumn("at", F.coalesce(F.sum("size").over(within), F.lit(0))).join(
        bases, ["number", "range"]
    ).withColumn("at", F.col("at") + F.col("base"))


def mix_sources(
    sized: DataFrame, weights: Sequence[int] = (1, 2, 3), max_repeats: int = 3, slots: int = 65536
) -> tuple[DataFrame, DataFrame]:
    """``(documents, takes)``: sized documents with their source's target, and the ordered mix.

    ``sized`` holds ``doc_id, source, size``. Every source is shuffled by a hash
    and cut into blocks of equal words, about ``slots`` in all. Multiples of the
    golden ratio fall into the sources' shares of the unit interval; a source's
    k-th slot takes its k-th block, starting over when the blocks run out, until
    the source has its target, for which its last block may be cut. Slots that
    the schedule falls short of follow at its end.

    A row of ``takes`` says that ``position`` of the mix takes ``n_words`` words
    of document row ``row_id`` from word ``first_word`` on. Documents without
    words are never taken; repeated rows count one by one; reruns agree.
    """
    sized = cut_lineage(sized.select("doc_id", "source", "size", F.monotonically_increasing_id().alias("row_id")))
    targets = cut_lineage(source_targets(sized, weights, max_repeats))
    known = sized.join(
        targets.select(F.col("source").alias("named"), "number", "source_size", "target"),
        F.col("source").eqNullSafe(F.col("named")),
    ).drop("named")
    total = targets.agg(F.sum("source_size")).first()[0] or 0
    block = max(1, -(-total // slots))

    last = F.col("at") + F.col("size") - 1
    pieces = (
        _laid_out(known.filter("size > 0"))
        .withColumn("block", F.explode(F.sequence(F.floor(F.col("at") / block), F.floor(last / block))))
        .withColumn("from", F.greatest("at", F.col("block") * block))
        .withColumn("to", F.least(last + 1, (F.col("block") + 1) * block))
        .select("number", "block", "row_id", "doc_id", "source", "from", "to", "at")
    )

    goal = F.floor(F.col("target") + 0.5)
    rounds = F.floor(goal / F.col("source_size"))
    blocks = F.ceil(F.col("source_size") / block)
    need = rounds * blocks + F.ceil((goal - rounds * F.col("source_size")) / block)
    shares = targets.filter("source_size > 0").select(
        "number", "source_size", goal.alias("goal"), blocks.alias("blocks"), need.cast("long").alias("need")
    )
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    cells = (
        shares.withColumn("start", F.coalesce(F.sum("need").over(before), F.lit(0)))
        .filter("need > 0")
        .withColumn("rank", F.explode(F.sequence(F.lit(0), F.col("need") - 1)))
        .withColumn("cell", F.col("start") + F.col("rank"))
    )
    length = shares.agg(F.sum("need")).first()[0] or 0
    point = (F.col("id") + 0.5) * GOLDEN
    hits = sized.sparkSession.range(length).select(
        F.col("id").alias("slot"), F.floor((point - F.floor(point)) * length).alias("cell")
    )
    turn = Window.partitionBy("number").orderBy("slot")
    schedule = hits.join(cells.select("cell", "number"), "cell").select(
        "number", "slot", (F.row_number().over(turn) - 1).alias("rank")
    )
    turns = (
        cells.join(schedule, ["number", "rank"], "left")
        .withColumn("block", F.pmod("rank", "blocks"))
        .withColumn("left", F.col("goal") - F.floor(F.col("rank") / F.col("blocks")) * F.col("source_size"))
        .select("number", "block", "left", F.coalesce("slot", F.col("cell") + length).alias("position"))
    )
    takes = (
        pieces.join(turns, ["number", "block"])
        .withColumn("n_words", F.least("to", "left") - F.col("from"))
        .filter("n_words > 0")
        .select("position", "source", "doc_id", "row_id", (F.col("from") - F.col("at")).alias("first_word"), "n_words")
    )
    return known, takes


def taken_words(sized: DataFrame, weights: Sequence[int] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """Each document's size, its source's size and target, and the words the mix takes of it."""
    documents, takes = mix_sources(sized, weights, max_repeats)
    taken = takes.groupBy("row_id").agg(F.sum("n_words").alias("taken"))
    return documents.join(taken, "row_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )


def sized_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, source, size)`` with the number of words of each text, 0 for null."""
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mix over all documents, weights 1, 2, 3 in turn, at most three repeats."""
    return taken_words(sized_documents(read_table(spark, base_dir, "documents")))
