"""From raw documents to mixed token-id files, in five stages.

Each stage takes the documents that the one before it kept and returns those that
it keeps itself; the last one writes the token store and lists what it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm import decontamination, language, near_copies, source_mix, token_store
from clickpulse.llm.files import open_folder
from clickpulse.llm.text import row_key
from clickpulse.session import scratch_path
from clickpulse.sources.tables import read_table, table_path


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is near enough to a language learned from the labelled ones."""
    model = language.train_centroids(docs)
    return docs.filter(language.language_of(F.col("text"), model)["accepted"])


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: three-word shingles, at most three differing bits."""
    return near_copies.one_of_each_group(docs, shingle=3, max_bits=3)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    key, name = row_key(), "_".join(docs.columns) + "_key"
    leaks = decontamination.benchmark_leaks(docs.select(key.alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    leaking = leaks.select(F.col("doc_id").alias(name)).distinct()
    return docs.join(leaking, key == F.col(name), "left_anti")


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, to the nearest whole time."""
    key, name = row_key(), "_".join(docs.columns)
    sized = source_mix.sized_documents(docs.select(key.alias("doc_id"), "source", "text"))
    taken = source_mix.taken_words(sized).filter("taken > 0")
    times = taken.select(F.col("doc_id").alias(f"{name}_key"), F.round(F.col("taken") / F.col("size")).cast("int").alias("times"))
    times = times.filter("times > 0").groupBy(f"{name}_key").agg(F.max("times").alias(f"{name}_times"))
    each = F.explode(F.sequence(F.lit(1), F.col(f"{name}_times"))).alias(f"{name}_number")
    return docs.join(times, key == F.col(f"{name}_key")).select(*docs.columns, each).drop(f"{name}_number")


def token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token-id files of the documents with their index; one row for each stored document."""
    return token_store.stored_documents(docs)


STAGES = [
    ("language", known_language),
    ("near copies", without_near_copies),
    ("benchmarks", without_benchmarks),
    ("source mix", mixed_sources),
    ("token files", token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each result written before the next stage reads it.

    A stage's table is deleted once the next one is complete, so at most two take up space.
    """
    path, done = table_path(sf_dir, "documents"), None
    for name, stage in STAGES:
        out = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, spark.read.parquet(path), sf_dir).write.parquet(out)
        if done:
            files, folder = open_folder(done)
            files.delete_dir(folder)
        path = done = out
    return spark.read.parquet(path)
