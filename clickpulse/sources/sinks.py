"""Sinks: positional binding to declared columns, table writes and keyed upserts.

A keyed result table is a fixed set of folders. Each micro-batch writes its
changed keys into the next of a few batch folders; after the last one, all
rows still current are merged into one folder, and the batch folders are used
again. Two merged folders take turns, so the older one and the batch folders
stay whole while a merge is written, and a batch replayed after a failure gives
the same rows. Every row carries its batch, and readers take the latest one of
each key. That gives exactly-once upserts on plain Parquet, without a
transactional table format, and a table that stays small however long a stream runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BATCH_COL = "_batch"
PART_COL = "_part"


def bind_by_position(df: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Bind ``df``'s columns to a sink's ``(name, type)`` list by position, as SQL INSERT does."""
    if len(df.columns) != len(columns):
        raise ValueError(f"sink expects {len(columns)} columns, query gives {len(df.columns)}")
    return df.select(*[F.col(f"`{src}`").cast(t).alias(name) for src, (name, t) in zip(df.columns, columns)])


def insert_into(df: DataFrame, columns: Sequence[tuple[str, str]], path: str, checkpoint: str | None = None):
    """Append ``df`` to the Parquet table at ``path``, binding columns by position.

    Works on batch and streaming DataFrames; a stream needs ``checkpoint``
    and returns its started query.
    """
    bound = bind_by_position(df, columns)
    if bound.isStreaming:
        if checkpoint is None:
            raise ValueError("a streaming insert needs a checkpoint folder")
        return (
            bound.writeStream.format("parquet").outputMode("append")
            .option("path", path).option("checkpointLocation", checkpoint).start()
        )
    bound.write.mode("append").parquet(path)
    return None


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as a Parquet table, replacing any earlier run's output."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


class KeyedResultTable:
    """An upsert sink keyed by ``keys``; use ``write_batch`` as a ``foreachBatch`` function.

    ``merge_every`` batches are merged at a time; keep it the same for one
    ``path``. Files are sorted by ``sort_by``, so that readers of a few of its
    values skip the rest. Read the table between micro-batches: a reader that
    meets a folder just being replaced has to read again.
    """

    def __init__(self, path: str, keys: Sequence[str], merge_every: int = 10, sort_by: Sequence[str] = ()):
        self.path = path
        self.keys = list(keys)
        self.merge_every = merge_every
        self.sort_by = list(sort_by)

    def _write(self, rows: DataFrame, part: str) -> None:
        if self.sort_by:
            rows = rows.sortWithinPartitions(*self.sort_by)
        rows.write.mode("overwrite").parquet(f"{self.path}/{PART_COL}={part}")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's changed rows; a replayed batch replaces its own."""
        turn, place = divmod(batch_id, self.merge_every)
        self._write(batch.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint")), f"batch-{place}")
        if place == self.merge_every - 1:
            target = f"merged-{turn % 2}"
            stored = batch.sparkSession.read.parquet(self.path).where(F.col(PART_COL) != target)
            self._write(self._latest(stored).drop(PART_COL), target)

    def written(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows that the latest micro-batch, ``batch_id``, wrote."""
        return spark.read.parquet(f"{self.path}/{PART_COL}=batch-{batch_id % self.merge_every}").drop(BATCH_COL)

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert a batch of rows outside a stream, as version ``version``."""
        self.write_batch(df, version)

    def _latest(self, rows: DataFrame) -> DataFrame:
        """For each key, its row from the latest batch; without keys, the rows of the latest batch."""
        if not self.keys:
            newest = F.struct(BATCH_COL, PART_COL)
            last = rows.select(F.max(newest).alias("last")).select("last.*")
            return rows.join(F.broadcast(last), [BATCH_COL, PART_COL], "left_semi")
        newest = Window.partitionBy(*self.keys).orderBy(F.col(BATCH_COL).desc())
        return rows.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") == 1).drop("_rank")

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The current table, or with ``before`` the table as it was before that latest micro-batch."""
        rows = spark.read.parquet(self.path)
        if before is not None:
            rows = rows.where(F.col(BATCH_COL) < before)
        return self._latest(rows).drop(BATCH_COL, PART_COL)
