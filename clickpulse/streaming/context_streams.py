"""The history of each device's context, kept as a table while the log streams in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.columns import MS_PER_DAY, is_valid_record
from clickpulse.operators.sequence import lag_within_key
from clickpulse.schemas import LOG_DDL
from clickpulse.session import scratch_path
from clickpulse.sources.sinks import BATCH_COL, PART_COL
from clickpulse.streaming.runner import run_until_caught_up, stream_table

CONTEXT_FIELDS = ("uid", "vc", "ch", "os", "ar", "md", "ba")
HOUR_MS = 3_600_000
DAY_COL = "_day"

# Reference SQL for DuckDB.
DEVICE_CONTEXT_HISTORY_SQL = """
WITH v AS (
  SELECT DISTINCT ON (common.mid, ts) common.mid AS mid, ts,
         row(common.uid, common.vc, common.ch, common.os, common.ar, common.md, common.ba) AS context, common AS c
  FROM app_log
  WHERE ts IS NOT NULL AND common.mid IS NOT NULL AND (start IS NOT NULL OR page IS NOT NULL)
  ORDER BY common.mid, ts, seq DESC
), b AS (
  SELECT *, lag(context) OVER w IS NOT DISTINCT FROM context AND row_number() OVER w > 1 AS same
  FROM v WINDOW w AS (PARTITION BY mid ORDER BY ts)
)
SELECT mid, ts AS valid_from, lead(ts) OVER (PARTITION BY mid ORDER BY ts) AS valid_to,
       c.uid AS uid, c.vc AS vc, c.ch AS ch, c.os AS os, c.ar AS ar, c.md AS md, c.ba AS ba
FROM b WHERE NOT same
"""


def device_contexts(log: DataFrame) -> DataFrame:
    """``(mid, ts, seq, context)`` of each valid record."""
    context = F.struct(*[F.col(f"common.{f}").alias(f) for f in CONTEXT_FIELDS])
    return log.where(is_valid_record()).select(F.col("common.mid").alias("mid"), "ts", "seq", context.alias("context"))


def _changes(rows: DataFrame, key: str) -> DataFrame:
    """The rows with ``starts``: whether the context differs from the one before it under the same ``key``."""
    marked = lag_within_key(rows, key, "ts", "context", "_before", "_has_before", block=HOUR_MS)
    starts = ~F.col("_has_before") | ~F.col("context").eqNullSafe(F.col("_before"))
    return marked.withColumn("starts", starts).drop("_before", "_has_before")


class ContextHistory:
    """A ``foreachBatch`` sink that fits contexts, however late they come, into a history split by day.

    A day's rows are its devices' contexts at each time, marked where one starts.
    A micro-batch reads and writes only the days that it has rows of: first into
    one of two folders that take turns, from which the next micro-batch copies them
    to the folder of all days. One whole copy of each day thus outlives a failure
    at any point, and a replayed batch gives the same rows.
    """

    def __init__(self, path: str):
        self.path = path

    def _write(self, rows: DataFrame, part: str, **options: str) -> None:
        even = rows.hint("rebalance", DAY_COL)
        even.write.mode("overwrite").options(**options).partitionBy(DAY_COL).parquet(f"{self.path}/{PART_COL}={part}")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Take in one micro-batch of ``device_contexts``."""
        spark = batch.sparkSession
        columns = [*batch.columns, DAY_COL]
        rows = batch.withColumn(DAY_COL, F.floor(F.col("ts") / MS_PER_DAY))
        if batch_id:
            schema = f"mid string, ts bigint, seq bigint, context {batch.schema['context'].dataType.simpleString()}, "
            schema += f"starts boolean, {BATCH_COL} bigint, {DAY_COL} bigint"
            last = spark.read.schema(schema).parquet(f"{self.path}/{PART_COL}=batch-{(batch_id - 1) % 2}")
            self._write(last, "days", partitionOverwriteMode="dynamic")
            days = spark.read.schema(schema).parquet(f"{self.path}/{PART_COL}=days")
            touched = F.broadcast(rows.select(DAY_COL).distinct())
            rows = rows.unionByName(days.join(touched, DAY_COL, "left_semi").select(*columns))
        newest = F.max(F.struct("seq", "context")).alias("newest")
        rows = rows.groupBy("mid", "ts", DAY_COL).agg(newest).select("mid", "ts", "newest.*", DAY_COL)
        marked = _changes(rows.withColumn("_device_day", F.struct("mid", DAY_COL)), "_device_day").drop("_device_day")
        self._write(marked.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint")), f"batch-{batch_id % 2}")

    def read(self, spark: SparkSession) -> DataFrame:
        """The periods so far: ``(mid, valid_from, valid_to)`` and the context's fields."""
        rows = spark.read.parquet(self.path)
        copy = F.struct(BATCH_COL, PART_COL)
        latest = rows.groupBy(DAY_COL).agg(F.max(copy).alias("latest")).select(DAY_COL, "latest.*")
        starts = rows.where("starts").join(F.broadcast(latest), [DAY_COL, BATCH_COL, PART_COL], "left_semi")
        # A day's first context may go on from the day before.
        periods = _changes(starts.select("mid", "ts", "context"), "mid").where("starts")
        backwards = periods.select("mid", "context", (-F.col("ts")).alias("back"), F.col("ts").alias("valid_from"))
        ended = lag_within_key(backwards, "mid", "back", "valid_from", "valid_to", block=HOUR_MS)
        return ended.select("mid", "valid_from", "valid_to", "context.*")


def device_context_history(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Each device's user, version, channel, system, area and model with the period they held.

    ``valid_to`` is the start of the device's next period, null for the current
    one. Run again with the same ``out_dir``, it takes in only new records.
    """
    path = f"{out_dir.rstrip('/')}/device_context_history" if out_dir else scratch_path(spark, "device_context_history")
    history = ContextHistory(f"{path}/table")
    contexts = device_contexts(stream_table(spark, base_dir, "app_log", LOG_DDL, max_files_per_trigger))
    run_until_caught_up(
        contexts.writeStream.foreachBatch(history.write_batch).option("checkpointLocation", f"{path}/checkpoint")
    )
    return history.read(spark)
