"""The running daily-visit total, kept up to date from a stream of first-visit changes.

A streaming ``groupBy(mid, day).agg(min(ts, seq))`` in update mode emits
every device-day whose first visit appeared or moved earlier. This sink
folds those changes into two keyed tables under one folder:

* ``first_visits``: one row per device-day, sorted by day, so a batch only
  reads the days it touches;
* ``total``: the tag ``uv``, the number of device-days and the device whose
  first visit is last in ``(ts, seq)`` order.

A batch adds its new device-days to the total and raises the last visit if
it has a later one. Only when a late entry moves the current last visit
earlier is the last visit looked up again, among those of the last day. Reads
ignore the batch being written, so a replayed batch gives the same result.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from clickpulse.sources.sinks import KeyedResultTable

UV_TAG = "uv"
TOTAL_COLUMNS = ["tag", "mid", "uv"]
TOTAL_SCHEMA = "tag string, mid string, uv bigint, day string, ts bigint, seq bigint"


def _last(visits: DataFrame) -> Row | None:
    return visits.orderBy(F.col("ts").desc(), F.col("seq").desc()).first()


class RunningUvTable:
    """A ``foreachBatch`` sink turning first-visit changes into the running total."""

    def __init__(self, path: str):
        self.firsts = KeyedResultTable(f"{path}/first_visits", ["mid", "day"], sort_by=["day"])
        self.total = KeyedResultTable(f"{path}/total", ["tag"])

    def write_batch(self, changed: DataFrame, batch_id: int) -> None:
        """Fold one micro-batch of ``(mid, day, ts, seq)`` first-visit changes into the tables.

        The micro-batch is written once; everything else reads the written
        files, so the batch is never recomputed.
        """
        spark = changed.sparkSession
        self.firsts.write_batch(changed.select("mid", "ts", "seq", "day"), batch_id)
        changed = self.firsts.written(spark, batch_id)
        days = [r.day for r in changed.select("day").distinct().collect()]
        held = self.total.read(spark, before=batch_id).first() if batch_id else None
        if not days:
            total = held or Row(tag=UV_TAG, mid=None, uv=0, day=None, ts=None, seq=None)
            self.total.write_batch(spark.createDataFrame([tuple(total)], TOTAL_SCHEMA), batch_id)
            return
        known = self.firsts.read(spark, before=batch_id).where(F.col("day").isin(days)).select("mid", "day")
        fresh = changed.join(known, ["mid", "day"], "left_anti").count()
        last = _last(changed)
        if held is not None and held.mid is not None:
            same = changed.where((F.col("mid") == held.mid) & (F.col("day") == held.day)).first()
            if same is not None and (same.ts, same.seq) < (held.ts, held.seq):
                last = _last(self.firsts.read(spark).where(F.col("day") == max(held.day, *days)))
            elif (held.ts, held.seq) > (last.ts, last.seq):
                last = held
        total = (UV_TAG, last.mid, fresh + (held.uv if held else 0), last.day, last.ts, last.seq)
        self.total.write_batch(spark.createDataFrame([total], TOTAL_SCHEMA), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """The current total ``(tag, mid, uv)``: 0 and no device before the first visit."""
        try:
            return self.total.read(spark).select(*TOTAL_COLUMNS)
        except AnalysisException:
            return spark.createDataFrame([(UV_TAG, None, 0)], "tag string, mid string, uv bigint")

    def first_visits(self, spark: SparkSession) -> DataFrame:
        """The current first visit of every device-day: ``(mid, day, ts, seq)``."""
        return self.firsts.read(spark).select("mid", "day", "ts", "seq")
