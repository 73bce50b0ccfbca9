"""Declaring event time on a DataFrame, batch or streaming."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_event_time(
    df: DataFrame, time: str | Column = "ts", name: str = "event_time", delay: str = "0 seconds"
) -> DataFrame:
    """Add a computed event-time column and declare a watermark on it.

    ``time`` is epoch milliseconds (a BIGINT column) or a timestamp
    expression; ``delay`` is how far behind the latest event time a row
    may arrive before windows over it close and the row is dropped. On a
    batch DataFrame the watermark has no effect.
    """
    col = F.col(time) if isinstance(time, str) else time
    if isinstance(time, str) and dict(df.dtypes).get(time) in {"bigint", "int"}:
        col = F.timestamp_millis(col)
    return df.withColumn(name, col).withWatermark(name, delay)
