"""Order-dependent helpers that never gather a whole table or key in one task.

A window with no partition, or partitioned by a hot key, sends every row of
that partition to one task. Where the order is a whole number, such as a
record's arrival number, these helpers use a window for each block of numbers
and pass one row per block on to later blocks.

Numbering rows by any other order range-partitions them by it (Spark samples the
bounds) and broadcasts one row per range. The ranged rows are checkpointed to the
shared checkpoint folder before they are read twice, so partition ids and row ids
stay fixed even if an executor is lost and a stage is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.session import cut_lineage

_PART = "_range_id"
_LOCAL = "_range_pos"
_BLOCK = "_block"
#: Numbers in a block of rows that one task orders.
BLOCK = 1_000_000


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ranged(df: DataFrame, order_cols: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Rows range-partitioned and sorted by ``order_cols``, with range id and position.

    ``_range_id`` is the range (partition) number and ``_range_pos`` the
    0-based position inside the range, both in ``order_cols`` order.
    """
    n = _partitions(df, partitions)
    part = F.spark_partition_id()
    out = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn(_PART, part)
        .withColumn(_LOCAL, F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33))
    )
    return cut_lineage(out)


def _range_offsets(rng: DataFrame, aggs: dict[str, F.Column]) -> DataFrame:
    """Per range: its aggregates and the running totals of all earlier ranges.

    The result has one row per non-empty range, so its size is bounded by the
    partition count and it can be broadcast.
    """
    summary = rng.groupBy(_PART).agg(*[expr.alias(name) for name, expr in aggs.items()])
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    cols = [F.col(_PART)]
    for name in aggs:
        cols.append(F.col(name))
        cols.append(F.sum(name).over(earlier).alias(f"{name}_before"))
        cols.append(F.max(name).over(earlier).alias(f"{name}_max_before"))
    return summary.select(*cols)


def number_rows(
    df: DataFrame,
    order_cols: Sequence[str],
    pos_col: str = "pos",
    sum_col: str | None = None,
    running_col: str = "running",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``pos``, the 1-based position in the total order ``order_cols``.

    ``order_cols`` must identify rows uniquely. With ``sum_col``, also add
    ``running``, the sum of ``sum_col`` over all rows up to and including
    this one.
    """
    rng = ranged(df, order_cols, partitions)
    aggs = {"_n": F.count(F.lit(1))}
    if sum_col:
        aggs["_s"] = F.sum(sum_col)
    offsets = F.broadcast(_range_offsets(rng, aggs))
    out = rng.join(offsets, _PART)
    out = out.withColumn(pos_col, F.coalesce(F.col("_n_before"), F.lit(0)) + F.col(_LOCAL) + 1)
    if sum_col:
        within = Window.partitionBy(_PART).orderBy(_LOCAL).rowsBetween(Window.unboundedPreceding, 0)
        out = out.withColumn(
            running_col,
            F.coalesce(F.col("_s_before"), F.lit(0)) + F.sum(sum_col).over(within),
        )
    return out.select(*df.columns, pos_col, *([running_col] if sum_col else []))


def prefix_max_before(df: DataFrame, order_col: str, value_col: str, out_col: str, block: int = BLOCK) -> DataFrame:
    """Add ``out_col``: the greatest ``value_col`` among all rows with a lower ``order_col``.

    Null for the first row. ``order_col`` is a whole number that identifies
    rows. Rows are compared within blocks of ``block`` numbers; only the
    greatest value of each block passes to later ones.
    """
    rows = df.withColumn(_BLOCK, F.floor(F.col(order_col) / block))
    earlier = Window.orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(_BLOCK).agg(F.max(value_col).alias("_most"))
    blocks = blocks.select(_BLOCK, F.max("_most").over(earlier).alias("_most_before"))
    within = Window.partitionBy(_BLOCK).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    marked = rows.withColumn("_most_here", F.max(value_col).over(within)).join(blocks, _BLOCK)
    return marked.select(*df.columns, F.greatest("_most_here", "_most_before").alias(out_col))


def lag_within_key(
    df: DataFrame, key: str, order_col: str, value_col: str, out_col: str, has_prev_col: str = "has_prev", block: int = BLOCK
) -> DataFrame:
    """Add the previous row's ``value_col`` for the same ``key`` in ``order_col`` order.

    Also adds ``has_prev_col``, false on each key's first row. ``order_col`` is a
    whole number that identifies rows. A hot key is split into blocks of ``block``
    numbers; the first row of a block takes the last value of the key's block before.
    """
    rows = df.withColumn(_BLOCK, F.floor(F.col(order_col) / block))
    value = F.struct(F.col(value_col).alias("value"))
    blocks = rows.groupBy(key, _BLOCK).agg(F.max_by(value, order_col).alias("_last"))
    blocks = blocks.select(key, _BLOCK, F.lag("_last").over(Window.partitionBy(key).orderBy(_BLOCK)).alias("_last_before"))
    within = Window.partitionBy(key, _BLOCK).orderBy(order_col)
    marked = rows.withColumn("_previous", F.lag(value).over(within)).join(blocks, [key, _BLOCK])
    previous = F.coalesce("_previous", "_last_before")
    return marked.select(*df.columns, previous["value"].alias(out_col), previous.isNotNull().alias(has_prev_col))
