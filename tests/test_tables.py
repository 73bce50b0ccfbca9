"""Input spreading only adds a shuffle for under-partitioned inputs."""

from __future__ import annotations

from clickpulse.sources.tables import spread_for_cpu


def test_spread_small_input(spark):
    df = spark.range(100).coalesce(1)
    spread = spread_for_cpu(df)
    assert spread.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert sorted(r.id for r in spread.collect()) == list(range(100))


def test_leave_partitioned_input(spark):
    df = spark.range(0, 100, 1, spark.sparkContext.defaultParallelism * 2)
    assert spread_for_cpu(df) is df
