"""Positional binding, appends and keyed upserts."""

from __future__ import annotations

import pytest

from clickpulse.sources.sinks import KeyedResultTable, bind_by_position, insert_into


def test_insert_binds_by_position_and_appends(spark, tmp_path):
    df = spark.createDataFrame([("m1", 3), ("m2", 0)], "device string, ar_discount int")
    sink = [("mid", "string"), ("ar_difcount", "bigint")]
    insert_into(df, sink, str(tmp_path / "t"))
    insert_into(df, sink, str(tmp_path / "t"))
    out = spark.read.parquet(str(tmp_path / "t"))
    assert out.dtypes == [("mid", "string"), ("ar_difcount", "bigint")]
    assert out.count() == 4


def test_bind_rejects_wrong_width(spark):
    df = spark.createDataFrame([("m1", 3)], "a string, b int")
    with pytest.raises(ValueError):
        bind_by_position(df, [("mid", "string")])


def test_keyed_table_keeps_latest_batch_per_key(spark, tmp_path):
    table = KeyedResultTable(str(tmp_path / "k"), ["mid"])
    table.upsert(spark.createDataFrame([("a", 1), ("b", 1)], "mid string, cnt long"), 0)
    table.upsert(spark.createDataFrame([("a", 5)], "mid string, cnt long"), 1)
    # A replayed batch replaces its own folder instead of adding rows.
    table.upsert(spark.createDataFrame([("a", 6)], "mid string, cnt long"), 1)
    rows = {r.mid: r.cnt for r in table.read(spark).collect()}
    assert rows == {"a": 6, "b": 1}


@pytest.mark.parametrize("keys", [["mid"], []])
def test_keyed_table_merges_old_batches(spark, tmp_path, keys):
    table = KeyedResultTable(str(tmp_path / "k"), keys, merge_every=3)
    expected = {}
    for batch in range(14):
        changed = {f"m{batch % 5}": batch, "hot": batch}
        expected = expected | changed if keys else changed
        rows = spark.createDataFrame(list(changed.items()), "mid string, cnt long").coalesce(1)
        # Every batch is written twice, as after a failure.
        table.write_batch(rows, batch)
        table.write_batch(rows, batch)
        assert {r.mid: r.cnt for r in table.read(spark).collect()} == expected
        assert table.read(spark).count() == len(expected)
    assert len(list((tmp_path / "k").iterdir())) == 5
