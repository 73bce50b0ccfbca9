"""Context histories against SQL, over one batch and over several with late and repeated rows."""

from __future__ import annotations

import pytest
from conftest import data_root
from helpers import assert_same

from clickpulse.sources.tables import app_log
from clickpulse.streaming.context_streams import (
    CONTEXT_FIELDS,
    DEVICE_CONTEXT_HISTORY_SQL,
    ContextHistory,
    device_context_history,
)

DAY = 86_400_000


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_context_history(spark, tmp_path, name):
    base = str(data_root() / name)
    assert_same(device_context_history(spark, base, str(tmp_path)), base, DEVICE_CONTEXT_HISTORY_SQL)


def test_runs_that_resume_end_with_the_same_rows(spark, tmp_path):
    source = str(data_root() / "sf0.001")
    log = app_log(spark, source)
    for part in (2, 0, 1):
        log.where(f"seq % 3 = {part}").coalesce(1).write.mode("append").parquet(str(tmp_path / "app_log.parquet"))
        got = device_context_history(spark, str(tmp_path), str(tmp_path / "out"))
    assert_same(got, source, DEVICE_CONTEXT_HISTORY_SQL)


def test_late_records_split_and_join_periods(spark, tmp_path):
    batches = [
        ([], []),
        ([("a", 5, 1, "x"), ("a", 9, 2, "x"), ("a", DAY + 1, 3, "x")], [("a", 5, None, "x")]),
        ([("a", 7, 4, "y"), ("b", 1, 5, None)], [("a", 5, 7, "x"), ("a", 7, 9, "y"), ("a", 9, None, "x"), ("b", 1, None, None)]),
        # The greatest seq of a time counts, in whatever order they come.
        ([("a", 7, 6, "x"), ("a", 9, 0, "z"), ("b", 3 * DAY, 7, "u")], [("a", 5, None, "x"), ("b", 1, 3 * DAY, None), ("b", 3 * DAY, None, "u")]),
        ([], [("a", 5, None, "x"), ("b", 1, 3 * DAY, None), ("b", 3 * DAY, None, "u")]),
        ([("a", 1, 8, "y")], [("a", 1, 5, "y"), ("a", 5, None, "x"), ("b", 1, 3 * DAY, None), ("b", 3 * DAY, None, "u")]),
    ]
    history = ContextHistory(str(tmp_path))
    fields = ", ".join(f"'{f}', {'uid' if f == 'uid' else 'string(null)'}" for f in CONTEXT_FIELDS)
    for number, (rows, expected) in enumerate(batches):
        made = spark.createDataFrame(rows, "mid string, ts long, seq long, uid string")
        made = made.selectExpr("mid", "ts", "seq", f"named_struct({fields}) AS context")
        # The second time stands for a batch replayed after a failure.
        history.write_batch(made, number)
        history.write_batch(made, number)
        if number:
            got = history.read(spark).select("mid", "valid_from", "valid_to", "uid").collect()
            assert sorted(map(tuple, got), key=lambda r: r[:2]) == expected
