"""Copies of whole records are removed without moving the records that have none."""

from __future__ import annotations

import pytest
from helpers import spark_rows

from clickpulse.operators import records
from clickpulse.schemas import LOG_DDL


def made_log(spark):
    """A log made up for the test: copies, records without a number, and two that differ under one number."""
    common = ("d", *[None] * 8)
    page = (None, "home", *[None] * 6)
    rows = [(seq, ts, common, page, None, None, None, [], None) for seq, ts in [(1, 5), (2, 5), (2, 5), (3, 5), (4, 5), (4, 6), (None, 5), (None, 5), (None, 7)]]
    return spark.createDataFrame(rows, LOG_DDL).repartition(4)


@pytest.mark.parametrize("limit", [records.MAX_REPEATED, 1])
@pytest.mark.parametrize("step", [records.dedup_log, records.page_events, records.entry_pages])
def test_one_record_per_number(spark, monkeypatch, step, limit):
    monkeypatch.setattr(records, "MAX_REPEATED", limit)
    log = made_log(spark)
    assert spark_rows(step(log)) == spark_rows(log.distinct())


@pytest.mark.parametrize("step", [records.dedup_log, records.page_events])
def test_only_repeated_records_are_moved(spark, step):
    plan = step(made_log(spark))._jdf.queryExecution().optimizedPlan()
    assert plan.nodeName() == "Union"
    assert "LeftAnti" in plan.children().head().toString() and "Aggregate" not in plan.children().head().toString()
