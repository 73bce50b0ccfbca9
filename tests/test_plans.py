"""Physical plans of the batch queries stay in the JVM and read only what they need."""

from __future__ import annotations

import pytest
from conftest import data_root

from clickpulse.plans import log_queries as q

BATCH = [
    "page_count_by_mid", "count_by_day_mid", "distinct_areas", "distinct_areas_filter", "distinct_areas_split",
    "fix_new_visitor", "daily_first_visit", "uv_total", "daily_unique_devices", "tumbling_count",
    "tumbling_count_salted", "pane_counts", "action_counts", "display_counts", "error_counts",
    "page_transitions", "sku_daily_activity", "device_retention",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH)
def test_no_python_in_batch_plan(spark, name):
    plan = _plan(getattr(q, name)(spark, str(data_root() / "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_scan_prunes_columns(spark):
    df = q.distinct_areas(spark, str(data_root() / "sf0.001"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "displays" not in plan and "actions" not in plan and "err" not in plan


@pytest.mark.parametrize("name", ["page_count_by_mid", "distinct_areas"])
def test_scan_reads_one_field_to_tell_pages_from_launches(spark, name):
    df = getattr(q, name)(spark, str(data_root() / "sf0.001"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "page_id:string,item_type" not in plan and "open_ad_id" not in plan


@pytest.mark.parametrize("name", ["late_arrivals", "daily_first_visit_arrival", "count_with_idle_expiry"])
def test_ordered_queries_store_no_log_rows(spark, name):
    assert "ExistingRDD" not in _plan(getattr(q, name)(spark, str(data_root() / "sf0.001")))
