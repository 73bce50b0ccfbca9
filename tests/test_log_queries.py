"""Each app-log query against its DuckDB reference SQL, on clean and odd tables."""

from __future__ import annotations

import pytest
from conftest import data_root
from helpers import assert_same

from clickpulse.plans import log_queries as q

EXACT = [
    "page_events",
    "entry_pages",
    "dedup_log",
    "common_with_day",
    "page_count_by_mid",
    "count_by_day_mid",
    "page_transitions",
    "action_counts",
    "display_counts",
    "error_counts",
    "top_devices_by_views",
    "distinct_areas",
    "distinct_areas_case",
    "fix_new_visitor",
    "new_devices_per_day",
    "daily_first_visit",
    "daily_first_visit_arrival",
    "running_uv",
    "uv_total",
    "daily_unique_devices",
    "daily_unique_devices_by_channel",
    "tumbling_count",
    "pane_counts",
    "rolling_pane_sum",
    "rolling_pane_sum_timed",
    "uv_pane_counts",
    "rolling_hour_uv",
    "count_with_idle_expiry",
    "late_arrivals",
    "sku_daily_activity",
    "device_retention",
    "log_split",
    "session_table",
    "session_funnel",
    "person_devices",
    "trailing_unique_devices",
    "return_time_curve",
    "concurrent_sessions",
    "similar_skus",
    "frequent_page_paths",
    "impression_report_job",
]

# Queries whose rows must equal another query's SQL result.
SAME_AS = {
    "distinct_areas_filter": "distinct_areas_case",
    "distinct_areas_split": "distinct_areas",
    "tumbling_count_salted": "tumbling_count",
}


def _dirs():
    root = data_root()
    return [str(root / "sf0.001"), str(root / "odd")]


@pytest.mark.parametrize("base_dir", _dirs(), ids=["sf0.001", "odd"])
@pytest.mark.parametrize("name", EXACT + list(SAME_AS))
def test_matches_reference_sql(spark, base_dir, name):
    sql = getattr(q, f"{SAME_AS.get(name, name).upper()}_SQL")
    assert_same(getattr(q, name)(spark, base_dir), base_dir, sql)
