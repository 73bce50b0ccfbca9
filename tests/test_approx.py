"""Estimated queries checked against exact DuckDB results within their error bounds."""

from __future__ import annotations

import bisect

import pytest
from conftest import data_root
from helpers import duck_rows

from clickpulse.plans import log_queries as q

DIRS = ["sf0.01", "odd"]


@pytest.mark.parametrize("name", DIRS)
def test_approx_distinct_areas(spark, name):
    base = str(data_root() / name)
    _, exact = duck_rows(base, q.DISTINCT_AREAS_SQL)
    truth = dict(exact.keys())
    got = {r.mid: r.ar_difcount for r in q.approx_distinct_areas(spark, base).collect()}
    assert set(got) == set(truth)
    close = sum(abs(got[m] - n) <= max(1, 0.1 * n) for m, n in truth.items())
    assert close >= 0.99 * len(truth)
    assert all(got[m] == 0 for m, n in truth.items() if n == 0)


@pytest.mark.parametrize("name", DIRS)
def test_approx_daily_unique_devices(spark, name):
    base = str(data_root() / name)
    _, exact = duck_rows(base, q.DAILY_UNIQUE_DEVICES_SQL)
    truth = dict(exact.keys())
    got = {r.day: r.devices for r in q.approx_daily_unique_devices(spark, base).collect()}
    assert set(got) == set(truth)
    for day, n in truth.items():
        assert abs(got[day] - n) <= (2 if n < 40 else 0.05 * n)


@pytest.mark.parametrize("name", DIRS)
def test_approx_top_devices(spark, name):
    base = str(data_root() / name)
    _, exact = duck_rows(base, q.PAGE_COUNT_BY_MID_SQL)
    truth = dict(exact.keys())
    total = sum(truth.values())
    got = {r.mid: r.cnt for r in q.approx_top_devices(spark, base).collect()}
    for mid, c in truth.items():
        if c >= 0.01 * total:
            assert mid in got
        if c < 0.005 * total:
            assert mid not in got
    for mid, c in got.items():
        assert abs(c - truth[mid]) <= 0.001 * total


@pytest.mark.parametrize("name", DIRS)
def test_approx_quantiles(spark, name):
    base = str(data_root() / name)
    sql = f"""
    SELECT page.page_id, list(page.during_time ORDER BY page.during_time) FROM ({q.VALID_RECORDS_SQL})
    WHERE start IS NULL AND page IS NOT NULL AND page.page_id IS NOT NULL AND page.during_time IS NOT NULL
    GROUP BY 1
    """
    _, exact = duck_rows(base, sql)
    values = dict(exact.keys())
    got = {r.page_id: r for r in q.approx_during_time_quantiles(spark, base).collect()}
    assert set(got) == set(values)
    for page, vals in values.items():
        n = len(vals)
        for qq, v in ((0.5, got[page].p50), (0.9, got[page].p90), (0.99, got[page].p99)):
            assert v in vals
            lo, hi = bisect.bisect_left(vals, v) + 1, bisect.bisect_right(vals, v)
            target = qq * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n
