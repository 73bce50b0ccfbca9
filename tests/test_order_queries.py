"""Order and text queries against DuckDB reference SQL."""

from __future__ import annotations

import pytest
from conftest import data_root
from helpers import duck_rows

from clickpulse.plans import order_queries as q


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_approx_daily_buyers_within_tolerance(spark, name):
    base = str(data_root() / name)
    _, exact = duck_rows(base, q.DAILY_BUYERS_SQL)
    truth = {day: buyers for (day, _orders, buyers) in exact.keys()}
    got = {r.day: r.buyers for r in q.approx_daily_buyers(spark, base).collect()}
    assert set(got) == set(truth)
    for day, n in truth.items():
        assert abs(got[day] - n) <= (2 if n < 40 else 0.05 * n)
