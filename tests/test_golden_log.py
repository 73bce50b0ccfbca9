"""A ten-record log built by hand, covering the traps of the visitor operators.

Times are offsets in seconds from 2021-11-11 00:00:00 UTC; seq is arrival order.
"""

from __future__ import annotations

import pytest

from clickpulse.operators import counts, distinct, records, visitors, windows
from clickpulse.schemas import LOG_DDL

BASE_MS = 1_636_588_800_000


def _common(mid, is_new, ar, ch):
    return {"mid": mid, "uid": None, "vc": None, "ch": ch, "os": None, "ar": ar, "md": None, "ba": None,
            "is_new": is_new}


def _page(last):
    return {"last_page_id": last, "page_id": "home", "item_type": None, "item": None, "during_time": 1000,
            "extend1": None, "extend2": None, "source_type": None}


LAUNCH = {"entry": "icon", "open_ad_id": None, "open_ad_ms": None, "open_ad_skip_ms": None, "loading_time": None}

# seq, mid, offset, is_new, kind, last_page_id, ar, ch
ROWS = [
    (1, "mid_1", 0, "1", "launch", None, "110000", "web"),
    (2, "mid_1", 0, "1", "page", None, "110000", "web"),
    (3, "mid_1", 0, "1", "page", "home", "110000", "web"),
    (4, "mid_2", 9, "0", "page", None, "310000", "wandoujia"),
    (5, "mid_1", 10, "0", "page", None, "230000", "wandoujia"),
    (6, "mid_2", 12, "1", "page", "", "310000", "web"),
    (7, "mid-3", 15, "0", "page", "good_detail", None, "web"),
    (8, "mid_1", 86_400, "1", "page", "", "370000", "web"),
    (9, "mid_1", 19, "0", "page", None, "110000", "oppo"),
    (10, "mid_4", 86_401, "1", "launch", None, "440000", "Appstore"),
]


@pytest.fixture(scope="module")
def log(spark):
    data = [
        (seq, BASE_MS + 1000 * off, _common(mid, new, ar, ch), _page(last) if kind == "page" else None,
         None, None, LAUNCH if kind == "launch" else None, None, None)
        for seq, mid, off, new, kind, last, ar, ch in ROWS
    ]
    return spark.createDataFrame(data, LOG_DDL)


def test_page_and_entry_records(log):
    assert sorted(r.seq for r in records.page_events(log).collect()) == [2, 3, 4, 5, 6, 7, 8, 9]
    assert sorted(r.seq for r in records.entry_pages(log).collect()) == [2, 4, 5, 6, 8, 9]


def test_page_counts(log):
    assert {r.mid: r.cnt for r in counts.page_count_by_mid(log).collect()} == {"mid_1": 5, "mid_2": 2, "mid-3": 1}


def test_distinct_areas(log):
    areas = distinct.device_areas(log)
    assert {r.mid: r.ar_difcount for r in distinct.distinct_areas(areas).collect()} == {
        "mid_1": 3, "mid_2": 1, "mid-3": 0, "mid_4": 1}
    want = {"mid_1": (3, 2, 1), "mid_2": (1, 1, 1), "mid-3": (0, 0, 0), "mid_4": (1, 0, 0)}
    for op in (distinct.distinct_areas_case, distinct.distinct_areas_filter):
        assert {r.mid: tuple(r[1:]) for r in op(areas).collect()} == want
    split = distinct.distinct_areas_split(areas, buckets=3)
    assert {r.mid: r.ar_difcount for r in split.collect()} == {"mid_1": 3, "mid_2": 1, "mid-3": 0, "mid_4": 1}


def test_new_visitor_repair(log):
    kept = sorted(r.seq for r in visitors.fix_new_visitor(log).collect() if r.is_new == "1")
    assert kept == [1, 6, 10]


def test_first_visits(log):
    assert sorted(r.seq for r in visitors.daily_first_visit(log).collect()) == [2, 4, 8]
    assert sorted(r.seq for r in visitors.daily_first_visit_arrival(log).collect()) == [2, 4, 8, 9]


def test_running_and_total_uv(log):
    trace = sorted((r.uv, r.mid) for r in visitors.running_uv(log).collect())
    assert trace == [(1, "mid_1"), (2, "mid_2"), (3, "mid_1")]
    assert [tuple(r) for r in visitors.uv_total(log).collect()] == [("uv", "mid_1", 3)]


def test_ten_second_windows(log):
    want = {("mid_1", BASE_MS + 10_000): 2, ("mid_2", BASE_MS + 10_000): 1, ("mid_1", BASE_MS + 20_000): 2,
            ("mid_2", BASE_MS + 20_000): 1, ("mid-3", BASE_MS + 20_000): 1, ("mid_1", BASE_MS + 86_410_000): 1}
    for op in (windows.tumbling_count, lambda df, s: windows.tumbling_count_salted(df, s, salts=3)):
        assert {(r.mid, r.window_end): r.cnt for r in op(log, 10_000).collect()} == want


def test_panes_and_rolling_sums(log):
    pages = counts.valid_pages(log, "ts")
    panes = {(r.pane_start - BASE_MS) // 1000: r.cnt for r in windows.pane_starts(pages, 1_000).collect()}
    assert panes == {0: 2, 9: 1, 10: 1, 12: 1, 15: 1, 19: 1, 86_400: 1}
    rolled = windows.rolling_pane_sum_ms(windows.pane_starts(pages, 1_000), n=3)
    got = sorted(((r.start_ms - BASE_MS) // 1000, (r.end_ms - BASE_MS) // 1000, r.cnt) for r in rolled.collect())
    assert got == [(0, 11, 4), (9, 13, 3), (10, 16, 3), (12, 20, 3), (15, 86_401, 3)]


def test_idle_expiry(log):
    got = {r.mid: (r.cnt, r.since_ts) for r in windows.count_with_idle_expiry(log).collect()}
    # mid_1's largest gap is 86,381 s, within a day, so its count never restarts.
    assert got == {"mid_1": (6, BASE_MS), "mid_2": (2, BASE_MS + 9_000), "mid-3": (1, BASE_MS + 15_000),
                   "mid_4": (1, BASE_MS + 86_401_000)}
    short = {r.mid: (r.cnt, r.since_ts) for r in windows.count_with_idle_expiry(log, idle_ms=9_000).collect()}
    # With a 9 s idle limit, mid_1's current run begins at offset 86,400.
    assert short["mid_1"] == (1, BASE_MS + 86_400_000)
    # mid_2's entries at offsets 9 and 12 are 3 s apart, so its run holds both.
    assert short["mid_2"] == (2, BASE_MS + 9_000)
