"""Streaming jobs over the log end with the same rows as their batch twins."""

from __future__ import annotations

import pytest
from conftest import data_root
from helpers import spark_rows

from clickpulse.plans import log_queries as batch
from clickpulse.streaming import log_streams as s
from clickpulse.streaming.uv_state import RunningUvTable

PAIRS = {
    "stream_page_count_by_mid": "page_count_by_mid",
    "stream_count_by_day_mid": "count_by_day_mid",
    "stream_distinct_areas": "distinct_areas",
    "stream_distinct_areas_case": "distinct_areas_case",
    "stream_uv_total": "uv_total",
}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", sorted(PAIRS))
def test_stream_equals_batch(spark, tmp_path, name, job):
    base = str(data_root() / name)
    got = getattr(s, job)(spark, base, out_dir=str(tmp_path))
    want = getattr(batch, PAIRS[job])(spark, base)
    assert got.columns == want.columns
    assert spark_rows(got) == spark_rows(want)


def test_stream_fix_new_visitor_keeps_one_flag_per_device(spark, tmp_path):
    base = str(data_root() / "odd")
    out = s.stream_fix_new_visitor(spark, base, out_dir=str(tmp_path))
    want = batch.fix_new_visitor(spark, base)
    assert out.count() == want.count()
    per_device = out.where("is_new = '1'").groupBy("mid").count()
    assert per_device.where("count > 1").count() == 0
    assert per_device.count() == want.where("is_new = '1'").count()


def test_flag_repair_needs_no_earlier_batch(spark, tmp_path):
    schema = f"seq long, mid string, ts long, is_new string, {s.FIRST_FLAG} string"
    batches = [
        [(1, "a", 20, "1"), (2, "a", 10, "1"), (3, "b", 5, "0"), (4, None, 1, "1")],
        [(5, "a", 1, "1"), (6, "b", 9, "1"), (7, "b", 9, "1"), (8, "c", 2, None)],
    ]
    repair = s.FlagRepair(str(tmp_path))
    for number, (rows, device) in enumerate(zip(batches, "ab", strict=True)):
        made = spark.createDataFrame([*((*r, None) for r in rows), (None, None, None, None, device)], schema)
        # The second time stands for a batch replayed after a failure.
        repair.write_batch(made, number)
        repair.write_batch(made, number)
    got = {r.seq: r.is_new for r in spark.read.parquet(repair.repaired).collect()}
    assert got == {1: "0", 2: "1", 3: "0", 4: "1", 5: "0", 6: "1", 7: "0", 8: None}


def test_flags_are_kept_once_over_several_batches(spark, tmp_path):
    schema, folder = "seq long, mid string, ts long, is_new string", str(tmp_path / "records")
    batches = [[(1, "a", 20, "1"), (2, "b", 5, "0")], [(1, "a", 20, "1"), (3, "a", 1, "1"), (4, "b", 9, "1")], [(5, "b", 2, "1")]]
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        path = s.repair_new_visitor_stream(spark.readStream.schema(schema).parquet(folder), str(tmp_path / "out"))
    got = sorted((r.seq, r.is_new) for r in spark.read.parquet(path).collect())
    assert got == [(1, "1"), (2, "0"), (3, "0"), (4, "1"), (5, "0")]


def test_stream_tumbling_count_salted_closed_windows(spark, tmp_path):
    base = str(data_root() / "sf0.001")
    out = s.stream_tumbling_count_salted(spark, base, out_dir=str(tmp_path))
    full = spark_rows(batch.tumbling_count(spark, base))
    got = spark_rows(out)
    # Every emitted window is final and correct; only windows still open or
    # behind the watermark may be missing.
    assert not (got - full)
    assert len(got) > 0.5 * len(full)


def test_stream_daily_first_visit_one_per_device_day(spark, tmp_path):
    base = str(data_root() / "sf0.001")
    out = s.stream_daily_first_visit(spark, base, out_dir=str(tmp_path))
    assert out.count() == out.select("mid", "day").distinct().count()
    keys = {(r.mid, r.day) for r in batch.daily_first_visit(spark, base).collect()}
    assert {(r.mid, r.day) for r in out.collect()} <= keys


def test_stream_idle_expiry_count_matches_batch(spark, tmp_path):
    base = str(data_root() / "sf0.001")
    got = s.stream_idle_expiry_count(spark, base, out_dir=str(tmp_path))
    assert spark_rows(got) == spark_rows(batch.count_with_idle_expiry(spark, base))


def test_stream_rolling_pane_sum_small_n(spark, tmp_path):
    from clickpulse.operators import counts, windows
    from clickpulse.sources.tables import app_log

    base = str(data_root() / "sf0.001")
    got = s.stream_rolling_pane_sum(spark, base, out_dir=str(tmp_path), n=60)
    pages = counts.valid_pages(app_log(spark, base), "ts")
    want = windows.rolling_pane_sum(windows.pane_starts(pages, 1_000), n=60)
    # Panes still open at the end of the stream are not emitted yet.
    assert not (spark_rows(got) - spark_rows(want))
    assert len(spark_rows(got)) > 0.9 * len(spark_rows(want))


def test_rolling_panes_over_batches(spark, tmp_path):
    counts = [3, 1, 4, 1, 5, 9, 2, 6]
    panes = [(1_000 * (i + i // 3), n) for i, n in enumerate(counts)]
    sink = s.RollingPanes(str(tmp_path), n=3, pane_ms=1_000)
    for number, (low, high) in enumerate([(0, 2), (2, 2), (2, 5), (5, 8)]):
        batch = spark.createDataFrame(panes[low:high], "pane_start long, cnt long")
        # The second time stands for a batch replayed after a failure.
        sink.write_batch(batch, number)
        sink.write_batch(batch, number)
    got = {(r.start_ms, r.end_ms, r.cnt) for r in spark.read.parquet(sink.sums).collect()}
    assert got == {(panes[i - 2][0], panes[i][0] + 1_000, sum(counts[i - 2 : i + 1])) for i in range(2, 8)}


def test_uv_total_keeps_few_folders_over_replayed_batches(spark, tmp_path):
    schema = "mid string, day string, ts long, seq long"
    table = RunningUvTable(str(tmp_path))
    firsts = {}
    for number in range(23):
        # Every third batch moves the last visit so far to an earlier time.
        key = (f"m{number}", f"2026050{4 + number % 3}") if number % 3 else max(firsts, key=firsts.get, default=("m", "20260504"))
        time = firsts.get(key, (1000 * int(key[1]) + 50, 0))[0] - 7
        rows = [] if number == 5 else [(*key, time, number)]
        firsts |= {(mid, day): (ts, seq) for mid, day, ts, seq in rows}
        for _ in range(1 + (number % 10 in (0, 9))):
            table.write_batch(spark.createDataFrame(rows, schema), number)
        if number % 10 in (0, 2, 9):
            last = max(firsts, key=firsts.get)
            assert [tuple(r) for r in table.read(spark).collect()] == [("uv", last[0], len(firsts))]
    assert len(list((tmp_path / "first_visits").iterdir())) == len(list((tmp_path / "total").iterdir())) == 12


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_uv_total_over_many_out_of_order_batches(spark, tmp_path, name):
    from pyspark.sql import functions as F

    base = str(data_root() / name)
    # The log split into files by seq modulo 5, so every batch mixes early and
    # late records and later batches move earlier first visits.
    log = spark.read.parquet(f"{base}/app_log.parquet")
    staged = tmp_path / "src"
    for part in range(5):
        log.where(F.pmod("seq", F.lit(5)) == part).coalesce(1).write.mode("append").parquet(
            str(staged / "app_log.parquet")
        )
    folder = str(tmp_path / "job")
    entries = s.log_stream(spark, str(staged), max_files_per_trigger=1)
    entries = entries.where(s.is_valid_record() & s.is_entry_page()).select(
        "seq", "ts", F.col("common.mid").alias("mid"), s.utc_day("ts").alias("day")
    )
    table = s.run_uv_totals(s.first_visit_changes(entries), folder)
    assert spark_rows(table.read(spark)) == spark_rows(batch.uv_total(spark, base))
    firsts = table.first_visits(spark).select("mid", "day", "seq", "ts")
    assert spark_rows(firsts) == spark_rows(batch.daily_first_visit(spark, base))


@pytest.mark.parametrize("job", ["stream_page_count_by_mid", "stream_count_by_day_mid", "stream_distinct_areas_case"])
def test_keyed_streams_across_batches_with_split_copies(spark, tmp_path, job):
    from pyspark.sql import functions as F

    base = str(data_root() / "odd")
    # Rows dealt round-robin into four files, so copies of a record usually
    # arrive in different micro-batches.
    log = spark.read.parquet(f"{base}/app_log.parquet").withColumn("_n", F.monotonically_increasing_id())
    staged = tmp_path / "src"
    for part in range(4):
        log.where(F.pmod("_n", F.lit(4)) == part).drop("_n").coalesce(1).write.mode("append").parquet(
            str(staged / "app_log.parquet")
        )
    got = getattr(s, job)(spark, str(staged), out_dir=str(tmp_path / "job"), max_files_per_trigger=1)
    assert spark_rows(got) == spark_rows(getattr(batch, PAIRS[job])(spark, base))
