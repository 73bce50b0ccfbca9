"""Feed streaming jobs end with the same rows as batch queries over the ingested log."""

from __future__ import annotations

import pytest
from conftest import data_root
from helpers import assert_same, spark_rows

from clickpulse.operators import counts, visitors, windows
from clickpulse.plans import order_queries
from clickpulse.streaming import feed_streams as fs
from clickpulse.streaming.runner import run_until_caught_up


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def ingested(request, spark, tmp_path_factory):
    base = str(data_root() / request.param)
    log = fs.log_ingest_job(spark, base, out_dir=str(tmp_path_factory.mktemp("ingest")))
    return base, log


def test_uv_job(spark, tmp_path, ingested):
    base, log = ingested
    got = fs.uv_job(spark, base, out_dir=str(tmp_path))
    assert spark_rows(got) == spark_rows(visitors.uv_total(log))


def test_device_views_job(spark, tmp_path, ingested):
    base, log = ingested
    got = fs.device_views_job(spark, base, out_dir=str(tmp_path))
    assert spark_rows(got) == spark_rows(counts.page_count_by_mid(log))


def test_device_window_views_job(spark, tmp_path, ingested):
    base, log = ingested
    got = fs.device_window_views_job(spark, base, out_dir=str(tmp_path))
    assert got.columns == ["mid", "cnt", "window_end"]
    assert spark_rows(got) == spark_rows(windows.tumbling_count(log, 10_000))


def test_no_entries_give_a_total_of_zero(spark, tmp_path):
    # A made-up feed with a launch but no page.
    line = '{"seq":1,"ts":5,"common":{"mid":"a"},"start":{"entry":"icon"}}'
    lines = spark.createDataFrame([(1, line)], "line_id long, value string")
    lines.write.parquet(str(tmp_path / "log_lines.parquet"))
    assert list(map(tuple, fs.uv_job(spark, str(tmp_path), str(tmp_path / "out")).collect())) == [("uv", None, 0)]


def test_optional_time_limit_stops_a_stream(spark, tmp_path):
    base = str(data_root() / "sf0.001")
    writer = fs.feed_stream(spark, base).writeStream.format("noop").option("checkpointLocation", str(tmp_path))
    with pytest.raises(TimeoutError):
        run_until_caught_up(writer, timeout_s=0.001)


def test_word_count_job(spark, tmp_path):
    base = str(data_root() / "odd")
    got = fs.word_count_job(spark, base, out_dir=str(tmp_path))
    assert spark_rows(got) == spark_rows(order_queries.text_word_count(spark, base))


def test_device_profiles_do_not_depend_on_the_order_of_lines(spark, tmp_path):
    base = str(data_root() / "odd")
    feed = str(tmp_path / "log_lines.parquet")
    lines = fs.log_lines(spark, base)
    for part in (2, 0, 1):
        lines.where(f"line_id % 3 = {part}").coalesce(1).write.mode("append").parquet(feed)
        # Each run resumes from the checkpoint of the one before it.
        got = fs.device_profile_job(spark, str(tmp_path), str(tmp_path / "out"), max_files_per_trigger=1)
    assert_same(got, base, fs.DEVICE_PROFILE_JOB_SQL)


@pytest.mark.parametrize("job", ["uv_job", "uv_job_restart", "device_views_job", "device_window_views_job", "word_count_job", "device_profile_job"])
def test_feed_stream_reference_sql(spark, tmp_path, job):
    base = str(data_root() / "odd")
    out = getattr(fs, job)(spark, base, out_dir=str(tmp_path))
    assert_same(out, base, getattr(fs, f"{job.removesuffix('_restart').upper()}_SQL"))
