"""Feed jobs against DuckDB's JSON reading of the same lines, plus hand-made faults."""

from __future__ import annotations

import pytest
from conftest import data_root
from helpers import assert_same, spark_rows
from pyspark.sql import functions as F

from clickpulse.plans import feed_jobs as fj
from clickpulse.sources.feed import parse_feed
from clickpulse.streaming import feed_streams as fs

DIRS = ["sf0.001", "odd"]


@pytest.mark.parametrize("name", DIRS)
def test_ingest_keeps_valid_records_once(spark, tmp_path, name):
    base = str(data_root() / name)
    log = fs.log_ingest_job(spark, base, out_dir=str(tmp_path))
    assert log.count() == log.select("seq").distinct().count()
    assert_same(log.select("seq"), base, fj.FEED_RECORD_KEYS_SQL)


@pytest.mark.parametrize("name", DIRS)
def test_quarantine_matches_rules(spark, tmp_path, name):
    base = str(data_root() / name)
    bad = fj.log_quarantine_job(spark, base, out_dir=str(tmp_path))
    assert bad.where("reason IS NULL").count() == 0
    assert_same(bad.select("line_id", "value"), base, fj.LOG_QUARANTINE_JOB_SQL)


@pytest.mark.parametrize("name", DIRS)
@pytest.mark.parametrize(
    "job", ["common_table_job", "area_count_job", "channel_area_count_job", "day_device_count_job", "traffic_report_job"]
)
def test_common_table_jobs(spark, tmp_path, name, job):
    base = str(data_root() / name)
    out = getattr(fj, job)(spark, base, out_dir=str(tmp_path))
    assert_same(out, base, getattr(fj, f"{job.upper()}_SQL"))


def test_case_and_filter_forms_agree(spark, tmp_path):
    base = str(data_root() / "odd")
    fj.common_table_job(spark, base, out_dir=str(tmp_path))
    a = spark.sql(fj.CHANNEL_AREA_COUNT_QUERY)
    b = spark.sql(fj.CHANNEL_AREA_COUNT_CASE_QUERY)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_fault_lines(spark):
    # Made-up feed lines, each carrying one known fault.
    rows = [
        (1, '{"seq":1,"ts":5,"common":{"mid":"a"},"page":{"page_id":"home"},"start":""}'),
        (2, '  {"seq":2,"ts":"5","common":{"mid":"a"},"page":{"page_id":"x"}} \r'),
        (3, "{bad"),
        (4, ""),
        (5, None),
        (6, "   "),
        (7, '{"seq":3,"common":{"mid":"a"},"page":{}}'),
        (8, '{"seq":4,"ts":5,"page":{}}'),
        (9, '{"seq":5,"ts":5,"common":{"mid":"b"}}'),
        (10, '{"seq":6,"ts":5,"common":{"mid":"b"},"start":{}}'),
        (11, '[1, 2]'),
        (12, '{"seq":7,"ts":6,"common":{"mid":"caf\\u00e9","x":1},"start":{"entry":"icon"},"extra":[1]}'),
        (13, '\t{"seq":8,"ts":7,"common":{"mid":"d"},"page":null,"start":{"entry":"icon"}}\r\n'),
    ]
    good = '{"seq":9,"ts":5,"common":{"mid":"a"},"page":{"page_id":"home"}}'
    rows += [(20 + i, good + more) for i, more in enumerate([" trailing", good, "}", "," + good, ",1]", "]"])]
    df = spark.createDataFrame(rows, "line_id long, value string")
    parsed = {r.line_id: r for r in parse_feed(df).collect()}
    valid = sorted(k for k, r in parsed.items() if r.reason is None)
    assert valid == [1, 12, 13]
    assert parsed[1].start is None and parsed[1].page.page_id == "home"
    assert parsed[12].common.mid == "café" and parsed[12].start.entry == "icon"
    assert parsed[2].reason.startswith("ts")


def test_fail_fast_stops(spark, tmp_path):
    from pyspark.errors import PySparkException

    # A made-up feed with one broken line.
    df = spark.createDataFrame([(1, "{bad")], "line_id long, value string")
    df.write.parquet(str(tmp_path / "log_lines.parquet"))
    with pytest.raises(PySparkException):
        fj.log_quarantine_job(spark, str(tmp_path), str(tmp_path / "out"), fail_fast=True)


def test_log_rows_survive_a_trip_through_json(spark):
    log = spark.read.parquet(str(data_root() / "sf0.001" / "app_log.parquet")).where(
        "ts IS NOT NULL AND common IS NOT NULL AND (page IS NOT NULL OR start IS NOT NULL)"
    ).limit(500)
    lines = log.select(F.col("seq").alias("line_id"), F.to_json(F.struct(*log.columns)).alias("value"))
    assert spark_rows(parse_feed(lines).where("reason IS NULL").select(*log.columns)) == spark_rows(log)


def test_ingest_resumes_without_writing_a_record_twice(spark, tmp_path):
    lines = spark.read.parquet(str(data_root() / "sf0.001" / "log_lines.parquet"))
    feed, out = str(tmp_path / "log_lines.parquet"), str(tmp_path / "out")
    lines.where("line_id % 2 = 0").write.parquet(feed)
    fs.log_ingest_job(spark, str(tmp_path), out)
    lines.where("line_id % 3 > 0 OR line_id % 2 = 1").write.mode("append").parquet(feed)
    log = fs.log_ingest_job(spark, str(tmp_path), out)
    assert_same(log.select("seq"), str(data_root() / "sf0.001"), fj.FEED_RECORD_KEYS_SQL)
