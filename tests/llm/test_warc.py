"""Exact round trips through WARC files, whatever the byte ranges."""

from __future__ import annotations

import base64
import hashlib
import io
import random

import pytest

from clickpulse.llm.warc import _record, read_warc, records_in_range, write_warc
from clickpulse.session import scratch_path

SCHEMA = "page_id long, url string, html string, refers_to string"
PAGES = [
    (1, "http://a.example/?q=ü x\r\n", "<p>one</p>", None),
    (2, None, "<p>one</p>", None),
    (3, "http://b.example/", None, None),
    (4, "http://b.example/4", "", None),
    (5, "http://b.example/5", "long é " * 60_000, None),
    (2**60 + 1, "u", "WARC/1.1\r\n\r\n\x1f\x8b\x08", None),
    (None, "no id", "<i>x</i>", None),
]


@pytest.mark.parametrize("range_bytes", [97, 1000, 1 << 25])
def test_round_trip(spark, range_bytes):
    pages = spark.createDataFrame(PAGES, SCHEMA)
    folder = scratch_path(spark, "warc-test")
    found = {r.page_id: r for r in read_warc(write_warc(pages, folder), folder, range_bytes).collect()}
    assert len(found) == len(PAGES)
    first = {}
    for page_id, url, html, _ in PAGES:
        payload = (html or "").encode()
        row, original = found[page_id], first.setdefault(payload, page_id)
        assert (row.url, row.payload_bytes) == (url, len(payload))
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if original == page_id:
            assert (row.record_type, row.refers_to, bytes(row.payload)) == ("response", None, payload)
        else:
            assert (row.record_type, row.refers_to, row.payload) == ("revisit", original, None)


def test_small_payloads_are_never_revisits(spark):
    pages = spark.createDataFrame(PAGES, SCHEMA)
    folder = scratch_path(spark, "warc-test")
    kinds = {r.page_id: r.record_type for r in read_warc(write_warc(pages, folder, min_bytes=5), folder).collect()}
    assert kinds[4] == "response" and kinds[2] == "revisit"


def test_every_record_belongs_to_one_range():
    rng = random.Random(4)
    # Made-up payloads with bytes that look like the start of a gzip member.
    pages = [_record(str(i), None, "\x1f\x8b\x08".join(rng.choices("abc", k=50)), None, "d") for i in range(30)]
    archive = io.BytesIO(b"".join(pages))
    size = len(archive.getvalue())
    cuts = [0, *sorted(rng.sample(range(1, size), 12)), size]
    parts = [r for a, b in zip(cuts, cuts[1:], strict=False) for r in records_in_range(archive, a, b)]
    assert parts == list(records_in_range(archive, 0, size))
    assert len(parts) == 30


def test_empty_table(spark):
    folder = scratch_path(spark, "warc-test")
    assert read_warc(write_warc(spark.createDataFrame([], SCHEMA), folder), folder).count() == 0
