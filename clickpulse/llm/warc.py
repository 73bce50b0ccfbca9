"""Web archives: writing WARC files with revisits, and reading them by byte ranges."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote, unquote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.files import open_folder, written_once
from clickpulse.session import scratch_path
from clickpulse.sources.tables import read_table

GZIP_MAGIC = b"\x1f\x8b\x08"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_BYTES = 1 << 20
FILES_SCHEMA = "file string, bytes long, records long"
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long,"
    " payload_digest string, payload binary"
)


def _id(page_id: str | None) -> str:
    return f"<urn:page:{page_id or 'none'}>"


def _record(page_id: str | None, url: str | None, html: str | None, refers_to: str | None, date: str) -> bytes:
    """One record as a gzip member; a revisit keeps the HTTP head but not the payload."""
    payload = (html or "").encode("utf-8", "surrogatepass")
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {_id(page_id)}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + quote(url, safe="%:/?#[]@!$&'()*+,;=~"))
    if refers_to is None:
        block += payload
    else:
        head += [f"WARC-Refers-To: {_id(refers_to)}", f"WARC-Profile: {PROFILE}"]
    head.append(f"Content-Length: {len(block)}")
    deflate = zlib.compressobj(6, zlib.DEFLATED, 31)
    raw = "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    return deflate.compress(raw) + deflate.flush()


def first_captures(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``(page_id, refers_to)`` for pages whose payload an earlier ``page_id`` already has.

    Payloads under ``min_bytes`` are never referred to.
    """
    payload = F.coalesce("html", F.lit(""))
    marked = pages.filter(F.octet_length(payload) >= min_bytes).select("page_id", F.sha1(payload).alias("digest"))
    shared = marked.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    return marked.join(shared, "digest").filter("page_id != refers_to").select("page_id", "refers_to").distinct()


def write_warc(pages: DataFrame, folder: str, min_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``(page_id, url, html)`` as gzipped WARC files, one per task; returns ``(file, bytes, records)``.

    Of equal payloads of at least ``min_bytes`` the page with the least id is a
    response and the others are revisits that refer to it. A null page counts as
    empty, a null URL is left out, ``date`` is the time of capture. Repeated rows
    of a page are all of its type; a page without id refers to none.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = open_folder(folder)
        store.create_dir(path, recursive=True)
        name, records, size = f"{uuid.uuid4().hex}.warc.gz", 0, 0
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                for page_id, url, html, refers_to in batch.itertuples(index=False):
                    size += out.write(_record(page_id, url, html, refers_to, date))
                    records += 1
        yield pd.DataFrame({"file": [name], "bytes": [size], "records": [records]})

    pages = pages.select("page_id", "url", "html")
    rows = pages.join(first_captures(pages, min_bytes), "page_id", "left").select(
        F.col("page_id").cast("string"), "url", "html", F.col("refers_to").cast("string")
    )
    return written_once(pages.sparkSession, rows.mapInPandas(run, FILES_SCHEMA), "warc-files")


def _member(source: BinaryIO, at: int) -> tuple[bytes, int] | None:
    """The gzip member that starts at a byte, and where it ends; None unless it holds a WARC record."""
    source.seek(at)
    inflate, parts, read = zlib.decompressobj(31), [], 0
    while not inflate.eof:
        data = source.read(READ_BYTES if parts else 4096)
        if not data:
            return None
        read += len(data)
        try:
            parts.append(inflate.decompress(data))
        except zlib.error:
            return None
        if len(parts) == 1 and not parts[0].startswith(b"WARC/1."):
            return None
    return b"".join(parts), at + read - len(inflate.unused_data)


def _next_magic(source: BinaryIO, at: int, end: int) -> int:
    """The next byte before ``end`` where a gzip member may start, or ``end``."""
    while at < end:
        source.seek(at)
        data = source.read(min(READ_BYTES, end - at) + len(GZIP_MAGIC) - 1)
        found = data.find(GZIP_MAGIC)
        if found >= 0:
            return at + found
        at += READ_BYTES
    return end


def records_in_range(source: BinaryIO, start: int, end: int) -> Iterator[bytes]:
    """The records whose gzip members start in ``[start, end)``; the last may reach beyond."""
    at = _next_magic(source, start, end)
    while at < end:
        member = _member(source, at)
        if member is None:
            at = _next_magic(source, at + 1, end)
            continue
        yield member[0]
        at = _next_magic(source, member[1], end)


def _parsed(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
    if kind == "response" and digest != base64.b32encode(hashlib.sha1(payload).digest()).decode():
        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")

    def number(name: str) -> int | None:
        last = fields.get(name, "").strip("<>").rpartition(":")[2]
        return int(last) if last not in ("", "none") else None

    url = unquote(fields["WARC-Target-URI"]) if "WARC-Target-URI" in fields else None
    body = payload if kind == "response" else None
    return number("WARC-Record-ID"), url, kind, number("WARC-Refers-To"), size, digest, body


def read_warc(files: DataFrame, folder: str, range_bytes: int = 32 << 20) -> DataFrame:
    """Every record of WARC files ``(file, bytes)``, read in byte ranges of any size.

    A task looks for gzip magic from the start of its range on, takes a place
    for a record only if its header decodes, and owns the records that start
    inside. ``payload`` is null for revisits; size and digest are the full
    payload's. No files give no records.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = open_folder(folder)
        names = [x.split()[0] for x in RECORD_SCHEMA.split(", ")]
        for ranges in batches:
            for name, start, end in ranges.itertuples(index=False):
                with store.open_input_file(f"{path}/{name}") as source:
                    rows, held = [], 0
                    for record in records_in_range(source, start, end):
                        rows.append(_parsed(record))
                        held += len(record)
                        if held > 8 * READ_BYTES:
                            yield _frame(rows, names)
                            rows, held = [], 0
                    yield _frame(rows, names)

    start = F.explode(F.sequence(F.lit(0), F.col("bytes") - 1, F.lit(range_bytes)))
    ranges = (
        files.filter("bytes > 0")
        .select("file", "bytes", start.alias("start"))
        .select("file", "start", F.least("bytes", F.col("start") + range_bytes).alias("end"))
    )
    spread = files.sparkSession.sparkContext.defaultParallelism
    return ranges.repartition(max(spread, int(files.agg(F.sum("bytes")).first()[0] or 0) // range_bytes)).mapInPandas(
        run, RECORD_SCHEMA
    )


def _frame(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=names, dtype=object)
    return frame.astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "Int64"})


def page_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all stored pages as WARC files and list the records read back from them."""
    folder = scratch_path(spark, "warc")
    files = write_warc(read_table(spark, base_dir, "pages"), folder)
    return read_warc(files, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
