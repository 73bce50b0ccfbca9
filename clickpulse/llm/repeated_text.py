"""Removing passages that occur more than once, byte for byte, anywhere in a corpus."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.files import written_once
from clickpulse.sources.tables import read_table

#: Window starts of a text that are handled at once.
CHUNK = 1 << 20
#: Stretches with one mark that are sorted together; more are compared by hash.
TOGETHER = 500
#: Bytes of stretches in one suffix sort, about.
BLOCK = 1 << 17
_MASK = (1 << 64) - 1
_RATIO = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(n, base & _MASK, np.uint64))


class RollingHash:
    """64-bit hashes of any stretch of a text of up to ``longest`` bytes."""

    def __init__(self, longest: int) -> None:
        self.up, self.down = _powers(_RATIO, longest + 1), _powers(pow(_RATIO, -1, 1 << 64), longest + 1)

    def load(self, text: np.ndarray) -> None:
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_VALUES[text] * self.up[: len(text)])))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        x = (self.sums[ends] - self.sums[starts]) * self.down[starts]
        x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return x ^ (x >> np.uint64(32))


def stretches(text: bytes, length: int, hashes: RollingHash) -> Iterator[pd.DataFrame]:
    """Cut all windows of ``length`` bytes into stretches of neighbours with one mark.

    A window's mark is the least hash of its parts of half that length, so equal
    windows have equal marks wherever they occur. The windows of a stretch all
    hold the same first part with that hash. ``span`` is a hash of all bytes that
    the ``n`` windows cover, from byte ``at`` on.
    """
    raw, part = np.frombuffer(text, np.uint8), length // 2
    width = length - part + 1
    for first in range(0, len(raw) - length + 1, CHUNK):
        piece = raw[first : first + CHUNK + length - 1]
        hashes.load(piece)
        starts = np.arange(len(piece) - part + 1)
        parts = hashes.of(starts, starts + part)
        rows = np.full(-(-len(parts) // width) * width, _MASK, np.uint64)
        rows[: len(parts)] = parts
        rows = rows.reshape(-1, width)
        ahead = np.minimum.accumulate(rows, axis=1).ravel()
        behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        marks = np.minimum(behind[: len(piece) - length + 1], ahead[width - 1 : len(parts)])
        moved = (marks[1:] != marks[:-1]) | (parts[: len(marks) - 1] == marks[:-1])
        at = np.flatnonzero(np.concatenate(([True], moved)))
        n = np.diff(np.append(at, len(marks)))
        span = hashes.of(at, at + n + length - 1)
        yield pd.DataFrame({"mark": marks[at].view(np.int64), "span": span.view(np.int64), "at": first + at, "n": n})


def suffix_order(text: bytes, depth: int) -> np.ndarray:
    """All suffixes of a text in order of their first ``depth`` bytes, by two-stage sorting.

    Only suffixes smaller than their successor are sorted directly. They end the
    bucket of their first byte; one scan over the buckets then puts before them,
    in order, each suffix that is greater than the successor just met.
    """
    values = np.frombuffer(text, np.uint8).astype(np.int16)
    if not len(values):
        return np.zeros(0, np.int64)
    step = np.append(np.sign(np.diff(values)), -1)
    changes = np.flatnonzero(step)
    smaller = step[changes[np.searchsorted(changes, np.arange(len(step)))]] > 0
    direct = sorted(np.flatnonzero(smaller).tolist(), key=lambda i: text[i : i + depth])
    sizes = np.bincount(values, minlength=256)
    ends, heads = np.cumsum(sizes), (np.cumsum(sizes) - sizes).tolist()
    order = np.full(len(values), -1)
    sorted_here = np.bincount(values[smaller], minlength=256)
    tail = np.repeat(ends - np.cumsum(sorted_here), sorted_here)
    order[tail + np.arange(len(direct))] = direct
    order, induced = order.tolist(), (~smaller).tolist()
    last = len(text) - 1
    order[heads[text[last]]] = last
    heads[text[last]] += 1
    for at in range(len(order)):
        before = order[at] - 1
        if before >= 0 and induced[before]:
            head = text[before]
            order[heads[head]] = before
            heads[head] += 1
    return np.array(order)


def repeated_starts(text: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of ``starts`` begin ``length`` bytes that another of them begins as well."""
    wanted = np.zeros(len(text), bool)
    wanted[starts] = True
    order = suffix_order(text, length)
    order = order[wanted[order]]
    padded = np.frombuffer(text + bytes(8), np.uint8).astype(np.uint64)
    words = sum(padded[k : k + len(text)] << np.uint64(8 * k) for k in range(8))
    same = np.arange(len(order) - 1)
    for offset in [*range(0, length - 8, 8), length - 8]:
        same = same[words[order[same] + offset] == words[order[same + 1] + offset]]
    return np.unique(np.concatenate((order[same], order[same + 1])))


def _compared(length: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The first and last repeated window of each stretch in a block."""

    def run(block: pd.DataFrame) -> pd.DataFrame:
        texts, n = block["bytes"].to_list(), block["n"].to_numpy()
        first = np.cumsum([0, *map(len, texts)])[:-1]
        starts = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        found = repeated_starts(b"".join(texts), starts, length)
        own = np.searchsorted(first, found, side="right") - 1
        repeated = pd.DataFrame({"own": own, "low": found - first[own]}).groupby("own")["low"].agg(["min", "max"])
        rows = block.iloc[repeated.index][["mark", "span"]]
        return rows.assign(low=repeated["min"].to_numpy(), high=repeated["max"].to_numpy())

    return run


def _window_hashes(length: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = RollingHash(CHUNK + length)
        for batch in batches:
            for mark, span, n, text in batch.itertuples(index=False):
                hashes.load(np.frombuffer(text, np.uint8))
                at = np.arange(n)
                yield pd.DataFrame({"mark": mark, "span": span, "at": at, "window": hashes.of(at, at + length).view(np.int64)})

    return run


def _key() -> Column:
    return F.xxhash64("doc_id", "text")


def _repeated_stretches(docs: DataFrame, found: DataFrame, length: int) -> DataFrame:
    """``(mark, span, low, high)``: the first and last window of a stretch that occur elsewhere.

    All windows of a stretch hold the bytes that gave its mark, so what repeated
    windows cover has no gaps.
    """
    spans = found.groupBy("mark", "span").agg(F.count("*").alias("times"), F.min(F.struct("key", "at", "n")).alias("one"))
    marks = (
        spans.groupBy("mark")
        .agg(F.count("*").alias("spans"), F.min("times").alias("least"))
        .filter("spans > 1 and least = 1")
        .select("mark", "spans")
    )
    spans = written_once(docs.sparkSession, spans.join(marks, "mark", "left"), "spans")
    whole = spans.filter("times > 1").select("mark", "span", F.lit(0).alias("low"), (F.col("one.n") - 1).alias("high"))
    unsure = spans.filter("spans is not null").select("one.*", "mark", "span", "spans")
    wanted = unsure.groupBy("key").agg(F.collect_list(F.struct("mark", "span", "spans", "at", "n")).alias("wanted"))
    covered = F.substring("text", F.col("s.at") + 1, F.col("s.n") + length - 1)
    texts = (
        docs.select(_key().alias("key"), F.encode("text", "UTF-8").alias("text"))
        .join(wanted, "key")
        .dropDuplicates(["key"])
        .select("text", F.explode("wanted").alias("s"))
        .select("s.mark", "s.span", "s.spans", "s.n", covered.alias("bytes"))
    )
    texts = written_once(docs.sparkSession, texts, "stretches")
    few = texts.filter(F.col("spans") <= TOGETHER)
    blocks = int(few.agg(F.sum(F.length("bytes"))).first()[0] or 0) // BLOCK + 1
    result = "mark long, span long, low int, high int"
    compared = few.groupBy(F.pmod("mark", F.lit(blocks))).applyInPandas(_compared(length), result)
    windows = (
        texts.filter(F.col("spans") > TOGETHER)
        .select("mark", "span", "n", "bytes")
        .mapInPandas(_window_hashes(length), "mark long, span long, at int, window long")
    )
    repeated = windows.groupBy("window").agg(F.count("*").alias("times")).filter("times > 1").select("window")
    hashed = windows.join(repeated, "window").groupBy("mark", "span").agg(F.min("at").alias("low"), F.max("at").alias("high"))
    return (
        whole.union(compared).union(hashed).groupBy("mark", "span").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    )


def remove_repeated_passages(docs: DataFrame, length: int = 400) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept)`` for every document.

    Each UTF-8 byte goes that lies in a string of ``length`` bytes which also
    starts elsewhere in the corpus, in the same document or another. ``kept``
    are the remaining bytes, ``n_spans`` the runs removed. Null texts count as
    empty; repeated rows remove each other; further columns are ignored.

    Stretches of text that can't have a partner are sorted out by a hash that
    equal windows share. Equal stretches are repeated as a whole. The rest, at
    the edges of copied passages, are compared by suffix sorting in blocks of
    bounded size, or by the hash of each window where too many share a mark.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = RollingHash(CHUNK + length)
        for batch in batches:
            rows = [
                part.assign(key=key)
                for key, text in batch.itertuples(index=False)
                for part in stretches(text, length, hashes)
            ]
            if rows:
                yield pd.concat(rows)

    long_enough = docs.select(_key().alias("key"), F.encode("text", "UTF-8").alias("text")).filter(F.length("text") >= length)
    found = long_enough.mapInPandas(cut, "mark long, span long, at int, n int, key long")
    found = written_once(docs.sparkSession, found, "marks")
    repeated = _repeated_stretches(docs, found, length)
    ranges = (
        found.join(repeated, ["mark", "span"])
        .groupBy("key")
        .agg(F.collect_set(F.struct((F.col("at") + F.col("low")).alias("a"), (F.col("at") + F.col("high") + length).alias("b"))).alias("ranges"))
    )

    def rest(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        names = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
        return pd.DataFrame([_without(*row) for row in zip(texts, starts, ends, strict=True)], columns=names)

    rest = F.pandas_udf(rest, "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    return (
        docs.withColumn("key", _key())
        .join(ranges, "key", "left")
        .select("doc_id", rest(F.encode("text", "UTF-8"), "ranges.a", "ranges.b").alias("rest"))
        .select("doc_id", "rest.*")
    )


def _without(text: bytes, starts: np.ndarray | None, ends: np.ndarray | None) -> tuple:
    """A text's digest row once the given ranges are taken out."""
    kept, at, removed, spans = [], 0, 0, 0
    for a, b in sorted(zip(starts, ends, strict=True)) if starts is not None else []:
        if a > at or not spans:
            kept.append(text[at:a])
            spans += 1
            at = a
        removed += max(0, b - at)
        at = max(at, b)
    left = b"".join([*kept, text[at:]])
    return len(text), removed, spans, hashlib.sha256(left).hexdigest(), left


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document once strings of 400 bytes that occur twice are gone.

    ``kept`` is text here; a character that a cut went through shows as U+FFFD.
    """
    found = remove_repeated_passages(read_table(spark, base_dir, "documents"))
    return found.withColumn("kept", F.make_valid_utf8(F.col("kept").cast("string")))
