"""Fill-in-the-middle training texts: a document's prefix, suffix and middle in a new order, with markers."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.sources.tables import read_table

#: What begins the prefix, the suffix and the middle; texts that hold one of them are left plain.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Bytes of a text that one leaf of its index counts.
BLOCK = 4096
_MARKERS = f"{PREFIX}|{SUFFIX}|{MIDDLE}"
_NEWLINE = ord("\n")


def _fenwick(counts: np.ndarray) -> list[int]:
    """The Fenwick tree over ``counts``: entry ``i`` sums the last ``i & -i`` of the first ``i`` counts."""
    upto = np.concatenate(([0], np.cumsum(counts)))
    i = np.arange(len(upto))
    return (upto - upto[i - (i & -i)]).tolist()


class LineIndex:
    """Finds where any line of a UTF-8 text ends, in code points.

    The text is cut into blocks of fixed size; Fenwick trees count the line
    breaks and the code points in them. Their descent finds the block that holds
    a line's end, so that only this block is searched.
    """

    def __init__(self, text: bytes, block: int = BLOCK) -> None:
        self.text, self.block = np.frombuffer(text, np.uint8), block
        starts = np.arange(0, len(text), block)
        breaks, points = self.text == _NEWLINE, (self.text & 0xC0) != 0x80
        if len(text):
            breaks, points = (np.add.reduceat(x, starts, dtype=np.int64) for x in (breaks, points))
        self.breaks, self.points = _fenwick(breaks), _fenwick(points)
        unfinished = len(text) > 0 and text[-1] != _NEWLINE
        self.lines = int(breaks.sum()) + unfinished

    def end(self, line: int) -> int:
        """Code points in the first ``line`` lines."""
        if line == 0:
            return 0
        at, points, step = 0, 0, 1 << len(self.breaks).bit_length()
        while step:
            after = at + step
            if after < len(self.breaks) and self.breaks[after] < line:
                at, line, points = after, line - self.breaks[after], points + self.points[after]
            step >>= 1
        here = self.text[at * self.block : (at + 1) * self.block]
        breaks = np.flatnonzero(here == _NEWLINE)
        rest = here[: breaks[line - 1] + 1] if line <= len(breaks) else here
        return points + int(np.count_nonzero((rest & 0xC0) != 0x80))


def _cuts(texts: pd.Series, one: pd.Series, other: pd.Series) -> pd.DataFrame:
    """Number of lines and the lengths of prefix and middle, given two random numbers."""
    rows = []
    for text, *draws in zip(texts, one, other, strict=True):
        index = LineIndex(text)
        first, second = sorted(index.end(draw % (index.lines + 1)) for draw in draws)
        rows.append((index.lines, first, second - first))
    return pd.DataFrame(rows, columns=["n", "prefix_chars", "middle_chars"])


def _draw(seed: int, number: int) -> Column:
    """The ``number``-th of eight 32-bit random numbers that belong to a document."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    return F.conv(F.substring(F.sha2(name, 256), 8 * number + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, seed: int = 7, changed_percent: int = 100, spm_percent: int = 50) -> DataFrame:
    """``(doc_id, n, form, prefix_chars, middle_chars, output)`` for every document.

    A text is cut at two random line ends out of its ``n`` lines. ``form`` says
    how ``output`` holds the parts: ``psm`` as prefix, suffix, middle, ``spm`` as
    suffix, prefix, middle, and ``plain`` as the text itself, which has no
    parts. Empty texts and those that hold a marker are plain; of the others,
    ``changed_percent`` are changed, ``spm_percent`` of these to ``spm``.

    Null texts count as empty. The cuts depend on ``seed`` and ``doc_id`` only, so
    repeated rows give equal results; without a ``doc_id`` all texts share their
    draws. An empty table gives an empty result; other columns are ignored.
    """
    text, cuts = F.coalesce("text", F.lit("")), F.pandas_udf(_cuts, "n long, prefix_chars long, middle_chars long")
    cut = docs.select("doc_id", text.alias("text"), cuts(text.cast("binary"), _draw(seed, 0), _draw(seed, 1)).alias("cut"))
    plain = (F.col("text") == "") | F.col("text").rlike(_MARKERS) | (_draw(seed, 2) % 100 >= changed_percent)
    form = F.when(plain, "plain").when(_draw(seed, 3) % 100 < spm_percent, "spm").otherwise("psm")
    formed = cut.select("doc_id", "text", "cut.*", form.alias("form"))
    ends = F.col("prefix_chars") + F.col("middle_chars")
    rest = F.lit(2**31 - 1)
    prefix = F.concat(F.lit(PREFIX), F.substring("text", F.lit(1), F.col("prefix_chars").cast("int")))
    middle = F.concat(
        F.lit(MIDDLE), F.substring("text", (F.col("prefix_chars") + 1).cast("int"), F.col("middle_chars").cast("int"))
    )
    suffix = F.concat(F.lit(SUFFIX), F.substring("text", (ends + 1).cast("int"), rest))
    output = (
        F.when(F.col("form") == "plain", F.col("text"))
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
        .otherwise(F.concat(prefix, suffix, middle))
    )
    parts = [F.when(F.col("form") != "plain", F.col(c)).alias(c) for c in ("prefix_chars", "middle_chars")]
    return formed.select("doc_id", "n", "form", *parts, output.alias("output"))


def original(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""
    parts = F.split(output, _MARKERS, -1)
    return (
        F.when(form == "plain", output)
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(F.concat(parts[1], parts[3], parts[2]))
    )


def document_fill_in_middle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document cut at two line ends, with digests of the new text and of the one rebuilt from it."""
    made = fill_in_middle(read_table(spark, base_dir, "documents"))
    restored = original(F.col("output"), F.col("form"))
    digests = [F.sha2(c, 256).alias(name) for c, name in ((F.col("output"), "output_sha256"), (restored, "restored_sha256"))]
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
