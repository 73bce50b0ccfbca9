"""Spelling variants in a corpus: words one edit apart, led to the form that is used far more often.

Every edit of every word is tried against Bloom filters of the vocabulary, which
fit into memory whatever its size. Only edits that pass, nearly all of them words,
are joined with the vocabulary itself.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.files import written_once
from clickpulse.session import cut_lineage
from clickpulse.sources.tables import read_table

#: Letters of a word are A-Z, a-z and U+00C0 to U+00FF, so that each fits into one Latin-1 byte; A-Z are lower-cased.
LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint8)
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b in set(LETTERS.tolist()) else 32 for b in range(256))
#: Longer words share the filter of this length.
LONGEST = 32
#: Words that a block of 512 bits is meant for.
PER_BLOCK = 20
#: Blocks of all filters together, 32 MB. A larger vocabulary lets more edits through to the join, but loses none.
MOST_BLOCKS = 1 << 19
#: Words whose edits one task tries.
PER_TASK = 5_000

_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BACK = np.uint64(pow(_BASE, -1, 1 << 64))
_LANES = np.array([0x47B6137B, 0x44974D91, 0x8824AD5B, 0xA2B7289D, 0x705495C7, 0x2DF1424B, 0x9EFC4947, 0x5C6BFB31], np.uint64)


def _with_slip(start: int, word: bytes, one_in: int) -> bytes:
    """``word``, or what is left after a slip of the pen, which hits one in ``one_in`` by a checksum begun with ``start``."""
    h = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), start)
    at = h % len(word)
    return word if h % one_in else word[:at] + word[at + 1 :]


def word_counts(docs: DataFrame, shortest: int, slips_one_in: int | None = None) -> DataFrame:
    """``(word, n)``: how often each word of at least ``shortest`` letters occurs in the texts.

    With ``slips_one_in``, that share of the words of a document loses a letter
    first, the same ones in every run.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: Counter[bytes] = Counter()
            for doc_id, text in batch.itertuples(index=False):
                start = zlib.crc32(f"{doc_id}:".encode())
                words = Counter((text or "").encode("latin-1", "replace").translate(_TO_WORDS).split())
                for word, n in words.items():
                    if len(word) >= shortest:
                        found[_with_slip(start, word, slips_one_in) if slips_one_in else word] += n
            rows = [(word.decode("latin-1"), n) for word, n in found.items() if len(word) >= shortest]
            yield pd.DataFrame(rows, columns=["word", "n"])

    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc_id")
    return docs.select(doc_id, "text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _by_length(words: pd.Series) -> Iterator[np.ndarray]:
    """The words as one matrix of letters for each length, at most 4096 words at a time."""
    for length, same in words.groupby(words.str.len()):
        letters = np.frombuffer("".join(same).encode("latin-1"), np.uint8).reshape(-1, length)
        yield from (letters[at : at + 4096] for at in range(0, len(letters), 4096))


def _weighted(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each letter's part in its word's hash, which is their sum, and the weights of the places."""
    weights = np.multiply.accumulate(np.full(letters.shape[1], _BASE, np.uint64))
    return _VALUES[letters] * weights, weights


class WordFilter:
    """Blocked Bloom filters over a vocabulary, one for each word length.

    A word sets eight bits in one block of 512, one in each 64-bit lane.
    """

    def __init__(self, words_of_length: dict[int, int]) -> None:
        total = sum(words_of_length.values())
        share = min(1.0, MOST_BLOCKS * PER_BLOCK / max(1, total))
        self.first, self.size, blocks = {}, {}, 0
        for length, words in sorted(words_of_length.items()):
            self.first[length], self.size[length] = blocks, max(1, int(words * share) // PER_BLOCK)
            blocks += self.size[length]
        self.bits = np.zeros((blocks, len(_LANES)), np.uint64)

    def places(self, sums: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The block of each word, given its hash, and a second hash that picks the bits."""
        length = min(length, LONGEST)
        mixed = (sums ^ (sums >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(29)
        block = (mixed >> np.uint64(32)) * np.uint64(self.size[length]) >> np.uint64(32)
        return block.astype(np.int64) + self.first[length], mixed & np.uint64(0xFFFFFFFF)

    @staticmethod
    def bit(picks: np.ndarray, lane: int) -> np.ndarray:
        return np.uint64(1) << ((picks * _LANES[lane] & np.uint64(0xFFFFFFFF)) >> np.uint64(26))

    def passing(self, sums: np.ndarray, length: int) -> np.ndarray:
        """Places in ``sums`` whose word may be in the vocabulary."""
        if min(length, LONGEST) not in self.size:
            return np.zeros(0, np.int64)
        block, picks = self.places(sums, length)
        left = np.arange(len(sums))
        for lane in range(len(_LANES)):
            left = left[self.bits[block[left], lane] & self.bit(picks[left], lane) != 0]
        return left


def vocabulary_filter(words: DataFrame) -> WordFilter:
    """The filters of a table of distinct words; tasks set the bits, and the driver receives the merged blocks."""
    lengths = words.groupBy(F.least(F.length("word"), F.lit(LONGEST)).alias("length")).count().collect()
    made = WordFilter({r["length"]: r["count"] for r in lengths})
    lanes = [f"lane{i}" for i in range(len(_LANES))]

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for letters in _by_length(batch["word"]):
                block, picks = made.places(_weighted(letters)[0].sum(axis=1), letters.shape[1])
                bits = {name: made.bit(picks, i).view(np.int64) for i, name in enumerate(lanes)}
                yield pd.DataFrame({"block": block, **bits})

    marked = words.select("word").mapInPandas(mark, "block long, " + ", ".join(f"{lane} long" for lane in lanes))
    blocks = marked.groupBy("block").agg(*[F.bit_or(lane).alias(lane) for lane in lanes]).toPandas()
    made.bits[blocks["block"].to_numpy()] = blocks[lanes].to_numpy(np.int64).view(np.uint64)
    return made


def _edits(letters: np.ndarray, known: WordFilter) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``letters`` with an edit of theirs that may be a word: one letter less, or a later one in its place.

    Of two words one edit apart, exactly one has the other among these, once.
    """
    length = letters.shape[1]
    parts, weights = _weighted(letters)
    total = parts.sum(axis=1)
    after = total[:, None] - np.cumsum(parts, axis=1)
    for at in range(length):
        last_of_run = np.flatnonzero(letters[:, at] != letters[:, at + 1]) if at + 1 < length else np.arange(len(letters))
        shorter = total - parts[:, at] - after[:, at] + after[:, at] * _BACK
        rows = last_of_run[known.passing(shorter[last_of_run], length - 1)]
        yield rows, np.delete(letters[rows], at, axis=1)
        row, letter = np.nonzero(LETTERS[None, :] > letters[:, at, None])
        swapped = (total - parts[:, at])[row] + _VALUES[LETTERS[letter]] * weights[at]
        found = known.passing(swapped, length)
        edited = letters[row[found]]
        edited[:, at] = LETTERS[letter[found]]
        yield row[found], edited


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``(word, n, near, near_n)`` of words of the table ``(word, n)`` one edit apart, each in both directions."""
    spark = words.sparkSession
    known = spark.sparkContext.broadcast(vocabulary_filter(words))

    def tried(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = batch.set_index("word")["n"]
            for letters in _by_length(batch["word"]):
                own = np.array([row.tobytes().decode("latin-1") for row in letters], object)
                for rows, edited in _edits(letters, known.value):
                    if len(rows):
                        near = [row.tobytes().decode("latin-1") for row in edited]
                        yield pd.DataFrame({"word": own[rows], "n": counts[own[rows]].to_numpy(), "near": near})

    tasks = words.count() // PER_TASK + 1
    passed = words.select("word", "n").repartition(tasks).mapInPandas(tried, "word string, n long, near string")
    pairs = passed.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    back = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select(F.inline(F.array(F.struct("word", "n", "near", "near_n"), back)))


def _last_forms(forms: DataFrame, steps: int) -> DataFrame:
    """``(word, root)``: where following ``(word, form)`` ends, for chains of at most ``steps``."""
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(ceil(log(max(1, steps), 2))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = cut_lineage(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return roots


def spelling_variants(
    docs: DataFrame, shortest: int = 6, least: int = 5, ratio: int = 5, slips_one_in: int | None = None
) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of the texts used ``least`` times or more.

    Words have at least ``shortest`` letters. Two are near if one letter inserted,
    deleted or replaced makes one the other; ``n_near`` counts a word's near
    ones. Its ``form`` is the most frequent of these, ties going to the first in
    code-point order, if that is at least ``ratio`` times (above 1) as frequent
    as the word itself. ``root`` is where following forms leads, or the word.

    Null and empty texts have no words; repeated rows count each time; an empty
    table gives an empty result; other columns are ignored.
    """
    counted = word_counts(docs, shortest, slips_one_in).filter(F.col("n") >= least)
    words = written_once(docs.sparkSession, counted, "vocabulary")
    best = F.min(F.struct(-F.col("near_n"), "near", "near_n")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    joined = words.join(near, "word", "left").withColumn("leads", F.col("best.near_n") >= ratio * F.col("n"))
    found = written_once(docs.sparkSession, joined.select(
        "word",
        F.when(F.col("leads"), F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(F.col("leads"), F.col("best.near_n")).alias("form_n"),
    ), "word-forms")
    most = words.agg(F.max("n")).first()[0] or least
    roots = _last_forms(found.filter("form is not null"), int(log(most / least, ratio)) + 1)
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def document_spellings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of the documents with their spelling variants; one use in 199 is misspelt on purpose first."""
    return spelling_variants(read_table(spark, base_dir, "documents"), slips_one_in=199)
