"""Token-id files with a minimal perfect hash index from document keys to their ids."""

from __future__ import annotations

import io
import os
import uuid
import zlib
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickpulse.llm.files import open_folder, written_once
from clickpulse.session import scratch_path
from clickpulse.sources.tables import read_table

#: Keys in a part of the index, about; a part is built and looked up in memory.
PART_KEYS = 200_000
#: Words whose ids a worker remembers; the common ones come first.
REMEMBERED = 1_000_000
SLOT = np.dtype([("check", "<u4"), ("shard", "<u4"), ("offset", "<u8"), ("n_tokens", "<u8")])


class TokenStore(NamedTuple):
    """A folder of id files and index parts; ``documents`` and ``shards`` say what lies where."""

    folder: str
    id_type: str
    parts: int
    documents: DataFrame
    shards: DataFrame


class UnevenSpace(Exception):
    """White space that can't be cut into words without changing ids."""


class Encoder:
    """Gives a byte-level tokenizer's ids for whole texts, remembering them for each word.

    Such a tokenizer always parts words at a single space, which begins the next
    word, and at a single line end. Texts with other white space before a word
    are given to it whole. Ids are packed into two bytes each if the vocabulary
    allows it, else into four, little-endian.
    """

    def __init__(self, tokenizer_file: str) -> None:
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        size = self.tokenizer.get_vocab_size()
        self.type = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        space = self.tokenizer.id_to_token(self.ids_of(" ")[0])
        self.spaced = np.array([(self.tokenizer.id_to_token(i) or "").startswith(space) for i in range(size)])
        self.words: dict[str, bytes] = {}
        self.line_end = self.pack(self.ids_of("\n"))

    def ids_of(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def pack(self, ids: list[int]) -> bytes:
        return np.array(ids, self.type).tobytes()

    def _learned(self, words: set[str]) -> dict[str, bytes]:
        """Ids of new words, each after a space; in one text, ids that begin with a space part them."""
        if any(not word or word[0].isspace() for word in words):
            raise UnevenSpace
        ids = np.array(self.ids_of(" " + " ".join(words)), self.type)
        packed, starts = ids.tobytes(), np.flatnonzero(self.spaced[ids]) * self.type.itemsize
        ends = [*starts[1:].tolist(), len(packed)]
        learned = {w: packed[a:b] for w, a, b in zip(words, starts.tolist(), ends, strict=True)}
        if len(self.words) < REMEMBERED:
            self.words |= learned
        return learned

    def _line(self, line: str) -> bytes:
        first, *later = line.split(" ")
        if not first or first[0].isspace():
            raise UnevenSpace
        found = list(map(self.words.get, later))
        if None in found:
            learned = self._learned({word for word, ids in zip(later, found, strict=True) if ids is None})
            found = [ids or learned[word] for word, ids in zip(later, found, strict=True)]
        key = "\n" + first
        if key not in self.words:
            ids = self.pack(self.ids_of(first))
            if len(self.words) >= REMEMBERED:
                return ids + b"".join(found)
            self.words[key] = ids
        return self.words[key] + b"".join(found)

    def encode(self, text: str) -> bytes:
        """The packed ids of a text."""
        try:
            return self.line_end.join([self._line(line) for line in text.split("\n")])
        except UnevenSpace:
            return self.pack(self.ids_of(text))


@cache
def _encoder(tokenizer_file: str) -> Encoder:
    """One encoder per worker process, so that tasks share what it remembers."""
    return Encoder(tokenizer_file)


def _mixed(ids: np.ndarray, copies: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of each key, another one for each seed."""
    with np.errstate(over="ignore"):
        x = copies.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed * 0xD1342543DE82EF95 % 2**64)
        for value in (ids.astype(np.uint64), np.uint64(0)):
            x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9) + value
            x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Maps ``n`` known keys to the slots 0 to n - 1 in constant time, a few bits a key.

    On each level a key claims one of twice as many places as keys are left. Keys
    alone on their place stay there; the others go on to the next level. A key's
    slot is the number of places taken before its own.
    """

    def __init__(self, levels: list[np.ndarray]) -> None:
        self.levels = levels

    @classmethod
    def of(cls, ids: np.ndarray, copies: np.ndarray) -> PerfectHash:
        levels = []
        while len(ids):
            size = 2 * len(ids) + 1
            place = (_mixed(ids, copies, len(levels)) % np.uint64(size)).astype(np.int64)
            taken = np.bincount(place, minlength=size) == 1
            levels.append(taken)
            ids, copies = ids[~taken[place]], copies[~taken[place]]
        return cls(levels)

    def slots(self, ids: np.ndarray, copies: np.ndarray) -> np.ndarray:
        """The slot of each key; of unknown keys -1 or any slot."""
        found, left, before = np.full(len(ids), -1), np.arange(len(ids)), 0
        for level, taken in enumerate(self.levels):
            place = (_mixed(ids[left], copies[left], level) % np.uint64(len(taken))).astype(np.int64)
            here = taken[place]
            found[left[here]] = before + np.cumsum(taken)[place[here]] - 1
            left, before = left[~here], before + int(taken.sum())
        return found


def _write_shards(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Write one id file per range of ``doc_id``; returns where each document lies in which."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(tokenizer_file)
        end, width = encoder.pack([end_id]), encoder.type.itemsize
        store, path = open_folder(folder)
        store.create_dir(path, recursive=True)
        name, offset, key = f"{uuid.uuid4().hex}.ids", 0, (object(), 0)
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                rows = []
                for doc_id, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                    ids = encoder.encode(text) + end if text else end
                    key = (doc_id, key[1] + 1 if doc_id == key[0] else 0)
                    out.write(ids)
                    rows.append((*key, name, offset, len(ids) // width))
                    offset += len(ids) // width
                yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], schema=schema)

    names = ["doc_id", "copy", "file", "offset", "n_tokens"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
    schema = pa.schema(list(zip(names, types, strict=True)))
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    found = ordered.mapInArrow(run, "doc_id long, copy long, file string, offset long, n_tokens long")
    return written_once(docs.sparkSession, found, "token-documents")


def _keyed(rows: DataFrame, parts: int) -> DataFrame:
    """Rows with their exact key, a null ``doc_id`` counting below zero, and its part of the index."""
    return rows.select(
        "*",
        F.coalesce("doc_id", F.lit(0)).alias("key"),
        F.when(F.col("doc_id").isNull(), -1 - F.col("copy")).otherwise(F.col("copy")).alias("key_copy"),
        F.pmod(F.xxhash64("doc_id", "copy"), F.lit(parts)).alias("part"),
    )


def _named(rows: DataFrame, *columns: str) -> DataFrame:
    """Rows under their ``doc_id`` and ``copy`` again."""
    unnamed = F.col("key_copy") < 0
    return rows.select(
        F.when(~unnamed, F.col("key")).alias("doc_id"),
        F.when(unnamed, -1 - F.col("key_copy")).otherwise(F.col("key_copy")).alias("copy"),
        *columns,
    )


def write_token_store(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 2) -> TokenStore:
    """Encode ``(doc_id, text)`` into id files in ascending ``doc_id`` order, and index them.

    Each text is followed by ``end_id``; null and empty texts are just that. A
    key is a ``doc_id`` with a ``copy`` number, counting rows that share the id
    from 0 in the order of their texts. The index comes in parts by hash of the
    key; each holds a minimal perfect hash and, per slot, a fingerprint of the
    key and the shard, offset and length of its ids.
    """
    documents = _write_shards(docs, folder, tokenizer_file, end_id)
    order = Window.orderBy(F.col("least").asc_nulls_first())
    shards = (
        documents.groupBy("file")
        .agg(F.min(F.struct(F.col("doc_id"))).alias("least"), F.sum("n_tokens").alias("ids"))
        .withColumn("shard", F.row_number().over(order) - 1)
        .withColumn("before", F.sum("ids").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("ids"))
        .select("shard", "file", "before", "ids")
    )
    shards = written_once(docs.sparkSession, shards, "token-shards")
    parts = documents.count() // PART_KEYS + 1

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        ids, copies = rows["key"].to_numpy(), rows["key_copy"].to_numpy()
        places = PerfectHash.of(ids, copies)
        slots = np.zeros(len(rows), SLOT)
        at = places.slots(ids, copies)
        slots["check"][at] = _mixed(ids, copies, -1) >> np.uint64(32)
        for name in ("shard", "offset", "n_tokens"):
            slots[name][at] = rows[name]
        sizes, bits = [len(x) for x in places.levels], np.packbits(np.concatenate(places.levels))
        store, path = open_folder(folder)
        np.savez(packed := io.BytesIO(), sizes=sizes, bits=bits, slots=slots)
        part = int(rows["part"].iloc[0])
        with store.open_output_stream(f"{path}/{part}.index") as out:
            out.write(packed.getvalue())
        return pd.DataFrame({"part": [part]})

    keyed = _keyed(documents.join(F.broadcast(shards.select("file", "shard")), "file"), parts)
    written_once(docs.sparkSession, keyed.groupBy("part").applyInPandas(build, "part long"), "token-index")
    return TokenStore(folder, _encoder(tokenizer_file).type.str, parts, documents, shards)


def locate(store: TokenStore, keys: DataFrame) -> DataFrame:
    """``keys`` of ``(doc_id, copy)`` with ``shard``, ``offset`` and ``n_tokens``, looked up in the index.

    Keys that the store doesn't hold are left out, but for one in four billion
    whose fingerprint is that of another key.
    """
    folder = store.folder

    def look_up(rows: pd.DataFrame) -> pd.DataFrame:
        files, path = open_folder(folder)
        with files.open_input_file(f"{path}/{rows['part'].iloc[0]}.index") as file:
            index = np.load(io.BytesIO(file.read()))
        bits = np.unpackbits(index["bits"], count=int(index["sizes"].sum())).astype(bool)
        places = PerfectHash(np.split(bits, np.cumsum(index["sizes"])[:-1]))
        ids, copies, slots = rows["key"].to_numpy(), rows["key_copy"].to_numpy(), index["slots"]
        at = places.slots(ids, copies)
        known = (at >= 0) & (slots["check"][at] == _mixed(ids, copies, -1) >> np.uint64(32))
        found = slots[at[known]]
        columns = {name: found[name].astype(np.int64) for name in ("shard", "offset", "n_tokens")}
        return rows.loc[known, ["key", "key_copy"]].assign(**columns)

    keyed = _keyed(keys.select("doc_id", "copy"), store.parts).drop("doc_id", "copy")
    schema = "key long, key_copy long, shard long, offset long, n_tokens long"
    return _named(keyed.groupBy("part").applyInPandas(look_up, schema), "shard", "offset", "n_tokens")


def checksums(store: TokenStore, places: DataFrame) -> DataFrame:
    """Each located document's ids read from its file: first id's number, count and CRC-32.

    The checksum is that of the ids as little-endian unsigned 32-bit integers.
    """
    folder, stored = store.folder, np.dtype(store.id_type)

    def read(rows: pd.DataFrame) -> pd.DataFrame:
        files, path = open_folder(folder)
        rows, found = rows.sort_values("offset"), []
        with files.open_input_file(f"{path}/{rows['file'].iloc[0]}") as file:
            for offset, n in zip(rows["offset"], rows["n_tokens"], strict=True):
                file.seek(stored.itemsize * offset)
                ids = np.frombuffer(file.read(stored.itemsize * n), stored)
                found.append(zlib.crc32(ids.astype("<u4").tobytes()))
        start = rows["before"] + rows["offset"]
        return rows[["key", "key_copy", "n_tokens"]].assign(start=start, ids_crc32=found)

    placed = _keyed(places, store.parts).drop("doc_id", "copy")
    placed = placed.join(F.broadcast(store.shards.select("shard", "file", "before")), "shard")
    schema = "key long, key_copy long, n_tokens long, start long, ids_crc32 long"
    found = _named(placed.groupBy("file").applyInPandas(read, schema), "start", "n_tokens", "ids_crc32")
    return found.select("doc_id", "start", "n_tokens", "ids_crc32")


def stored_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Encode documents into a new store and list what it holds, found by key and read back.

    The tokenizer defaults to the byte-level one in the folder ``TOKENIZER_DIR``.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    store = write_token_store(docs, scratch_path(docs.sparkSession, "tokens"), tokenizer_file)
    return checksums(store, locate(store, store.documents))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids of all documents, written, indexed and read back."""
    return stored_documents(read_table(spark, base_dir, "documents"))
