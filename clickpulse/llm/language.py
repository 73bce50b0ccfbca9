"""Language identification by the nearest of several TF-IDF centroids per language."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.sources.tables import read_table

#: Hash cells for the byte pairs and triples that texts are described by.
CELLS = 4096
UNKNOWN = "und"


class Centroids(NamedTuple):
    """Unit vectors with the language of each, the cells' IDF and the least cosine accepted."""

    languages: list[str]
    vectors: np.ndarray
    idf: np.ndarray
    floor: np.ndarray


def _letters(text: Column) -> Column:
    """A text in lower case with everything between letters as one space."""
    return F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\p{L}\p{M}]+", " "))


def _counts(text: str) -> np.ndarray:
    """How often each hash cell of byte pairs and triples occurs in a text."""
    found = np.zeros(CELLS, np.float32)
    raw = np.frombuffer(f" {text.strip()} ".encode("utf-8", "replace"), np.uint8)
    for at in range(0, len(raw), 1 << 20):
        part = raw[at : at + (1 << 20) + 2].astype(np.uint32)
        pairs = part[:-1] * 251 + part[1:]
        triples = pairs[:-1] * 509 + part[2:]
        for grams in (pairs, triples):
            found += np.bincount((grams * np.uint32(2654435761)) >> np.uint32(20), minlength=CELLS)
    return found


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _clusters(rows: np.ndarray, n: int, rounds: int = 10) -> np.ndarray:
    """Centres of up to ``n`` clusters of unit vectors by cosine, from evenly spaced starts.

    Clusters of under a tenth of the rows are left out: they gather mislabelled texts.
    """
    centres = rows[np.linspace(0, len(rows) - 1, min(n, len(rows))).astype(int)]
    for _ in range(rounds):
        own = (rows @ centres.T).argmax(axis=1)
        centres = _unit(np.array([rows[own == k].sum(axis=0) for k in np.unique(own)]))
    size = np.bincount((rows @ centres.T).argmax(axis=1), minlength=len(centres))
    return centres[size >= len(rows) / 10]


def train_centroids(labelled: DataFrame, per_language: int = 300, clusters: int = 4) -> Centroids:
    """Fit centroids on at most ``per_language`` texts of each language in ``(doc_id, text, lang)``.

    The texts are those with the least hash of ``doc_id``, so reruns agree; rows
    without language or letters are left out. Their ids are
    broadcast, and only their fixed-size counts reach the driver: both are bounded
    by ``per_language`` times the number of languages. A language's floor is half the cosine that nearly all its texts reach.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    usable = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    chosen = (
        usable.select("doc_id", "lang").withColumn("n", F.row_number().over(order)).filter(F.col("n") <= per_language)
    )
    weighed = F.pandas_udf(lambda texts: texts.map(lambda t: np.log1p(_counts(t)).astype(np.float16).tobytes()), "binary")
    rows = (
        usable.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi")
        .select("doc_id", "lang", weighed(_letters(F.col("text"))).alias("weights"))
        .toPandas()
        .sort_values("doc_id")
    )
    if rows.empty:
        return Centroids([], np.zeros((0, CELLS), np.float32), np.ones(CELLS, np.float32), np.zeros(0, np.float32))
    vectors = np.frombuffer(b"".join(rows["weights"]), np.float16).reshape(-1, CELLS).astype(np.float32)
    idf = np.log((1 + len(rows)) / (1 + (vectors > 0).sum(axis=0))).astype(np.float32) + 1
    vectors = _unit(vectors * idf)
    languages, centres, floors = [], [], []
    for language in sorted(rows["lang"].unique()):
        own = vectors[(rows["lang"] == language).to_numpy()]
        found = _clusters(own, clusters)
        languages += [language] * len(found)
        centres.append(found)
        floors += [float(np.quantile((own @ found.T).max(axis=1), 0.01)) / 2] * len(found)
    return Centroids(languages, np.concatenate(centres).astype(np.float32), idf, np.array(floors, np.float32))


def language_of(text: Column, model: Centroids) -> Column:
    """The fields ``lang``, ``score`` and ``accepted`` for a text.

    A text gets the language of the centroid nearest by cosine, which is the
    score; ``accepted`` is false when even that lies under the language's floor.
    Null texts and texts without a letter are ``und`` with score 0, and not
    accepted; nor is any text if the model knows no language.
    """

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for texts in batches:
            picked, scores = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            for at, text in enumerate(texts):
                if text.strip() and model.languages:
                    vector = np.log1p(_counts(text)) * model.idf
                    near = model.vectors @ (vector / np.linalg.norm(vector))
                    picked[at], scores[at] = near.argmax(), near.max()
            accepted = scores > np.append(model.floor, 1.0)[picked]
            yield pd.DataFrame({"lang": names[picked], "score": scores.clip(0, 1), "accepted": accepted})

    # Marks without any letter are no text.
    letters = F.when(text.rlike(r"\p{L}"), _letters(text)).otherwise("")
    return F.pandas_udf(run, "lang string, score double, accepted boolean")(letters)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a quarter of all, by checksum of the id."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(4)) == 2


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the three quarters not held out."""
    docs = read_table(spark, base_dir, "documents")
    model = train_centroids(docs.filter(~held_out()))
    named = docs.select("doc_id", language_of(F.col("text"), model).alias("found"))
    return named.select(
        "doc_id", held_out().alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted"
    )
