"""Language identification by nearest TF-IDF centroids.

A text becomes a normalised vector of hashed three-byte n-grams, weighted by
inverse document frequency.  Each language has several centroids, found by
spherical k-means among its sample texts, so that prose, tables and shouting
can each have their own.  A text gets the language of the centroid with the
largest cosine, and is rejected if even that one is far.  Short texts share few
n-grams with any centroid, so how far is too far depends on a text's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.batches import id_text, slices

_SIZE = 1 << 14
#: Texts are grouped by the bit length of their number of distinct n-grams, from 0 to that of ``_SIZE``.
_LENGTHS = _SIZE.bit_length() + 1
#: Held-out texts that a length group needs for a bound of its own.
_GROUP_TEXTS = 20
#: Numbers of parts in which the ids of a language are ranked, one after the other.
_RANKED_PARTS = (256, 16, 1)
#: ASCII characters that are no letters separate words.
_LETTERS = {b: " " for b in range(128) if not chr(b).isalpha()}


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed three-byte n-grams of a text's lower-cased words, and their damped counts."""
    words = f" {' '.join(text.lower().translate(_LETTERS).split())} ".encode()
    b = np.frombuffer(words, np.uint8).astype(np.uint32)
    if len(b) < 3:
        return np.empty(0, np.int64), np.empty(0)
    code = ((b[:-2] << 16) | (b[1:-1] << 8) | b[2:]) * np.uint32(2654435761)
    counts = np.bincount(code >> np.uint32(18), minlength=_SIZE)
    at = np.flatnonzero(counts)
    return at, 1 + np.log(counts[at])


def _has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    """Centroids as columns of ``weights``, already multiplied by ``idf``.

    ``least`` has a row per centroid: the cosine a text must exceed, by length group.
    """

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    least: np.ndarray

    def classify(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine to its nearest centroid from 0 to 1, and whether the text is rejected."""
        if not self.languages or not _has_letter(text):
            return "und", 0.0, True
        at, tf = ngram_counts(text)
        norm = np.linalg.norm(tf * self.idf[at])
        cosines = tf @ self.weights[at] / norm if norm else np.zeros(len(self.languages))
        best = int(np.argmax(cosines))
        score = float(min(1.0, max(0.0, cosines[best])))
        return self.languages[best], score, score <= self.least[best, len(at).bit_length()]


def _normalise(vectors: np.ndarray, rows: int = 64) -> None:
    """Give every row unit length in place, a few rows at a time: a norm copies what it measures."""
    for start in range(0, len(vectors), rows):
        part = vectors[start : start + rows]
        part /= np.maximum(np.linalg.norm(part, axis=1, keepdims=True), 1e-12)


def _clusters(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Unit centroids by spherical k-means from evenly spaced starts.  The vectors are never copied."""
    centres = vectors[np.unique(np.linspace(0, len(vectors) - 1, k).astype(int))]
    for _ in range(rounds):
        near = np.argmax(vectors @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        for c, vector in zip(near, vectors):
            sums[c] += vector
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 0, sums / np.maximum(size, 1e-12), centres)
    return centres


def _held_out_cosines(vectors: np.ndarray, k: int) -> np.ndarray:
    """Each row's cosine to the nearest centroid learned from the other half of the rows."""
    cosines = np.zeros(len(vectors))
    if len(vectors) > 1:
        for half in (0, 1):
            cosines[half::2] = (vectors[half::2] @ _clusters(vectors[1 - half :: 2], k).T).max(axis=1)
    return cosines


def _least_cosines(lengths: np.ndarray, cosines: np.ndarray, quantile: float) -> np.ndarray:
    """A low quantile of the cosines for every length group.

    Groups with few texts are joined to the next shorter ones.  Below the shortest
    group with enough texts the cosine falls with the root of the length, as
    it does for texts that are drawn from the same words.
    """
    groups = np.array([int(n).bit_length() for n in lengths])
    least = np.full(_LENGTHS, np.nan)
    top = _LENGTHS
    for group in range(_LENGTHS - 1, -1, -1):
        inside = (groups >= group) & (groups < top)
        if inside.sum() >= _GROUP_TEXTS:
            least[group:top] = np.quantile(cosines[inside], quantile)
            top = group
    if top == _LENGTHS:
        return np.full(_LENGTHS, cosines.min(initial=1.0))
    least[:top] = least[top] * 0.5 ** ((top - np.arange(top)) / 2)
    return least


def fit_languages(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    per_language: int = 1200,
    centroids: int = 4,
    quantile: float = 0.02,
    slack: float = 0.7,
) -> LanguageModel:
    """Learn centroids from a sample of ``per_language`` texts of every labelled language.

    The sample is repeatable: the texts whose ids have the smallest hashes.  A
    text is later rejected if its cosine is at most ``slack`` times the
    ``quantile`` of the cosines that sample texts of similar length, held out of
    the centroids, have in the nearest centroid's language.  Rows without text,
    letters or language are not learned from.
    """
    named = labelled.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    ).where("lang is not null and text is not null")
    # Ids are picked without their texts, in ever fewer parts by hash, so that no task ranks all ids of a language.
    ids = named.select("doc_id", "lang", F.xxhash64("doc_id").alias("hash"))
    for parts in _RANKED_PARTS:
        order = Window.partitionBy("lang", F.pmod("hash", F.lit(parts))).orderBy("hash", "doc_id")
        ids = ids.withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language)
    picked = named.join(F.broadcast(ids.select("doc_id").distinct()), "doc_id")

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = [
                (lang, doc_id, *ngram_counts(text))
                for lang, doc_id, text in zip(*(part.column(c).to_pylist() for c in ("lang", "doc_id", "text")))
                if _has_letter(text)
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([r[0] for r in rows], pa.string()),
                    pa.array([r[1] for r in rows], pa.int64()),
                    pa.array([r[2].tolist() for r in rows], pa.list_(pa.int32())),
                    pa.array([r[3].tolist() for r in rows], pa.list_(pa.float32())),
                ],
                ["lang", "doc_id", "at", "tf"],
            )

    schema = "lang string, doc_id long, at array<int>, tf array<float>"
    sample = picked.select("doc_id", "text", "lang").mapInArrow(vectors, schema).persist()
    try:
        total = sample.count()
        idf = np.full(_SIZE, 1 + np.log(1 + total), np.float32)
        for at, n in sample.select(F.explode("at").alias("at")).groupBy("at").count().collect():
            idf[at] = np.log((1 + total) / (1 + n)) + 1

        def cluster(rows: pd.DataFrame) -> pd.DataFrame:
            # From short to long texts, so that the starts differ in length.
            rows = rows.assign(n=rows["at"].map(len)).sort_values(["n", "doc_id"])
            dense = np.zeros((len(rows), _SIZE), np.float32)
            for i, (at, tf) in enumerate(zip(rows["at"], rows["tf"])):
                dense[i, at] = tf * idf[at]
            _normalise(dense)
            centres = _clusters(dense, centroids)
            # Copies of a text would vouch for each other.
            once = np.flatnonzero(~pd.Series([at.tobytes() + tf.tobytes() for at, tf in zip(rows["at"], rows["tf"])]).duplicated())
            for place, row in enumerate(once):
                dense[place] = dense[row]
            least = slack * _least_cosines(rows["n"].to_numpy()[once], _held_out_cosines(dense[: len(once)], centroids), quantile)
            return pd.DataFrame({"lang": rows["lang"].iloc[0], "centre": list(centres), "least": [least] * len(centres)})

        found = (
            sample.groupBy("lang").applyInPandas(cluster, "lang string, centre array<float>, least array<double>").collect()
        )
    finally:
        sample.unpersist()
    found.sort(key=lambda r: (r["lang"], r["centre"]))
    weights = np.array([r["centre"] for r in found], np.float32).reshape(-1, _SIZE).T * idf[:, None]
    return LanguageModel([r["lang"] for r in found], idf, weights, np.array([r["least"] for r in found]).reshape(-1, _LENGTHS))


def identify_languages(
    docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``rejected`` for every whole text.

    ``lang_pred`` is ``und`` for null texts and texts without letters, which are
    always rejected.  Equal cosines go to the language first in the alphabet.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def classified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = [shared.value.classify(t) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array([r[0] for r in rows], pa.string()),
                    pa.array([r[1] for r in rows], pa.float64()),
                    pa.array([bool(r[2]) for r in rows], pa.bool_()),
                ],
                ["doc_id", "lang_pred", "score", "rejected"],
            )

    return id_text(docs, id_col, text_col).mapInArrow(
        classified, "doc_id long, lang_pred string, score double, rejected boolean"
    )
