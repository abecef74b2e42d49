"""Quality selection by importance resampling.

Two generative models over hashed words and word pairs are counted: one from
target texts, one from all raw texts.  A document's importance is the ratio of
its likelihoods under both.  Adding Gumbel noise to the log ratios and taking
the k largest draws k documents without replacement, in proportion to their
importance.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.stats import exact_quantiles
from tillroll.llm.batches import id_text, segment_sums, slices, utf8_texts
from tillroll.session import ensure_checkpoint_dir

#: Buckets for hashed n-grams.
BUCKETS = 1 << 14


def _buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs of the texts, and how many each text has."""
    words = [text.lower().split() for text in texts]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    codes = np.fromiter((zlib.crc32(w) for ws in words for w in ws), np.uint64, int(counts.sum()))
    # A word's second entry is the pair with the next word; a text's last word pairs with its end.
    following = np.append(codes[1:], np.uint64(0))
    following[np.cumsum(counts)[counts > 0] - 1] = 0
    pairs = (codes * np.uint64(0x9E3779B97F4A7C15) ^ following) * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed = np.stack([codes * np.uint64(0x9E3779B97F4A7C15), pairs], axis=1).ravel()
    return (mixed >> np.uint64(50)).astype(np.int64), 2 * counts


def fit_importance(
    docs: DataFrame,
    target_ids: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_docs: int = 50_000,
    smoothing: float = 0.5,
) -> np.ndarray:
    """Log ratio of target to raw probability for each bucket.

    The raw model counts all documents.  The target model counts those of
    ``target_ids`` (column ``doc_id``), at most ``target_docs`` of them: the ids
    with the smallest hashes.  Without target texts all ratios are 0.
    """
    targets = target_ids.select(F.col("doc_id").cast("long").alias("doc_id")).where("doc_id is not null").distinct()
    targets = targets.orderBy(F.xxhash64("doc_id"), "doc_id").limit(target_docs).withColumn("target", F.lit(True))
    marked = id_text(docs, id_col, text_col).join(F.broadcast(targets), "doc_id", "left")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for part in slices(batches):
            buckets, counts = _buckets(utf8_texts(part))
            chosen = np.array([bool(t) for t in part.column("target").to_pylist()])
            raw += np.bincount(buckets, minlength=BUCKETS)
            target += np.bincount(buckets[np.repeat(chosen, counts)], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(BUCKETS)), pa.array(raw), pa.array(target)], ["bucket", "raw", "target"]
        )

    totals = marked.mapInArrow(count, "bucket long, raw long, target long").groupBy("bucket")
    rows = totals.agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).collect()
    raw, target = np.full(BUCKETS, smoothing), np.full(BUCKETS, smoothing)
    for r in rows:
        raw[r["bucket"]] += r["raw"]
        target[r["bucket"]] += r["target"]
    if not any(r["target"] for r in rows):
        return np.zeros(BUCKETS)
    return np.log(target / target.sum()) - np.log(raw / raw.sum())


def resample(
    docs: DataFrame,
    log_ratios: np.ndarray,
    keep_share: float,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 42,
) -> DataFrame:
    """Draw ``keep_share`` of the documents by importance.

    Returns every document's ``doc_id``, ``log_weight`` (0 for null and empty
    texts), ``draw`` (the weight with its Gumbel noise, which depends on
    id and seed alone) and ``selected``.  Rows that repeat id and text share
    their fate.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            buckets, counts = _buckets(utf8_texts(part))
            weights = segment_sums(shared.value[buckets], counts)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(weights)], ["doc_id", "log_weight"])

    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / F.lit(float(1 << 53))
    drawn = (
        id_text(docs, id_col, text_col)
        .mapInArrow(weigh, "doc_id long, log_weight double")
        .withColumn("draw", F.col("log_weight") - F.log(-F.log(uniform)))
        .checkpoint()
    )
    rows = drawn.count()
    kept = round(keep_share * rows)
    if kept in (0, rows):
        return drawn.withColumn("selected", F.lit(kept > 0))
    # Halfway between the smallest draw that stays and the largest that goes.
    bound = exact_quantiles(drawn, [("bound", "draw", (rows - kept - 0.5) / (rows - 1))]).first()["bound"]
    return drawn.withColumn("selected", F.col("draw") > bound)
