"""Text scores from a deleted-interpolation bigram model.

The probability of a word after another is a mixture of three estimates: its
relative frequency after that word, its relative frequency anywhere, and an even
share for every word.  The mixture weights depend on how often the preceding
word was seen, and are learned by expectation-maximisation on held-out counts:
each training text in turn is taken out of the counts that predict it.

Counting is exact over the whole corpus.  Texts are dealt to blocks; each block
sends its distinct words and word pairs, as steps between sorted hashes, to the part of the
hash range that adds them up, and gets their totals back.  So a word that stands
in every text is sent once per block, and no vocabulary is held in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import segment_sums, slices
from tillroll.session import work_path

_START, _END = (np.uint64(xxhash.xxh64_intdigest(mark)) for mark in (b" ", b""))
#: Steps per doubling in which held-out counts are grouped before the weights are learned.
_STEPS = 4
#: More than the steps of any 64-bit count, so that three small numbers fit in one.
_MOST_STEPS = 64 * _STEPS
#: Words whose probabilities are computed at once.
_WORDS = 500_000


def _sequences(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words with an end after each text, of each word with the one before, and the texts' lengths."""
    digest = xxhash.xxh64_intdigest
    codes, lengths = [], np.empty(len(texts), np.int64)
    for i, text in enumerate(texts):
        words = (text or "").encode().lower().split()
        lengths[i] = len(words) + 1
        codes.append(np.fromiter(map(digest, words), np.uint64, len(words)))
        codes.append(np.array([_END]))
    word = np.concatenate(codes) if codes else np.empty(0, np.uint64)
    before = np.concatenate([[_START], word[:-1]]).astype(np.uint64)[: len(word)]
    before[(np.cumsum(lengths) - lengths)] = _START
    pair = (before * np.uint64(0x9E3779B97F4A7C15) ^ word) * np.uint64(0xC2B2AE3D27D4EB4F)
    return word, pair ^ (pair >> np.uint64(31)), lengths


def sorted_places(codes: np.ndarray) -> np.ndarray:
    """Places of hashes in ascending order; equal ones stay in reading order.

    A place takes over the last bits of its hash, so that plain numbers are
    sorted, which is several times as fast.  Should two hashes differ in
    those bits alone, they are sorted whole.
    """
    bits = np.uint64(len(codes).bit_length())
    marked = np.sort(codes >> bits << bits | np.arange(len(codes), dtype=np.uint64))
    places = (marked & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    found = codes[places]
    return np.argsort(codes, kind="stable") if (found[1:] < found[:-1]).any() else places


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where a run of equal rows starts."""
    changes = np.zeros(len(columns[0]), bool)
    changes[:1] = True
    for column in columns:
        changes[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changes)


def _pack(values: np.ndarray) -> bytes:
    """64-bit values with their first bytes together, then their second bytes and so on, which compresses well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(kind).ravel()


def _cuts(keys: np.ndarray, parts: int) -> np.ndarray:
    """Where each part of the hash range begins among sorted keys."""
    return np.append(np.searchsorted(keys, np.array([i * 2**64 // parts for i in range(parts)], np.uint64)), len(keys))


def _count_block(texts: pa.Table, parts: int) -> pa.Table:
    """A block's distinct words (order 1) and pairs (order 2) with their counts in training texts."""
    word, pair, lengths = _sequences(texts.column("text").to_pylist())
    training = np.repeat(texts.column("training").to_numpy(), lengths)
    rows = []
    for order, codes in ((1, word), (2, pair)):
        places = sorted_places(codes)
        starts = _starts(codes[places])
        keys, counts = codes[places[starts]], np.add.reduceat(training[places], starts, dtype=np.uint32)
        cuts = _cuts(keys, parts)
        rows += [
            (part, order, _pack(np.diff(keys[a:b], prepend=np.uint64(0))), counts[a:b].tobytes())
            for part, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]))
            if b > a
        ]
    part, order, keys, counts = zip(*rows)
    block = pa.array([texts.column("block")[0].as_py()] * len(rows), pa.int64())
    return pa.table(
        {"part": pa.array(part, pa.int64()), "word_order": pa.array(order, pa.int32()), "block": block, "keys": keys, "counts": counts}
    )


def _add_up(sent: pa.Table) -> pa.Table:
    """Replace each block's counts in one part of the hash range by the totals of all blocks."""
    keys = [np.cumsum(_unpack(k, np.uint64)) for k in sent.column("keys").to_pylist()]
    counts = np.concatenate([np.frombuffer(c, np.uint32) for c in sent.column("counts").to_pylist()])
    _, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(inverse, weights=counts).astype(np.int64)[inverse]
    ends = np.cumsum([len(k) for k in keys])
    back = [_pack(totals[end - len(k) : end]) for k, end in zip(keys, ends)]
    return sent.select(["block", "word_order", "part"]).append_column("totals", pa.array(back, pa.binary()))


def _totals_of_words(totals: np.ndarray, codes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The total of each word in reading order, with and without its occurrences in the same text.

    ``totals`` has one number for each distinct hash, in ascending order.
    """
    places = sorted_places(codes)
    ordered = codes[places]
    repeated = np.repeat(totals, np.diff(np.append(_starts(ordered), len(codes))))
    own = np.diff(np.append(_starts(ordered, text[places]), len(codes)))
    every, others = np.empty_like(repeated), np.empty_like(repeated)
    every[places], others[places] = repeated, repeated - np.repeat(own, own)
    return every, others


def held_out_events(
    words: np.ndarray, pairs: np.ndarray, lengths: np.ndarray, other_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Distinct events among held-out counts, and how often each occurs.

    An event names the bucket of the preceding word, and the steps of the word's
    frequency and of its share after that word; :func:`event_estimates` reads it.
    """
    contexts = _contexts(words, lengths, other_texts)
    word_step = np.where(words > 0, np.round(_STEPS * np.log2(np.maximum(words, 1))) + 1, 0)
    share = np.maximum(contexts, 1) / np.maximum(pairs, 1)
    pair_step = np.where(pairs > 0, np.maximum(np.round(_STEPS * np.log2(share)), 0) + 1, 0)
    events = (_bucket(contexts) * _MOST_STEPS + word_step.astype(np.int64)) * _MOST_STEPS + pair_step.astype(np.int64)
    return np.unique(events, return_counts=True)


def event_estimates(events: np.ndarray, n: int, v: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each event, and the word's even share, frequency and share after the preceding word."""
    word_step, pair_step = events // _MOST_STEPS % _MOST_STEPS, events % _MOST_STEPS
    of_word = np.where(word_step > 0, 2.0 ** ((word_step - 1) / _STEPS) / max(n, 1), 0)
    of_pair = np.where(pair_step > 0, 2.0 ** ((1 - pair_step) / _STEPS), 0)
    return events // _MOST_STEPS**2, np.stack([np.full(len(events), 1 / (v + 1)), of_word, of_pair], axis=1)


def _look_up(texts: pa.Table, totals: pa.Table, train_texts: int) -> pa.Table:
    """Totals for every word and pair of a block's texts, in reading order.

    The first row also holds the held-out events of all training texts in the block.
    """
    word, pair, lengths = _sequences(texts.column("text").to_pylist())
    totals = totals.sort_by([("word_order", "ascending"), ("part", "ascending")])
    of_order = totals.column("word_order").to_numpy()
    packed = totals.column("totals").to_pylist()
    text = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    training = texts.column("training").to_numpy()
    learned = training[text]
    columns, others = {}, []
    for order, name, codes in ((1, "words", word), (2, "pairs", pair)):
        counts = np.concatenate([np.empty(0, np.int64), *(_unpack(p, np.int64) for p, o in zip(packed, of_order) if o == order)])
        columns[name], rest = _totals_of_words(counts, codes, text)
        others.append(rest[learned])
    found = held_out_events(*others, lengths[training], train_texts - 1)
    offsets = pa.array(np.append(0, np.cumsum(lengths)).astype(np.int32))
    return pa.table(
        {
            "doc_id": texts.column("doc_id"),
            "training": texts.column("training"),
            **{n: pa.ListArray.from_arrays(offsets, pa.array(columns[n])) for n in ("words", "pairs")},
            **{n: pa.array([c, *[None] * (len(lengths) - 1)], pa.list_(pa.int64())) for n, c in zip(("events", "times"), found)},
        }
    )


def _contexts(words: np.ndarray, lengths: np.ndarray, texts: float) -> np.ndarray:
    """How often the word before each word was seen; before the first one stands the start of a text."""
    before = np.concatenate([[0], words[:-1]])[: len(words)]
    before[np.cumsum(lengths) - lengths] = texts
    return before


def _bucket(contexts: np.ndarray) -> np.ndarray:
    """0 for an unseen context, else 1 more for each doubling of its frequency."""
    return np.where(contexts > 0, np.floor(np.log2(np.maximum(contexts, 1))) + 1, 0).astype(np.int64)


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return column.flatten().to_numpy(zero_copy_only=False), np.diff(column.offsets.to_numpy())


def learn_weights(
    buckets: np.ndarray, estimates: np.ndarray, times: np.ndarray, size: int = 64, rounds: int = 40
) -> np.ndarray:
    """Mixture weights per bucket by expectation-maximisation.

    ``estimates`` has one row of component probabilities for each kind of event
    and ``times`` how often it was seen.  Buckets without events keep even weights.
    """
    weights = np.full((size, estimates.shape[1]), 1 / estimates.shape[1])
    for _ in range(rounds):
        share = weights[buckets] * estimates
        share *= (times / np.maximum(share.sum(axis=1), 1e-300))[:, None]
        sums = np.full_like(weights, 1e-3)
        np.add.at(sums, buckets, share)
        weights = sums / sums.sum(axis=1, keepdims=True)
    return weights


def score_texts(
    docs: DataFrame,
    training: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Train on the texts for which ``training`` is true, and score all texts.

    Words are lower-cased (A-Z) runs of anything but ASCII white space; each text
    closes with an end, which counts as a word; null reads as empty.  Weights are
    learned on all training texts, each left out of its own counts.

    Returns ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (words seen in
    training), ``train_tokens``, ``base_score`` (log10 probability by smoothed
    word frequencies alone) and ``score`` (by the mixture).  Rows that repeat an
    id are scored one by one.  Without training texts both scores only
    spread over unknown words.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.col(text_col).cast("string").alias("text"),
        F.coalesce(training, F.lit(False)).alias("training"),
    )
    size, train_texts = texts.agg(F.sum(F.octet_length("text")), F.count_if("training")).first()
    blocks = int((size or 0) // block_bytes + 1)
    texts = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(blocks)))

    sent = texts.groupBy("block").applyInArrow(
        lambda t: _count_block(t, blocks), "part long, word_order int, block long, keys binary, counts binary"
    )
    totals = sent.groupBy("part", "word_order").applyInArrow(
        _add_up, "block long, word_order int, part long, totals binary"
    )
    counted = texts.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(
        lambda t, counts: _look_up(t, counts, train_texts),
        "doc_id long, training boolean, words array<long>, pairs array<long>, events array<long>, times array<long>",
    )
    path = work_path(spark, "ngram-counts")
    counted.write.option("compression", "zstd").parquet(path)
    counted = spark.read.parquet(path)

    n, v = (
        counted.where("training")
        .agg(
            F.sum(F.size("words")),
            # Every distinct word adds up to 1 over its occurrences.
            F.sum(F.aggregate("words", F.lit(0.0), lambda s, c: s + 1 / c.cast("double"))),
        )
        .first()
    )
    n, v = n or 0, round(v or 0)

    # At most 64 buckets with some hundred steps of either frequency, whatever the size of the corpus.
    events = (
        counted.where("events IS NOT NULL")
        .select(F.inline(F.arrays_zip("events", "times")))
        .groupBy("events")
        .agg(F.sum("times").alias("times"))
        .toPandas()
    )
    buckets, estimates = event_estimates(events["events"].to_numpy(np.int64), n, v)
    weights = learn_weights(buckets, estimates, events["times"].to_numpy(float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "words", _WORDS):
            words, lengths = _flat(batch.column("words"))
            pairs, _ = _flat(batch.column("pairs"))
            contexts = _contexts(words, lengths, train_texts)
            mix = weights[_bucket(contexts)]
            p = mix[:, 0] / (v + 1) + mix[:, 1] * words / max(n, 1) + mix[:, 2] * pairs / np.maximum(contexts, 1)
            unseen = contexts == 0
            p[unseen] /= np.maximum(mix[unseen, :2].sum(axis=1), 1e-300)
            base = np.log10((words + 0.5) / (n + 0.5 * (v + 1)))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("training"),
                    pa.array(lengths.astype(np.int64)),
                    pa.array(segment_sums((words > 0).astype(np.int64), lengths)),
                    pa.array(np.full(len(lengths), n, np.int64)),
                    pa.array(segment_sums(base, lengths)),
                    pa.array(segment_sums(np.log10(p), lengths)),
                ],
                ["doc_id", "training", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )

    return counted.select("doc_id", "training", "words", "pairs").mapInArrow(
        score,
        "doc_id long, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
