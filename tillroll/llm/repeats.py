"""Runs of periodic words: passages that repeat themselves at once, three times or more.

Words are read in order.  A word whose context of following words stood before
extends the match of that lag, and a match that ends long enough is a run.
Contexts come in widths that double, and each width looks for the lags of up to
its own size that narrower ones can't settle.  Within such a width a word has
one lag at most, its nearest earlier occurrence, so the work grows with the
number of words however often a text repeats itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import id_text, slices, utf8_texts


def _pair_contexts(names: np.ndarray, at: np.ndarray, shift: int) -> tuple[np.ndarray, np.ndarray]:
    """Join contexts ``shift`` words apart into wider ones; only those that occur twice are kept.

    ``names`` numbers the contexts that start at the ascending positions ``at``.
    """
    if not len(at):
        return names, at
    second = np.searchsorted(at, at + shift)
    both = at[np.minimum(second, len(at) - 1)] == at + shift
    joined = names[both] * (names.max() + 1) + names[second[both]]
    _, names, counts = np.unique(joined, return_inverse=True, return_counts=True)
    repeated = counts[names] > 1
    return names[repeated], at[both][repeated]


def _nearest_lags(names: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How far back each context stood last, 0 if never."""
    order = np.argsort(names, kind="stable")
    back = np.diff(at[order], prepend=0)
    back[np.diff(names[order], prepend=-1) != 0] = 0
    lags = np.empty_like(back)
    lags[order] = back
    return lags


def _matches(at: np.ndarray, lags: np.ndarray, width: int) -> Iterator[tuple[int, int, int]]:
    """``(start, length, lag)`` of the matches that consecutive contexts extend, each as soon as it ends."""
    first = last = lag = -1
    for position, back in zip(at.tolist(), lags.tolist()):
        if position != last + 1 or back != lag:
            if lag > 0:
                yield first - lag, last - first + width + lag, lag
            first, lag = position, back
        last = position
    if lag > 0:
        yield first - lag, last - first + width + lag, lag


def periodic_runs(words: np.ndarray, shortest: int = 24, copies: int = 3) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in a list of word numbers, by start and period.

    A run is a stretch with smallest period ``period`` that can't be extended
    to either side, of at least ``shortest`` words and ``copies`` periods.
    """
    if copies < 3 or shortest < copies:
        raise ValueError("a run needs at least 3 copies and one word for each of them")
    names, at = np.asarray(words, np.int64), np.arange(len(words))
    # Every run matches its own start, one period later, for at least this many words.
    width, least = 1, shortest * (copies - 1) // copies
    while width < least and len(at):
        shift = min(width, least - width)
        names, at = _pair_contexts(names, at, shift)
        width += shift
    found, settled = [], 0
    while len(at) and settled * copies < len(words):
        lags = _nearest_lags(names, at)
        sought = (lags > settled) & (lags <= width)
        matches = _matches(at[sought], lags[sought], width)
        found += [m for m in matches if m[1] >= max(shortest, copies * m[2])]
        names, at = _pair_contexts(names, at, width)
        settled, width = width, 2 * width
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = 24, copies: int = 3) -> DataFrame:
    """Find periodic runs of words and drop all but the first period of each.

    Returns ``doc_id``, ``n_words``, ``runs`` (``start``, ``length`` and
    ``period`` in words, by start and period) and ``text``, the words that stay,
    joined by one space.  Words stand between ASCII white space.  Null and empty
    texts have no runs and an empty text; rows that repeat an id are treated one
    by one; an empty table gives an empty result.
    """
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = [t.split() for t in utf8_texts(part)]
            # All texts are searched as one; each ends with a number of its own, which no run can hold.
            number = {word: i for i, word in enumerate(set().union(*texts))}
            ends = np.cumsum([len(t) + 1 for t in texts])
            words = np.empty(int(ends[-1]), np.int64)
            for i, (text, end) in enumerate(zip(texts, ends.tolist())):
                words[end - len(text) - 1 : end - 1] = [number[w] for w in text]
                words[end - 1] = len(number) + i
            runs: list[list[dict[str, int]]] = [[] for _ in texts]
            dropped = np.zeros(len(words) + 1, np.int64)
            for start, length, period in periodic_runs(words, shortest, copies):
                text = int(np.searchsorted(ends, start, side="right"))
                first = int(ends[text]) - len(texts[text]) - 1
                runs[text].append({"start": start - first, "length": length, "period": period})
                dropped[start + period] += 1
                dropped[start + length] -= 1
            stays = np.cumsum(dropped) == 0
            kept = [
                b" ".join([w for w, stay in zip(t, stays[e - len(t) - 1 : e - 1].tolist()) if stay] if r else t).decode()
                for t, r, e in zip(texts, runs, ends.tolist())
            ]
            counts = pa.array([len(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), counts, pa.array(runs, run_type), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "runs", "text"],
            )

    schema = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string"
    return id_text(docs, id_col, text_col).mapInArrow(collapse, schema)


def run_summary(collapsed: DataFrame) -> DataFrame:
    """One row per row of :func:`collapse_repeats`: its most repetitive run, and checksums of all runs and of the text left.

    The most repetitive run has the most periods; ties go to the first start,
    then to the smallest period.  Its columns are null if there is no run.
    """
    most = F.reduce(
        F.slice("runs", 2, F.greatest(F.size("runs"), F.lit(1))),
        F.get("runs", F.lit(0)),
        lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best),
    )
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return collapsed.select("doc_id", "runs", "text", most.alias("run")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("run.start"),
        F.col("run.length"),
        F.col("run.period"),
        F.floor(1000 * F.col("run.length") / F.col("run.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    )
