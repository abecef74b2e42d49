"""Toxicity scores from a weighted lexicon of word beginnings.

Texts are folded first: look-alike letters of other scripts and digits or signs
written for letters become the letters they stand for.  An Aho-Corasick
automaton then finds every lexicon entry and every exception phrase in one
pass.  The weights found outside exception phrases, taken as a sum and per
hundred words, go through a logistic curve.

An entry ends with a space if it is a whole word; otherwise it matches at the
beginning of words, so that one entry covers all inflected forms.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import id_text, slices

#: Cyrillic and Greek letters that look like Latin ones, and digits and signs used as letters.
LOOKALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "х": "x", "у": "y", "і": "i", "ѕ": "s", "ј": "j", "к": "k",
    "м": "m", "т": "t", "в": "b", "н": "h", "ο": "o", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ρ": "p",
    "τ": "t", "υ": "u", "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
}
_FOLD = {b: " " for b in range(128) if not chr(b).isalnum()} | {ord(k): v for k, v in LOOKALIKES.items()}


def fold(text: str | None) -> str:
    """Lower-cased words with look-alikes replaced, single spaces between and around them."""
    return f" {' '.join((text or '').lower().translate(_FOLD).split())} "


@dataclass
class ToxicityModel:
    """``lexicon`` maps entries to weights; matches inside ``exceptions`` do not count."""

    lexicon: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    curve: tuple[float, float, float] = (-4.0, 1.0, 0.5)

    def automaton(self) -> ahocorasick.Automaton:
        """Finds the entries and exceptions as ``(length, weight)``; an exception has weight None."""
        machine = ahocorasick.Automaton()
        for entry, weight in self.lexicon.items():
            machine.add_word(f" {entry}", (len(entry) + 1, weight))
        for phrase in self.exceptions:
            machine.add_word(f" {phrase}", (len(phrase) + 1, None))
        if len(machine):
            machine.make_automaton()
        return machine

    def features(self, machine: ahocorasick.Automaton, text: str | None) -> tuple[float, float]:
        """Damped sum of matched weights, and the same per hundred words."""
        if not len(machine):
            return 0.0, 0.0
        folded = fold(text)
        found = [(end - length, end, weight) for end, (length, weight) in machine.iter(folded)]
        if not found:
            return 0.0, 0.0
        spared = [(a, b) for a, b, weight in found if weight is None]
        total = sum(w for a, b, w in found if w is not None and not any(c <= a and b <= d for c, d in spared))
        return float(np.log1p(total)), float(np.log1p(100 * total / folded.count(" ")))

    def probability(self, features: tuple[float, float]) -> float:
        base, of_sum, of_rate = self.curve
        return float(1 / (1 + np.exp(-np.clip(base + of_sum * features[0] + of_rate * features[1], -30, 30))))


def _beginnings(text: str | None, shortest: int, longest: int) -> set[str]:
    words = set(fold(text).split())
    return {w[:n] for w in words for n in range(shortest, min(len(w), longest) + 1)} | {f"{w} " for w in words}


def _sketch(text: str | None, bins: int = 32) -> np.ndarray:
    """The smallest hash of the text's three-word runs in each bin, -1 for empty bins."""
    words = fold(text).split()
    runs = {" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))}
    hashes = np.fromiter((xxhash.xxh64_intdigest(r) >> 1 for r in runs), np.int64, len(runs))
    least = np.full(bins, np.iinfo(np.int64).max)
    np.minimum.at(least, hashes % bins, hashes)
    return np.where(least == np.iinfo(np.int64).max, -1, least)


def _near_copies(sketches: np.ndarray, alike: float = 0.4) -> np.ndarray:
    """Marks the rows that agree with an earlier unmarked row in a share ``alike`` of the bins filled in either."""
    copies = np.zeros(len(sketches), bool)
    first = defaultdict(list)
    for i, sketch in enumerate(sketches):
        values = [v for v in sketch.tolist() if v >= 0]
        met = sketches[np.unique([j for v in values for j in first[v]]).astype(int)]
        filled = ((met >= 0) | (sketch >= 0)).sum(axis=1)
        copies[i] = (((met == sketch) & (met >= 0)).sum(axis=1) >= alike * filled).any()
        if not copies[i]:
            for v in values:
                first[v].append(i)
    return copies


def _least_ratio(toxic: int, clean: int, n_toxic: int, n_clean: int, z: float = 3.0) -> float:
    """Lower confidence bound (Wilson) of how many times more often toxic texts have an entry than clean ones."""
    n = toxic + clean
    share = toxic / n
    low = (share + z * z / (2 * n) - z * np.sqrt(share * (1 - share) / n + (z / (2 * n)) ** 2)) / (1 + z * z / n)
    return float(low / (1 - low) * n_clean / n_toxic)


def _pick_entries(
    toxic: Counter, clean: Counter, n_toxic: int, n_clean: int, least_docs: int, least_weight: float, least_ratio: float = 2.0
) -> dict[str, float]:
    """Entries that mark toxic texts, the most telling first, none inside another."""

    def weight(entry: str) -> float:
        return float(np.log((toxic[entry] + 0.5) / (n_toxic + 1)) - np.log((clean[entry] + 0.5) / (n_clean + 1)))

    weights = {
        e: w
        for e, n in toxic.items()
        if n >= least_docs
        and (w := weight(e)) >= least_weight
        and _least_ratio(n, clean[e], n_toxic, max(1, n_clean)) >= least_ratio
    }
    chosen: dict[str, float] = {}
    covered: set[str] = set()
    for entry in sorted(weights, key=lambda e: (-weights[e] * toxic[e], -len(e), e)):
        starts = {entry[:n] for n in range(1, len(entry) + 1)}
        if entry not in covered and not starts & chosen.keys():
            chosen[entry] = weights[entry]
            covered |= starts
    return chosen


def _fit_curve(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, rounds: int = 30) -> tuple[float, float, float]:
    """Logistic regression with both features' slopes held at 0 or above, by projected Newton steps."""
    x = np.column_stack([np.ones(len(x)), x])
    b = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(b))
        b = b - np.linalg.solve(hessian, x.T @ (p - y) + ridge * b)
        b[1:] = np.maximum(b[1:], 0)
    return tuple(b.tolist())


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    per_label: int = 6000,
    longest: int = 12,
    exceptions: Iterable[str] = (),
) -> ToxicityModel:
    """Learn lexicon, exceptions and curve from at most ``per_label`` texts of either label.

    The sample is repeatable: the labelled ids with the smallest hashes.  Rows
    without a label and labels without a document are ignored.  Whole words that
    begin like an entry but do not mark toxic texts become exceptions, beside
    the given phrases.  Without labelled toxic texts every score is low.
    """
    ids = labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).cast("int").alias("label"))
    ids = ids.where("label in (0, 1)").dropDuplicates(["doc_id"])
    hashed = F.xxhash64("doc_id")
    sample = [ids.where(F.col("label") == v).orderBy(hashed, "doc_id").limit(per_label) for v in (0, 1)]
    texts = id_text(docs, id_col, text_col).join(F.broadcast(sample[0].unionByName(sample[1])), "doc_id").persist()
    shortest = 4

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sketches = pa.array([_sketch(t) for t in part.column("text").to_pylist()], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("label"), sketches], ["doc_id", "label", "sketch"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = (Counter(), Counter())
        for part in slices(batches):
            for doc_id, text, label in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "label"))):
                if doc_id in copies:
                    continue
                seen[label].update(_beginnings(text, shortest, longest))
                seen[label][""] += 1
        entries = list(seen[0].keys() | seen[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(entries, pa.string()), *(pa.array([c[e] for e in entries], pa.int64()) for c in seen)],
            ["entry", "clean", "toxic"],
        )

    try:
        # Near copies would make every word of their common text look telling, so one of them is counted.
        copies: set[int] = set()
        found = texts.mapInArrow(sketched, "doc_id long, label int, sketch array<long>").toPandas().sort_values("doc_id")
        for _, rows in found.groupby("label"):
            copies |= set(rows["doc_id"][_near_copies(np.stack(rows["sketch"]))].tolist())
        counts = texts.mapInArrow(count, "entry string, clean long, toxic long").groupBy("entry")
        counts = counts.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).persist()
        sizes = counts.where("entry = ''").first()
        n_clean, n_toxic = (sizes["clean"], sizes["toxic"]) if sizes else (0, 0)
        least_docs = 4
        # Rare beginnings and those usual in clean texts can't be entries.
        telling = counts.where(
            (F.col("entry") != "")
            & (F.col("toxic") >= least_docs)
            & (F.col("toxic") * F.lit(n_clean + 1) > 8 * F.col("clean") * F.lit(n_toxic + 1))
        ).collect()
        toxic, clean = (Counter({r["entry"]: r[c] for r in telling}) for c in ("toxic", "clean"))
        lexicon = _pick_entries(toxic, clean, n_toxic, n_clean, least_docs, least_weight=3.0)
        spared = set(map(lambda phrase: fold(phrase)[1:], exceptions))
        if lexicon:
            begins = F.broadcast(texts.sparkSession.createDataFrame([(e,) for e in lexicon], "start string"))
            harmless = (
                counts.where((F.col("entry").endswith(" ")) & (F.col("clean") * F.lit(n_toxic + 1) >= F.col("toxic") * F.lit(n_clean + 1)))
                .select("entry", F.explode(F.expr(f"transform(sequence({shortest}, {longest}), n -> left(entry, n))")).alias("start"))
                .join(begins, "start", "left_semi")
            )
            spared |= {r["entry"] for r in harmless.select("entry").distinct().collect()}
        model = ToxicityModel(lexicon, sorted(spared))
        rows = _features(texts.select("doc_id", "text"), model).join(texts.select("doc_id", "label"), "doc_id").collect()
    finally:
        texts.unpersist()
        counts.unpersist()
    if n_toxic and n_clean:
        model.curve = _fit_curve(np.array([[r["total"], r["rate"]] for r in rows]), np.array([r["label"] for r in rows]))
    return model


def _features(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = model.automaton()
        for part in slices(batches):
            rows = [model.features(machine, t) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array([r[0] for r in rows], pa.float64()),
                    pa.array([r[1] for r in rows], pa.float64()),
                    pa.array([model.probability(r) for r in rows], pa.float64()),
                ],
                ["doc_id", "total", "rate", "score"],
            )

    return texts.mapInArrow(matched, "doc_id long, total double, rate double, score double")


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: likelier toxic) of every whole text; null and empty texts score lowest."""
    return _features(id_text(docs, id_col, text_col), model).select("doc_id", "score")
