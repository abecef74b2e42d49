"""Benchmark decontamination: find benchmark passages in documents by winnowing.

Benchmark items and documents are fingerprinted alike: of the hashes of all
``gram_words``-word runs, every sliding window keeps its smallest.  The window
is chosen so that any ``window_words`` consecutive words have a kept hash, so
two texts that share so many words in a row share a fingerprint there.  Shared
fingerprints are extended word by word to the whole common passage, and only
passages of at least ``window_words`` words count.

The benchmark goes to all tasks as an index of bounded size; a larger benchmark
is cut into blocks of items, each searched in its own pass over the documents.
Documents are never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import id_text, slices, utf8_texts

#: Benchmark text that one index holds.
BLOCK_BYTES = 8 << 20

#: Keeps digits, lower-cased letters and all non-ASCII bytes; the rest separates words.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
_NEVER = np.uint64(2**64 - 1)


def passage_words(text: bytes) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, A-Z lower-cased."""
    return text.translate(_WORD_BYTES).split()


def _gram_hashes(ids: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` ids; runs with a 0, which stands for no item word, get the largest value."""
    n = len(ids) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    code = np.zeros(n, np.uint64)
    known = np.ones(n, bool)
    for k in range(width):
        part = ids[k : k + n]
        known &= part > 0
        code = (code ^ part.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        code ^= code >> np.uint64(29)
    code[~known] = _NEVER
    return code


def _slide(values: np.ndarray, window: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every ``window`` consecutive values."""
    n = len(values) - window + 1
    out = values[:n].copy()
    for shift in range(1, window):
        pick(out, values[shift : shift + n], out=out)
    return out


def _winnow(codes: np.ndarray, window: int) -> np.ndarray:
    """Positions of the codes that are smallest in some window of ``window`` codes."""
    if not len(codes):
        return np.empty(0, np.int64)
    edge = np.full(window - 1, _NEVER)
    lowest = _slide(np.concatenate([edge, codes, edge]), window, np.minimum)
    highest = _slide(lowest, window, np.maximum)
    return np.flatnonzero((codes == highest) & (codes != _NEVER))


class PassageIndex:
    """Fingerprints of benchmark items, to be searched for in word lists."""

    def __init__(self, items: list[tuple[str | None, bytes]], window_words: int = 10, gram_words: int = 5) -> None:
        self.window, self.gram = window_words, gram_words
        self.vocabulary: dict[bytes, int] = {}
        self.items: list[tuple[str | None, list[int]]] = []
        self.short_lengths: list[int] = []
        places: dict[tuple[int, int], list[tuple[int, int]]] = defaultdict(list)
        for name, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in passage_words(text)]
            if not ids:
                continue
            width = min(gram_words, len(ids)) if len(ids) >= window_words else len(ids)
            codes = _gram_hashes(np.array(ids, np.int64), width)
            whole = len(ids) < window_words
            for at in [0] if whole else _winnow(codes, window_words - gram_words + 1).tolist():
                places[(width if whole else 0, int(codes[at]))].append((len(self.items), at))
            self.items.append((name, ids))
        self.short_lengths = sorted({length for length, _ in places if length})
        self.places = dict(places)
        self.codes = {
            length: np.array(sorted(c for n, c in self.places if n == length), np.uint64)
            for length in [0, *self.short_lengths]
        }

    def _seeds(self, ids: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """``(position, item, position in the item)`` of shared fingerprints."""
        for length, known in self.codes.items():
            codes = _gram_hashes(ids, length or self.gram)
            kept = np.arange(len(codes)) if length else _winnow(codes, self.window - self.gram + 1)
            for at in kept[np.isin(codes[kept], known)].tolist():
                for item, start in self.places[(length, int(codes[at]))]:
                    yield at, item, start

    def passages(self, ids: np.ndarray) -> list[tuple[int, int, str | None]]:
        """``(start, end, item name)`` of every passage shared with an item; ``ids`` are word numbers, 0 for words that no item has."""
        found = []
        done: dict[tuple[int, int], int] = {}
        for at, item, start in self._seeds(ids):
            name, words = self.items[item]
            if done.get((item, at - start), -1) > at:
                continue
            a, b = at, start
            while a and b and ids[a - 1] == words[b - 1]:
                a, b = a - 1, b - 1
            end, stop = at, start
            while end < len(ids) and stop < len(words) and ids[end] == words[stop]:
                end, stop = end + 1, stop + 1
            done[(item, at - start)] = max(end, at + 1)
            if end - a >= min(self.window, len(words)):
                found.append((a, end, name))
        return found

    def search(self, texts: list[list[bytes]]) -> list[list[tuple[int, int, str | None]]]:
        """:meth:`passages` of several texts, given as lists of words."""
        # Texts are searched as one, each closed by a word that no item has.
        words = list(chain.from_iterable(chain(text, [b""]) for text in texts))
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int64, len(words))
        starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        found: list[list[tuple[int, int, str | None]]] = [[] for _ in texts]
        for a, b, name in self.passages(ids):
            text = int(np.searchsorted(starts, a, side="right")) - 1
            found[text].append((a - int(starts[text]), b - int(starts[text]), name))
        return found


def _index_blocks(
    benchmark: DataFrame, item_col: str, text_col: str, block_bytes: int
) -> Iterator[list[tuple[str | None, bytes]]]:
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).cast("string").alias("text"))
    items = items.where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        yield [(r["item"], r["text"].encode()) for r in part.collect()]


def benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = 10,
    gram_words: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Passages that documents share with benchmark items.

    Returns one row per document: ``doc_id``, ``n_words`` and ``passages``, an
    array of ``(start, end, item_id)`` in word positions, ``end`` exclusive.
    A passage has at least ``window_words`` words in a row of an item, or is the
    whole of a shorter item.  Null and empty texts have no words and no
    passages; items without words are never found; items that repeat an id
    count as one; an empty benchmark gives empty arrays.  Rows that repeat a
    document id are searched one by one, whatever the size of the benchmark.
    """
    if not 1 <= gram_words <= window_words:
        raise ValueError("gram_words must lie between 1 and window_words")
    context = docs.sparkSession.sparkContext

    def search(index_of):
        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = index_of.value
            for part in slices(batches):
                words = [passage_words(text) for text in utf8_texts(part)]
                counts = [len(w) for w in words]
                passages = [[{"start": a, "end": b, "item_id": name} for a, b, name in hits] for hits in index.search(words)]
                kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("item_id", pa.string())]))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("row"), pa.array(counts, pa.int64()), pa.array(passages, kind)],
                    ["doc_id", "row", "n_words", "passages"],
                )

        return found

    schema = "doc_id long, row long, n_words long, passages array<struct<start: long, end: long, item_id: string>>"
    texts = id_text(docs, id_col, text_col).withColumn("row", F.xxhash64("text"))
    parts = [
        texts.mapInArrow(search(context.broadcast(PassageIndex(items, window_words, gram_words))), schema)
        for items in _index_blocks(benchmark, item_col, item_text_col, block_bytes)
    ]
    if len(parts) == 1:
        return parts[0].drop("row")
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part)
    # Every row comes once from each block; equal rows are merged and then repeated.
    passages = F.array_distinct(F.flatten(F.collect_list("passages"))).alias("passages")
    copies = (F.count(F.lit(1)) / len(parts)).cast("int").alias("copies")
    merged = merged.groupBy("doc_id", "row").agg(F.max("n_words").alias("n_words"), passages, copies)
    return merged.select("doc_id", "n_words", "passages", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).drop("col")


def contamination(passages: DataFrame) -> DataFrame:
    """Totals per document of :func:`benchmark_passages`.

    Adds ``n_hit`` (words inside any passage, each counted once), ``items``
    (sorted distinct item ids) and ``contaminated``.
    """
    covered = F.expr(
        "aggregate(sort_array(passages), named_struct('n', 0L, 'to', 0L),"
        " (s, p) -> named_struct('n', s.n + greatest(0L, p.end - greatest(p.start, s.to)), 'to', greatest(s.to, p.end)),"
        " s -> s.n)"
    )
    items = F.array_sort(F.array_distinct(F.array_compact(F.col("passages.item_id"))))
    return passages.select("doc_id", "n_words", "passages", covered.alias("n_hit"), items.alias("items")).withColumn(
        "contaminated", F.col("n_hit") > 0
    )
