"""Byte-level BPE for whole corpora: texts to token ids and back, exactly.

A text is cut by a split pattern, and each distinct piece is encoded once.
Pieces of similar length form one padded matrix of token ranks.  In each round
every row merges its leftmost pair of lowest rank, looked up in a hash table of
all pairs, and is closed up; rows without a pair left are done and leave the matrix.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import id_text, slices

#: English contractions, words, numbers and other signs with the space before them, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Distinct pieces a task remembers before it starts anew, and matrix cells that are merged at a time.
_REMEMBERED, _CELLS = 300_000, 1 << 20

_NONE = np.int32(2**31 - 1)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, from lines of base64 text and a number."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


class PairTable:
    """Ranks of token pairs in a hash table with open addressing, for whole arrays at once."""

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray) -> None:
        self.bits = max(4, int(8 * len(rank)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, _NONE, np.int32)
        keys = left.astype(np.int64) << 32 | right
        slots = self._slots(keys)
        while len(keys):
            # Of the keys that want a free slot, the first gets it; the others move on.
            _, first = np.unique(slots, return_index=True)
            first = first[self.keys[slots[first]] < 0]
            self.keys[slots[first]], self.ranks[slots[first]] = keys[first], rank[first]
            keys, rank, slots = (np.delete(a, first) for a in (keys, rank, slots))
            slots = (slots + 1) & (len(self.keys) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each merged pair; the largest int32 where there is none, or where a side is negative."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        found = np.full(len(keys), _NONE)
        at, slots = np.arange(len(keys)), self._slots(keys)
        while len(at):
            held = self.keys[slots]
            hit = held == keys
            found[at[hit]] = self.ranks[slots[hit]]
            # A free slot ends the search.
            going = ~hit & (held >= 0)
            at, keys, slots = at[going], keys[going], (slots[going] + 1) & (len(self.keys) - 1)
        return found.reshape(left.shape)


class BytePairCodec:
    """Encodes and decodes with the ranks of a byte-level BPE vocabulary, which must hold every single byte."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.ranks, self.pattern = ranks, pattern
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [
            (ranks[token[:i]], ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        left, right, merged = np.array(pairs, np.int32).reshape(-1, 3).T
        self.table = PairTable(left, right, merged)
        # Once such a token is formed, a new pair that holds it can come before further pairs of its own rank.
        self.interrupts = np.zeros(max(self.tokens) + 1, bool)
        for part in (left, right):
            self.interrupts[part[merged < part]] = True

    def encode_pieces(self, pieces: list[bytes]) -> list[list[int]]:
        """The ids of each piece; a piece that is a token is that token."""
        out = [[self.ranks[p]] if p in self.ranks else [] for p in pieces]
        sizes = np.array([0 if ids else len(p) for p, ids in zip(pieces, out)], np.int64)
        order = np.argsort(sizes, kind="stable")
        start = int(np.searchsorted(sizes[order], 1))
        while start < len(order):
            # Rows of a matrix are at most twice as long as its shortest.
            shortest = int(sizes[order[start]])
            stop = int(np.searchsorted(sizes[order], 2 * shortest, side="right"))
            stop = min(stop, start + max(1, _CELLS // (2 * shortest)))
            rows = order[start:stop]
            for row, ids in zip(rows.tolist(), self._merge([pieces[r] for r in rows], sizes[rows])):
                out[row] = ids
            start = stop
        return out

    def _merge(self, pieces: list[bytes], sizes: np.ndarray) -> list[list[int]]:
        column = np.arange(int(sizes.max()))
        matrix = np.full((len(pieces), len(column)), -1, np.int32)
        matrix[column < sizes[:, None]] = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        out: list[list[int]] = [[] for _ in pieces]
        rows = np.arange(len(pieces))
        while True:
            ranks = self.table.find(matrix[:, :-1], matrix[:, 1:])
            lowest = ranks.min(axis=1, initial=_NONE)
            done = lowest == _NONE
            for row, ids, size in zip(rows[done].tolist(), matrix[done].tolist(), (matrix[done] >= 0).sum(axis=1).tolist()):
                out[row] = ids[:size]
            if done.all():
                return out
            rows, matrix, ranks, lowest = rows[~done], matrix[~done], ranks[~done], lowest[~done]
            matrix = self._merge_lowest(matrix, ranks == lowest[:, None], lowest)

    def _merge_lowest(self, matrix: np.ndarray, chosen: np.ndarray, lowest: np.ndarray) -> np.ndarray:
        """Merge the leftmost chosen pair of each row, and with it the later ones that no new pair comes before."""
        column = np.arange(chosen.shape[1])
        # Of pairs that overlap, as in a row of equal letters, every second one is merged.
        opens = chosen.copy()
        opens[:, 1:] &= ~chosen[:, :-1]
        chosen &= (column - np.maximum.accumulate(np.where(opens, column, 0), axis=1)) % 2 == 0

        row, at = np.nonzero(chosen & self.interrupts[lowest][:, None])
        if len(row):
            wide, taken = np.pad(matrix, ((0, 0), (1, 1)), constant_values=-1), np.pad(chosen, ((0, 0), (2, 0)))
            token = lowest[row]
            before = self.table.find(np.where(taken[row, at], token, wide[row, at]), token)
            after = self.table.find(token, wide[row, at + 3])
            stops = np.zeros(chosen.shape, bool)
            stops[row, at] = np.minimum(before, after) < token
            chosen[:, 1:] &= ~np.logical_or.accumulate(stops, axis=1)[:, :-1]
        merged = np.where(np.pad(chosen, ((0, 0), (0, 1))), lowest[:, None], matrix)
        kept = ~np.pad(chosen, ((0, 0), (1, 0))) & (matrix >= 0)
        sizes = kept.sum(axis=1)
        closed = np.full((len(matrix), int(sizes.max())), -1, np.int32)
        closed[np.arange(closed.shape[1]) < sizes[:, None]] = merged[kept]
        return closed

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class _Encoder:
    """Encodes the texts of one task and remembers the pieces it has met."""

    def __init__(self, codec: BytePairCodec) -> None:
        self.codec, self.split = codec, regex.compile(codec.pattern).findall
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.starts, self.ids = np.zeros(1, np.int64), np.empty(0, np.uint32)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and the number of ids of each text."""
        cut = [self.split(t) if t else [] for t in texts]
        pieces = list(chain.from_iterable(cut))
        if len(self.known) > _REMEMBERED:
            self._forget()
        new = list(set(pieces) - self.known.keys())
        ids = self.codec.encode_pieces([p.encode() for p in new])
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), np.uint32, int(lengths.sum()))])

        numbers = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))
        sizes = self.starts[numbers + 1] - self.starts[numbers]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        flat = self.ids[np.repeat(self.starts[numbers] - ends[:-1], sizes) + np.arange(ends[-1])]
        return flat, np.diff(ends[np.cumsum([0, *map(len, cut)])])


def encode_texts(
    docs: DataFrame, codec: BytePairCodec, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id`` and ``ids`` of every text: its token ids, packed as little-endian unsigned 32-bit integers.

    Texts are encoded whole, without special tokens.  Null and empty texts have
    no ids.  Rows that repeat an id are returned as often as they come, and an
    empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(codec)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(shared.value)
        for part in slices(batches):
            ids, counts = encoder.encode(part.column("text").to_pylist())
            ends = pa.array(4 * np.append(0, np.cumsum(counts)), pa.int64()).buffers()[1]
            packed = pa.Array.from_buffers(pa.large_binary(), len(counts), [None, ends, pa.py_buffer(ids.astype("<u4").tobytes())])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), packed.cast(pa.binary())], ["doc_id", "ids"])

    return id_text(docs, id_col, text_col).mapInArrow(encode, "doc_id long, ids binary")


def decode_texts(encoded: DataFrame, codec: BytePairCodec) -> DataFrame:
    """The rows of :func:`encode_texts` with ``bytes``, the UTF-8 text that the ids spell."""
    tokens = encoded.sparkSession.sparkContext.broadcast(codec.tokens)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = tokens.value.__getitem__
        for part in slices(batches, "ids"):
            texts = [b"".join(map(token, np.frombuffer(ids, "<u4").tolist())) for ids in part.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("ids"), pa.array(texts, pa.binary())], ["doc_id", "ids", "bytes"]
            )

    return encoded.select("doc_id", F.coalesce("ids", F.lit(b"")).alias("ids")).mapInArrow(
        decode, "doc_id long, ids binary, bytes binary"
    )
