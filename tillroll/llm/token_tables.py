"""Token-id tables: documents as lists of token ids in Parquet files.

The files are ordered by document id.  Id lists and counters are delta-encoded
or dictionary-encoded, row groups have a set size, and column indexes
of the pages let a reader fetch a range of documents, or the counters without
any ids, without reading the rest.
"""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.batches import SLICE_BYTES, batch_bytes, id_text, slices

#: Pieces whose ids a task remembers at most, and those its worker process keeps for the next task.
_REMEMBERED, _KEPT = 500_000, 150_000

#: Pieces that are encoded in one call.
_ENCODED_AT_ONCE = 4_000

# What a byte can be: white space, a letter or digit, part of a longer character, anything else.
_SPACE, _WORD, _LONG, _OTHER = range(4)
_KIND = np.full(256, _OTHER, np.uint8)
_KIND[list(b" \t\n\r\f\v")] = _SPACE
_KIND[list(string.ascii_letters.encode() + string.digits.encode())] = _WORD
_KIND[128:] = _LONG
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


class PieceEncoder:
    """Encodes texts with a ``tokenizers`` file that drops white space and case.

    No token of such a tokenizer spans white space or the end of a word, so a
    text's ids are the ids of its pieces one after another, and every distinct
    piece is encoded once.
    """

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        # Tasks already keep every core busy; threads of their own only add memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        whole = self._tokenizer.encode("aB,  c", add_special_tokens=False).ids
        if whole != [i for t in ("ab", ",", "c") for i in self._tokenizer.encode(t, add_special_tokens=False).ids]:
            raise ValueError("the tokenizer keeps case or white space; texts can't be encoded piece by piece")
        # Special tokens are told apart by case.
        added = self._tokenizer.get_added_tokens_decoder().values()
        self._marks = [token.content.lower().encode() for token in added]
        # The empty piece stands for the end of a text.
        self._numbers: dict[bytes, int] = {b"": 0}
        self._starts = np.array([0, 1], np.int64)
        self._ids = np.array([end_id], np.int32)

    def forget(self, kept: int = _KEPT) -> None:
        """Forget all pieces but the first ``kept``, which are mostly the frequent ones."""
        if len(self._numbers) > kept:
            self._numbers = dict(islice(self._numbers.items(), kept))
            self._starts = self._starts[: kept + 1].copy()
            self._ids = self._ids[: self._starts[-1]].copy()

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The pieces of all texts in one array, and how many each text has.

        A piece ends at white space, and where a letter or digit is followed by
        another ASCII character.  Texts with a special token are cut at white
        space alone and keep their case.
        """
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
        ends = ends - ends[0]
        folded = _LOWER[raw]
        searched = folded.tobytes()
        marked = any(mark in searched for mark in self._marks)

        kind = _KIND[raw]
        solid = kind != _SPACE
        first = solid.copy()
        first[1:] &= ~solid[:-1] | ((kind[:-1] == _WORD) & (kind[1:] == _OTHER) & (not marked))
        opening = ends[:-1][np.diff(ends) > 0]
        first[opening] = solid[opening]
        starts = np.flatnonzero(first)
        offsets = np.append(np.cumsum(solid, dtype=np.int32)[starts] - 1, np.count_nonzero(solid)).astype(np.int32)
        kept = (raw if marked else folded)[solid]
        pieces = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(kept)])
        return pieces, np.diff(np.searchsorted(starts, ends))

    def _learn(self, new: list[bytes]) -> None:
        ids: list[list[int]] = []
        # Encodings are large until only their ids are kept.
        for i in range(0, len(new), _ENCODED_AT_ONCE):
            texts = [piece.decode() for piece in new[i : i + _ENCODED_AT_ONCE]]
            ids += [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        self._numbers.update(zip(new, range(len(self._numbers), len(self._numbers) + len(new))))
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        self._starts = np.concatenate([self._starts, self._starts[-1] + np.cumsum(lengths)])
        self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(ids), np.int32, int(lengths.sum()))])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, each text closed by the end id, and the number of ids of each text."""
        if len(self._numbers) > _REMEMBERED:
            self.forget()
        pieces, counts = self._cut(texts)
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        self._learn([piece for piece in distinct if piece not in self._numbers])

        known = np.fromiter(map(self._numbers.__getitem__, distinct), np.int64, len(distinct))
        # The end of each text is piece 0.
        numbers = np.insert(known[coded.indices.to_numpy()], np.cumsum(counts), 0)
        sizes = self._starts[numbers + 1] - self._starts[numbers]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        flat = self._ids[np.repeat(self._starts[numbers] - ends[:-1], sizes) + np.arange(ends[-1])]
        return flat, np.diff(ends[np.cumsum(counts + 1)], prepend=0)


_encoders: dict[tuple[int, int], PieceEncoder] = {}


def _encoder(tokenizer_json: str, end_id: int) -> PieceEncoder:
    """The worker process's encoder, kept between tasks."""
    key = (zlib.crc32(tokenizer_json.encode()), end_id)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = PieceEncoder(tokenizer_json, end_id)
    return _encoders[key]


def write_token_table(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    row_group_bytes: int = 32 << 20,
    page_bytes: int = 256 << 10,
) -> None:
    """Encode whole texts and write them to a new Parquet folder at ``path``.

    Each row holds ``shard`` (files follow each other in this order), ``doc_id``,
    ``shard_start`` (ids before the document in its shard), ``n_tokens`` and
    ``tokens``, which ends with ``end_id``.  Rows ascend by ``doc_id``, null ids
    first.  Null and empty texts hold the end id alone; rows that repeat an id
    are all written, next to each other.  ``tokenizer_file`` is read where the
    job is started.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer.value, end_id)
        before = 0
        # A batch is a little over SLICE_BYTES; don't cut off its last row.
        for part in slices(batches, most=2 * SLICE_BYTES):
            ids, counts = encoder.encode(part.column("text"))
            ends = np.cumsum(counts)
            starts = ends - counts
            tokens = pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(ids))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(before + starts), pa.array(counts), tokens],
                ["doc_id", "shard_start", "n_tokens", "tokens"],
            )
            before += int(ends[-1])
        # The worker process lives on; other tasks may need the memory.
        encoder.forget()
        pa.default_memory_pool().release_unused()

    ordered = id_text(docs, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    encoded = ordered.mapInArrow(encode, "doc_id long, shard_start long, n_tokens long, tokens array<int>")
    written = (
        encoded.select(F.spark_partition_id().alias("shard"), "*")
        .write.option("compression", "zstd")
        # Higher levels hardly shrink encoded ids.
        .option("parquet.compression.codec.zstd.level", 1)
        .option("parquet.writer.version", "v2")
        .option("parquet.enable.dictionary", "true")
        .option("parquet.block.size", row_group_bytes)
        .option("parquet.page.size", page_bytes)
    )
    with batch_bytes(docs.sparkSession, SLICE_BYTES):
        written.parquet(path)


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a token table with ``start``, the number of ids before each document in the whole table.

    Only the columns that are used later are read from the files.
    """
    rows = spark.read.parquet(path)
    sizes = rows.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    # One row per shard, so that the running total over all of them is small.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    return rows.join(F.broadcast(offsets), "shard").select(
        "doc_id", (F.col("offset") + F.col("shard_start")).alias("start"), "n_tokens", "tokens"
    )


def token_checksums(table: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` counted from the ids, and the CRC-32 of the ids as little-endian uint32."""

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            ids = lists.values.to_numpy(zero_copy_only=False).astype("<u4")
            ends = lists.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), pa.array(np.diff(ends).astype(np.int64)), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return table.select("doc_id", "start", "tokens").mapInArrow(
        checked, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
