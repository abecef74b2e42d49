"""Helpers shared by the operators that work on Arrow batches of text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.session import ensure_checkpoint_dir

#: Text that one step of a task holds as Python objects at a time.
SLICE_BYTES = 4 << 20


@contextmanager
def batch_bytes(spark: SparkSession, most: int) -> Iterator[None]:
    """Let jobs that run inside the block send Arrow batches of about ``most`` bytes to Python.

    By default a batch has up to 10,000 rows, which both sides hold in memory.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, most)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each part has at most ``most`` bytes of text, or values of a list column.

    A longer text or list comes alone and whole.  Empty batches are passed over.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(column)
        lengths = pc.list_value_length(values) if pa.types.is_list(values.type) else pc.binary_length(values)
        sizes = pc.fill_null(lengths, 0).to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8_texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The texts as UTF-8 bytes; null reads as empty."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


def id_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the two columns an operator reads, as ``doc_id`` and ``text``."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))


def id_remainder(doc_id: str | Column, divisor: int) -> Column:
    """A repeatable split of documents: crc32 of the id's decimal text, modulo ``divisor``."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(column.cast("string").cast("binary")) % divisor


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values``; a run of length 0 sums to 0."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    ends = np.cumsum(lengths, dtype=np.int64)
    return total[ends] - total[ends - lengths]


def _hashable(column: str, kind: str) -> Column:
    """The column, with maps, which have no hash, as text."""
    return F.col(column).cast("string") if "map<" in kind else F.col(column)


def number_copies(docs: DataFrame, id_col: str, *same: str) -> DataFrame:
    """Each row as the struct ``doc``, with ``copy``, which counts the rows of an id, and of equal values of ``same``, from 0.

    The order depends on the values of the rows only, so equal tables are numbered
    alike.  Only rows whose id is repeated are moved.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    row = F.struct("*").alias("doc")
    repeated = docs.groupBy(F.col(id_col).alias("id")).count().where("count > 1").select("id").checkpoint()
    if repeated.isEmpty():
        return docs.select(row, F.lit(0).alias("copy"))
    order = F.xxhash64(*[_hashable(name, kind) for name, kind in docs.dtypes])
    rows = docs.select(row, order.alias("order"))
    here = F.col("doc")[id_col].eqNullSafe(F.col("id"))
    copies = Window.partitionBy(*[F.col("doc")[c] for c in (id_col, *same)]).orderBy("order")
    several = rows.join(repeated, here, "left_semi").select("doc", (F.row_number().over(copies) - 1).alias("copy"))
    return rows.join(repeated, here, "left_anti").select("doc", F.lit(0).alias("copy")).unionByName(several)


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """A number for each row that only rows with the same id and text share, also where ids repeat or are null."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def keyed_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``row``, the :func:`row_key`, ``id`` and ``text`` of all documents."""
    return docs.select(row_key(id_col, text_col).alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))


def drop_rows(docs: DataFrame, keys: DataFrame, id_col: str = "doc_id", text_col: str = "text", broadcast_rows: int = 1_000_000) -> DataFrame:
    """The rows of ``docs`` whose :func:`row_key` is not in the one column of ``keys``.

    A list of at most ``broadcast_rows`` keys goes to every task, so that the
    texts stay where they are; a longer one is joined by a shuffle.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    keys = keys.toDF("dropped").distinct().checkpoint()
    small = keys.count() <= broadcast_rows
    rows = docs.select(F.struct("*").alias("doc"), row_key(id_col, text_col).alias("row"))
    return rows.join(F.broadcast(keys) if small else keys, F.col("row") == F.col("dropped"), "left_anti").select("doc.*")
