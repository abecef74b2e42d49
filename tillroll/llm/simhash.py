"""Near-duplicate groups by SimHash fingerprints and an index of Hamming balls.

The index lists every fingerprint under all whole codes that differ from it in
at most one bit.  Two fingerprints with up to two differing bits always share an
entry, and an entry can hold 65 fingerprints at most, however many near copies the corpus has.  So no
group is ever expanded into all of its pairs: each entry links its members to
one of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import id_text, slices, utf8_texts
from tillroll.llm.components import connected_components
from tillroll.session import ensure_checkpoint_dir

#: Shingles whose bits are counted at once.
_BLOCK = 1 << 16


def simhash64(text: bytes, shingle_words: int = 3, seed: int = 42) -> int:
    """The unsigned 64-bit SimHash of a UTF-8 text; 0 if it has no words.

    Words are split at ASCII white space after lower-casing A-Z.  A bit is set
    if more than half of the shingles' XXH64 hashes have it, repeats counted.
    A text of fewer words than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    width = min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - width + 1].tolist()
    ends = ends[width - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for i in range(0, len(starts), _BLOCK):
        hashes = [digest(joined[a:b], seed) for a, b in zip(starts[i : i + _BLOCK], ends[i : i + _BLOCK])]
        bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def fingerprints(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3
) -> DataFrame:
    """``(doc_id, fingerprint)`` of every text, the fingerprint as a signed long; null text counts as empty."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            codes = np.array([simhash64(t, shingle_words) for t in utf8_texts(part)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(codes.view(np.int64))], ["doc_id", "fingerprint"]
            )

    return id_text(docs, id_col, text_col).mapInArrow(hashed, "doc_id long, fingerprint long")


def fingerprint_links(codes: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``fingerprint`` values at most ``max_bits`` apart.

    Both ends are verified by their whole distance.  Fingerprints within the
    distance of each other are linked directly or through a third that is
    within it of both.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2: the index lists balls of one changed bit")
    code = F.col("fingerprint")
    # Step 64 stands for the code itself, 0-63 for a changed bit.
    flipped = F.expr("if(step = 64, 0L, shiftleft(1L, step))")
    # The codes are few bytes but become 65 times as many rows, so they are spread over all tasks again.
    tasks = int(codes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    entries = (
        codes.select(code)
        .distinct()
        .repartition(tasks)
        .select(code, F.explode(F.sequence(F.lit(0), F.lit(64))).alias("step"))
        .select(code.bitwiseXOR(flipped).alias("entry"), flipped.alias("bit"), (F.col("step") == 64).alias("itself"))
        .groupBy("entry")
        .agg(F.expr("bit_or(bit)").alias("bits"), F.max("itself").alias("itself"))
        .where("bit_count(bits) + cast(itself as int) > 1")
    )
    members = entries.select(
        F.expr(
            "concat(if(itself, array(entry), array()),"
            " transform(filter(sequence(0, 63), s -> (bits & shiftleft(1L, s)) <> 0), s -> entry ^ shiftleft(1L, s)))"
        ).alias("members")
    )
    # The entry's own fingerprint comes first if it is there; it is one bit from the others.
    pairs = members.select(F.col("members")[0].alias("a"), F.explode(F.expr("slice(members, 2, 64)")).alias("b"))
    return pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)


def simhash_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_bits: int = 2,
) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``max_bits`` differing bits.

    Returns ``doc_id``, ``fingerprint`` (signed long) and ``component_id``, the
    smallest ``doc_id`` that links reach; a document without near copies is its
    own component.  Null and empty texts have fingerprint 0 and form one group
    with whatever is close to it.  Rows that repeat an id are returned as often
    as they come.  An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    codes = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    first = codes.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    linked = connected_components(fingerprint_links(codes, max_bits), "a", "b").select(
        F.col("node").alias("fingerprint"), "component"
    )
    classes = first.join(linked, "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    lowest = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = classes.join(lowest, "component").select("fingerprint", "component_id")
    return codes.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")
