"""Shards of nearly equal size by range partitioning with sampled splitters.

Records are ordered by a key.  A sample, weighted by record size, gives the
quantile boundaries of many narrow key ranges.  The ranges are then measured
exactly: one that is overfull because of heavy keys is subdivided, each heavy
key on its own, and consecutive ranges fill one shard after the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.offsets import running_offsets
from tillroll.session import ensure_checkpoint_dir

#: Sampled records per range boundary.
_SAMPLES = 32


def _range_of(key: str, bounds: list[int]) -> Column:
    """The number of boundaries that are at most ``key``, by binary search."""
    if not bounds:
        return F.lit(0)
    steps, step = [], 1 << (len(bounds).bit_length() - 1)
    while step:
        steps.append(step)
        step >>= 1
    listed = f"array({','.join(f'{b}L' for b in bounds)})"
    return F.expr(
        f"aggregate(array({','.join(map(str, steps))}), 0, (at, step) ->"
        f" if(at + step <= {len(bounds)} and element_at({listed}, least(at + step, {len(bounds)})) <= {key}, at + step, at))"
    )


def shard_by_size(
    records: DataFrame,
    id_col: str,
    key: Column,
    size: Column,
    shards: int,
    ranges_per_shard: int = 64,
) -> DataFrame:
    """Deal records to ``shards`` shards of nearly equal total size.

    ``key`` is a long; records with equal keys share a shard unless they
    outweigh a range, which is about ``1 / ranges_per_shard`` of a shard.
    ``size`` is a positive long.  Returns ``id_col``, ``key``, ``size``,
    ``shard`` and ``slot``, the record's gapless place in its shard from 0.
    Null keys count as 0.  Sizes differ between shards by about a range at
    most, or by the largest record.  An empty table gives an empty result.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    ensure_checkpoint_dir(records.sparkSession)
    rows = records.select(
        F.col(id_col), F.coalesce(key.cast("long"), F.lit(0)).alias("key"), size.cast("long").alias("size")
    ).checkpoint()
    total = rows.agg(F.sum("size")).first()[0] or 0
    ranges = shards * ranges_per_shard
    share = total / ranges or 1.0

    # Every record is drawn as often as its size holds the sampling step, the rest by chance.
    chance = F.shiftrightunsigned(F.xxhash64(id_col, "key", F.lit(7)), 11) / F.lit(float(1 << 53))
    sample = rows.select("key", F.floor(F.col("size") * _SAMPLES / F.lit(share) + chance).alias("times")).where("times > 0")
    quantiles = [i / ranges for i in range(1, ranges)]
    found = sample.agg(F.percentile("key", quantiles, F.col("times"))).first()[0] if quantiles else None
    bounds = sorted({max(-(2**63) + 1, min(2**63 - 1, int(b))) for b in found or []})

    placed = rows.withColumn("range", _range_of("key", bounds))
    sizes = placed.groupBy("range").agg(F.sum("size").alias("range_size"))
    overfull = sizes.where(F.col("range_size") > 2 * share).select("range")
    # At most one key per share of the total can be heavy, so this table is no longer than the list of ranges.
    heavy = (
        placed.join(F.broadcast(overfull), "range")
        .groupBy("range", "key")
        .agg(F.sum("size").alias("key_size"))
        .where(F.col("key_size") > share)
        .select("range", "key", F.ceil(F.col("key_size") / F.lit(share)).alias("parts"))
    )
    divided = placed.join(F.broadcast(heavy), ["range", "key"], "left").select(
        id_col,
        "key",
        "size",
        "range",
        F.when(F.col("parts").isNotNull(), F.col("key")).alias("heavy_key"),
        F.when(F.col("parts").isNotNull(), F.pmod(F.xxhash64(id_col), F.col("parts"))).alias("part"),
    )
    pieces = ["range", "heavy_key", "part"]
    # As many rows as there are ranges and their parts, whatever the number of records.
    order = Window.orderBy(*pieces).rowsBetween(Window.unboundedPreceding, 0)
    filled = divided.groupBy(*pieces).agg(F.sum("size").alias("piece_size"))
    middle = F.sum("piece_size").over(order) - F.col("piece_size") / 2
    to_shard = filled.select(
        *[F.col(c).alias(f"_{c}") for c in pieces],
        F.least(F.floor(middle * shards / F.lit(float(total or 1))), F.lit(shards - 1)).cast("int").alias("shard"),
    )
    match = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in pieces]
    dealt = divided.join(F.broadcast(to_shard), match).select(id_col, "key", "size", "shard", F.lit(1).alias("one"))
    return running_offsets(dealt, ["shard"], [F.col("key"), F.col(id_col)], F.xxhash64("key", id_col), {"slot": "one"}).select(
        id_col, "key", "size", "shard", "slot"
    )
