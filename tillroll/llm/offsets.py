"""Running totals within groups of any size, in DataFrame operations alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that share one bucket, on average.
BUCKET_ROWS = 4_000


def running_offsets(df: DataFrame, group: list[str], order: list[Column], key: Column, sizes: dict[str, str]) -> DataFrame:
    """Add, per row, the sum of the sizes of all earlier rows of its group.

    ``sizes`` maps new column names to the columns they sum.  Rows of a group
    are ordered by a bucket of the hash of ``key``, then by ``order``; a bucket
    holds about ``BUCKET_ROWS`` rows, so a group that has most rows is still
    spread over many tasks.  The order depends on the rows and their number
    only.  Rows that are equal in ``order`` and ``key`` may swap places.
    """
    buckets = df.count() // BUCKET_ROWS + 1
    hashed = df.withColumn("_bucket", F.pmod(key, F.lit(buckets)))
    groups = [*group, "_bucket"]
    totals = hashed.groupBy(*groups).agg(*[F.sum(c).alias(f"_{name}") for name, c in sizes.items()])
    earlier = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*groups, *[F.coalesce(F.sum(f"_{n}").over(earlier), F.lit(0)).alias(f"_{n}") for n in sizes])
    within = Window.partitionBy(*groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = hashed.select("*", *[F.coalesce(F.sum(c).over(within), F.lit(0)).alias(n) for n, c in sizes.items()])
    same = [F.col(f"p.{g}").eqNullSafe(F.col(f"t.{g}")) for g in groups]
    joined = placed.alias("p").join(totals.alias("t"), same)
    kept = [F.col(f"p.{c}") for c in df.columns]
    return joined.select(*kept, *[(F.col(f"p.{n}") + F.col(f"t._{n}")).alias(n) for n in sizes])
