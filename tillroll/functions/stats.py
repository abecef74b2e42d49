"""Distributed statistics: exact interpolated quantiles, average-tie percent
ranks and scalar attachment.

Exact quantiles are computed without gathering a column into one task.  A
first pass finds, per group and column, an approximate bracket around each
wanted order statistic (``percentile_approx`` with a known rank error); a
second pass counts the values below the bracket and the distinct values inside
it.  Only the bracket's distinct values (a few per ten thousand rows, or all of
a small group) meet in one task, where a cumulative count picks the two order
statistics and interpolates between them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ACCURACY = 10_000


def exact_quantiles(
    df: DataFrame,
    specs: Sequence[tuple[str, str, float]],
    by: Sequence[str] = (),
    accuracy: int = _ACCURACY,
) -> DataFrame:
    """Linear-interpolation quantiles, as numpy's default, per group.

    ``specs`` holds ``(output_name, column, q)``; the q-quantile of n non-null
    values is the interpolation between the order statistics around 0-based
    position ``(n - 1) q``.  Returns one row per group of ``by`` (one row when
    ``by`` is empty, null values when the group has no data).
    """
    by = list(by)
    columns = list(dict.fromkeys(c for _, c, _ in specs))
    qs = {c: sorted({q for _, cc, q in specs if cc == c}) for c in columns}
    err = 1.0 / accuracy
    slack = 3 * err

    long = df.select(
        *by,
        F.inline(
            F.array(
                *[F.struct(F.lit(c).alias("_c"), F.col(c).cast("double").alias("_v")) for c in columns]
            )
        ),
    ).where(F.col("_v").isNotNull() & ~F.isnan("_v"))

    probes = sorted({p for c in columns for q in qs[c] for p in (max(0.0, q - slack), min(1.0, q + slack))})
    stats = long.groupBy(*by, "_c").agg(
        F.count("_v").alias("_n"),
        F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
        F.percentile_approx("_v", probes, accuracy).alias("_p"),
    )
    small = F.col("_n") * F.lit(err) < F.lit(2.0)
    bracket_rows = []
    for c in columns:
        for q in qs[c]:
            ia = probes.index(max(0.0, q - slack)) + 1
            ib = probes.index(min(1.0, q + slack)) + 1
            bracket_rows.append(
                F.when(
                    F.col("_c") == c,
                    F.struct(
                        F.lit(q).alias("_q"),
                        F.when(small, F.col("_min")).otherwise(F.element_at("_p", ia)).alias("_a"),
                        F.when(small, F.col("_max")).otherwise(F.element_at("_p", ib)).alias("_b"),
                    ),
                )
            )
    brackets = stats.select(
        *by, "_c", "_n", F.inline(F.array_compact(F.array(*bracket_rows)))
    ).withColumn("_pos", (F.col("_n") - 1) * F.col("_q"))

    joined = (
        # A few rows per group; without the hint every value would be sent to another task.
        long.join(F.broadcast(brackets), [*by, "_c"])
        .where(F.col("_v") <= F.col("_b"))
        .select(*by, "_c", "_q", "_pos", F.when(F.col("_v") >= F.col("_a"), F.col("_v")).alias("_k"))
    )
    counted = joined.groupBy(*by, "_c", "_q", "_pos", "_k").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.partitionBy(*by, "_c", "_q").orderBy(F.col("_k").asc_nulls_first())
    counted = counted.withColumn("_cum", F.sum("_cnt").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    lo = F.floor("_pos")
    picked = counted.groupBy(*by, "_c", "_q", "_pos").agg(
        F.min(F.when(F.col("_k").isNotNull() & (F.col("_cum") > lo), F.col("_k"))).alias("_x0"),
        F.min(F.when(F.col("_k").isNotNull() & (F.col("_cum") > lo + 1), F.col("_k"))).alias("_x1"),
    )
    frac = F.col("_pos") - F.floor("_pos")
    picked = picked.withColumn(
        "_val",
        F.when(frac == 0, F.col("_x0")).otherwise(F.col("_x0") + frac * (F.col("_x1") - F.col("_x0"))),
    )
    outs = [
        F.max(F.when((F.col("_c") == c) & (F.col("_q") == F.lit(q)), F.col("_val"))).alias(name)
        for name, c, q in specs
    ]
    if by:
        return picked.groupBy(*by).agg(*outs)
    return picked.agg(*outs)


def totals_below(df: DataFrame, by: str, order: str, sums: dict[str, str], ranges: int = 100) -> DataFrame:
    """Add, per row, sums over the rows of its group with a smaller ``order`` value.

    ``sums`` maps new column names to the columns they sum; ``order`` values are
    distinct within a group, and null is the smallest.  Each group is split at
    quantiles into about ``ranges`` parts that are summed apart, and every part
    starts from the total of those before it.  There must be few groups, none null.
    """
    cuts = df.groupBy(by).agg(F.percentile_approx(order, [i / ranges for i in range(1, ranges)]).alias("_cuts"))
    parts = df.join(F.broadcast(cuts), by).withColumn(
        "_part", F.coalesce(F.size(F.filter("_cuts", lambda cut: cut < F.col(order))), F.lit(0))
    )
    earlier = Window.partitionBy(by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(by, "_part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.groupBy(by, "_part").agg(*[F.sum(c).alias(f"_{n}") for n, c in sums.items()])
    starts = starts.select(by, "_part", *[F.coalesce(F.sum(f"_{n}").over(earlier), F.lit(0)).alias(f"_{n}") for n in sums])
    placed = parts.select("*", *[F.coalesce(F.sum(c).over(within), F.lit(0)).alias(n) for n, c in sums.items()])
    joined = placed.join(F.broadcast(starts), [by, "_part"])
    return joined.select(*df.columns, *[(F.col(n) + F.col(f"_{n}")).alias(n) for n in sums])


def average_rank_pct(value: str | Column, partition: Sequence[str]) -> Column:
    """Percent rank with tied values sharing the mean of their ranks.

    ``(rank + (ties - 1) / 2) / rows`` with rank 1 for the smallest value, as
    pandas' ``rank(method='average', pct=True)``.
    """
    v = F.col(value) if isinstance(value, str) else value
    part = list(partition)
    ordered = Window.partitionBy(*part).orderBy(v.asc())
    ties = Window.partitionBy(*part, v)
    total = Window.partitionBy(*part)
    return (F.rank().over(ordered) + (F.count(F.lit(1)).over(ties) - 1) / 2.0) / F.count(F.lit(1)).over(total)


def attach(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row result (thresholds, bounds) to every row.

    The one-row result is computed once and its values enter the plan as
    literals: one small job, no join, and later stages never re-run the
    statistics.  Only that single row reaches the driver.
    """
    row = one_row.first()
    types = {f.name: f.dataType for f in one_row.schema.fields}
    return df.select("*", *[F.lit(None if row is None else row[c]).cast(types[c]).alias(c) for c in one_row.columns])


def scalar_value(one_value: DataFrame):
    """The single value of a one-row, one-column result (bounded by design)."""
    row = one_value.first()
    return None if row is None else row[0]


def spread(df: DataFrame) -> DataFrame:
    """``df`` for the right side of a join that must not gather it on the driver.

    Sizes of cached or stored tables are those of compressed columns.  Long texts
    that repeat look small there, and would be broadcast.
    """
    return df.hint("merge")


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where a null key matches a null key (a null
    series key is a series of its own).  Spark still plans a hash or
    sort-merge equi-join for null-safe equality."""
    renamed = right.select(
        *[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys]
    )
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])
