"""How customers looked at past moments: rule segments as of a date, moves
between them, and the return of purchase cohorts.

Lines are summed once per customer and span between two moments; running totals
over the spans then give the state at every moment, so the lines are read once
however many moments there are, and a customer with very many lines weighs no
more than any other after the first sum.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import whole_days
from tillroll.functions.stats import exact_quantiles
from tillroll.operators.segments import THRESHOLD_SPECS, rule_label


def segments_at(lines: DataFrame, moments: Sequence[dt.datetime], before: bool = False) -> DataFrame:
    """``moment``, ``customer_id`` and ``rule_segment`` of every customer seen by each moment.

    Only lines at or before a moment count, with ``before`` only earlier ones.
    Recency counts to the moment, with ``before`` to a day after the last line
    that counts.  Thresholds are those of the customers seen by the moment.
    """
    moments = sorted(set(moments))
    at = F.array(*[F.lit(str(m)).cast("timestamp_ntz") for m in moments]).cast("array<timestamp_ntz>")
    date = F.col("invoice_date")
    # The span of a line is the number of moments that come too early for it.
    span = F.size(F.filter(at, lambda m: m <= date if before else m < date)).alias("span")
    known = lines.select("customer_id", "invoice_no", "revenue", "invoice_date", span).where(F.col("span") < len(moments))
    orders = known.groupBy("customer_id", "invoice_no", "span").agg(F.sum("revenue").alias("revenue"), F.max("invoice_date").alias("last"))
    # An order counts where it is first seen.
    seen = F.row_number().over(Window.partitionBy("customer_id", "invoice_no").orderBy("span"))
    spans = (
        orders.withColumn("new", (seen == 1).cast("int"))
        .groupBy("customer_id", "span")
        .agg(F.sum("revenue").alias("revenue"), F.sum("new").alias("orders"), F.max("last").alias("last"))
    )
    ordered = Window.partitionBy("customer_id").orderBy("span")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, 0)
    until = F.coalesce(F.lead("span").over(ordered), F.lit(len(moments))) - 1
    states = spans.select(
        "customer_id",
        F.sum("revenue").over(so_far).alias("monetary"),
        F.sum("orders").over(so_far).alias("frequency"),
        F.max("last").over(so_far).alias("last"),
        F.sequence("span", until).alias("spans"),
    ).select("*", F.explode("spans").alias("span")).withColumn("moment", F.get(at, F.col("span"))).drop("spans", "span")
    if before:
        ends = states.groupBy("moment").agg((F.max("last") + F.expr("INTERVAL 24 HOURS")).alias("until"))
        states = states.join(F.broadcast(ends), "moment")
    else:
        states = states.withColumn("until", F.col("moment"))
    states = states.withColumn("recency", F.greatest(whole_days(F.col("last"), F.col("until")), F.lit(0)))
    thresholds = exact_quantiles(states, THRESHOLD_SPECS, by=["moment"])
    return states.join(F.broadcast(thresholds), "moment").select("moment", "customer_id", rule_label().alias("rule_segment"))


def monthly_moments(lines: DataFrame, first_after: int = 90, step: int = 30) -> list[dt.datetime]:
    """Midnights every ``step`` days, from ``first_after`` days after the first line's day up to the last line."""
    first, last = lines.agg(F.min("invoice_date"), F.max("invoice_date")).first()
    if first is None:
        return []
    start = dt.datetime.combine(first.date(), dt.time()) + dt.timedelta(days=first_after)
    return [start + dt.timedelta(days=i * step) for i in range((last - start).days // step + 1)] if last >= start else []


def segment_moves(history: DataFrame) -> DataFrame:
    """Customers per move between the segments of two consecutive snapshots.

    ``history`` has ``snapshot_date``, ``customer_id`` and ``rule_segment``; a
    customer is in every snapshot from the first on.  ``from_segment`` is null
    for customers that are new since the snapshot before.
    """
    earlier = F.lag("rule_segment").over(Window.partitionBy("customer_id").orderBy("snapshot_date"))
    moves = history.select("snapshot_date", earlier.alias("from_segment"), F.col("rule_segment").alias("to_segment"))
    counts = moves.groupBy("snapshot_date", "from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers"))
    # A few rows per snapshot from here on.
    held = F.sum("customers").over(Window.partitionBy("snapshot_date", "from_segment"))
    first = F.min("snapshot_date").over(Window.partitionBy())
    share = F.when(F.col("from_segment").isNotNull(), F.col("customers") / held)
    return counts.select("*", share.alias("from_share"), first.alias("first")).where("snapshot_date > first").drop("first")


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Customers of each first-purchase month that buy again in each later month, months without any included."""
    month = F.trunc("invoice_date", "month").alias("activity_month")
    active = lines.select("customer_id", month).distinct()
    # At most one row per customer and month.
    active = active.withColumn("cohort_month", F.min("activity_month").over(Window.partitionBy("customer_id")))
    counts = active.groupBy("cohort_month", "activity_month").agg(F.count(F.lit(1)).alias("customers"))
    cohorts = counts.where("cohort_month = activity_month").select("cohort_month", F.col("customers").alias("cohort_customers"))
    last = counts.agg(F.max("activity_month").alias("last"))
    later = F.sequence(F.add_months("cohort_month", 1), F.col("last"), F.expr("INTERVAL 1 MONTH"))
    grid = cohorts.join(F.broadcast(last), F.col("cohort_month") < F.col("last")).withColumn("activity_month", F.explode(later))
    returning = F.coalesce("customers", F.lit(0)).cast("long")
    return grid.join(counts, ["cohort_month", "activity_month"], "left").select(
        "cohort_month",
        "activity_month",
        F.months_between("activity_month", "cohort_month").cast("int").alias("months_since"),
        "cohort_customers",
        returning.alias("returning_customers"),
        (returning / F.col("cohort_customers")).alias("retention"),
    )
