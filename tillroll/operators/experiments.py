"""Campaign experiments: random holdouts, and the revenue that a campaign added."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.history import segments_at


def assign_holdout(audience: DataFrame, share: float = 0.10, salt: str = "holdout-1") -> DataFrame:
    """``audience`` with ``arm``: 'holdout' for a random ``share`` of the customers of each objective.

    The arm follows from the objective, the customer number and ``salt`` alone:
    it stays when others join, and is drawn anew for every objective.  A new
    ``salt`` draws all arms again.
    """
    if not 0 <= share <= 1:
        raise ValueError("the holdout share must lie between 0 and 1")
    steps = 1_000_000
    draw = F.pmod(F.xxhash64(F.lit(salt), "objective", "customer_id"), F.lit(steps))
    return audience.withColumn("arm", F.when(draw < round(share * steps), "holdout").otherwise("treatment"))


def counted_assignments(assignments: DataFrame, days: int, last_sale) -> DataFrame:
    """One row per offer and customer that can be compared: ``arm`` and ``assigned_at``.

    The earliest assignment counts.  Customers in both arms are left out, and
    those with fewer than ``days`` days of sales after their assignment.
    """
    arm = F.lower("arm")
    valid = assignments.select("offer_id", "customer_id", arm.alias("arm"), "assigned_at").where(F.col("arm").isin("treatment", "holdout"))
    once = valid.groupBy("offer_id", "customer_id").agg(
        F.min("assigned_at").alias("assigned_at"), F.min("arm").alias("arm"), F.max("arm").alias("other")
    )
    full = F.col("assigned_at") + F.make_dt_interval(F.lit(days)) <= F.lit(str(last_sale)).cast("timestamp_ntz")
    return once.where((F.col("arm") == F.col("other")) & full).drop("other")


def window_revenue(assigned: DataFrame, lines: DataFrame, days: int) -> DataFrame:
    """``assigned`` with ``outcome``: each customer's revenue after their own assignment, up to ``days`` days later.

    Windows and sales meet by customer and period of ``days`` days.  A window
    touches two periods, so nothing is compared with a customer's whole history.
    """
    def period(moment):
        return F.floor(F.unix_date(F.to_date(moment)) / days)

    sales = lines.groupBy(F.col("customer_id").alias("buyer"), "invoice_date").agg(F.sum("revenue").alias("revenue"))
    sales = sales.withColumn("sold", period("invoice_date"))
    first = period("assigned_at")
    touched = assigned.withColumn("period", F.explode(F.array(first, first + 1)))
    until = F.col("assigned_at") + F.make_dt_interval(F.lit(days))
    within = (F.col("invoice_date") > F.col("assigned_at")) & (F.col("invoice_date") <= until)
    bought = touched.join(sales, (F.col("customer_id") == F.col("buyer")) & (F.col("period") == F.col("sold")) & within)
    totals = bought.groupBy("offer_id", "customer_id").agg(F.sum("revenue").alias("revenue"))
    return assigned.join(totals, ["offer_id", "customer_id"], "left").withColumn("outcome", F.coalesce("revenue", F.lit(0.0))).drop("revenue")


def campaign_uplift(assignments: DataFrame, offers: DataFrame, lines: DataFrame, days: int = 30) -> DataFrame:
    """Revenue per customer of the treated and the held-out customers of each offer and segment, and what the offer added.

    ``offers`` has one row per offer to report.  Segments are those held before
    the offer was first assigned, so that the campaign can't move anyone between
    them; they are null for customers without earlier purchases.
    """
    assigned = assignments.distinct().join(F.broadcast(offers.select("offer_id").distinct()), "offer_id", "left_semi")
    starts = assigned.groupBy("offer_id").agg(F.min("assigned_at").alias("moment"))
    last_sale = lines.agg(F.max("invoice_date")).first()[0]
    if last_sale is None:
        lines = lines.limit(0)
    # One moment per offer.
    moments = [row["moment"] for row in starts.select("moment").distinct().collect()]
    outcomes = window_revenue(counted_assignments(assigned, days, last_sale), lines, days)
    labels = segments_at(lines, moments, before=True).withColumnRenamed("rule_segment", "segment")
    placed = outcomes.join(F.broadcast(starts), "offer_id").join(labels, ["moment", "customer_id"], "left")

    def of(arm: str, value):
        return F.when(F.col("arm") == arm, value)

    rows = placed.groupBy("offer_id", "segment").agg(
        F.count(of("treatment", F.lit(1))).alias("treated_customers"),
        F.count(of("holdout", F.lit(1))).alias("holdout_customers"),
        F.avg(of("treatment", F.col("outcome"))).alias("treated_mean"),
        F.avg(of("holdout", F.col("outcome"))).alias("holdout_mean"),
    )
    share = F.col("holdout_customers") / (F.col("treated_customers") + F.col("holdout_customers"))
    added = F.col("treated_customers") * (F.col("treated_mean") - F.col("holdout_mean"))
    return rows.select(
        "offer_id", "segment", "treated_customers", "holdout_customers", share.alias("holdout_share"),
        "treated_mean", "holdout_mean", added.alias("incremental_revenue"),
    )
