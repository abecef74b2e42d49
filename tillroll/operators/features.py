"""Per-customer recency, frequency and spend features and headline aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import whole_days
from tillroll.functions.stats import scalar_value

FEATURE_COLUMNS = [
    "customer_id",
    "first_purchase",
    "last_purchase",
    "frequency",
    "monetary",
    "units",
    "unique_products",
    "recency",
    "tenure",
    "avg_order_value",
    "purchase_rate",
]


def default_snapshot(totals: DataFrame) -> Column:
    """The latest purchase of all customers plus exactly 24 hours, as a literal."""
    latest = scalar_value(totals.agg(F.max("last_purchase")))
    return F.lit(latest).cast("timestamp_ntz") + F.expr("INTERVAL 24 HOURS")


def customer_features(clean: DataFrame, snapshot: Column | None = None) -> DataFrame:
    """One row per customer with purchase timing, frequency, spend and rates.

    ``snapshot`` only sets the reference instant; rows after it are not
    filtered.
    """
    totals = customer_totals(clean)
    return finish_features(totals, snapshot if snapshot is not None else default_snapshot(totals))


def customer_totals(clean: DataFrame) -> DataFrame:
    """What the features of a customer are made from, whatever the snapshot.

    The distinct counts are planned as two-phase aggregates, so a customer
    holding a large share of the lines is still spread over tasks before its
    final count.
    """
    return clean.groupBy("customer_id").agg(
        F.min("invoice_date").alias("first_purchase"),
        F.max("invoice_date").alias("last_purchase"),
        F.count_distinct("invoice_no").alias("frequency"),
        F.sum("revenue").alias("monetary"),
        F.sum("quantity").alias("units"),
        F.count_distinct("stock_code").alias("unique_products"),
    )


def finish_features(agg: DataFrame, snap: Column) -> DataFrame:
    """Derived measures from first/last purchase, frequency and spend."""
    recency = F.greatest(whole_days(F.col("last_purchase"), snap), F.lit(0)).cast("bigint")
    tenure = F.greatest(whole_days(F.col("first_purchase"), snap), F.lit(1)).cast("bigint")
    return (
        agg.withColumn("recency", recency)
        .withColumn("tenure", tenure)
        .withColumn(
            "avg_order_value", F.col("monetary") / F.greatest(F.col("frequency"), F.lit(1)).cast("double")
        )
        .withColumn("purchase_rate", F.col("frequency") / F.col("tenure").cast("double") * 30.0)
        .select(
            "customer_id",
            "first_purchase",
            "last_purchase",
            F.col("frequency").cast("bigint").alias("frequency"),
            F.col("monetary").cast("double").alias("monetary"),
            F.col("units").cast("double").alias("units"),
            F.col("unique_products").cast("bigint").alias("unique_products"),
            "recency",
            "tenure",
            "avg_order_value",
            "purchase_rate",
        )
    )


def sales_overview(clean: DataFrame) -> DataFrame:
    """Distinct customers and orders, revenue and mean revenue per invoice."""
    per_invoice = clean.groupBy("invoice_no").agg(F.sum("revenue").alias("r"))
    customers = F.lit(scalar_value(clean.agg(F.count_distinct("customer_id"))))
    return per_invoice.agg(
        customers.cast("bigint").alias("customers"),
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.sum("r").alias("revenue"),
        F.avg("r").alias("avg_order_value"),
    )


def spend_histogram(features: DataFrame, bins: int = 45) -> DataFrame:
    """Customers per equal-width bin of ln(1 + monetary); every bin present."""
    x = features.select(F.log1p("monetary").alias("x"))
    bounds = x.agg(F.min("x"), F.max("x")).first()
    lo = F.lit(bounds[0]).cast("double")
    hi = F.lit(bounds[1]).cast("double")
    width = (hi - lo) / F.lit(float(bins))
    binned = x.select(
        F.when(width > 0, F.least(F.floor((F.col("x") - lo) / width) + 1, F.lit(bins)))
        .otherwise(F.lit(1))
        .cast("int")
        .alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("customers"))
    spine = features.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (
        spine.join(counts, "bin", "left")
        .select(
            "bin",
            (lo + (F.col("bin") - 1) * width).alias("lower"),
            (lo + F.col("bin") * width).alias("upper"),
            F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"),
        )
    )
