"""Jobs over the invoice-line table: cleaning, the load report, customer
features, rule segments and audiences.  Each job takes the session and the
folder holding the tables and returns a lazy DataFrame."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import cleaning, features, segments
from tillroll.session import work_path
from tillroll.sources.tables import read_table


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines")


def classified_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct typed lines with their rejection reason, kept for reuse: a job
    reads them for its bounds, thresholds and final plan, and parsing the
    text once is cheaper than re-reading it."""
    return cleaning.classify_lines(invoice_lines(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_transactions(classified_lines(spark, data_dir))


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines with only what customers, models and products are computed from.

    Not kept by itself.  A job that reads them more than once keeps them with
    :func:`kept_purchases` before its first use; they take a fraction of the whole lines.
    """
    return cleaning.purchase_lines(invoice_lines(spark, data_dir))


def kept_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)


def model_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines passing the model gate (customer, date, finite revenue >= 0), from kept ones."""
    return cleaning.model_input(kept_purchases(spark, data_dir))


def customer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer features from totals that are kept for reuse: one row per customer,
    read by the snapshot, the thresholds, the labels and the profiles of the same job.
    The lines are read once and not kept."""
    totals = features.customer_totals(purchases(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    return features.finish_features(totals, features.default_snapshot(totals))


def segmented_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segmented_customers(customer_table(spark, data_dir))


def customer_number_mod(k: int) -> F.Column:
    """The integer customer number modulo ``k`` (a stand-in cluster label)."""
    exact = F.expr("try_cast(customer_id AS BIGINT)")
    approx = F.expr("try_cast(customer_id AS DOUBLE)")
    return F.coalesce(F.pmod(exact, F.lit(k)), F.pmod(approx, F.lit(float(k))).cast("bigint")).cast("int")


# ---- cleaning -------------------------------------------------------------


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct invoice lines with the number of copies of each."""
    return cleaning.dedup_lines(invoice_lines(spark, data_dir))


def parse_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct invoice-date text with its parsed timestamp."""
    return cleaning.parsed_dates(invoice_lines(spark, data_dir))


def coerce_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct quantity, price and customer text with its number."""
    return cleaning.coerced_numerics(invoice_lines(spark, data_dir))


def reject_reasons(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Distinct lines with their first rejection reason; the rejected ones are
    written to a quarantine table (Parquet) first."""
    classified = classified_lines(spark, data_dir)
    target = quarantine_path or work_path(spark, "quarantine")
    cleaning.quarantine(classified).write.mode("append").parquet(target)
    return cleaning.reject_reasons(classified)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept invoice lines, typed, with revenue."""
    return clean_lines(spark, data_dir)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load quality counters of the invoice-line table."""
    return cleaning.quality_report(classified_lines(spark, data_dir))


def model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines fit for the predictive models."""
    return model_lines(spark, data_dir)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored-rule violations among the distinct raw lines."""
    return cleaning.constraint_violations(classified_lines(spark, data_dir))


def quarantine_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected and kept distinct lines per export file."""
    return cleaning.quarantine_by_file(classified_lines(spark, data_dir))


# ---- customers ------------------------------------------------------------


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer purchase features at the default snapshot."""
    return customer_table(spark, data_dir)


def sales_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline customers, orders, revenue and order value."""
    return features.sales_overview(clean_lines(spark, data_dir))


def spend_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per log-spend bin."""
    return features.spend_histogram(customer_table(spark, data_dir))


def rfm_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-segment cut-offs."""
    return segments.rfm_thresholds(customer_table(spark, data_dir))


def approx_rfm_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-segment cut-offs from approximate quantiles."""
    return segments.approx_rfm_thresholds(customer_table(spark, data_dir))


def rule_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's rule segment."""
    return segments.rule_segments(customer_table(spark, data_dir))


def winsorize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clipped clustering inputs."""
    return segments.winsorize_features(customer_table(spark, data_dir))


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled clustering inputs."""
    return segments.robust_scale(segments.winsorize_features(customer_table(spark, data_dir)))


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every rule segment (the lifecycle overview)."""
    return segments.segment_profiles(segmented_table(spark, data_dir))


def audience_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audience sizes over the segment / recency / high-value grid."""
    return segments.audience_summary(segmented_table(spark, data_dir))


def audience_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 100 spenders per rule segment."""
    return segments.audience_top_customers(segmented_table(spark, data_dir))
