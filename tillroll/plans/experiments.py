"""Jobs that plan and measure campaign experiments, and follow customers over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import experiments, history, segments, targeting
from tillroll.plans.customers import clean_lines, segmented_table
from tillroll.session import work_path
from tillroll.sources.tables import read_table


def holdout_assignment(spark: SparkSession, data_dir: str, share: float = 0.10) -> DataFrame:
    """Treatment and holdout customers of the segment recommended for each campaign objective."""
    customers = segmented_table(spark, data_dir)
    targets = targeting.target_segments(targeting.minmax_normalize(segments.segment_profiles(customers)))
    best = targets.where("is_winner").select("objective", F.col("segment").alias("rule_segment"))
    audience = customers.join(F.broadcast(best), "rule_segment").select("objective", "customer_id", F.col("rule_segment").alias("segment"))
    return experiments.assign_holdout(audience, share)


def campaign_uplift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measured 30-day revenue that each priced offer added, per customer segment."""
    offers = targeting.usable_offers(read_table(spark, data_dir, "offers"))
    return experiments.campaign_uplift(read_table(spark, data_dir, "offer_assignments"), offers, clean_lines(spark, data_dir))


def segment_migration(spark: SparkSession, data_dir: str, history_path: str | None = None) -> DataFrame:
    """Moves between rule segments from each snapshot to the next.

    The segment of every customer at every snapshot is stored at
    ``history_path`` first, by default a new folder below the shared one.
    """
    lines = clean_lines(spark, data_dir)
    held = history.segments_at(lines, history.monthly_moments(lines))
    path = history_path or work_path(spark, "segment-history")
    held.select(F.to_date("moment").alias("snapshot_date"), "customer_id", "rule_segment").write.parquet(path)
    return history.segment_moves(spark.read.parquet(path))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each first-purchase-month cohort that buys again in each later month."""
    return history.cohort_retention(clean_lines(spark, data_dir))
