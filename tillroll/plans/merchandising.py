"""Jobs for product analytics and campaign targeting over the invoice lines."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import products, segments, targeting
from tillroll.plans.customers import clean_lines, kept_purchases, segmented_table
from tillroll.sources.tables import read_table


def merch(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.merchandise_lines(clean_lines(spark, data_dir))


def _lift(spark: SparkSession, data_dir: str, customers: DataFrame | None = None) -> DataFrame:
    """The lift table, kept for reuse: one row per segment and product, read by both rankings."""
    sold = products.merchandise_lines(kept_purchases(spark, data_dir))
    customers = segmented_table(spark, data_dir) if customers is None else customers
    return products.segment_product_lift(sold, customers).persist(StorageLevel.MEMORY_AND_DISK)


def merchandise_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines that sell goods."""
    return merch(spark, data_dir)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten products by revenue, units, orders and customers."""
    return products.top_products(merch(spark, data_dir))


def catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct product codes, names and categories."""
    clean = clean_lines(spark, data_dir)
    return products.catalog_summary(clean, products.merchandise_lines(clean))


def segment_product_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rule segment and product: buyers, orders, units, revenue, lift."""
    return _lift(spark, data_dir)


def popular_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most popular products of each rule segment."""
    return products.popular_products(_lift(spark, data_dir))


def distinctive_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most distinctive products of each rule segment."""
    return products.distinctive_products(_lift(spark, data_dir))


def segment_product_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popular and distinctive products of every rule segment, from raw lines.

    The lift table is computed once and feeds both rankings.
    """
    lift = _lift(spark, data_dir)
    pop = products.popular_products(lift).withColumn("ranking", F.lit("popular"))
    dis = products.distinctive_products(lift).withColumn("ranking", F.lit("distinctive"))
    cols = ["segment", "ranking", "rank", "stock_code", "description", "buyers", "orders", "units", "revenue", "lift", "score"]
    return pop.select(*cols).unionByName(dis.select(*cols))


def approx_product_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct buyers per product."""
    return products.approx_product_buyers(merch(spark, data_dir))


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_profiles(segmented_table(spark, data_dir))


def minmax_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment profile means scaled to [0, 1]."""
    return targeting.minmax_normalize(_profiles(spark, data_dir))


def target_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments scored and ranked for each campaign objective."""
    return targeting.target_segments(targeting.minmax_normalize(_profiles(spark, data_dir)))


def segment_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strategy, channel and offer note per rule segment."""
    return targeting.segment_strategy(segmented_table(spark, data_dir))


def facts_table(spark: SparkSession, data_dir: str, customers: DataFrame | None = None) -> DataFrame:
    kept_purchases(spark, data_dir)  # read for the customers, then for their products
    customers = segmented_table(spark, data_dir) if customers is None else customers
    lift = _lift(spark, data_dir, customers)
    return targeting.segment_facts(
        targeting.segment_strategy(customers),
        products.popular_products(lift),
        products.distinctive_products(lift),
    )


def segment_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One grounded fact record per rule segment."""
    return facts_table(spark, data_dir)


def campaign_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best segment per objective with channel and product candidates."""
    kept_purchases(spark, data_dir)
    customers = segmented_table(spark, data_dir)
    profiles = segments.segment_profiles(customers)
    targets = targeting.target_segments(targeting.minmax_normalize(profiles))
    strategy = targeting.segment_strategy(customers)
    return targeting.campaign_recommendation(targets, strategy, facts_table(spark, data_dir, customers))


def audience_revenue_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable offer priced for every rule-segment audience."""
    return targeting.audience_revenue_projection(
        segmented_table(spark, data_dir), read_table(spark, data_dir, "offers")
    )
