"""Jobs for weekly revenue per country and rule segment, baseline and ridge
backtests, bands and recursive forecasts."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.stats import null_safe_join
from tillroll.operators import forecast as R
from tillroll.operators import segments
from tillroll.plans.customers import clean_lines, customer_table
from tillroll.session import work_path

log = logging.getLogger(__name__)
KEY = "country"
#: The key of the one series that holds all revenue.
WHOLE = "series"
#: The columns of a forecast, one row per step.
FORECAST = ["step", "week_ending", "forecast", "lower", "upper", "method", "mae", "relative_mae", "reliability", "beats_naive"]


def _weekly_and_flag(spark: SparkSession, data_dir: str, key: str) -> tuple[DataFrame, bool]:
    """Weekly revenue per series, and whether an incomplete last week was left out."""
    lines = R.model_filtered(clean_lines(spark, data_dir))
    if key == "rule_segment":
        labels = segments.rule_segments(customer_table(spark, data_dir)).select("customer_id", "rule_segment")
        # One row per customer and day, so that no customer weighs much in the join.
        days = lines.groupBy("customer_id", F.to_date("invoice_date").alias("invoice_date"))
        lines = days.agg(F.sum("revenue").alias("revenue")).join(labels, "customer_id")
    if key == WHOLE:
        lines = lines.withColumn(WHOLE, F.lit("all"))
    weekly, dropped = R.weekly_revenue(lines, key)
    return weekly.persist(StorageLevel.MEMORY_AND_DISK), dropped


def _weekly(spark: SparkSession, data_dir: str, key: str = KEY) -> DataFrame:
    return _weekly_and_flag(spark, data_dir, key)[0]


def weekly_revenue(spark: SparkSession, data_dir: str, status_path: str | None = None) -> DataFrame:
    """Gap-free weekly revenue per country.

    Whether the last week was incomplete and left out is stored as a one-row
    table at ``status_path``, by default a new folder below the shared one.
    """
    weekly, dropped = _weekly_and_flag(spark, data_dir, KEY)
    status_path = status_path or work_path(spark, "weekly-revenue-status")
    spark.range(1).select(F.lit(dropped).alias("incomplete_week_dropped")).write.parquet(status_path)
    if dropped:
        log.warning("incomplete last week left out of weekly revenue; see %s", status_path)
    return weekly


def segment_weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free weekly revenue per rule segment."""
    return _weekly(spark, data_dir, "rule_segment")


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supervised forecasting rows per country."""
    return R.forecast_features(_weekly(spark, data_dir), KEY)


def clamp_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Safety cap and fallback value per country."""
    return R.clamp_bounds(_weekly(spark, data_dir), KEY)


def _baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.baseline_holdout(R.forecast_features(_weekly(spark, data_dir), KEY), KEY)


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout accuracy of the two baselines per country."""
    return R.accuracy(_baseline_predictions(spark, data_dir), KEY)


def forecast_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band half-width per country and baseline."""
    return R.band(_baseline_predictions(spark, data_dir), KEY)


def baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursive 12-week baseline forecasts per country with bands."""
    weekly = _weekly(spark, data_dir)
    feats = R.forecast_features(weekly, KEY)
    preds = R.baseline_holdout(feats, KEY)
    return R.baseline_forecast(weekly, R.band(preds, KEY), KEY, preds)


def forecast_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """12-week total per country and baseline, withheld when unreliable."""
    weekly = _weekly(spark, data_dir)
    feats = R.forecast_features(weekly, KEY)
    preds = R.baseline_holdout(feats, KEY)
    fc = R.baseline_forecast(weekly, R.band(preds, KEY), KEY, preds)
    return R.totals(fc, R.accuracy(preds, KEY), KEY)


def _ridge(spark: SparkSession, data_dir: str, key: str = KEY):
    return _fitted(_weekly(spark, data_dir, key), key)


def _fitted(weekly: DataFrame, key: str):
    runs = R.ridge_runs(weekly, key).persist(StorageLevel.MEMORY_AND_DISK)
    return weekly, runs


def ridge_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge coefficients per country for the backtest and final fits."""
    _, runs = _ridge(spark, data_dir)
    return R.ridge_coefficients(runs, KEY)


def forecast_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked final ridge coefficients per country."""
    _, runs = _ridge(spark, data_dir)
    return R.drivers(R.ridge_coefficients(runs, KEY), KEY)


def _all_predictions(weekly: DataFrame, runs: DataFrame, key: str = KEY) -> DataFrame:
    feats = R.forecast_features(weekly, key)
    base = R.baseline_holdout(feats, key)
    cols = [key, "week_ending", "holdout_weeks", "actual", "method", "prediction"]
    return base.select(*cols).unionByName(R.ridge_holdout(runs, feats, key).select(*cols))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-step holdout MAE of ridge and both baselines, with the selection."""
    weekly, runs = _ridge(spark, data_dir)
    return R.select_method(_all_predictions(weekly, runs), KEY)


def _selected_forecast(weekly: DataFrame, key: str) -> DataFrame:
    """The forecast of each series by its best method in the backtest, with the accuracy it showed there."""
    weekly, runs = _fitted(weekly, key)
    # A few rows per series, read by the choice of method, the bands and the accuracy.
    preds = _all_predictions(weekly, runs, key).persist(StorageLevel.MEMORY_AND_DISK)
    chosen = R.select_method(preds, key).where("selected").select(key, "method")
    bands = R.band(preds, key)
    baseline = R.baseline_forecast(weekly, bands, key, preds)
    ridge = runs.where(F.col("kind") == "forecast").select(
        key, F.lit("ridge").alias("method"), "step", "week_ending", F.col("value").alias("forecast")
    )
    ridge = null_safe_join(ridge, bands, [key, "method"], "left").select(
        key, "method", "step", "week_ending", "forecast",
        F.greatest(F.lit(0.0), F.col("forecast") - F.col("band")).alias("lower"),
        (F.col("forecast") + F.col("band")).alias("upper"),
    )
    every = baseline.unionByName(ridge)
    accuracy = R.accuracy(preds, key).select(key, "method", "mae", "relative_mae", "reliability", "beats_naive")
    return null_safe_join(null_safe_join(every, chosen, [key, "method"]), accuracy, [key, "method"])


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """12-week forecast per country with the backtest-selected method, a band
    from that method's holdout errors, and its reliability."""
    return _selected_forecast(_weekly(spark, data_dir), KEY)


def segment_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same forecast for the revenue of each rule segment."""
    return _selected_forecast(_weekly(spark, data_dir, "rule_segment"), "rule_segment").select("rule_segment", *FORECAST)


def total_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same forecast for the revenue of all countries together; fails if the history is too short for one."""
    weekly, dropped = _weekly_and_flag(spark, data_dir, WHOLE)
    rows = R.forecast_features(weekly, WHOLE).count()
    if rows < R.MIN_FEATURE_ROWS:
        raise ValueError(f"a forecast needs {R.MIN_FEATURE_ROWS} weeks with 13 weeks before them; there are {rows}")
    return _selected_forecast(weekly, WHOLE).select(*FORECAST, F.lit(dropped).alias("incomplete_week_dropped"))
