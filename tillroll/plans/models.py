"""Jobs for the churn and repeat-purchase models: calendar, point-in-time
panel, labels, split, standardisation, fits, validation metrics, scoring and
segment summaries."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import features as feats
from tillroll.operators import propensity as P
from tillroll.operators import segments
from tillroll.plans.customers import customer_table, model_lines
from tillroll.session import work_path
from tillroll.sources.tables import read_table

log = logging.getLogger(__name__)


class PanelRun:
    """Model lines, the snapshot plan and the labelled panel of one job.

    The split, the statistics, every fit and the metrics read the panel again.
    What is persisted are the customers' states, of which there are far fewer:
    a panel row repeats a state until the next purchase.
    """

    def __init__(self, spark: SparkSession, data_dir: str, targets=None):
        self.spark = spark
        self.lines = model_lines(spark, data_dir)
        wanted = targets or P.TARGETS
        self.plan = P.calendar_plan(self.lines, wanted)
        self.panel = P.labelled_states(P.persist(P.purchase_states(self.lines, self.plan)), self.plan)
        P.check_two_classes(self.panel)

    @cached_property
    def split_table(self) -> DataFrame:
        return P.temporal_split(self.panel, self.plan)

    @cached_property
    def split_panel(self) -> DataFrame:
        """The panel with each row's part; both parts were checked to hold both classes."""
        self.split_table
        return P.with_split(self.panel, self.plan)


def snapshot_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training snapshot dates of both targets."""
    plan = P.calendar_plan(model_lines(spark, data_dir))
    return P.snapshot_calendar(spark, plan).select("target", "snapshot_date", "horizon_days")


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer features as they stood at each training snapshot."""
    lines = model_lines(spark, data_dir)
    plan = P.calendar_plan(lines)
    return P.point_in_time_panel(lines, plan).select("target", "snapshot_date", "customer_id", *P.PANEL_FEATURES)


def purchase_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat and churn labels of every panel row."""
    run = PanelRun(spark, data_dir)
    return run.panel.select("target", "snapshot_date", "customer_id", "label")


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train / valid assignment of each target's snapshots."""
    return PanelRun(spark, data_dir).split_table


def _standardized(run: PanelRun, fit: str) -> DataFrame:
    panel = run.split_panel
    basis = panel.where(F.col("split") == "train") if fit == "train" else panel
    # One row per target, computed once.
    stats = P.feature_statistics(basis)
    stats = run.spark.createDataFrame(stats.collect(), stats.schema)
    return P.standardize(panel, stats), stats


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel features z-scored with training-row statistics."""
    z, _ = _standardized(PanelRun(spark, data_dir), "train")
    return z.select("target", "snapshot_date", "customer_id", *P.PANEL_FEATURES)


def fitted_coefficients(run: PanelRun, model_dir: str | None = None, fits: Sequence[str] = ("train", "all")):
    """Coefficients and statistics of the 'train' fit (training rows, training
    statistics) and the 'all' fit (all rows, statistics recomputed) per target."""
    rows = []
    stats = {}
    for fit in fits:
        z, st = _standardized(run, fit)
        z = P.persist(z.where(F.col("split") == "train") if fit == "train" else z)
        stats[fit] = st
        for target in run.plan["targets"]:
            model = P.fit_logistic(z, target, fit, model_dir)
            rows += P.coefficient_rows(model, target, fit)
        z.unpersist()
    return P.coefficient_table(run.spark, rows), stats


def propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic coefficients per target for the train and all-row fits; both
    fitted models are saved below the shared folder."""
    run = PanelRun(spark, data_dir)
    coefs, _ = fitted_coefficients(run, work_path(spark, "propensity-models"))
    return coefs


def _valid_stand_in(run: PanelRun) -> DataFrame:
    return run.split_panel.where(F.col("split") == "valid").withColumn("p", P.stand_in_score())


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout ROC-AUC of the stand-in score per target."""
    m = P.ranking_metrics(_valid_stand_in(PanelRun(spark, data_dir)))
    return m.select("target", "roc_auc", "positives", "negatives")


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout average precision of the stand-in score per target."""
    m = P.ranking_metrics(_valid_stand_in(PanelRun(spark, data_dir)))
    return m.select("target", "average_precision")


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout Brier score and split sizes of the stand-in score per target."""
    run = PanelRun(spark, data_dir)
    return P.validation_summary(_valid_stand_in(run), run.split_table)


def model_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked standardised coefficients of each all-row model."""
    coefs, _ = fitted_coefficients(PanelRun(spark, data_dir), fits=["all"])
    return P.model_drivers(coefs.drop("fit"))


def scoring_features(customers: DataFrame) -> DataFrame:
    """Features of every customer as of the midnight after the last sale day.

    Only what depends on the day is computed anew, so no invoice line is read again.
    """
    last = customers.agg(F.to_date(F.max("last_purchase"))).first()[0]
    instant = dt.datetime.combine(last + dt.timedelta(days=1), dt.time())
    return feats.finish_features(customers, F.lit(instant).cast("timestamp_ntz"))


def scored_customers(spark: SparkSession, data_dir: str, run: PanelRun, coefs: DataFrame, stats: dict) -> DataFrame:
    """Probabilities of every customer today under the all-row fits."""
    # Every clean line passes the gate of the models, so both have the same purchases.
    customers = customer_table(spark, data_dir)
    base = scoring_features(customers)
    targets = F.array(*[F.lit(t) for t in run.plan["targets"]])
    rows = base.select("customer_id", *P.PANEL_FEATURES, F.explode(targets).alias("target"))
    z = P.standardize(rows, stats["all"])
    probs = P.score(z, coefs.where(F.col("fit") == "all").drop("fit"))
    rules = segments.rule_segments(customers).select("customer_id", "rule_segment")
    return probs.join(rules, "customer_id", "left").select("target", "customer_id", "probability", "rule_segment")


def score_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn and repeat probability of every customer with its rule segment."""
    run = PanelRun(spark, data_dir)
    return scored_customers(spark, data_dir, run, *fitted_coefficients(run, fits=["all"]))


def propensity_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in score summary per rule segment and overall."""
    customers = segments.segmented_customers(customer_table(spark, data_dir))
    return P.propensity_by_segment(customers.withColumn("probability", P.stand_in_score()))


def _held_out_scores(run: PanelRun, coefs: DataFrame, stats: dict) -> DataFrame:
    """The held-out panel rows with the probability of the model that never saw them."""
    z = P.standardize(run.split_panel, stats["train"]).where(F.col("split") == "valid")
    return P.score(z, coefs.where(F.col("fit") == "train").drop("fit"))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted against observed churn and repeat rates on held-out snapshots, in ten bands of probability."""
    run = PanelRun(spark, data_dir)
    return P.calibration(_held_out_scores(run, *fitted_coefficients(run, fits=["train"])))


def propensity_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes of the audiences that briefs ask for, at churn and repeat probabilities of 0.1 to 0.9."""
    scored = score_customers(spark, data_dir)
    asked = read_table(spark, data_dir, "campaign_briefs").select("segment").where("segment is not null").distinct()
    found = segments.segment_members(asked.withColumn("asked", F.col("segment")), scored, key="asked", label_columns=["rule_segment"])
    requests = found.select(F.col("asked").alias("requested_segment"), F.col("label").alias("resolved_segment"))
    everyone = spark.range(1).select(F.lit(None).cast("string").alias("requested_segment"), F.lit(None).cast("string").alias("resolved_segment"))
    return P.audience_sizes(scored, requests.unionByName(everyone), [i / 10 for i in range(1, 10)])


def _prediction(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    run = PanelRun(spark, data_dir, {target: P.TARGETS[target]})
    model_dir = work_path(spark, f"{target}-model")
    # Holdout quality of the model fitted on training snapshots.
    coefs, stats = fitted_coefficients(run, model_dir)
    valid = _held_out_scores(run, coefs, stats)
    metrics = P.ranking_metrics(valid, p="probability").join(
        P.validation_summary(valid, run.split_table, p="probability"), "target"
    )
    metrics.write.parquet(f"{model_dir}/validation")
    for row in metrics.collect():
        log.info("%s validation: %s", target, row.asDict())
    scored = scored_customers(spark, data_dir, run, coefs, stats)
    return P.propensity_by_segment(scored.where(F.col("target") == target))


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """90-day churn model: train, validate, score, summarise by segment."""
    return _prediction(spark, data_dir, "churn")


def repeat_purchase_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-day repeat-purchase model: train, validate, score, summarise."""
    return _prediction(spark, data_dir, "repeat")
