"""Churn and repeat-purchase propensity on point-in-time snapshots.

The panel is built set-wise, never by looping over snapshots.  Each line is
assigned to the first snapshot at or after it, every invoice and product is
counted at its first appearance per customer, and running sums over the
snapshots with new lines give each snapshot's features.  Windows are
partitioned by customer over at most one row per snapshot, so even a customer
holding a large share of all lines stays a small group.  Rows for the snapshots
between are only made where the panel is read, and are never shuffled.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import is_finite, whole_days
from tillroll.functions.stats import exact_quantiles, totals_below

# Targets and their horizons in days: repeat buys within 30 days, churn does
# not buy within 90.
TARGETS = {"repeat": 30, "churn": 90}
PANEL_FEATURES = [
    "recency",
    "frequency",
    "monetary",
    "avg_order_value",
    "unique_products",
    "units",
    "tenure",
    "purchase_rate",
]
DAY = 86_400


def _bounds(lines: DataFrame) -> tuple[dt.date, dt.date]:
    row = lines.agg(F.to_date(F.min("invoice_date")), F.to_date(F.max("invoice_date"))).first()
    if row is None or row[0] is None:
        raise ValueError("no model input lines")
    return row[0], row[1]


def calendar_plan(
    lines: DataFrame,
    targets: Mapping[str, int] = TARGETS,
    min_history_days: int = 90,
    step_days: int = 30,
) -> dict:
    """Snapshot dates per target: first day + history, every step, up to the
    last day minus the horizon.  Fails when history is too short."""
    first, last = _bounds(lines)
    start = first + dt.timedelta(days=min_history_days)
    plan = {"start": start, "step": step_days, "targets": {}}
    for target, h in targets.items():
        end = last - dt.timedelta(days=h)
        if start > end:
            raise ValueError(f"not enough history for target {target!r}: {start} is after {end}")
        count = (end - start).days // step_days + 1
        plan["targets"][target] = {"horizon": h, "snapshots": count}
    return plan


def snapshot_calendar(spark: SparkSession, plan: dict) -> DataFrame:
    rows = []
    for target, spec in plan["targets"].items():
        for k in range(spec["snapshots"]):
            rows.append((target, plan["start"] + dt.timedelta(days=k * plan["step"]), spec["horizon"], k))
    return spark.createDataFrame(rows, "target string, snapshot_date date, horizon_days int, k int")


def _seconds_from(start: dt.date, ts):
    return F.timestamp_diff("SECOND", F.lit(dt.datetime.combine(start, dt.time())).cast("timestamp_ntz"), ts)


def purchase_states(lines: DataFrame, plan: dict) -> DataFrame:
    """What is known of every customer from one snapshot on, until the next purchase changes it.

    One row per customer and snapshot ``k`` that has new lines, valid up to snapshot
    ``until``; ``next_purchase`` is the first purchase after those snapshots.
    """
    start, step = plan["start"], plan["step"] * DAY
    k_max = max(spec["snapshots"] for spec in plan["targets"].values())
    # First snapshot at or after the line (snapshot k is start + k * step at 00:00); k_max after the last one.
    bucket = F.greatest(F.lit(0), F.ceil(_seconds_from(start, F.col("invoice_date")) / F.lit(float(step))))
    lined = lines.withColumn("k", F.least(bucket, F.lit(k_max)).cast("int"))

    # An invoice or product counts for a customer where it is first seen.
    sums = lined.select(
        "customer_id",
        "k",
        F.col("revenue").alias("monetary"),
        F.col("quantity").alias("units"),
        F.col("invoice_date").alias("first_ts"),
        F.col("invoice_date").alias("last_ts"),
    )
    invoices = lined.groupBy("customer_id", "invoice_no").agg(F.min("k").alias("k"))
    products = lined.groupBy("customer_id", "stock_code").agg(F.min("k").alias("k"))
    changes = sums.unionByName(
        invoices.select("customer_id", "k", F.lit(1).alias("frequency")), allowMissingColumns=True
    ).unionByName(products.select("customer_id", "k", F.lit(1).alias("unique_products")), allowMissingColumns=True)
    added = ["monetary", "units", "frequency", "unique_products"]
    # At most one row per customer and snapshot from here on.
    per = changes.groupBy("customer_id", "k").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in added],
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
    ordered = Window.partitionBy("customer_id").orderBy("k")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, 0)
    return per.select(
        "customer_id",
        "k",
        (F.coalesce(F.lead("k").over(ordered), F.lit(k_max)) - 1).alias("until"),
        F.lead("first_ts").over(ordered).alias("next_purchase"),
        F.min("first_ts").over(so_far).alias("first_purchase"),
        F.max("last_ts").over(so_far).alias("last_purchase"),
        *[F.sum(c).over(so_far).alias(c) for c in added],
    ).where(F.col("k") < k_max)


def labelled_states(states: DataFrame, plan: dict) -> DataFrame:
    """The panel rows of :func:`purchase_states` with ``label``: repeat = bought
    within 30 days, churn = not bought within 90.

    A customer bought within a horizon if the next purchase lies in it.
    """
    snap = F.lit(dt.datetime.combine(plan["start"], dt.time())).cast("timestamp_ntz") + F.make_dt_interval(
        days=F.col("k") * F.lit(plan["step"])
    )
    at = states.withColumn("k", F.explode(F.sequence("k", "until"))).withColumn("_s", snap)
    tenure = F.greatest(whole_days(F.col("first_purchase"), F.col("_s")), F.lit(1)).cast("bigint")
    feats = at.select(
        "customer_id",
        "k",
        "_s",
        "next_purchase",
        F.greatest(whole_days(F.col("last_purchase"), F.col("_s")), F.lit(0)).cast("bigint").alias("recency"),
        F.col("frequency").cast("bigint").alias("frequency"),
        F.col("monetary").cast("double").alias("monetary"),
        (F.col("monetary") / F.greatest(F.col("frequency"), F.lit(1))).cast("double").alias("avg_order_value"),
        F.col("unique_products").cast("bigint").alias("unique_products"),
        F.col("units").cast("double").alias("units"),
        tenure.alias("tenure"),
        (F.col("frequency") / tenure * 30.0).cast("double").alias("purchase_rate"),
    )
    bought = F.col("next_purchase") <= F.col("_s") + F.make_dt_interval(days=F.col("horizon_days"))
    bought = F.coalesce(bought, F.lit(False)).cast("int")
    cal = snapshot_calendar(states.sparkSession, plan)
    return feats.join(F.broadcast(cal), "k").select(
        "target",
        "snapshot_date",
        "horizon_days",
        "k",
        "customer_id",
        *PANEL_FEATURES,
        F.when(F.col("target") == "churn", 1 - bought).otherwise(bought).alias("label"),
    )


def labelled_panel(lines: DataFrame, plan: dict) -> DataFrame:
    """Features and ``label`` of every customer at every snapshot of every target."""
    return labelled_states(purchase_states(lines, plan), plan)


def point_in_time_panel(lines: DataFrame, plan: dict) -> DataFrame:
    """Features of every customer at every snapshot of every target, from the
    lines at or before that snapshot's midnight only."""
    return labelled_panel(lines, plan).drop("label")


def check_two_classes(panel: DataFrame) -> None:
    for row in panel.groupBy("target").agg(F.min("label").alias("lo"), F.max("label").alias("hi")).collect():
        if row["lo"] == row["hi"]:
            raise ValueError(f"target {row['target']!r} has a single label class")


def temporal_split(panel: DataFrame, plan: dict) -> DataFrame:
    """Per target and snapshot: 'valid' for the last max(1, min(2, n // 3))
    snapshots, else 'train', with rows and positives; both parts must hold
    both classes."""
    holdout = {t: max(1, min(2, spec["snapshots"] // 3)) for t, spec in plan["targets"].items()}
    cutoff = F.create_map(
        *[x for t, spec in plan["targets"].items() for x in (F.lit(t), F.lit(spec["snapshots"] - holdout[t]))]
    )
    per = panel.groupBy("target", "snapshot_date", "k").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("label").cast("bigint").alias("positives")
    )
    split = per.withColumn(
        "split", F.when(F.col("k") >= F.element_at(cutoff, F.col("target")), F.lit("valid")).otherwise(F.lit("train"))
    )
    checks = split.groupBy("target", "split").agg(F.sum("rows").alias("r"), F.sum("positives").alias("p")).collect()
    for row in checks:
        if row["p"] == 0 or row["p"] == row["r"]:
            raise ValueError(f"target {row['target']!r} {row['split']} part lacks one label class")
    return split.select("target", "snapshot_date", "split", "rows", "positives")


def with_split(panel: DataFrame, plan: dict) -> DataFrame:
    holdout = {t: max(1, min(2, spec["snapshots"] // 3)) for t, spec in plan["targets"].items()}
    cutoff = F.create_map(
        *[x for t, spec in plan["targets"].items() for x in (F.lit(t), F.lit(spec["snapshots"] - holdout[t]))]
    )
    return panel.withColumn(
        "split", F.when(F.col("k") >= F.element_at(cutoff, F.col("target")), F.lit("valid")).otherwise(F.lit("train"))
    )


def feature_statistics(rows: DataFrame, by: str = "target") -> DataFrame:
    """Per target: median of each raw feature, then mean and population
    deviation of ln(1 + x) with the median standing in for missing values."""
    meds = exact_quantiles(rows, [(f"med_{c}", c, 0.5) for c in PANEL_FEATURES], by=[by])
    logged = rows.join(F.broadcast(meds), by).select(
        by,
        *[
            F.log1p(F.when(is_finite(F.col(c).cast("double")), F.col(c).cast("double")).otherwise(F.col(f"med_{c}"))).alias(c)
            for c in PANEL_FEATURES
        ],
    )
    moments = logged.groupBy(by).agg(
        *[F.avg(c).alias(f"mu_{c}") for c in PANEL_FEATURES], *[F.stddev_pop(c).alias(f"sd_{c}") for c in PANEL_FEATURES]
    )
    return meds.join(moments, by)


def standardize(rows: DataFrame, stats: DataFrame, by: str = "target") -> DataFrame:
    """z = (ln(1 + x) - mu) / sd per feature (sd 0 counts as 1)."""
    j = rows.join(F.broadcast(stats), by)
    cols = []
    for c in PANEL_FEATURES:
        x = F.col(c).cast("double")
        y = F.log1p(F.when(is_finite(x), x).otherwise(F.col(f"med_{c}")))
        sd = F.when(F.col(f"sd_{c}") == 0, F.lit(1.0)).otherwise(F.col(f"sd_{c}"))
        cols.append(((y - F.col(f"mu_{c}")) / sd).alias(c))
    keep = [c for c in rows.columns if c not in PANEL_FEATURES]
    return j.select(*keep, *cols)


def fit_logistic(z: DataFrame, target: str, fit: str, model_dir: str | None = None):
    """Class-weighted L2 logistic regression on standardised features.

    Minimises 0.5 |w|^2 + sum_i c_i log(1 + exp(-y_i (w.x_i + b))) with
    c = rows / (2 x rows of the class).  MLlib averages the weighted loss, so
    the penalty is regParam = 1 / sum(c) = 1 / rows; features are already
    standardised, so MLlib's own standardisation is off.
    """
    rows = z.where(F.col("target") == target)
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    n = sum(counts.values())
    weights = F.create_map(*[x for lab, cnt in counts.items() for x in (F.lit(lab), F.lit(n / (2.0 * cnt)))])
    data = VectorAssembler(inputCols=PANEL_FEATURES, outputCol="features").transform(
        rows.withColumn("w", F.element_at(weights, F.col("label")))
    ).select("features", F.col("label").cast("double").alias("label"), "w")
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        weightCol="w",
        regParam=1.0 / n,
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=1000,
        tol=1e-12,
    )
    model = lr.fit(data)
    if model_dir:
        model.write().save(f"{model_dir}/{target}-{fit}")
    return model


def coefficient_rows(model, target: str, fit: str) -> list[tuple]:
    coefs = list(model.coefficients.toArray())
    rows = [(target, fit, f, float(c)) for f, c in zip(PANEL_FEATURES, coefs)]
    rows.append((target, fit, "(intercept)", float(model.intercept)))
    return rows


def coefficient_table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "target string, fit string, feature string, coefficient double")


def score(z: DataFrame, coefs: DataFrame) -> DataFrame:
    """Class-1 probability from a coefficient table (one row per feature),
    joined by target; the coefficients are a few rows per target."""
    wide = coefs.groupBy("target").agg(
        *[F.max(F.when(F.col("feature") == f, F.col("coefficient"))).alias(f"w_{f}") for f in PANEL_FEATURES],
        F.max(F.when(F.col("feature") == "(intercept)", F.col("coefficient"))).alias("w_b"),
    )
    j = z.join(F.broadcast(wide), "target")
    margin = F.col("w_b")
    for f in PANEL_FEATURES:
        margin = margin + F.col(f"w_{f}") * F.col(f)
    keep = [c for c in z.columns]
    return j.select(*keep, (1.0 / (1.0 + F.exp(-margin))).alias("probability"))


def ranking_metrics(scored: DataFrame, p: str = "p", label: str = "label", by: str = "target") -> DataFrame:
    """ROC-AUC (ties count half) and step-wise average precision per group.

    Rows are first reduced to one row per distinct score with its positive
    and negative counts; running totals over the scores are then built from
    score ranges, so no task ranks all of them.
    """
    per = scored.groupBy(by, F.col(p).alias("_p")).agg(
        F.sum(F.col(label)).cast("bigint").alias("_pos"), F.sum(1 - F.col(label)).cast("bigint").alias("_neg")
    )
    totals = per.groupBy(by).agg(F.sum("_pos").alias("positives"), F.sum("_neg").alias("negatives"))
    placed = totals_below(per, by, "_p", {"_pos_below": "_pos", "_neg_below": "_neg"}).join(F.broadcast(totals), by)
    # Of the rows with at least this score, the share of positives.
    found = F.col("positives") - F.col("_pos_below")
    precision = found / (found + F.col("negatives") - F.col("_neg_below"))
    agg = placed.groupBy(by, "positives", "negatives").agg(
        F.sum(F.col("_pos") * (F.col("_neg_below") + 0.5 * F.col("_neg"))).alias("_auc_num"),
        F.sum(F.col("_pos") * precision).alias("_ap_num"),
    )
    return agg.select(
        by,
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0), F.col("_auc_num") / (F.col("positives") * F.col("negatives")))
        .cast("double")
        .alias("roc_auc"),
        F.when(F.col("positives") > 0, F.col("_ap_num") / F.col("positives")).cast("double").alias("average_precision"),
        F.col("positives").cast("bigint").alias("positives"),
        F.col("negatives").cast("bigint").alias("negatives"),
    )


def validation_summary(valid_scored: DataFrame, split_table: DataFrame, p: str = "p") -> DataFrame:
    """Brier score, holdout size, positive rate, cutoff and snapshot counts."""
    perf = valid_scored.groupBy("target").agg(
        F.avg((F.col(p) - F.col("label")) ** 2).alias("brier"),
        F.count(F.lit(1)).alias("holdout_rows"),
        F.avg(F.col("label").cast("double")).alias("positive_rate"),
    )
    counts = split_table.groupBy("target").agg(
        F.min(F.when(F.col("split") == "valid", F.col("snapshot_date"))).alias("cutoff_date"),
        F.count_if(F.col("split") == "train").cast("int").alias("train_snapshots"),
        F.count_if(F.col("split") == "valid").cast("int").alias("holdout_snapshots"),
    )
    return perf.join(counts, "target").select(
        "target", "brier", F.col("holdout_rows").cast("bigint"), "positive_rate", "cutoff_date", "train_snapshots", "holdout_snapshots"
    )


def model_drivers(coefs: DataFrame) -> DataFrame:
    """Direction and size of each standardised coefficient, largest first."""
    feats = coefs.where(F.col("feature") != "(intercept)")
    w = Window.partitionBy("target").orderBy(F.abs("coefficient").desc(), F.col("feature").asc())
    return feats.select(
        "target",
        "feature",
        "coefficient",
        F.when(F.col("coefficient") > 0, F.lit("increases probability")).otherwise(F.lit("decreases probability")).alias("direction"),
        F.abs("coefficient").alias("importance"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


def propensity_by_segment(scored: DataFrame, p: str = "probability", segment: str = "rule_segment", threshold: float = 0.60) -> DataFrame:
    """Customers, mean probability and customers at or above the threshold,
    per segment (a null segment is its own group) and overall."""
    agg = scored.rollup(segment).agg(
        F.grouping(segment).alias("_g"),
        F.count(F.lit(1)).alias("customers"),
        F.avg(p).alias("mean_probability"),
        F.count_if(F.col(p) >= threshold).alias("flagged_customers"),
    )
    return agg.select(
        F.col(segment).alias("segment"),
        (F.col("_g") == 1).alias("is_total"),
        F.col("customers").cast("bigint"),
        "mean_probability",
        F.col("flagged_customers").cast("bigint"),
        (F.col("flagged_customers") / F.col("customers")).cast("double").alias("flagged_share"),
    )


def stand_in_score(recency: str = "recency"):
    """recency / (recency + 90): a fixed score in [0, 1) with ties."""
    return F.col(recency) / (F.col(recency) + F.lit(90.0))


def persist(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)



def calibration(scored: DataFrame, bands: int = 10) -> DataFrame:
    """Mean probability and observed rate of label 1 per target and band of probability.

    ``scored`` has ``target``, ``label`` and ``probability``.  Bands without rows are left out.
    """
    band = F.least(F.floor(F.col("probability") * bands), F.lit(bands - 1)).cast("int")
    rows = scored.groupBy("target", band.alias("band")).agg(
        F.count(F.lit(1)).alias("panel_rows"),
        F.avg("probability").alias("mean_probability"),
        F.avg(F.col("label").cast("double")).alias("observed_rate"),
    )
    return rows.withColumn("gap", F.col("mean_probability") - F.col("observed_rate"))


def audience_sizes(
    scored: DataFrame, resolved: DataFrame, thresholds: Sequence[float], targets: Sequence[str] = tuple(TARGETS)
) -> DataFrame:
    """Customers at or above each probability, for every requested audience and target.

    ``scored`` has ``target``, ``rule_segment`` and ``probability``; ``resolved``
    has ``requested_segment`` and ``resolved_segment``, both null for a request
    of all customers.  Requests that match no segment keep their rows, with
    counts of 0.  All thresholds are answered by one pass over the customers.
    """
    flagged = [F.count_if(F.col("probability") >= t) for t in thresholds]
    sizes = scored.cube("target", "rule_segment").agg(
        F.grouping("rule_segment").alias("whole"),
        F.grouping("target").alias("mixed"),
        F.count(F.lit(1)).alias("customers"),
        F.avg("probability").alias("mean_probability"),
        F.array(*flagged).alias("flagged"),
    ).where("mixed = 0 and (whole = 1 or rule_segment is not null)").drop("mixed")
    requests = resolved.withColumn("for_target", F.explode(F.array(*[F.lit(t) for t in targets])))
    whole = F.col("requested_segment").isNull()
    here = (F.col("target") == F.col("for_target")) & (
        (whole & (F.col("whole") == 1)) | (~whole & (F.col("whole") == 0) & (F.col("rule_segment") == F.col("resolved_segment")))
    )
    # A handful of rows per target on one side.
    answered = requests.join(F.broadcast(sizes), here, "left")
    levels = F.array(*[F.lit(float(t)) for t in thresholds])
    return answered.select("*", F.posexplode(levels).alias("i", "threshold")).select(
        F.col("for_target").alias("target"),
        "requested_segment",
        "threshold",
        "resolved_segment",
        F.coalesce("customers", F.lit(0)).alias("customers"),
        "mean_probability",
        F.coalesce(F.get("flagged", F.col("i")), F.lit(0)).alias("flagged_customers"),
        (F.get("flagged", F.col("i")) / F.col("customers")).alias("flagged_share"),
    )
