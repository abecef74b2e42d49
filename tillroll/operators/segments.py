"""Rule segments, clustering inputs, segment profiles and audiences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.stats import attach, exact_quantiles, null_safe_join

MODEL_FEATURES = ["recency", "frequency", "monetary", "avg_order_value", "unique_products"]

# Rule segment names, in the order the rules are tried.
RULE_SEGMENTS = ["New Customers", "Champions", "At Risk High Value", "Hibernating", "Potential Loyalists"]

THRESHOLD_SPECS = [
    ("recent", "recency", 0.35),
    ("stale", "recency", 0.70),
    ("frequent", "frequency", 0.70),
    ("high_value", "monetary", 0.70),
]


def rfm_thresholds(features: DataFrame) -> DataFrame:
    """Interpolated quantile cut-offs over all customers (one row)."""
    return exact_quantiles(features, THRESHOLD_SPECS)


def approx_rfm_thresholds(features: DataFrame, accuracy: int = 1000) -> DataFrame:
    """The same cut-offs from ``percentile_approx`` (rank error 1 / accuracy),
    for customer bases too large for exact order statistics."""
    return features.agg(
        *[
            F.percentile_approx(F.col(c).cast("double"), q, accuracy).alias(name)
            for name, c, q in THRESHOLD_SPECS
        ]
    )


def rule_label() -> Column:
    """The first matching recency/frequency/spend rule, for rows with their thresholds."""
    r, fr, m = F.col("recency"), F.col("frequency"), F.col("monetary")
    return (
        F.when((fr == 1) & (r <= F.col("recent")), F.lit("New Customers"))
        .when(
            (r <= F.col("recent")) & (fr >= F.col("frequent")) & (m >= F.col("high_value")),
            F.lit("Champions"),
        )
        .when((r >= F.col("stale")) & (m >= F.col("high_value")), F.lit("At Risk High Value"))
        .when(r >= F.col("stale"), F.lit("Hibernating"))
        .otherwise(F.lit("Potential Loyalists"))
    )


def rule_segments(features: DataFrame, thresholds: DataFrame | None = None) -> DataFrame:
    """Label each customer by the first matching rule."""
    labelled = attach(features, thresholds if thresholds is not None else rfm_thresholds(features))
    return labelled.select("customer_id", rule_label().alias("rule_segment"), "recency", "frequency", "monetary")


def segmented_customers(features: DataFrame) -> DataFrame:
    """Customer features with the rule segment added."""
    return attach(features, rfm_thresholds(features)).select(*features.columns, rule_label().alias("rule_segment"))


def winsorize_features(features: DataFrame, upper_q: float = 0.99) -> DataFrame:
    """Clip the five clustering inputs to [0, their 0.99 quantile]."""
    caps = exact_quantiles(features, [(f"cap_{c}", c, upper_q) for c in MODEL_FEATURES])
    f = attach(features, caps)
    return f.select(
        "customer_id",
        *[
            F.least(F.greatest(F.col(c).cast("double"), F.lit(0.0)), F.col(f"cap_{c}")).alias(c)
            for c in MODEL_FEATURES
        ],
    )


def robust_scale(clipped: DataFrame) -> DataFrame:
    """ln(1 + x), centred on the median and divided by the interquartile range
    (1 when the range is 0)."""
    logged = clipped.select("customer_id", *[F.log1p(F.col(c)).alias(c) for c in MODEL_FEATURES])
    specs = []
    for c in MODEL_FEATURES:
        specs += [(f"q1_{c}", c, 0.25), (f"med_{c}", c, 0.5), (f"q3_{c}", c, 0.75)]
    stats = exact_quantiles(logged, specs)
    f = attach(logged, stats)
    cols = []
    for c in MODEL_FEATURES:
        iqr = F.col(f"q3_{c}") - F.col(f"q1_{c}")
        cols.append(((F.col(c) - F.col(f"med_{c}")) / F.when(iqr == 0, F.lit(1.0)).otherwise(iqr)).alias(c))
    return f.select("customer_id", *cols)


def segment_profiles(
    customers: DataFrame, label: str = "rule_segment", out: str = "segment"
) -> DataFrame:
    """Customers and mean recency, frequency, value and order value per label."""
    return customers.groupBy(F.col(label).alias(out)).agg(
        F.count_distinct("customer_id").alias("customers"),
        F.avg("recency").alias("mean_recency_days"),
        F.avg("frequency").alias("mean_frequency"),
        F.avg("monetary").alias("mean_customer_value"),
        F.avg("avg_order_value").alias("mean_order_value"),
    )


def label_counts(customers: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Customer count for each observed combination of label columns."""
    return customers.groupBy(*labels).agg(F.count(F.lit(1)).alias("customers"))


# Whole-name aliases for loosely written segment requests.
SEGMENT_ALIASES = {
    "loyalty": "loyal",
    "ลูกค้าประจำ": "loyal",
    "vip": "loyal high value",
    "ลูกค้ามูลค่าสูง": "loyal high value",
    "หลับ": "hibernating",
    "เสี่ยง": "at risk",
}


def segment_members(
    requests: DataFrame,
    customers: DataFrame,
    request_col: str = "segment",
    key: str = "campaign_id",
    label_columns: Sequence[str] = ("cluster_persona", "rule_segment"),
) -> DataFrame:
    """Resolve loosely written segment names to a held label and its size.

    Labels are tried column by column; within a column an exact casefolded
    match beats a two-way substring match, and ties go to the smallest label.
    The label table is tiny (one row per held label), so it is broadcast.
    """
    label_tables = []
    for priority, col in enumerate(label_columns):
        label_tables.append(
            customers.where(F.col(col).isNotNull())
            .groupBy(F.col(col).alias("label"))
            .agg(F.count(F.lit(1)).alias("customers"))
            .withColumn("label_column", F.lit(col))
            .withColumn("_col_rank", F.lit(priority))
        )
    labels = label_tables[0]
    for t in label_tables[1:]:
        labels = labels.unionByName(t)
    labels = labels.select(
        F.struct("_col_rank", "label", "customers", "label_column", F.lower("label").alias("_folded")).alias("l")
    )
    # The held labels (one per label value, a handful) become one literal array.
    held_rows = [r["l"] for r in labels.collect()]
    held = F.array(
        *[
            F.struct(
                F.lit(r["_col_rank"]).alias("_col_rank"),
                F.lit(r["label"]).alias("label"),
                F.lit(r["customers"]).cast("bigint").alias("customers"),
                F.lit(r["label_column"]).alias("label_column"),
                F.lit(r["_folded"]).alias("_folded"),
            )
            for r in held_rows
        ]
    )
    if not held_rows:
        held = F.array().cast(
            "array<struct<_col_rank:int,label:string,customers:bigint,label_column:string,_folded:string>>"
        )

    needle = F.trim(F.lower(F.col(request_col)))
    alias = F.create_map(*[x for k, v in SEGMENT_ALIASES.items() for x in (F.lit(k), F.lit(v))])
    req = requests.select(key, F.coalesce(F.try_element_at(alias, needle), needle).alias("_needle"))

    def ranked(x):
        exact = x["_folded"] == F.col("_needle")
        partial = x["_folded"].contains(F.col("_needle")) | F.col("_needle").contains(x["_folded"])
        return F.when(
            exact | partial,
            F.struct(
                x["_col_rank"].alias("r"),
                F.when(exact, F.lit(0)).otherwise(F.lit(1)).alias("m"),
                x["label"].alias("label"),
                x["label_column"].alias("label_column"),
                x["customers"].alias("customers"),
            ),
        )

    best = F.array_min(F.array_compact(F.transform(held, ranked)))
    return req.select(
        key,
        best["label_column"].alias("label_column"),
        best["label"].alias("label"),
        F.coalesce(best["customers"], F.lit(0)).cast("bigint").alias("customers"),
    )


def audience_summary(customers: DataFrame, recency_floor: int = 90, high_value_q: float = 0.70) -> DataFrame:
    """Size and value of every (segment, recency floor, high-value) audience.

    The grid is evaluated in one pass: each customer contributes to the
    audiences it belongs to (its own segment and the whole base, with and
    without each filter), then one grouped aggregate sums them.
    """
    total = customers.agg(F.count(F.lit(1)).alias("_n"))
    threshold = exact_quantiles(customers, [("threshold", "monetary", high_value_q)])
    c = attach(attach(customers, total), threshold)
    grid = F.array(
        *[
            F.struct(
                seg.alias("segment"),
                F.lit(mr).cast("int").alias("minimum_recency"),
                F.lit(hv).alias("high_value"),
            )
            for seg in (F.col("rule_segment"), F.lit(None).cast("string"))
            for mr in (None, recency_floor)
            for hv in (False, True)
        ]
    )
    exploded = c.select("*", F.inline(grid).alias("segment", "minimum_recency", "high_value")).where(
        (F.col("minimum_recency").isNull() | (F.col("recency") >= F.col("minimum_recency")))
        & (~F.col("high_value") | (F.col("monetary") >= F.col("threshold")))
    )
    matched = exploded.groupBy("segment", "minimum_recency", "high_value").agg(
        F.count(F.lit(1)).alias("matched_customers"),
        F.sum("monetary").alias("observed_value"),
        F.avg("recency").alias("mean_recency"),
        F.avg("frequency").alias("mean_frequency"),
    )
    options = F.array(
        *[
            F.struct(F.lit(mr).cast("int").alias("minimum_recency"), F.lit(hv).alias("high_value"))
            for mr in (None, recency_floor)
            for hv in (False, True)
        ]
    )
    segs = customers.select(F.col("rule_segment").alias("segment")).distinct()
    whole = customers.sparkSession.range(1).select(F.lit(None).cast("string").alias("segment"))
    points = segs.unionByName(whole).select("segment", F.inline(options))
    # A null segment or recency floor is a grid point of its own.
    out = null_safe_join(points, matched, ["segment", "minimum_recency", "high_value"], "left")
    out = attach(attach(out, total), threshold)
    return out.select(
        "segment",
        "minimum_recency",
        "high_value",
        F.coalesce(F.col("matched_customers"), F.lit(0)).cast("bigint").alias("matched_customers"),
        F.coalesce(F.try_divide(F.col("matched_customers"), F.col("_n")), F.lit(0.0))
        .cast("double")
        .alias("customer_share"),
        F.coalesce(F.col("observed_value"), F.lit(0.0)).alias("observed_value"),
        "mean_recency",
        "mean_frequency",
        F.when(F.col("high_value"), F.col("threshold")).alias("threshold"),
    )


def audience_top_customers(customers: DataFrame, top_n: int = 100) -> DataFrame:
    """The ``top_n`` highest-spending customers of every rule segment.

    ``row_number() <= n`` over a segment window lets Spark plan a per-partition
    group limit before the shuffle, so a large segment never moves whole.
    Spend is rounded for the order: equal sums may differ in their last digit.
    """
    w = Window.partitionBy("rule_segment").orderBy(F.round("monetary", 6).desc(), F.col("customer_id").asc())
    return (
        customers.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top_n)
        .select(
            "rule_segment",
            F.col("rank").cast("int").alias("rank"),
            "customer_id",
            "recency",
            "frequency",
            "monetary",
            "avg_order_value",
        )
    )
