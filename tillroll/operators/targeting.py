"""Campaign targeting: normalised segment profiles, objective scores, strategy
rules, grounded fact records and offer pricing per audience."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import is_finite
from tillroll.functions.stats import attach

# Campaign objectives and their short names.
OBJECTIVES = {
    "Retain valuable customers": "retention",
    "Reactivate lapsed customers": "reactivation",
    "Increase average order value": "upsell",
}

# Strategy rules by segment profile: (strategy, channel, offer note).
WIN_BACK = (
    "Win-back",
    "Email + LINE",
    "Test a reminder-led win-back against a modest incentive; exact incentive requires margin approval",
)
RETENTION = (
    "Retention",
    "LINE + App",
    "Test recognition or early-access benefits; exact benefit requires offer inventory",
)
SECOND_PURCHASE = (
    "Second purchase",
    "Email + Retargeting",
    "Test a second-purchase reminder; product and threshold require catalog and margin data",
)

NORMALISED = ["recency", "frequency", "monetary", "monetary_log", "aov"]


def minmax_normalize(profiles: DataFrame) -> DataFrame:
    """Scale segment means to [0, 1] across segments.

    Missing or non-finite values take the median of the finite ones; a
    constant or all-missing column gives 0.5.  The profile table has one row
    per segment, so the across-segment statistics are tiny aggregates.
    """
    base = profiles.select(
        "segment",
        F.col("mean_recency_days").alias("recency"),
        F.col("mean_frequency").alias("frequency"),
        F.col("mean_customer_value").alias("monetary"),
        F.log1p("mean_customer_value").alias("monetary_log"),
        F.col("mean_order_value").alias("aov"),
    )
    finite = base.select(
        "segment", *[F.when(is_finite(F.col(c)), F.col(c)).alias(c) for c in NORMALISED]
    )
    medians = finite.agg(*[F.median(c).alias(f"_med_{c}") for c in NORMALISED])
    filled = attach(finite, medians).select(
        "segment", *[F.coalesce(F.col(c), F.col(f"_med_{c}")).alias(c) for c in NORMALISED]
    )
    bounds = filled.agg(
        *[F.min(c).alias(f"_min_{c}") for c in NORMALISED], *[F.max(c).alias(f"_max_{c}") for c in NORMALISED]
    )
    out = attach(filled, bounds)
    cols = []
    for c in NORMALISED:
        lo, hi = F.col(f"_min_{c}"), F.col(f"_max_{c}")
        cols.append(
            F.when(hi.isNull() | (hi == lo), F.lit(0.5)).otherwise((F.col(c) - lo) / (hi - lo)).alias(c)
        )
    return out.select("segment", *cols)


def target_segments(normalised: DataFrame) -> DataFrame:
    """Every segment scored for every objective, ranked winner first."""
    r, f, m, mlog, aov = (F.col(c) for c in NORMALISED)
    scores = {
        "Retain valuable customers": 0.45 * m + 0.35 * f + 0.20 * (1 - r),
        "Reactivate lapsed customers": 0.65 * r + 0.55 * mlog - 0.20 * f,
        "Increase average order value": 0.80 * aov + 0.10 * m + 0.10 * (1 - r),
    }
    long = normalised.select(
        "segment",
        F.inline(
            F.array(
                *[F.struct(F.lit(o).alias("objective"), s.alias("target_score")) for o, s in scores.items()]
            )
        ),
    )
    w = Window.partitionBy("objective").orderBy(F.col("target_score").desc(), F.col("segment").asc())
    return long.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "objective", "segment", "target_score", "rank", (F.col("rank") == 1).alias("is_winner")
    )


def segment_strategy(customers: DataFrame, segment_col: str = "rule_segment") -> DataFrame:
    """Rule-based strategy, channel and offer note per segment profile."""
    prof = customers.groupBy(F.col(segment_col).alias("segment")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("monetary").alias("revenue"),
        F.avg("avg_order_value").alias("aov"),
        F.avg("recency").alias("recency"),
        F.avg("frequency").alias("frequency"),
    )

    def pick(i: int):
        return (
            F.when(F.col("recency") >= 90, F.lit(WIN_BACK[i]))
            .when(F.col("frequency") >= 5, F.lit(RETENTION[i]))
            .otherwise(F.lit(SECOND_PURCHASE[i]))
        )

    return prof.select(
        "segment",
        F.col("customers").cast("bigint").alias("customers"),
        "revenue",
        "aov",
        "recency",
        "frequency",
        pick(0).alias("strategy"),
        pick(1).alias("channel"),
        pick(2).alias("offer"),
    )


def _names_in_rank_order(ranked: DataFrame, out: str) -> DataFrame:
    return ranked.groupBy("segment").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "description"))), lambda x: x["description"]).alias(out)
    )


def segment_facts(strategy: DataFrame, popular: DataFrame, distinctive: DataFrame, candidates: int = 3) -> DataFrame:
    """One grounded record per segment: strategy channel and product lists.

    Each list holds at most five names per segment, so collecting them is
    bounded by the ranking depth, not by the data.
    """
    pop = _names_in_rank_order(popular, "popular_products")
    dis = _names_in_rank_order(distinctive, "distinctive_products")
    empty = F.array().cast("array<string>")
    out = strategy.select("segment", "customers", F.col("channel").alias("rule_based_channel"))
    out = out.join(pop, "segment", "left").join(dis, "segment", "left")
    p = F.coalesce(F.col("popular_products"), empty)
    d = F.coalesce(F.col("distinctive_products"), empty)
    return out.select(
        "segment",
        "customers",
        "rule_based_channel",
        p.alias("popular_products"),
        d.alias("distinctive_products"),
        F.when(F.size(d) > 0, F.slice(d, 1, candidates)).otherwise(F.slice(p, 1, candidates)).alias("campaign_products"),
    )


def campaign_recommendation(targets: DataFrame, strategy: DataFrame, facts: DataFrame) -> DataFrame:
    """The winning segment of each objective with its size, revenue, channel
    and campaign product candidates."""
    winners = targets.where(F.col("is_winner")).select("objective", "segment")
    return (
        winners.join(strategy.select("segment", "customers", "revenue", "strategy", "channel"), "segment", "left")
        .join(facts.select("segment", "campaign_products"), "segment", "left")
        .select(
            "objective",
            "segment",
            "customers",
            "revenue",
            "strategy",
            "channel",
            F.coalesce(F.col("campaign_products"), F.array().cast("array<string>")).alias("campaign_products"),
        )
    )


def usable_offers(offers: DataFrame) -> DataFrame:
    """Offers whose rates all lie in [0, 1], with the discount (none if null) as ``_discount``."""
    discount = F.coalesce(F.col("discount_rate"), F.lit(0.0))
    rates = F.col("baseline_conversion").between(0, 1) & F.col("expected_conversion").between(0, 1) & discount.between(0, 1)
    return offers.where(rates).withColumn("_discount", discount)


def audience_revenue_projection(customers: DataFrame, offers: DataFrame, segment_col: str = "rule_segment") -> DataFrame:
    """Baseline, net and incremental revenue and expected orders of every usable
    offer for every segment audience.

    Audiences are aggregated first (one row per segment) and attached to each
    offer; offers with rates outside [0, 1] are not priced.
    """
    audiences = customers.groupBy(F.col(segment_col).alias("segment")).agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.avg("avg_order_value").alias("avg_order_value"),
    )
    # One row per segment: gathered once and attached to every offer as a
    # literal array, so no join is planned.
    rows = audiences.collect()
    gathered = F.array(
        *[
            F.struct(
                F.lit(r["segment"]).cast("string").alias("segment"),
                F.lit(r["customers"]).cast("bigint").alias("customers"),
                F.lit(r["avg_order_value"]).cast("double").alias("avg_order_value"),
            )
            for r in rows
        ]
    )
    usable = usable_offers(offers)
    if not rows:
        return usable.limit(0).select(
            F.lit(None).cast("string").alias("segment"), "offer_id", F.lit(None).cast("bigint").alias("customers"),
            *[F.lit(None).cast("double").alias(c) for c in
              ("avg_order_value", "baseline_revenue", "net_revenue", "incremental_revenue", "expected_orders")],
        )
    priced = usable.select("*", F.inline(gathered))
    n, v = F.col("customers"), F.col("avg_order_value")
    baseline = n * F.col("baseline_conversion") * v
    net = n * F.col("expected_conversion") * v * (1 - F.col("_discount"))
    return priced.select(
        "segment",
        "offer_id",
        "customers",
        "avg_order_value",
        baseline.alias("baseline_revenue"),
        net.alias("net_revenue"),
        (net - baseline).alias("incremental_revenue"),
        (n * F.col("expected_conversion")).alias("expected_orders"),
    )
