"""Product analytics over merchandise lines: rankings, catalogue counts and
per-segment lift with popular and distinctive picks.

A product is the pair (stock code, trimmed description).  Every segment is
ranked in one plan: segment is a column, never a loop variable.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import trim_unicode
from tillroll.functions.stats import attach, average_rank_pct

# Description terms that mark fee and service lines rather than goods; matched
# as substrings of the upper-cased description.
FEE_TERMS = [
    "POSTAGE",
    "CARRIAGE",
    "BANK CHARGES",
    "AMAZON FEE",
    "DOTCOM POSTAGE",
    "MANUAL",
    "ADJUSTMENT",
    "DISCOUNT",
    "CRUK COMMISSION",
]

PRODUCT = ["stock_code", "description"]
RANK_METRICS = ["revenue", "units", "orders", "customers"]

#: Parts over which the lines of one customer are spread when they get their segment.
_CUSTOMER_PARTS = 16


def fee_pattern(terms: Sequence[str] = FEE_TERMS) -> str:
    return "|".join(re.escape(t) for t in terms)


def merchandise_lines(clean: DataFrame, terms: Sequence[str] = FEE_TERMS) -> DataFrame:
    """Clean lines selling goods: trimmed, non-blank, no fee or service term."""
    if "description" not in clean.columns or "stock_code" not in clean.columns:
        return clean.limit(0)
    trimmed = trim_unicode(F.coalesce(F.col("description"), F.lit("")))
    out = clean.withColumn("description", trimmed)
    out = out.where((F.col("description") != "") & ~F.upper(F.col("description")).rlike(fee_pattern(terms)))
    return out.drop("source_file")


def product_totals(merch: DataFrame) -> DataFrame:
    """Revenue, units, distinct orders and distinct customers per product."""
    return merch.groupBy(*PRODUCT).agg(
        F.sum("revenue").alias("revenue"),
        F.sum("quantity").alias("units"),
        F.count_distinct("invoice_no").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
    )


def top_products(merch: DataFrame, top_n: int = 10, metrics: Sequence[str] = RANK_METRICS) -> DataFrame:
    """The ``top_n`` products by each metric, ties broken by revenue, orders,
    then the product key.  One aggregate feeds all metrics."""
    totals = product_totals(merch)
    long = totals.select(
        "*",
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("_v")) for m in metrics])).alias("_m"),
    ).select("*", "_m.metric", "_m._v")
    w = Window.partitionBy("metric").orderBy(
        F.col("_v").desc(), F.col("revenue").desc(), F.col("orders").desc(), "stock_code", "description"
    )
    return (
        long.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top_n)
        .select(
            "metric",
            F.col("rank").cast("int").alias("rank"),
            "stock_code",
            "description",
            "revenue",
            F.col("units").cast("double").alias("units"),
            F.col("orders").cast("bigint").alias("orders"),
            F.col("customers").cast("bigint").alias("customers"),
        )
    )


def category_column(columns: Sequence[str]) -> str | None:
    """The input column holding product categories, by name."""
    normalised = {c: re.sub(r"[\s_]", "", c.casefold()) for c in columns}
    for wanted in ("category", "productcategory"):
        for c, n in normalised.items():
            if n == wanted:
                return c
    return None


def catalog_summary(clean: DataFrame, merch: DataFrame) -> DataFrame:
    """Distinct merchandise codes and names and distinct categories."""
    counts = merch.agg(
        F.count_distinct("stock_code").alias("distinct_products"),
        F.count_distinct("description").alias("distinct_product_names"),
    )
    field = category_column(clean.columns)
    if field is None:
        return counts.select(
            "*",
            F.lit(False).alias("category_field_available"),
            F.lit(None).cast("string").alias("category_field"),
            F.lit(None).cast("bigint").alias("distinct_categories"),
        )
    cat = trim_unicode(F.col(field))
    categories = clean.select(cat.alias("c")).where(F.col("c").isNotNull() & (F.col("c") != "")).agg(
        F.count_distinct("c").alias("distinct_categories")
    )
    return attach(counts, categories).select(
        "distinct_products",
        "distinct_product_names",
        F.lit(True).alias("category_field_available"),
        F.lit(field).alias("category_field"),
        "distinct_categories",
    )


def segment_product_lift(
    merch: DataFrame,
    members: DataFrame,
    segment_col: str = "rule_segment",
    min_buyers: int = 3,
    min_share: float = 0.005,
) -> DataFrame:
    """Buyers, orders, units, revenue and lift of every product in every segment.

    ``members`` maps each customer_id to one segment; segment size counts members
    who bought no merchandise.  As every buyer is in one segment, or in none, a
    product's buyers are added up over the segments, not counted again from the lines.
    """
    seg = members.select("customer_id", F.col(segment_col).alias("segment"))
    sizes = seg.groupBy("segment").agg(F.count(F.lit(1)).alias("_size"))
    # A customer may hold a large share of the lines, so its products are spread over parts.
    parts = F.explode(F.sequence(F.lit(0), F.lit(_CUSTOMER_PARTS - 1)))
    part = F.pmod(F.hash("stock_code"), F.lit(_CUSTOMER_PARTS))
    sold = merch.select("customer_id", "invoice_no", *PRODUCT, "quantity", "revenue", part.alias("_part"))
    seg_lines = sold.join(seg.withColumn("_part", parts).hint("shuffle_hash"), ["customer_id", "_part"], "left")
    # The join brought a customer's lines of a product together: the first of them stands for the buyer.
    same_buyer = Window.partitionBy("customer_id", "_part", "segment", *PRODUCT).orderBy("invoice_no")
    marked = seg_lines.withColumn("_first", F.col("customer_id").isNotNull() & (F.row_number().over(same_buyer) == 1))
    per = marked.groupBy("segment", *PRODUCT).agg(
        F.count_if("_first").alias("buyers"),
        F.count_distinct("invoice_no").alias("orders"),
        F.sum("quantity").cast("double").alias("units"),
        F.sum("revenue").alias("revenue"),
    )
    per = per.withColumn("overall_buyers", F.sum("buyers").over(Window.partitionBy(*PRODUCT)))
    base = merch.agg(F.count_distinct("customer_id").alias("_base"))
    out = per.join(sizes, "segment")
    out = attach(out, base)
    floor = F.greatest(F.lit(min_buyers), F.bround(F.lit(min_share) * F.col("_size"), 0))
    lift = (F.col("buyers") / F.col("_size")) / F.greatest(F.col("overall_buyers") / F.col("_base"), F.lit(1e-9))
    return out.where(F.col("buyers") >= floor).select(
        "segment",
        "stock_code",
        "description",
        F.col("buyers").cast("bigint").alias("buyers"),
        F.col("orders").cast("bigint").alias("orders"),
        "units",
        "revenue",
        F.col("overall_buyers").cast("bigint").alias("overall_buyers"),
        lift.alias("lift"),
    )


def _ranked(lift: DataFrame, score, keep, top_n: int) -> DataFrame:
    w = Window.partitionBy("segment").orderBy(
        F.col("score").desc(), F.col("buyers").desc(), "stock_code", "description"
    )
    scored = lift.withColumn("score", score).where(keep)
    return (
        scored.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top_n)
        .select(
            "segment",
            F.col("rank").cast("int").alias("rank"),
            "stock_code",
            "description",
            "buyers",
            "orders",
            "units",
            "revenue",
            "lift",
            "score",
        )
    )


def popular_products(lift: DataFrame, top_n: int = 5) -> DataFrame:
    """0.45 pr(buyers) + 0.30 pr(revenue) + 0.25 pr(orders), top ``top_n``."""
    part = ["segment"]
    score = (
        0.45 * average_rank_pct("buyers", part)
        + 0.30 * average_rank_pct("revenue", part)
        + 0.25 * average_rank_pct("orders", part)
    )
    return _ranked(lift, score, F.lit(True), top_n)


def distinctive_products(lift: DataFrame, top_n: int = 5) -> DataFrame:
    """0.55 pr(lift) + 0.25 pr(buyers) + 0.20 pr(revenue), ranks taken over all
    kept rows, then only products whose lift rounds above 1.00."""
    part = ["segment"]
    ranked = lift.withColumn(
        "_score",
        0.55 * average_rank_pct("lift", part)
        + 0.25 * average_rank_pct("buyers", part)
        + 0.20 * average_rank_pct("revenue", part),
    )
    return _ranked(ranked, F.col("_score"), F.bround(F.col("lift"), 2) > 1.0, top_n)


def approx_product_buyers(merch: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers per product (relative standard
    deviation ``rsd``); no product is dropped."""
    return merch.groupBy(*PRODUCT).agg(
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("buyers_estimate")
    )
