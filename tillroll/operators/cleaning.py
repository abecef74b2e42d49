"""Cleaning of raw invoice lines: repeats, typing, rejection reasons, the clean
table, the load quality report, the model gate and stored-rule checks.

The rejection order defines the audit, so it is one ordered ``CASE``; Catalyst
may reorder filters but never the branches of a single expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import integer_text, is_finite, parse_number, with_parsed_date

RAW_COLUMNS = [
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
    "category",
    "source_file",
]
REQUIRED_COLUMNS = ["invoice_no", "stock_code", "quantity", "invoice_date", "unit_price", "customer_id"]

# Rejection reasons in the audit's fixed order; the first that applies wins.
REJECT_REASONS = [
    "missing_customer_id",
    "invalid_invoice_date",
    "missing_invoice_or_product",
    "invalid_numeric",
    "cancelled",
    "nonpositive",
]

QUALITY_COUNTERS = [
    "raw_rows",
    "duplicate_rows_removed",
    "missing_customer_id_removed",
    "invalid_invoice_date_removed",
    "missing_invoice_or_product_removed",
    "invalid_numeric_removed",
    "invalid_required_fields_removed",
    "cancelled_rows_removed",
    "nonpositive_rows_removed",
    "clean_rows",
    "customers",
    "orders",
]

#: What customers, models and products are computed from, and the texts it is read from.
PURCHASE_COLUMNS = ["customer_id", "invoice_no", "invoice_date", "stock_code", "description", "quantity", "revenue"]
PURCHASE_TEXTS = ["invoice_no", "stock_code", "description", "quantity", "invoice_date", "unit_price", "customer_id"]

CLEAN_COLUMNS = [
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
    "category",
    "source_file",
    "revenue",
]


def require_columns(df: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")


def with_optional_columns(raw: DataFrame, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Add absent optional text columns as nulls so every stage sees one layout."""
    require_columns(raw)
    out = raw
    for c in columns:
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None).cast("string"))
    return out


def dedup_lines(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct line with ``copies``, the number of equal input rows.

    Rows are equal when every listed column is equal as text, null equal to
    null.  When ``columns`` leaves some out (a multi-file load judges repeats
    without the file name), the first remaining value of each is kept.
    """
    cols = list(columns or raw.columns)
    rest = [c for c in raw.columns if c not in cols]
    return raw.groupBy(*cols).agg(
        F.count(F.lit(1)).alias("copies"), *[F.min(c).alias(c) for c in rest]
    ).select(*raw.columns, "copies")


def parsed_dates(raw: DataFrame) -> DataFrame:
    """Each distinct invoice-date text with its parsed timestamp."""
    return with_parsed_date(raw.select("invoice_date").distinct(), "invoice_date", "parsed_date")


def coerced_numerics(raw: DataFrame) -> DataFrame:
    """Each distinct non-null quantity, price and customer text with its number."""
    long = raw.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text"))
                    for c in ("quantity", "unit_price", "customer_id")
                ]
            )
        )
    ).where(F.col("text").isNotNull())
    parsed = long.distinct().select("column_name", "text", parse_number(F.col("text")).alias("value"))
    return parsed.withColumn("is_finite", is_finite(F.col("value")))


def typed_lines(lines: DataFrame) -> DataFrame:
    """Add the typed values the rejection rules test."""
    typed = lines.select(
        "*",
        parse_number(F.col("quantity")).alias("_quantity"),
        parse_number(F.col("unit_price")).alias("_unit_price"),
        parse_number(F.col("customer_id")).alias("_customer"),
    )
    return with_parsed_date(typed, "invoice_date", "_invoice_ts")


def reject_reason_column() -> F.Column:
    q, p, cust = F.col("_quantity"), F.col("_unit_price"), F.col("_customer")
    inv = F.col("invoice_no")
    return (
        F.when(~is_finite(cust), F.lit("missing_customer_id"))
        .when(F.col("_invoice_ts").isNull(), F.lit("invalid_invoice_date"))
        .when(inv.isNull() | F.col("stock_code").isNull(), F.lit("missing_invoice_or_product"))
        .when(~is_finite(q) | ~is_finite(p) | ~is_finite(q * p), F.lit("invalid_numeric"))
        .when(inv.startswith("C") | inv.startswith("c"), F.lit("cancelled"))
        .when((q <= 0) | (p <= 0), F.lit("nonpositive"))
    )


def classify_lines(raw: DataFrame, dedup_columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct lines with ``copies``, typed values and ``reject_reason``.

    Equal lines are brought together before they are counted: nearly all lines
    are distinct, so counting them in the scan stage first would fill its memory,
    spill, and save nothing.  Text is typed before the count, whose result keeps
    the values, so that no later rule parses it again.  The
    shared intermediate of the clean table, the quarantine and the report.

    Lines are dealt out by invoice and date text, which equal lines share.  An
    invoice's lines so stay side by side: they compress well on their way, and
    sums by customer or order shrink before they are sent on.
    """
    raw = with_optional_columns(raw)
    cols = list(dedup_columns or raw.columns)
    typed = typed_lines(raw.repartition(*[c for c in ("invoice_no", "invoice_date") if c in cols] or cols))
    values = ["_quantity", "_unit_price", "_customer", "_invoice_ts"]
    rest = [c for c in raw.columns if c not in cols]
    distinct = typed.groupBy(*cols).agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.first(c).alias(c) for c in values],
        *[F.min(c).alias(c) for c in rest],
    )
    return distinct.select(*raw.columns, "copies", *values).withColumn("reject_reason", reject_reason_column())


def reject_reasons(classified: DataFrame) -> DataFrame:
    """Every distinct line with its first rejection reason (null when kept)."""
    return classified.select(*RAW_COLUMNS, "reject_reason")


def quarantine(classified: DataFrame) -> DataFrame:
    """Rejected lines with their reason and how many copies arrived."""
    return classified.where(F.col("reject_reason").isNotNull()).select(*RAW_COLUMNS, "reject_reason", "copies")


def clean_transactions(classified: DataFrame) -> DataFrame:
    """Kept lines, typed, with integer customer text and revenue added.

    One row per distinct raw line, so lines that only become equal after typing
    (quantity '6' and '6.0') are both kept.
    """
    return classified.where(F.col("reject_reason").isNull()).select(
        "invoice_no",
        "stock_code",
        "description",
        F.col("_quantity").alias("quantity"),
        F.col("_invoice_ts").alias("invoice_date"),
        F.col("_unit_price").alias("unit_price"),
        integer_text(F.col("_customer")).alias("customer_id"),
        "country",
        "category",
        "source_file",
        (F.col("_quantity") * F.col("_unit_price")).alias("revenue"),
    )


def purchase_lines(raw: DataFrame) -> DataFrame:
    """The rows of :func:`clean_transactions` with only the purchase columns.

    All lines are sent to other tasks to find equal ones, so as little as possible
    is sent.  Lines without a customer, invoice or product and cancelled ones would be
    rejected anyway.  Columns that only tell lines apart are sent as one 64-bit hash,
    and count just between lines whose purchase texts are equal.
    """
    raw = with_optional_columns(raw)
    invoice = F.col("invoice_no")
    present = F.col("customer_id").isNotNull() & invoice.isNotNull() & F.col("stock_code").isNotNull()
    rest = [c for c in raw.columns if c not in PURCHASE_TEXTS]
    # The hash passes over nulls, so it also gets which columns are null.
    others = F.xxhash64(*rest, *[F.col(c).isNull() for c in rest])
    lines = raw.where(present & ~invoice.startswith("C") & ~invoice.startswith("c")).select(*PURCHASE_TEXTS, others.alias("_others"))
    return clean_transactions(classify_lines(lines)).select(*PURCHASE_COLUMNS)


def quality_report(classified: DataFrame) -> DataFrame:
    """One row of load counters.  Law: raw = duplicates + six reasons + clean."""
    reason = F.col("reject_reason")
    clean = reason.isNull()
    counts = {r: F.count_if(reason == r) for r in REJECT_REASONS}
    report = classified.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows_removed"),
        counts["missing_customer_id"].alias("missing_customer_id_removed"),
        counts["invalid_invoice_date"].alias("invalid_invoice_date_removed"),
        counts["missing_invoice_or_product"].alias("missing_invoice_or_product_removed"),
        counts["invalid_numeric"].alias("invalid_numeric_removed"),
        counts["cancelled"].alias("cancelled_rows_removed"),
        counts["nonpositive"].alias("nonpositive_rows_removed"),
        F.count_if(clean).alias("clean_rows"),
        F.count_distinct(F.when(clean, integer_text(F.col("_customer")))).alias("customers"),
        F.count_distinct(F.when(clean, F.col("invoice_no"))).alias("orders"),
    )
    return report.select(
        *QUALITY_COUNTERS[:6],
        (
            F.col("missing_customer_id_removed")
            + F.col("invalid_invoice_date_removed")
            + F.col("missing_invoice_or_product_removed")
            + F.col("invalid_numeric_removed")
        ).alias("invalid_required_fields_removed"),
        *QUALITY_COUNTERS[7:],
        F.coalesce(F.try_divide(F.col("clean_rows"), F.col("raw_rows")), F.lit(0.0))
        .cast("double")
        .alias("retained_share"),
    ).select(*QUALITY_COUNTERS, "retained_share")


def model_input(clean: DataFrame, min_timestamps: int = 30) -> DataFrame:
    """Lines fit for the predictive models; fails below ``min_timestamps``
    distinct invoice timestamps."""
    kept = clean.where(
        F.col("customer_id").isNotNull()
        & F.col("invoice_date").isNotNull()
        & is_finite(F.col("revenue"))
        & (F.col("revenue") >= 0)
    ).select("customer_id", "invoice_no", "invoice_date", "stock_code", "quantity", "revenue")
    distinct_times = kept.agg(F.count_distinct("invoice_date")).first()[0]
    if distinct_times < min_timestamps:
        raise ValueError(
            f"model input needs at least {min_timestamps} distinct timestamps, found {distinct_times}"
        )
    return kept


def constraint_violations(classified: DataFrame) -> DataFrame:
    """Counts of distinct lines that would break the stored table's rules."""
    q, p, cust = F.col("_quantity"), F.col("_unit_price"), F.col("_customer")
    rounded = F.round(p, 4)
    rules = {
        "null_invoice_no": F.col("invoice_no").isNull(),
        "null_stock_code": F.col("stock_code").isNull(),
        "null_customer_id": ~is_finite(cust),
        "null_invoice_date": F.col("_invoice_ts").isNull(),
        "null_quantity": ~is_finite(q),
        "bad_quantity": is_finite(q) & ~((q == F.floor(q)) & (q >= 1) & (q <= 2147483647)),
        "null_unit_price": ~is_finite(p),
        "bad_unit_price": is_finite(p) & ((rounded <= 0) | (F.abs(rounded) >= F.lit(1e10))),
    }
    any_rule = F.lit(False)
    for cond in rules.values():
        any_rule = any_rule | cond
    return classified.agg(
        *[F.count_if(cond).alias(name) for name, cond in rules.items()],
        F.count_if(any_rule).alias("rows_violating"),
    ).withColumn("blocks_load", F.col("rows_violating") > 0)


def quarantine_by_file(classified: DataFrame) -> DataFrame:
    """Per export file and outcome: distinct lines and the repeats among them."""
    return classified.groupBy(
        "source_file", F.coalesce(F.col("reject_reason"), F.lit("kept")).alias("outcome")
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("repeated_copies"),
    )
