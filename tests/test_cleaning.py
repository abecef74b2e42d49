"""Cleaning rules on small rows built here: mixed date layouts, number text,
rejection order, repeats and the audit law."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tillroll.functions.columns import parse_mixed_date, parse_number, with_parsed_date
from tillroll.operators import cleaning


def test_dates_and_numbers(spark):
    cases = {
        "2023-02-30": None,
        "2023-03-01 24:00": None,
        "13/03/2023 08:26": dt.datetime(2023, 3, 13, 8, 26),
        "3/1/2023 8:26": dt.datetime(2023, 3, 1, 8, 26),
        "01-04-2011 10:00": dt.datetime(2011, 1, 4, 10, 0),
        "2023-03-01T08:26:00": dt.datetime(2023, 3, 1, 8, 26),
        " 2024-02-29 ": dt.datetime(2024, 2, 29),
        "3/1-2023": None,
        "bad": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    a = {r["t"]: r["p"] for r in df.select("t", parse_mixed_date(F.col("t")).alias("p")).collect()}
    b = {r["t"]: r["p"] for r in with_parsed_date(df, "t", "p").collect()}
    assert a == cases and b == cases
    nums = {"6": 6.0, "6.0": 6.0, "1,000": None, "NA": None, "1e308": 1e308, "1d": None, " 5 ": 5.0}
    df = spark.createDataFrame([(k,) for k in nums], "t string")
    got = {r["t"]: r["v"] for r in df.select("t", parse_number(F.col("t")).alias("v")).collect()}
    assert got == nums
    inf = spark.createDataFrame([("1e400",), ("-inf",)], "t string").select(parse_number(F.col("t")).alias("v"))
    assert sorted(r["v"] for r in inf.collect()) == [float("-inf"), float("inf")]


def raw(spark, rows):
    cols = cleaning.RAW_COLUMNS
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))


def test_reason_order_repeats_and_audit_law(spark):
    good = ("1", "A", "Mug", "2", "2024-01-01 10:00", "1.5", "17850.0", "UK", None, "f1")
    rows = [
        good,
        good,  # an exact repeat
        ("C2", "A", "Mug", "-1", "2024-01-01", "1.5", "17850", "UK", None, "f1"),
        ("3", "A", "Mug", "2", "bad", "1.5", None, "UK", None, "f1"),  # two faults: customer first
        ("4", "A", "Mug", "inf", "2024-01-01", "1.5", "1", "UK", None, "f1"),
        ("5", "A", "Mug", "1e308", "2024-01-01", "1e308", "1", "UK", None, "f1"),
        ("6", "A", "Mug", "1", "2024-01-01", "0.001", "2", "UK", None, "f1"),
        ("c7", "A", "Mug", "1", "2024-01-01", "1", "2", "UK", None, "f1"),
        ("8", "A", "Mug", "1", "2024-01-01", "0", "2", "UK", None, "f1"),
    ]
    classified = cleaning.classify_lines(raw(spark, rows))
    reasons = {r["invoice_no"]: r["reject_reason"] for r in cleaning.reject_reasons(classified).collect()}
    assert reasons == {
        "1": None,
        "C2": "cancelled",
        "3": "missing_customer_id",
        "4": "invalid_numeric",
        "5": "invalid_numeric",
        "6": None,
        "c7": "cancelled",
        "8": "nonpositive",
    }
    clean = {r["invoice_no"]: r for r in cleaning.clean_transactions(classified).collect()}
    assert clean["1"]["customer_id"] == "17850" and clean["1"]["revenue"] == 3.0
    assert clean["6"]["unit_price"] == 0.001
    q = cleaning.quality_report(classified).first()
    six = sum(q[c] for c in ["missing_customer_id_removed", "invalid_invoice_date_removed",
                             "missing_invoice_or_product_removed", "invalid_numeric_removed",
                             "cancelled_rows_removed", "nonpositive_rows_removed"])
    assert q["raw_rows"] == q["duplicate_rows_removed"] + six + q["clean_rows"]
    assert q["duplicate_rows_removed"] == 1 and q["clean_rows"] == 2


def test_lines_are_brought_together_before_they_are_counted(spark):
    raw = spark.createDataFrame([("1",) * len(cleaning.RAW_COLUMNS)], ", ".join(f"{c} string" for c in cleaning.RAW_COLUMNS))
    plan = cleaning.classify_lines(raw)._jdf.queryExecution().executedPlan().toString()
    # The plan lists later steps first.
    assert plan.count("Exchange") == 1 and plan.index("Exchange") > plan.rindex("Aggregate")
