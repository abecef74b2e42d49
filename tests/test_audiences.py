"""Audience sizes on built customers: whole base, null recency floor, high value and empty audiences."""

from __future__ import annotations

from tillroll.operators import cleaning
from tillroll.operators.segments import audience_summary, audience_top_customers
from tillroll.plans import customers


def test_grid_points_with_null_keys_count_their_customers(spark):
    rows = [("1", "A", 10, 1, 100.0), ("2", "A", 95, 2, 10.0), ("3", "A", 20, 1, 20.0), ("4", "B", 5, 4, 30.0)]
    people = spark.createDataFrame(rows, "customer_id string, rule_segment string, recency int, frequency int, monetary double")
    got = {(r["segment"], r["minimum_recency"], r["high_value"]): r for r in audience_summary(people).collect()}
    assert len(got) == 12
    assert (got[(None, None, False)]["matched_customers"], got[(None, None, False)]["observed_value"]) == (4, 160.0)
    assert got[(None, None, True)]["matched_customers"] == 1  # the 0.70 quantile of spend is 37
    assert got[("A", None, False)]["matched_customers"] == 3
    assert got[(None, 90, False)]["matched_customers"] == got[("A", 90, False)]["matched_customers"] == 1
    empty = got[("B", 90, False)]
    assert (empty["matched_customers"], empty["observed_value"], empty["mean_recency"]) == (0, 0.0, None)


def test_customers_are_read_without_keeping_their_lines(spark, tmp_path):
    line = ("I1", "S1", "CUP", "2", "2024-03-01 10:00:00", "1.5", "7", "France", None, "a.csv")
    spark.createDataFrame([line], ", ".join(f"{c} string" for c in cleaning.RAW_COLUMNS)).write.parquet(f"{tmp_path}/invoice_lines.parquet")
    assert [r["monetary"] for r in customers.customer_table(spark, str(tmp_path)).collect()] == [3.0]
    lines = cleaning.classify_lines(customers.invoice_lines(spark, str(tmp_path)))
    assert not lines.storageLevel.useMemory and not lines.storageLevel.useDisk


def test_purchases_are_the_clean_lines_and_rejected_ones_are_not_sent_on(spark):
    line = ("I1", "S1", "CUP", "2", "2024-03-01 10:00:00", "1.5", "7", "France", None, "a.csv")
    changes = [{}, {}, {7: None, 8: "France"}, {8: "Cups"}, {9: "b.csv"}, {3: "2.0"}, {2: None}, {3: "-1"}, {4: "bad"}]
    changes += [{0: "C1"}, {0: "c1"}, {0: None}, {1: None}, {6: None}, {6: "GUEST"}]
    lines = [tuple(change.get(i, value) for i, value in enumerate(line)) for change in changes]
    raw = spark.createDataFrame(lines, ", ".join(f"{c} string" for c in cleaning.RAW_COLUMNS))
    bought = cleaning.purchase_lines(raw)
    clean = cleaning.clean_transactions(cleaning.classify_lines(raw)).select(*cleaning.PURCHASE_COLUMNS)
    assert bought.count() == 6 and bought.exceptAll(clean).isEmpty() and clean.exceptAll(bought).isEmpty()
    sent = bought._jdf.queryExecution().optimizedPlan().toString().split("RepartitionByExpression")[1]
    assert "Filter" in sent and "StartsWith" in sent


def test_equal_spenders_are_ordered_by_customer_however_their_sums_round(spark):
    rows = [("2", "A", 1, 1, 0.1 + 0.2, 0.3), ("1", "A", 1, 1, 0.3, 0.3), ("3", "A", 1, 1, 0.31, 0.31)]
    people = spark.createDataFrame(
        rows, "customer_id string, rule_segment string, recency long, frequency long, monetary double, avg_order_value double"
    )
    assert [r["customer_id"] for r in audience_top_customers(people).orderBy("rank").collect()] == ["3", "1", "2"]
