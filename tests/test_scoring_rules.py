"""Scaling, targeting, product and model-report operators against plain Python on built rows."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.operators import cleaning, products, propensity, segments, targeting


def _customers(spark, n=101):
    rng = random.Random(2)
    rows = [(str(i), *[rng.lognormvariate(3, 1.5) for _ in segments.MODEL_FEATURES[:-1]], 4.0) for i in range(n)]
    return spark.createDataFrame(rows, "customer_id string, " + ", ".join(f"{c} double" for c in segments.MODEL_FEATURES))


def test_clustering_inputs_are_clipped_and_scaled(spark):
    customers = _customers(spark)
    clipped = segments.winsorize_features(customers)
    scaled = {r["customer_id"]: r for r in segments.robust_scale(clipped).collect()}
    clipped = {r["customer_id"]: r for r in clipped.collect()}
    rows = customers.collect()
    for c in segments.MODEL_FEATURES:
        values = np.array([r[c] for r in rows])
        capped = np.clip(values, 0, np.quantile(values, 0.99))
        assert np.allclose([clipped[r["customer_id"]][c] for r in rows], capped)
        logged = np.log1p(capped)
        low, middle, high = np.quantile(logged, [0.25, 0.5, 0.75])
        # The last feature is the same for all customers.
        assert np.allclose([scaled[r["customer_id"]][c] for r in rows], (logged - middle) / ((high - low) or 1))


def test_segments_are_normalised_and_ranked_for_each_objective(spark):
    profiles = spark.createDataFrame(
        [("a", 10.0, 5.0, 900.0, 7.0), ("b", 200.0, 1.0, 600.0, 7.0), ("c", 105.0, None, 0.0, 7.0)],
        "segment string, mean_recency_days double, mean_frequency double, mean_customer_value double, mean_order_value double",
    )
    scaled = targeting.minmax_normalize(profiles)
    rows = {r["segment"]: r for r in scaled.collect()}
    assert [rows[s]["recency"] for s in "abc"] == [0, 1, 0.5]
    # A missing mean takes the median of the others; equal means give one half.
    assert [rows[s]["frequency"] for s in "abc"] == [1, 0, 0.5] and {r["aov"] for r in rows.values()} == {0.5}
    ranked = targeting.target_segments(scaled).collect()
    assert len(ranked) == 9
    assert {r["objective"].split()[0]: r["segment"] for r in ranked if r["is_winner"]} == {"Retain": "a", "Reactivate": "b", "Increase": "a"}
    retained = {r["segment"]: r["target_score"] for r in ranked if r["objective"].startswith("Retain")}
    assert math.isclose(retained["b"], 0.45 * 600 / 900)


def test_requested_segments_find_their_label(spark):
    customers = spark.createDataFrame(
        [("Loyal High Value", "Champions"), ("Loyal High Value", "Hibernating"), ("Occasional", None)], "cluster_persona string, rule_segment string"
    )
    asked = spark.createDataFrame([(1, " VIP "), (2, "champions"), (3, "casual"), (4, "hibernating customers")], "campaign_id long, segment string")
    found = {r["campaign_id"]: (r["label"], r["customers"]) for r in segments.segment_members(asked, customers).collect()}
    assert found == {1: ("Loyal High Value", 2), 2: ("Champions", 1), 3: (None, 0), 4: ("Hibernating", 1)}
    counts = segments.label_counts(customers, ["cluster_persona", "rule_segment"]).collect()
    assert {tuple(r) for r in counts} == {("Loyal High Value", "Champions", 1), ("Loyal High Value", "Hibernating", 1), ("Occasional", None, 1)}


def test_product_lift_counts_each_buyer_and_order_once(spark):
    rng = random.Random(4)
    # Customer 0 has half of all lines.
    lines = [(str(rng.choice([0, rng.randrange(1, 40)])), str(rng.randrange(300)), f"P{rng.randrange(12)}", 2.0, rng.random()) for _ in range(900)]
    merch = spark.createDataFrame(lines, "customer_id string, invoice_no string, stock_code string, quantity double, revenue double")
    merch = merch.withColumn("description", F.concat(F.lit("item "), "stock_code"))
    members = {str(i): "ab"[i % 2] for i in range(40)}
    table = spark.createDataFrame(list(members.items()), "customer_id string, rule_segment string")
    lift = products.segment_product_lift(merch, table)

    buyers, orders, revenue, overall = defaultdict(set), defaultdict(set), defaultdict(float), defaultdict(set)
    for customer, invoice, code, _, value in lines:
        key = members[customer], code
        buyers[key].add(customer)
        orders[key].add(invoice)
        revenue[key] += value
        overall[code].add(customer)
    base = len({line[0] for line in lines})
    rows = {(r["segment"], r["stock_code"]): r for r in lift.collect()}
    assert set(rows) == {key for key, who in buyers.items() if len(who) >= 3}
    for (segment, code), r in rows.items():
        key = segment, code
        assert (r["buyers"], r["orders"], r["overall_buyers"]) == (len(buyers[key]), len(orders[key]), len(overall[code]))
        assert math.isclose(r["revenue"], revenue[key]) and math.isclose(r["lift"], len(buyers[key]) / 20 / (len(overall[code]) / base))

    distinctive = products.distinctive_products(lift).collect()
    assert distinctive and all(round(r["lift"], 2) > 1 and r["rank"] <= 5 for r in distinctive)
    for segment in "ab":
        top = sorted((r for r in products.popular_products(lift).collect() if r["segment"] == segment), key=lambda r: r["rank"])
        assert [r["rank"] for r in top] == [1, 2, 3, 4, 5] and [r["score"] for r in top] == sorted((r["score"] for r in top), reverse=True)


def test_latest_snapshots_validate_and_both_parts_need_both_labels(spark):
    rows = [("churn", dt.date(2023, 1 + k, 1), k, i % 2) for k in range(6) for i in range(4)]
    panel = spark.createDataFrame(rows, "target string, snapshot_date date, k int, label int")
    plan = {"targets": {"churn": {"snapshots": 6}}}
    split = propensity.temporal_split(panel, plan)
    assert {r["snapshot_date"].month: (r["split"], r["rows"], r["positives"]) for r in split.collect()} == {
        m: ("valid" if m > 4 else "train", 4, 2) for m in range(1, 7)
    }
    scored = propensity.with_split(panel, plan).where("split = 'valid'").withColumn("p", F.lit(0.25))
    summary = propensity.validation_summary(scored, split).first()
    assert (summary["holdout_rows"], summary["train_snapshots"], summary["holdout_snapshots"]) == (8, 4, 2)
    assert summary["cutoff_date"] == dt.date(2023, 5, 1) and math.isclose(summary["brier"], (0.25**2 + 0.75**2) / 2)
    with pytest.raises(ValueError, match="lacks one label class"):
        propensity.temporal_split(panel.where("k < 4 OR label = 1"), plan)


def test_features_are_standardised_with_the_median_for_missing_values(spark):
    rng = random.Random(6)
    names = propensity.PANEL_FEATURES
    rows = [("churn", i, *[None if rng.random() < 0.1 else rng.lognormvariate(2, 1) for _ in names[:-1]], 3.0) for i in range(60)]
    panel = spark.createDataFrame(rows, "target string, id int, " + ", ".join(f"{c} double" for c in names))
    found = {r["id"]: r for r in propensity.standardize(panel, propensity.feature_statistics(panel)).collect()}
    for at, name in enumerate(names, start=2):
        values = np.array([np.nan if r[at] is None else r[at] for r in rows])
        logged = np.log1p(np.where(np.isnan(values), np.nanmedian(values), values))
        assert np.allclose([found[r[1]][name] for r in rows], (logged - logged.mean()) / (logged.std() if at < len(names) + 1 else 1))


def test_drivers_are_ranked_by_size(spark):
    fitted = [("churn", "(intercept)", 9.0), ("churn", "recency", 0.5), ("churn", "units", -2.0), ("churn", "tenure", -0.5)]
    drivers = propensity.model_drivers(spark.createDataFrame(fitted, "target string, feature string, coefficient double"))
    assert [(r["feature"], r["direction"].split()[0]) for r in drivers.orderBy("rank").collect()] == [
        ("units", "decreases"), ("recency", "increases"), ("tenure", "decreases")
    ]


def _raw(spark, *rows):
    lines = [(str(i), "A1", None, q, d, p, c, None, None, "f") for i, (q, d, p, c) in enumerate(rows)]
    return cleaning.classify_lines(spark.createDataFrame(lines, ", ".join(f"{c} string" for c in cleaning.RAW_COLUMNS)))


def test_stored_rules_count_each_broken_line(spark):
    day = "2023-03-01 10:00:00"
    found = cleaning.constraint_violations(
        _raw(spark, ("2", day, "1.5", "7"), ("1.5", day, "0.00001", "7"), ("x", day, "1", None), ("3", "soon", "20000000000", "8"))
    ).first()
    expected = {"bad_quantity": 1, "bad_unit_price": 2, "null_quantity": 1, "null_customer_id": 1, "null_invoice_date": 1, "rows_violating": 3}
    assert {name: found[name] for name in expected} == expected and found["blocks_load"]


def test_models_need_thirty_timestamps(spark):
    rows = [("1", f"2023-03-{d:02d} 10:00:00", "2", "7") for d in range(1, 31)]
    assert cleaning.model_input(cleaning.clean_transactions(_raw(spark, *rows))).count() == 30
    with pytest.raises(ValueError, match="found 29"):
        cleaning.model_input(cleaning.clean_transactions(_raw(spark, *rows[1:])))


def test_product_lift_counts_buyers_without_a_segment_and_reads_lines_once(spark):
    lines = [(str(i), f"I{i}", "P", "item", 1.0, 2.0) for i in range(5)]
    merch = spark.createDataFrame(lines, "customer_id string, invoice_no string, stock_code string, description string, quantity double, revenue double")
    members = spark.createDataFrame([(str(i), "a") for i in range(4)], "customer_id string, rule_segment string")
    lift = products.segment_product_lift(merch, members)
    assert [(r["segment"], r["buyers"], r["overall_buyers"], r["lift"]) for r in lift.collect()] == [("a", 4, 5, 1.0)]
    plan = lift._jdf.queryExecution().optimizedPlan().toString()
    assert sum("LogicalRDD" in line and "quantity" in line for line in plan.splitlines()) == 1


def test_lines_of_one_customer_are_spread_over_parts_for_their_segment(spark, capsys):
    merch = spark.createDataFrame(
        [("1", f"I{i}", f"S{i}", "CUP", 1.0, 2.0) for i in range(40)],
        "customer_id string, invoice_no string, stock_code string, description string, quantity double, revenue double",
    )
    members = spark.createDataFrame([("1", "Champions")], "customer_id string, rule_segment string")
    lift = products.segment_product_lift(merch, members, min_buyers=1)
    assert lift.count() == 40 and {r["segment"] for r in lift.collect()} == {"Champions"}
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        products.segment_product_lift(merch, members).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    plan = capsys.readouterr().out
    assert "hashpartitioning(customer_id" in plan and "_part" in plan


def test_product_lift_sends_each_line_on_once_for_its_counts(spark):
    # Buyer 1 has two orders and a repeated line, order I3 has two buyers, and one line has no customer.
    lines = [("1", "I1"), ("1", "I1"), ("1", "I2"), ("2", "I3"), ("3", "I3"), (None, "I4")]
    merch = spark.createDataFrame(
        [(customer, invoice, "P", "item", 1.0, 2.0) for customer, invoice in lines],
        "customer_id string, invoice_no string, stock_code string, description string, quantity double, revenue double",
    )
    members = spark.createDataFrame([(i, "a") for i in "123"], "customer_id string, rule_segment string")
    lift = products.segment_product_lift(merch, members, min_buyers=1)
    assert [(r["buyers"], r["orders"], r["units"], r["overall_buyers"]) for r in lift.collect()] == [(3, 3, 5.0, 3)]
    # Counting two columns apart would multiply the lines.
    assert "Expand" not in lift._jdf.queryExecution().optimizedPlan().toString()
