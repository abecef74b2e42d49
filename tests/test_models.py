"""Point-in-time panel, labels and model fits against brute-force versions
built from small rows made here (a sale on a snapshot, on a horizon end,
late on a snapshot day, and a large late purchase)."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from conftest import close_rows
from pyspark.sql import functions as F
from tillroll.operators import propensity as P
from tillroll.operators.features import customer_features
from tillroll.plans.models import scoring_features


def lines_frame(spark):
    start = dt.datetime(2024, 1, 1)
    rows = []
    inv = 0
    for c in range(4):
        last_day = 84 if c == 3 else 210
        for day in range(0, last_day + 1, 7):
            inv += 1
            rows.append((f"{c}", f"I{inv}", start + dt.timedelta(days=day, hours=c), f"S{day % 3}", 1.0, 10.0))
    inv += 1
    rows.append(("1", f"I{inv}", start + dt.timedelta(days=100), "S9", 1.0, 10_000.0))
    inv += 1
    # A sale exactly at a snapshot midnight and one late on a snapshot day.
    rows.append(("2", f"I{inv}", dt.datetime(2024, 3, 31), "S1", 2.0, 5.0))
    inv += 1
    rows.append(("0", f"I{inv}", dt.datetime(2024, 4, 30, 23, 0), "S2", 1.0, 7.0))
    return spark.createDataFrame(
        rows, "customer_id string, invoice_no string, invoice_date timestamp_ntz, stock_code string, quantity double, revenue double"
    )


def brute_panel(pdf: pd.DataFrame, plan: dict) -> pd.DataFrame:
    out = []
    for target, spec in plan["targets"].items():
        for k in range(spec["snapshots"]):
            s = pd.Timestamp(plan["start"]) + pd.Timedelta(days=k * plan["step"])
            hist = pdf[pdf.invoice_date <= s]
            for c, g in hist.groupby("customer_id"):
                fut = pdf[(pdf.customer_id == c) & (pdf.invoice_date > s) & (pdf.invoice_date <= s + pd.Timedelta(days=spec["horizon"]))]
                bought = int(len(fut) > 0)
                freq = g.invoice_no.nunique()
                tenure = max(int((s - g.invoice_date.min()).total_seconds() // 86400), 1)
                out.append(
                    dict(
                        target=target,
                        k=k,
                        customer_id=c,
                        recency=max(int((s - g.invoice_date.max()).total_seconds() // 86400), 0),
                        frequency=freq,
                        monetary=g.revenue.sum(),
                        unique_products=g.stock_code.nunique(),
                        units=g.quantity.sum(),
                        tenure=tenure,
                        label=bought if target == "repeat" else 1 - bought,
                    )
                )
    return pd.DataFrame(out)


def test_panel_and_labels_match_brute_force(spark):
    lines = lines_frame(spark)
    plan = P.calendar_plan(lines)
    got = P.labelled_panel(lines, plan).toPandas()
    want = brute_panel(lines.toPandas(), plan)
    assert len(got) == len(want)
    m = got.merge(want, on=["target", "k", "customer_id"], suffixes=("", "_w"))
    assert len(m) == len(want)
    for c in ["recency", "frequency", "monetary", "unique_products", "units", "tenure", "label"]:
        assert np.allclose(m[c].astype(float), m[c + "_w"].astype(float)), c


def test_calendar_fails_on_short_history(spark):
    lines = lines_frame(spark).where("invoice_date < '2024-03-01'")
    with pytest.raises(ValueError):
        P.calendar_plan(lines)


def newton_logistic(x, y, c):
    xb = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(xb.shape[1])
    ys = 2 * y - 1
    for _ in range(50):
        m = xb @ w
        p = 1 / (1 + np.exp(-ys * m))
        grad = -(xb.T @ (c * ys * (1 - p))) + np.r_[w[:-1], 0]
        h = (xb.T * (c * p * (1 - p))) @ xb + np.diag(np.r_[np.ones(len(w) - 1), 0])
        w -= np.linalg.solve(h, grad)
    return w


def test_logistic_fit_matches_newton_solution(spark):
    rng = np.random.default_rng(11)
    n = 400
    x = rng.normal(size=(n, 8))
    y = (x[:, 0] - 0.5 * x[:, 1] + rng.normal(size=n) > 0.8).astype(int)
    rows = [("t", *map(float, x[i]), int(y[i])) for i in range(n)]
    cols = ", ".join(f"{f} double" for f in P.PANEL_FEATURES)
    df = spark.createDataFrame(rows, f"target string, {cols}, label int")
    model = P.fit_logistic(df, "t", "all")
    counts = np.bincount(y)
    c = np.where(y == 1, n / (2 * counts[1]), n / (2 * counts[0]))
    want = newton_logistic(x, y, c)
    got = np.r_[model.coefficients.toArray(), model.intercept]
    assert np.allclose(got, want, atol=1e-4)


def test_ranking_metrics_match_counting_with_many_scores_and_ties(spark):
    draw = np.random.default_rng(5)
    scores = np.concatenate([draw.random(3000), draw.integers(0, 5, 500) / 4])
    labels = (draw.random(len(scores)) < scores).astype(int)
    rows = spark.createDataFrame(
        [("many", float(p), int(y)) for p, y in zip(scores, labels)] + [("one class", 0.5, 1)], "target string, p double, label int"
    )
    found = {r["target"]: r for r in P.ranking_metrics(rows).collect()}
    good, bad = scores[labels == 1], scores[labels == 0]
    wins = (good[:, None] > bad).sum() + 0.5 * (good[:, None] == bad).sum()
    precision = [labels[scores >= p].mean() for p in good]
    assert found["many"]["roc_auc"] == pytest.approx(wins / (len(good) * len(bad)), rel=1e-12)
    assert found["many"]["average_precision"] == pytest.approx(np.mean(precision), rel=1e-12)
    assert found["one class"]["roc_auc"] is None and found["one class"]["average_precision"] == 1


def test_customers_are_scored_from_their_features_alone(spark):
    lines = lines_frame(spark)
    last = lines.agg(F.to_date(F.max("invoice_date"))).first()[0]
    midnight = F.lit(dt.datetime.combine(last + dt.timedelta(days=1), dt.time())).cast("timestamp_ntz")
    found = scoring_features(customer_features(lines))
    close_rows([tuple(r) for r in found.collect()], [tuple(r) for r in customer_features(lines, midnight).collect()])


def test_panel_rows_are_made_from_one_state_per_purchase(spark):
    lines = lines_frame(spark)
    plan = P.calendar_plan(lines)
    # Customer 3 stops buying before the first snapshot, so one state holds for all of them.
    state = P.purchase_states(lines, plan).where("customer_id = '3'").collect()
    snapshots = max(spec["snapshots"] for spec in plan["targets"].values())
    assert [(r["k"], r["until"], r["next_purchase"]) for r in state] == [(0, snapshots - 1, None)]


def test_panel_rows_are_not_shuffled(spark, capsys):
    lines = lines_frame(spark)
    plan = P.calendar_plan(lines)
    states = P.purchase_states(lines, plan).persist()
    P.labelled_states(states, plan).explain("simple")
    # The plan above the stored states only adds columns and joins the small calendar.
    assert "hashpartitioning" not in capsys.readouterr().out.split("InMemoryRelation")[0]
    states.unpersist()
