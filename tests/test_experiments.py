"""Campaign experiments, segment history and cohorts against plain Python on built rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tillroll.operators import propensity as P
from tillroll.operators import segments
from tillroll.operators.experiments import assign_holdout, campaign_uplift
from tillroll.operators.features import customer_features
from tillroll.operators.history import cohort_retention, monthly_moments, segment_moves, segments_at

LINES = "customer_id string, invoice_no string, stock_code string, quantity double, revenue double, invoice_date timestamp_ntz"
START = dt.datetime(2024, 1, 3, 9, 30)


def _lines(spark, n=2500, customers=60, days=330, seed=1):
    # Customer 0 has a third of all lines.
    pick = random.Random(seed)
    rows = []
    for i in range(n):
        who = pick.choice([0, *range(customers), *range(customers // 2)]) if i % 3 else 0
        at = START + dt.timedelta(minutes=pick.randrange(days * 24 * 60))
        rows.append((str(who), f"i{who}-{at:%m%d}", f"p{i % 9}", 1.0, float(pick.randrange(1, 90)), at))
    return rows, spark.createDataFrame(rows, LINES)


def test_holdout_is_random_and_stays_when_customers_join(spark):
    audience = spark.range(20_000).select(F.explode(F.array(F.lit("a"), F.lit("b"))).alias("objective"), F.col("id").cast("string").alias("customer_id"))
    arms = {(r["objective"], r["customer_id"]): r["arm"] for r in assign_holdout(audience).collect()}
    held = {o: {c for (of, c), arm in arms.items() if of == o and arm == "holdout"} for o in "ab"}
    for group in held.values():
        assert abs(len(group) - 2000) <= 4 * (0.09 * 20_000) ** 0.5 + 1
        assert abs(len([c for c in group if int(c) < 10_000]) - 1000) <= 4 * (0.09 * 10_000) ** 0.5 + 1
    assert abs(len(held["a"] & held["b"]) - 200) < 60
    fewer = assign_holdout(audience.where("customer_id % 7 = 3").repartition(3)).collect()
    assert all(arms[r["objective"], r["customer_id"]] == r["arm"] for r in fewer)
    assert {r["arm"] for r in assign_holdout(audience, 0.0).collect()} == {"treatment"}
    with pytest.raises(ValueError):
        assign_holdout(audience, 1.2)


def test_segments_at_a_moment_equal_those_of_the_lines_until_then(spark):
    rows, lines = _lines(spark)
    moments = monthly_moments(lines)
    first = min(r[-1] for r in rows)
    assert moments[0] == dt.datetime.combine(first.date(), dt.time()) + dt.timedelta(days=90)
    assert moments[-1] <= max(r[-1] for r in rows) < moments[-1] + dt.timedelta(days=30)
    now = {(r["moment"], r["customer_id"]): r["rule_segment"] for r in segments_at(lines, moments).collect()}
    earlier = {(r["moment"], r["customer_id"]): r["rule_segment"] for r in segments_at(lines, moments, before=True).collect()}
    for moment in (moments[0], moments[4]):
        at = F.lit(str(moment)).cast("timestamp_ntz")
        known = segments.rule_segments(customer_features(lines.where(F.col("invoice_date") <= at), at))
        assert {(moment, r["customer_id"]): r["rule_segment"] for r in known.collect()} == {k: v for k, v in now.items() if k[0] == moment}
        known = segments.rule_segments(customer_features(lines.where(F.col("invoice_date") < at)))
        assert {(moment, r["customer_id"]): r["rule_segment"] for r in known.collect()} == {k: v for k, v in earlier.items() if k[0] == moment}

    held = segments_at(lines, moments).select(F.to_date("moment").alias("snapshot_date"), "customer_id", "rule_segment")
    moves = segment_moves(held).collect()
    want = Counter((b.date(), now.get((a, c)), s) for a, b in zip(moments, moments[1:]) for (m, c), s in now.items() if m == b)
    assert {tuple(r)[:3]: r["customers"] for r in moves} == want
    left = Counter((r["snapshot_date"], r["from_segment"]) for r in moves for _ in range(r["customers"]))
    assert all(r["from_share"] == (r["customers"] / left[r["snapshot_date"], r["from_segment"]] if r["from_segment"] else None) for r in moves)
    # Later lines never change earlier snapshots.
    until = segments_at(lines.where(F.col("invoice_date") <= F.lit(str(moments[3])).cast("timestamp_ntz")), moments[:4])
    assert {(r[0], r[1]): r[2] for r in until.collect()} == {k: v for k, v in now.items() if k[0] <= moments[3]}
    assert segments_at(lines.limit(0), moments).count() == 0 and monthly_moments(lines.limit(0)) == []


def test_cohorts_keep_empty_months(spark):
    days = {"a": ["2024-01-31", "2024-01-31", "2024-03-01", "2024-03-09"], "b": ["2024-01-02", "2024-05-05"], "c": ["2024-03-03"], "d": ["2024-05-30"]}
    rows = [(c, "i", "p", 1.0, 1.0, dt.datetime.fromisoformat(d)) for c, dates in days.items() for d in dates]
    got = {(str(r["cohort_month"]), r["months_since"]): (r["cohort_customers"], r["returning_customers"], r["retention"]) for r in cohort_retention(spark.createDataFrame(rows, LINES)).collect()}
    assert got == {
        ("2024-01-01", 1): (2, 0, 0.0), ("2024-01-01", 2): (2, 1, 0.5), ("2024-01-01", 3): (2, 0, 0.0), ("2024-01-01", 4): (2, 1, 0.5),
        ("2024-03-01", 1): (1, 0, 0.0), ("2024-03-01", 2): (1, 0, 0.0),
    }
    assert cohort_retention(spark.createDataFrame([], LINES)).count() == 0


def test_uplift_compares_windows_after_each_assignment(spark):
    rows, lines = _lines(spark, seed=6)
    pick = random.Random(2)
    sent = []
    for i in range(400):
        offer, who = pick.choice(["o1", "o2", "late", "unpriced"]), str(pick.randrange(90))
        start = 340 if offer == "late" else 150 if offer == "o1" else 210
        sent.append((i, offer, who, pick.choice(["treatment", "Treatment", "HOLDOUT", "holdout", "other", None]), START + dt.timedelta(days=start, minutes=pick.randrange(4000))))
    sent += sent[:20]
    table = spark.createDataFrame(sent, "assignment_id long, offer_id string, customer_id string, arm string, assigned_at timestamp_ntz")
    offers = spark.createDataFrame([("o1",), ("o2",), ("late",)], "offer_id string")
    got = {(r["offer_id"], r["segment"]): tuple(r)[2:] for r in campaign_uplift(table, offers, lines).collect()}

    last, month = max(r[-1] for r in rows), dt.timedelta(days=30)
    groups = defaultdict(lambda: {"treatment": [], "holdout": []})
    for offer in ("o1", "o2", "late"):
        mine = [s for s in sent if s[1] == offer]
        start = F.lit(str(min(s[4] for s in mine))).cast("timestamp_ntz")
        labels = {r["customer_id"]: r["rule_segment"] for r in segments.rule_segments(customer_features(lines.where(F.col("invoice_date") < start))).collect()}
        for who in {s[2] for s in mine}:
            valid = [(s[4], s[3].lower()) for s in mine if s[2] == who and s[3] and s[3].lower() in ("treatment", "holdout")]
            if len({arm for _, arm in valid}) == 1 and min(valid)[0] + month <= last:
                at = min(valid)[0]
                spent = sum(r[4] for r in rows if r[0] == who and at < r[5] <= at + month)
                groups[offer, labels.get(who)][valid[0][1]].append(spent)
    assert got.keys() == groups.keys() and ("o1", None) in got and not [k for k in got if k[0] == "late"]
    mean = lambda values: sum(values) / len(values) if values else None
    for key, group in groups.items():
        t, h = group["treatment"], group["holdout"]
        added = len(t) * (mean(t) - mean(h)) if t and h else None
        assert got[key] == pytest.approx((len(t), len(h), len(h) / (len(t) + len(h)), mean(t), mean(h), added)), key


def test_calibration_bands_and_audience_sizes(spark):
    rows = [("churn", i % 2, i / 1000, "Champions" if i % 3 else None) for i in range(1001)] + [("repeat", 1, 0.5, "At Risk High Value")]
    scored = spark.createDataFrame(rows, "target string, label int, probability double, rule_segment string")
    bands = {(r["target"], r["band"]): r for r in P.calibration(scored).collect()}
    assert len(bands) == 11 and bands["churn", 9]["panel_rows"] == 101 and bands["repeat", 5]["gap"] == -0.5
    assert sum(r["panel_rows"] for (t, _), r in bands.items() if t == "churn") == 1001

    asked = spark.createDataFrame([("vip", "Champions"), ("nobody", None), (None, None)], "requested_segment string, resolved_segment string")
    got = {tuple(r)[:3]: r for r in P.audience_sizes(scored, asked, [0.1, 0.5, 0.9]).collect()}
    assert len(got) == 2 * 3 * 3
    for threshold in (0.1, 0.5, 0.9):
        over = [r for r in rows if r[0] == "churn" and r[2] >= threshold]
        assert (got["churn", None, threshold]["customers"], got["churn", None, threshold]["flagged_customers"]) == (1001, len(over))
        assert got["churn", "vip", threshold]["flagged_customers"] == len([r for r in over if r[3]])
        none = got["churn", "nobody", threshold]
        assert (none["customers"], none["flagged_customers"], none["mean_probability"], none["flagged_share"]) == (0, 0, None, None)
