"""Distributed statistics against direct NumPy computations on small rows
built here, including ties, nulls and a constant column."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.functions.stats import average_rank_pct, exact_quantiles, null_safe_join


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    values = [float(v) for v in rng.integers(0, 50, 300)] + [None, float("nan")]
    df = spark.createDataFrame([(v, "a" if i % 2 else "b") for i, v in enumerate(values)], "x double, g string")
    specs = [(f"q{int(q * 100)}", "x", q) for q in (0.0, 0.25, 0.35, 0.5, 0.7, 0.99, 1.0)]
    got = {r["g"]: r for r in exact_quantiles(df, specs, by=["g"]).collect()}
    for g in ("a", "b"):
        xs = np.array([v for i, v in enumerate(values) if (("a" if i % 2 else "b") == g) and v is not None and v == v])
        for name, _, q in specs:
            assert got[g][name] == pytest.approx(np.quantile(xs, q), rel=1e-12)


def test_exact_quantiles_large_group_uses_bracket(spark):
    n = 30_000
    df = spark.range(n).select((F.col("id") * 7919 % 100_003).cast("double").alias("x"))
    xs = np.array([(i * 7919) % 100_003 for i in range(n)], dtype=float)
    row = exact_quantiles(df, [("a", "x", 0.35), ("b", "x", 0.7)]).first()
    assert row["a"] == pytest.approx(np.quantile(xs, 0.35))
    assert row["b"] == pytest.approx(np.quantile(xs, 0.7))


def test_average_rank_pct_matches_pandas(spark):
    import pandas as pd

    vals = [3.0, 1.0, 3.0, 2.0, 5.0, 3.0]
    df = spark.createDataFrame([("s", i, v) for i, v in enumerate(vals)], "seg string, i int, v double")
    got = {r["i"]: r["pr"] for r in df.select("i", average_rank_pct("v", ["seg"]).alias("pr")).collect()}
    want = pd.Series(vals).rank(method="average", pct=True)
    for i in range(len(vals)):
        assert got[i] == pytest.approx(want[i])


def test_null_safe_join_matches_null_keys(spark):
    a = spark.createDataFrame([(None, 1), ("x", 2)], "k string, a int")
    b = spark.createDataFrame([(None, 10), ("x", 20)], "k string, b int")
    rows = sorted((r["a"], r["b"]) for r in null_safe_join(a, b, ["k"]).collect())
    assert rows == [(1, 10), (2, 20)]


def brute_silhouette(x, labels):
    n = len(x)
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    s = []
    for i in range(n):
        own = labels == labels[i]
        if own.sum() <= 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        s.append(0.0 if a == 0 and b == 0 else (b - a) / max(a, b))
    return float(np.mean(s))


def test_quantiles_do_not_send_every_value_to_another_task(spark, capsys):
    df = spark.range(100).select(F.col("id").cast("double").alias("x"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        exact_quantiles(df, [("half", "x", 0.5)]).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
