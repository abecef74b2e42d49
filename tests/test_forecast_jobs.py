"""Forecast jobs on a short history of made-up invoice lines."""

from __future__ import annotations

import datetime as dt

import pytest

from tillroll.plans import forecasts

COLUMNS = ["invoice_no", "stock_code", "description", "quantity", "invoice_date", "unit_price", "customer_id", "country", "category", "source_file"]


def test_short_histories_are_flagged_and_refused(spark, tmp_path):
    # 40 days from a Monday on: the sixth week lacks its last two days.
    days = [dt.datetime(2024, 1, 1, 10) + dt.timedelta(days=i) for i in range(40)]
    rows = [(f"{i}", "85123", "RED MUG", "2", f"{d:%Y-%m-%d %H:%M:%S}", "1.5", "123", "UK", None, "a.csv") for i, d in enumerate(days)]
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COLUMNS)).write.parquet(f"{tmp_path}/invoice_lines.parquet")
    weeks = forecasts.weekly_revenue(spark, str(tmp_path), f"{tmp_path}/status")
    assert sorted(r["revenue"] for r in weeks.collect()) == [21.0] * 5
    assert spark.read.parquet(f"{tmp_path}/status").first()["incomplete_week_dropped"]
    with pytest.raises(ValueError, match="weeks"):
        forecasts.total_revenue_forecast(spark, str(tmp_path))
    assert forecasts.segment_revenue_forecast(spark, str(tmp_path)).count() == 0
