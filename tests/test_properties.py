"""Properties over the sf0.01 tables: reconciliation, partition independence
and shop isolation."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from profitloom.operators import ledger, periods
from profitloom.operators.settings import effective_settings
from profitloom.plans import dashboard, history
from profitloom.sources.tables import TableSet


def _by(rows, key):
    return {tuple(r[k] for k in key): r for r in rows}


def test_daily_rows_sum_to_request_totals(spark, sf001):
    totals = _by(dashboard.store_dashboard(spark, sf001).collect(), ["request_id"])
    daily = (
        dashboard.dashboard_daily(spark, sf001)
        .groupBy("request_id")
        .agg(F.sum("revenue").alias("revenue"), F.sum("costs").alias("costs"), F.sum("profit").alias("profit"))
        .collect()
    )
    assert len(daily) == len(totals)
    for r in daily:
        t = totals[(r["request_id"],)]
        assert math.isclose(r["revenue"], t["revenue"], abs_tol=1e-6)
        assert math.isclose(r["costs"], t["total_costs"], abs_tol=1e-6)
        assert math.isclose(r["profit"], t["profit"], abs_tol=1e-6)


def test_daily_history_sums_to_monthly_pnl(spark, sf001):
    monthly = _by(history.monthly_pnl(spark, sf001).collect(), ["store_id", "month"])
    daily = (
        history.daily_pnl_history(spark, sf001)
        .groupBy("store_id", F.trunc("date", "month").alias("month"))
        .agg(F.sum("revenue").alias("revenue"), F.sum("costs").alias("costs"))
        .collect()
    )
    assert len(daily) == len(monthly)
    for r in daily:
        m = monthly[(r["store_id"], r["month"])]
        assert math.isclose(r["revenue"], m["revenue"], abs_tol=1e-6)
        assert math.isclose(r["costs"], m["total_costs"], abs_tol=1e-6)


def test_results_do_not_depend_on_shuffle_partitions(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(tuple(r) for r in dashboard.store_dashboard(spark, sf001).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(tuple(r) for r in dashboard.store_dashboard(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_shops_do_not_affect_each_other(spark, sf001):
    t = TableSet(spark, sf001)
    p = periods.resolve_periods(t.report_requests, periods.resolve_user_store(t.profiles, t.shops))
    s = effective_settings(t.shops, t.shop_settings)
    full = ledger.store_dashboard(p, ledger.fact_ledger(t.shop_orders, t.order_lines, t.ad_days, t.adjustments), s)
    hot = "7f3e2c10-0000-4000-8000-000000000001"
    keep = F.col("store_id") != hot
    lines = t.order_lines.join(t.shop_orders.filter(~keep).select("order_id"), "order_id", "left_anti")
    led = ledger.fact_ledger(t.shop_orders.filter(keep), lines, t.ad_days.filter(keep), t.adjustments.filter(keep))
    without = _by(ledger.store_dashboard(p, led, s).collect(), ["request_id"])
    for r in full.filter(keep).collect():
        assert tuple(r) == tuple(without[(r["request_id"],)])


def test_results_do_not_depend_on_ansi_mode(spark, sf001):
    from profitloom.plans import feeds

    before = spark.conf.get("spark.sql.ansi.enabled")
    out = {}
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            out[mode] = [
                sorted(tuple(r) for r in job(spark, sf001).collect())
                for job in (feeds.ingest_ad_days, feeds.convert_ad_spend, dashboard.store_dashboard)
            ]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert out["true"] == out["false"]
