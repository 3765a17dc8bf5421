"""The reference scenario: one shop, June 2026, three orders, two ad days and
two adjustments, with hand-computed expected values."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from profitloom.operators import kpis, ledger, periods
from profitloom.operators.settings import effective_settings
from tests.frames import D, day, table, ts

TOL = 1e-6


@pytest.fixture(scope="module")
def scenario(spark):
    shops = table(spark, "shops", [dict(store_id="s1", account_id="a1", name="Shop", currency="GBP",
                                         revenue_goal=D(1000), created_at=ts("2026-01-01T00:00:00Z"))])
    settings = table(spark, "shop_settings", [dict(store_id="s1", monthly_operational=D(300), shipping_mode="flat",
                                                   shipping_value=D(2), gateway_fee_percent_fallback=D("0.029"),
                                                   updated_at=ts("2026-01-01T00:00:00Z"))])
    money = dict(subtotal=D(0), total_discounts=D(0), currency="GBP", fetched_at=ts("2026-07-01T00:00:00Z"))
    orders = table(spark, "shop_orders", [
        dict(order_id="1", store_id="s1", processed_at=ts("2026-06-05T10:00:00Z"), financial_status="paid",
             total=D(100), refunded_amount=D(0), transaction_fee=D(3), total_tax=D(10), **money),
        dict(order_id="2", store_id="s1", processed_at=ts("2026-06-10T10:00:00Z"), financial_status="paid",
             total=D(50), refunded_amount=D(10), transaction_fee=D(0), total_tax=D(5), **money),
        dict(order_id="3", store_id="s1", processed_at=ts("2026-06-15T10:00:00Z"), financial_status="cancelled",
             total=D(999), refunded_amount=D(0), transaction_fee=D(0), total_tax=D(0), **money),
    ])
    lines = table(spark, "order_lines", [
        dict(line_id=1, order_id="1", store_id="s1", quantity=2, unit_price=D(50), unit_cost=D(20)),
        dict(line_id=2, order_id="2", store_id="s1", quantity=1, unit_price=D(50), unit_cost=D(18)),
    ])
    upd = ts("2026-07-01T00:00:00Z")
    ads = table(spark, "ad_days", [
        dict(store_id="s1", date=day("2026-06-05"), spend=D(20), page_views=100, view_content=40, add_to_cart=20,
             initiate_checkout=10, purchases=2, updated_at=upd),
        dict(store_id="s1", date=day("2026-06-10"), spend=D(30), page_views=50, view_content=25, add_to_cart=10,
             initiate_checkout=5, purchases=1, updated_at=upd),
    ])
    adjustments = table(spark, "adjustments", [
        dict(adjustment_id=1, store_id="s1", date=day("2026-06-20"), label="x", amount=D(15), created_at=upd),
        dict(adjustment_id=2, store_id="s1", date=day("2026-06-22"), label="y", amount=D(-5), created_at=upd),
    ])
    requests = table(spark, "report_requests", [
        dict(request_id=1, user_id="u1", store_id="s1", requested_at=ts("2026-07-01T12:00:00Z"), period="custom",
             date_from="2026-06-01", date_to="2026-06-30", currency="GBP"),
    ])
    profiles = table(spark, "profiles", [dict(user_id="u1", account_id="a1", role="owner", created_at=upd)])
    p = periods.resolve_periods(requests, periods.resolve_user_store(profiles, shops))
    s = effective_settings(shops, settings)
    led = ledger.fact_ledger(orders, lines, ads, adjustments)
    return dict(periods=p, settings=s, ledger=led)


def test_totals(scenario):
    t = ledger.request_totals(scenario["periods"], scenario["ledger"], scenario["settings"]).first()
    expected = dict(revenue=140, orders=2, units=3, cogs=58, gateway_fees=4.16, shipping=4, tax=15, ad_spend=50,
                    operational=300, extras=10, total_costs=441.16, profit=-301.16)
    for k, v in expected.items():
        assert math.isclose(t[k], v, abs_tol=TOL), k


def test_ratios_and_goal(scenario):
    t = ledger.request_totals(scenario["periods"], scenario["ledger"], scenario["settings"])
    r = kpis.dashboard_ratios(t, scenario["settings"]).first()
    expected = dict(margin=-301.16 / 140, roas=2.8, roi=-301.16 / 50, cpa=25, aov=70, conversion=0.02, goal_pct=0.14)
    for k, v in expected.items():
        assert math.isclose(r[k], v, abs_tol=TOL), k
    assert math.isclose(r["goal_remaining"], 860, abs_tol=TOL)


def test_funnel(scenario):
    t = ledger.request_totals(scenario["periods"], scenario["ledger"], scenario["settings"])
    rows = kpis.dashboard_funnel(t).orderBy("stage_no").collect()
    assert [r["count"] for r in rows] == [150, 65, 30, 15, 3]
    assert math.isclose(rows[-1]["share_of_top"], 0.02, abs_tol=TOL)
    assert rows[0]["share_of_top"] == 1.0


def test_daily_rows_reconcile(scenario):
    daily = ledger.dashboard_daily(scenario["periods"], scenario["ledger"], scenario["settings"]).collect()
    assert len(daily) == 30
    assert math.isclose(sum(r["revenue"] for r in daily), 140, abs_tol=TOL)
    assert math.isclose(sum(r["costs"] for r in daily), 441.16, abs_tol=TOL)
    assert math.isclose(sum(r["profit"] for r in daily), -301.16, abs_tol=TOL)
    by_day = {r["date"].isoformat(): r for r in daily}
    assert math.isclose(by_day["2026-06-05"]["costs"], 85, abs_tol=TOL)
    assert math.isclose(by_day["2026-06-10"]["costs"], 66.16, abs_tol=TOL)
    assert math.isclose(by_day["2026-06-20"]["costs"], 25, abs_tol=TOL)
    assert math.isclose(by_day["2026-06-01"]["costs"], 10, abs_tol=TOL)
    assert by_day["2026-06-05"]["revenue_share"] == 1.0


def test_empty_store_gives_zeros(spark, scenario):
    shops = table(spark, "shops", [dict(store_id="s2", account_id="a2", name="Idle", currency="GBP",
                                        revenue_goal=D(0), created_at=ts("2026-01-01T00:00:00Z"))])
    s = effective_settings(shops, table(spark, "shop_settings", []))
    s = s.withColumn("monthly_operational", F.lit(0).cast("decimal(12,2)"))
    p = scenario["periods"].withColumn("store_id", F.lit("s2"))
    t = ledger.request_totals(p, scenario["ledger"], s)
    r = kpis.dashboard_ratios(t, s).first()
    row = t.first()
    assert row["revenue"] == 0 and row["profit"] == 0 and row["orders"] == 0
    assert all(r[c] == 0 for c in ("margin", "roas", "roi", "cpa", "aov", "conversion", "goal_pct"))
    assert r["goal_remaining"] is None
    funnel = kpis.dashboard_funnel(t).orderBy("stage_no").collect()
    assert funnel[0]["share_of_top"] == 0.0


def test_overhead_spans_two_months(spark):
    shops = table(spark, "shops", [dict(store_id="s1", account_id="a", name="n", currency="GBP",
                                        revenue_goal=D(0), created_at=ts("2026-01-01T00:00:00Z"))])
    settings = table(spark, "shop_settings", [dict(store_id="s1", monthly_operational=D(310), shipping_mode="none",
                                                   shipping_value=D(0), gateway_fee_percent_fallback=D("0.029"),
                                                   updated_at=ts("2026-01-01T00:00:00Z"))])
    p = spark.createDataFrame([(1, "s1", day("2026-05-20"), day("2026-06-10"), 22)],
                              "request_id bigint, store_id string, date_from date, date_to date, days int")
    r = ledger.prorate_operational(p, effective_settings(shops, settings)).first()
    assert math.isclose(r["operational"], 12 * 310 / 31 + 10 * 310 / 30, abs_tol=TOL)
    leap = spark.createDataFrame([(1, "s1", day("2028-02-29"), day("2028-02-29"), 1)],
                                 "request_id bigint, store_id string, date_from date, date_to date, days int")
    settings290 = settings.withColumn("monthly_operational", F.lit(290).cast("decimal(12,2)"))
    r = ledger.prorate_operational(leap, effective_settings(shops, settings290)).first()
    assert math.isclose(r["operational"], 10, abs_tol=TOL)
