"""Landed-page parsing and merges on small made-up pages, odd rows included."""

from __future__ import annotations

import json
import math

from pyspark.sql import functions as F

from profitloom.operators import kpis
from profitloom.sources import feeds
from tests.frames import D, day, pages, table, ts


def page(sync_id, feed, body, store="s1", fetched="2026-06-01T00:00:00Z", landed=None, page_no=0):
    return dict(sync_id=sync_id, feed=feed, store_id=store, fetched_at=ts(fetched),
                landed_at=ts(landed or fetched), page_no=page_no,
                body=body if isinstance(body, str) else json.dumps(body))


def order(oid, total="100", current=None, **kw):
    o = {"id": oid, "name": kw.get("name", "#1"), "created_at": kw.get("created", "2026-06-30T23:30:00-03:00"),
         "processed_at": kw.get("processed"), "financial_status": kw.get("status", "paid"), "currency": "GBP",
         "total_price": total, "subtotal_price": "junk", "total_discounts": "", "total_tax": "5",
         "payment_gateway_names": kw.get("gateways", []), "line_items": kw.get("lines", [])}
    if current is not None:
        o["current_total_price"] = current
    return o


def test_orders_refund_date_gateway_and_latest_version(spark):
    p = pages(spark, [
        page(1, "orders", {"orders": [order("A", current="60"), order("B"), order("C", current="120"),
                                      order("D", current="junk", gateways=["paypal", "x"])]}),
        page(2, "orders", {"orders": [order("A", total="200", current="200")]}, fetched="2026-06-02T00:00:00Z"),
        page(3, "orders", "{not json", fetched="2026-06-03T00:00:00Z"),
    ])
    rows = {r["order_id"]: r for r in feeds.ingest_orders(p).collect()}
    assert set(rows) == {"A", "B", "C", "D"}
    assert rows["A"]["total"] == D("200.00") and rows["A"]["refunded_amount"] == 0
    assert rows["B"]["refunded_amount"] == 0 and rows["C"]["refunded_amount"] == 0
    assert rows["D"]["refunded_amount"] == D(100) and rows["D"]["gateway"] == "paypal"
    assert rows["B"]["gateway"] is None and rows["B"]["subtotal"] == 0
    # processed_at falls back to created_at; UTC date moves to the next day
    assert rows["B"]["processed_at"] == ts("2026-07-01T02:30:00Z")


def test_ad_actions_last_duplicate_and_alias_sums(spark):
    acts = [{"action_type": "purchase", "value": "1"}, {"action_type": "purchase", "value": "2"},
            {"action_type": "omni_purchase", "value": "2.0"}, {"action_type": "link_click", "value": "9"},
            {"action_type": "Purchase", "value": "50"}]
    p = pages(spark, [
        page(1, "ad_insights", {"data": [{"date_start": "2026-06-01", "spend": "10", "actions": acts},
                                         {"date_start": "2026-06-02", "spend": "n/a"}]}),
        page(2, "ad_insights", {"error": {"message": "rate limited"}}, page_no=1),
        page(3, "ad_insights", {"data": [{"date_start": "2026-06-01", "spend": "99", "actions": []}]}, page_no=0),
        page(3, "ad_insights", {"error": {"message": "token expired"}}, page_no=1),
    ])
    counters = {r["date"].isoformat(): r for r in feeds.pivot_ad_actions(p).collect()}
    assert counters["2026-06-01"]["purchases"] == 4
    assert counters["2026-06-02"]["purchases"] == 0
    days = {r["date"].isoformat(): r for r in feeds.ingest_ad_days(p).collect()}
    assert days["2026-06-01"]["spend"] == D(10)  # failed sync 3 contributes nothing
    assert days["2026-06-02"]["spend"] == 0 and days["2026-06-02"]["n_actions"] == 0


def test_fx_rates_latest_page_and_numeric_only(spark):
    p = pages(spark, [
        page(1, "fx", {"base": "USD", "rates": {"GBP": 0.5, "EUR": 0.9}}, store=None),
        page(2, "fx", {"base": "USD", "rates": {"GBP": 0.8, "EUR": "0.9", "BRL": None}}, store=None,
             fetched="2026-06-02T00:00:00Z"),
    ])
    rates = {(r["base"], r["target"]): r["rate"] for r in feeds.ingest_fx_rates(p).collect()}
    assert rates == {("USD", "GBP"): 0.8, ("USD", "USD"): 1.0}


def test_convert_spend_missing_rate_is_flagged(spark):
    p = pages(spark, [
        page(1, "ad_account", {"id": "act_1", "currency": "USD"}),
        page(1, "ad_insights", {"data": [{"date_start": "2026-06-01", "spend": "10.005"}]}, page_no=1),
        page(2, "ad_account", {"id": "act_2", "currency": "EUR"}, store="s2"),
        page(2, "ad_insights", {"data": [{"date_start": "2026-06-01", "spend": "10"}]}, store="s2", page_no=1),
        page(9, "fx", {"base": "EUR", "rates": {"GBP": 0.85}}, store=None),
    ])
    rows = {r["store_id"]: r for r in feeds.convert_ad_spend(p).collect()}
    assert rows["s1"]["fx_missing"] and rows["s1"]["rate"] == 1.0 and rows["s1"]["spend_gbp"] == D("10.01")
    assert not rows["s2"]["fx_missing"] and rows["s2"]["spend_gbp"] == D("8.50")


def _orders_target(spark):
    base = dict(store_id="s1", order_name="#old", created_at_shop=ts("2026-05-01T00:00:00Z"),
                processed_at=ts("2026-05-01T00:00:00Z"), financial_status="paid", total=D(10), subtotal=D(10),
                total_discounts=D(0), total_tax=D(0), currency="EUR", gateway="stripe", transaction_fee=D(1),
                refunded_amount=D(0))
    return table(spark, "shop_orders", [
        dict(order_id="A", fetched_at=ts("2026-05-15T00:00:00Z"), **base),
        dict(order_id="B", fetched_at=ts("2026-07-01T00:00:00Z"), **base),
    ])


def test_deltas_divide_by_signed_previous(spark):
    legs = spark.createDataFrame(
        [(1, "current", -50.0, 110.0), (1, "previous", -100.0, 100.0)], "request_id bigint, leg string, profit double, revenue double"
    )
    zeros = {c: F.lit(0.0) for c in ("total_costs", "gateway_fees", "ad_spend", "cogs", "orders", "purchases",
                                     "page_views")}
    rows = {r["metric"]: r for r in kpis.dashboard_deltas(legs.withColumns(zeros)).collect()}
    assert math.isclose(rows["profit"]["delta"], -0.5) and rows["profit"]["direction"] == "bad"
    assert math.isclose(rows["revenue"]["delta"], 0.1) and rows["revenue"]["direction"] == "good"
    assert rows["cogs"]["delta"] == 0 and rows["cogs"]["direction"] == "flat"


def test_typed_load_applies_table_defaults(spark, tmp_path):
    from profitloom.sources.tables import load_table

    lines = table(spark, "order_lines", [dict(line_id=1, order_id="o", store_id="s1")])
    lines.write.parquet(str(tmp_path / "order_lines.parquet"))
    r = load_table(spark, str(tmp_path), "order_lines", defaults=True).first()
    assert r["quantity"] == 1 and r["unit_price"] == 0 and r["unit_cost"] == 0 and r["product_id"] is None


def test_quarantine_split_and_write(spark, tmp_path):
    from profitloom.sources.tables import split_shop_orders, write_split

    shops = table(spark, "shops", [dict(store_id="s1", account_id="a", name="n", currency="GBP", revenue_goal=D(0),
                                        created_at=ts("2026-01-01T00:00:00Z"))])
    base = dict(fetched_at=ts("2026-06-01T00:00:00Z"), processed_at=ts("2026-06-01T23:30:00-03:00"))
    orders = table(spark, "shop_orders", [
        dict(order_id="ok", store_id="s1", total=None, currency=None, **base),
        dict(order_id="dup", store_id="s1", **base), dict(order_id="dup", store_id="s1", **base),
        dict(order_id=None, store_id="s1", **base), dict(order_id="x", store_id="nope", **base),
        dict(order_id="y", store_id=None, **base),
    ])
    clean, bad = split_shop_orders(orders, shops)
    (row,) = clean.collect()
    assert row["order_id"] == "ok" and row["total"] == 0 and row["currency"] == "GBP"
    assert row["order_date"] == day("2026-06-02")
    reasons = sorted(r["reason"] for r in bad.collect())
    assert reasons == ["duplicate_order_id", "duplicate_order_id", "null_order_id", "null_store_id", "unknown_store_id"]
    write_split(clean, bad, str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "shop_orders_quarantine.parquet")).count() == 5
