"""Profit per account in one currency, profit at the costs of the day, and the nightly refresh."""

from __future__ import annotations

from pathlib import Path

import pytest

from profitloom.operators import accounts, ledger, sale_costs
from profitloom.operators.settings import effective_settings
from profitloom.plans import batch
from profitloom.plans.reference_sql import reference_sql
from profitloom.sources.tables import TableSet
from tests.compare import assert_same_rows, duck_rows
from tests.frames import D, day, table, ts


def order(i, shop, at, total, currency="GBP", fee=0, tax=0, status="paid"):
    return dict(order_id=i, store_id=shop, processed_at=at and ts(at), financial_status=status, total=D(total), currency=currency,
                refunded_amount=D(0), transaction_fee=D(fee), total_tax=D(tax))


def test_account_sums_its_shops_in_one_currency(spark):
    """Shop p sells in GBP, EUR (rate 0.5 here) and XXX (no rate); shop e keeps its costs in EUR."""
    shops = table(spark, "shops", [
        dict(store_id="p", account_id="a", currency="GBP", revenue_goal=D(0)),
        dict(store_id="e", account_id="a", currency="EUR", revenue_goal=D(0)),
        dict(store_id="idle", account_id="b", currency="GBP", revenue_goal=D(0))])
    settings = effective_settings(shops, table(spark, "shop_settings", [
        dict(store_id="p", monthly_operational=D(31), shipping_mode="flat", shipping_value=D(2), gateway_fee_percent_fallback=D("0.1")),
        dict(store_id="e", monthly_operational=D(0), shipping_mode="percent", shipping_value=D("0.25"),
             gateway_fee_percent_fallback=D("0.1"))]))
    at = "2026-01-05T10:00:00Z"
    orders = table(spark, "shop_orders", [
        order("1", "p", at, 100, fee=4, tax=10), order("2", "p", at, 40, "EUR", tax=2), order("3", "p", at, 7, "XXX"),
        order("4", "e", at, 80, "EUR", fee=6), order("5", "e", at, 999, "EUR", status="cancelled"), order("6", "e", None, 999)])
    lines = table(spark, "order_lines", [
        dict(line_id=1, order_id="1", store_id="p", quantity=2, unit_price=D(50), unit_cost=D(20)),
        dict(line_id=2, order_id="4", store_id="e", quantity=1, unit_price=D(80), unit_cost=D(30))])
    ads = table(spark, "ad_days", [dict(store_id="e", date=day("2026-01-09"), spend=D(5))])
    extra = table(spark, "adjustments", [dict(adjustment_id=1, store_id="e", date=day("2026-01-09"), amount=D(3))])
    rates = spark.createDataFrame([("EUR", "GBP", 0.5), ("EUR", "USD", 9.0), ("GBP", "EUR", 2.0)], "base string, target string, rate double")
    months = ledger.monthly_totals(shops, ledger.fact_ledger(orders, lines, ads, extra), settings, "2026-01-01", "2026-02-28")
    got = {(r["account_id"], r["month"].month): r.asDict() for r in accounts.account_pnl(
        shops, months, accounts.converted_sales(orders, settings, rates), rates).collect()}
    assert len(got) == 4
    want = dict(shops=2, revenue=100 + 20 + 7 + 40, cogs=40 + 15, ad_spend=5, gateway_fees=4 + 2 + 0.7 + 3, shipping=3 * 2 + 10,
                operational=31, tax=11, extras=3, orders=4, unconverted_orders=1)
    assert {c: got["a", 1][c] for c in want} == pytest.approx(want)
    assert got["a", 1]["profit"] == pytest.approx(167 - 55 - 5 - 9.7 - 16 - 31 - 11 - 3)
    assert (got["a", 2]["profit"], got["b", 1]["profit"], got["b", 1]["orders"]) == (-31, 0, 0)


def test_each_sale_takes_the_cost_set_until_then(spark):
    """Made-up log: product P costs 5 from 1 March, the whole shop 7 from 10 March and 8 from 1 May (sent twice)."""
    def edit(i, at, action, payload, shop="s"):
        return dict(action_id=i, at=ts(at), user_id="u", store_id=shop, action=action, payload=payload)

    all_eight = edit(4, "2026-05-01T00:00:00Z", "apply_cost_all", '{"cost": "8"}')
    log = table(spark, "app_actions", [
        edit(1, "2026-03-01T12:00:00Z", "set_product_cost", '{"product_id": "P", "cost": "5"}'),
        edit(2, "2026-03-10T12:00:00Z", "apply_cost_all", '{"cost": "6"}'),
        edit(3, "2026-03-10T12:00:00Z", "apply_cost_all", '{"cost": "7"}'), all_eight, all_eight,
        edit(5, "2026-05-02T00:00:00Z", "set_product_cost", '{"product_id": "P", "cost": "1,5"}'),
        edit(6, "2026-01-01T00:00:00Z", "apply_cost_all", '{"cost": "99"}', shop="other")])
    variants = table(spark, "variants", [
        dict(variant_id="v", product_id="P", store_id="s"), dict(variant_id="w", product_id=None, store_id="s"),
        dict(variant_id="x", product_id="P", store_id="other")])
    sales = [  # variant, time of sale, cost then
        ("v", "2026-03-01T11:59:59Z", 10), ("v", "2026-03-01T12:00:00Z", 5), ("w", "2026-03-09T00:00:00Z", 10),
        ("v", "2026-03-10T12:00:00Z", 7), ("w", "2026-04-30T23:59:59Z", 7), ("w", "2026-05-31T00:00:00Z", 8),
        ("v", "2026-05-02T00:00:00Z", 0), (None, "2026-05-02T00:00:00Z", 10), ("x", "2026-05-02T00:00:00Z", 10)]
    orders = table(spark, "shop_orders", [order(str(i), "s", at, 1) for i, (_, at, _) in enumerate(sales)])
    lines = table(spark, "order_lines", [
        dict(line_id=i, order_id=str(i), store_id="s", variant_id=v, quantity=10**(i % 3), unit_cost=D(10))
        for i, (v, _, _) in enumerate(sales)])
    changes = sale_costs.cost_changes_since_sale(orders, lines, variants, log, "2026-01-01", "2026-12-31").collect()
    want = {}
    for i, (_, at, cost) in enumerate(sales):
        want[int(at[5:7])] = want.get(int(at[5:7]), 0) + (cost - 10) * 10**(i % 3)
    assert {r["month"].month: r["cost_change"] for r in changes} == want


def views(folders: dict[str, str]):
    """DuckDB over tables by name and path."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name, path in folders.items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def test_nightly_refresh_answers_from_the_updated_tables(spark, data_dir, tmp_path):
    root, first = data_dir / "sf0.001", tmp_path / "first"
    got = [r.asDict() for r in batch.nightly_refresh(spark, str(root), str(first)).collect()]
    stored = {p.stem: str(p) for p in Path(root).glob("*.parquet")}
    updated = {p.stem: f"{p}/*.parquet" for p in first.glob("*.parquet")}
    assert set(updated) == {
        "shops", "shop_settings", "adjustments", "products", "variants", "shop_orders", "order_lines", "ad_days"}
    sql = reference_sql()
    # The log is applied first, then the pages.
    edited = str(tmp_path / "edited.parquet")
    views(stored).execute(f"COPY ({sql['apply_cost_edits']}) TO '{edited}' (FORMAT parquet)")
    want = duck_rows(views(stored | {"variants": edited}), sql["sync_variants"])
    new = TableSet(spark, str(first))
    variants = [r.asDict() for r in new.variants.collect()]
    assert_same_rows(variants, want, new.variants.columns, ["variant_id"])
    assert any(r["cost_source"] == "manual" for r in variants)
    con = views(stored | updated)
    ratios = {r["request_id"]: r for r in duck_rows(con, sql["dashboard_ratios"])}
    want = [r | {c: ratios[r["request_id"]][c] for c in ("margin", "roas", "goal_pct")} for r in duck_rows(con, sql["store_dashboard"])]
    assert_same_rows(got, want, list(got[0]), ["request_id"])

    # A second night over the updated tables changes no answer.
    for name in set(stored) - set(updated):
        spark.read.parquet(stored[name]).write.parquet(str(first / f"{name}.parquet"))
    again = [r.asDict() for r in batch.nightly_refresh(spark, str(first), str(tmp_path / "second")).collect()]
    assert_same_rows(again, got, list(got[0]), ["request_id"])
