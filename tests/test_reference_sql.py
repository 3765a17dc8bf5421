"""Every job with reference SQL returns the same rows as that SQL at sf0.01."""

from __future__ import annotations

import pytest

from profitloom.plans import actions, batch, catalog, dashboard, feeds, history
from profitloom.plans.reference_sql import reference_sql
from tests.compare import assert_same_rows, duck_rows

JOBS = {
    "resolve_user_store": (dashboard.resolve_user_store, ["user_id"]),
    "resolve_periods": (dashboard.resolve_periods, ["request_id"]),
    "effective_settings": (dashboard.effective_settings_job, ["store_id"]),
    "date_spine": (dashboard.date_spine, ["request_id", "date"]),
    "store_dashboard": (dashboard.store_dashboard, ["request_id"]),
    "dashboard_ratios": (dashboard.dashboard_ratios, ["request_id"]),
    "dashboard_deltas": (dashboard.dashboard_deltas, ["request_id", "metric"]),
    "dashboard_daily": (dashboard.dashboard_daily, ["request_id", "date"]),
    "dashboard_funnel": (dashboard.dashboard_funnel, ["request_id", "stage_no"]),
    "prorate_operational": (dashboard.prorate_operational, ["request_id"]),
    "orders_in_period": (catalog.orders_in_period, ["request_id", "order_id"]),
    "order_economics": (catalog.order_economics, ["order_id"]),
    "order_profit": (catalog.order_profit, ["order_id"]),
    "classify_order_status": (catalog.classify_order_status, ["order_id"]),
    "order_listing": (catalog.order_listing, ["store_id", "rank"]),
    "product_stats": (catalog.product_stats, ["product_id"]),
    "product_cost_listing": (catalog.product_cost_listing, ["store_id", "rank"]),
    "recent_adjustments": (catalog.recent_adjustments, ["store_id", "rank"]),
    "default_store_orders": (catalog.default_store_orders, ["order_id"]),
    "recost_order_lines": (catalog.recost_order_lines, ["line_id"]),
    "monthly_pnl": (history.monthly_pnl, ["store_id", "month"]),
    "monthly_efficiency": (history.monthly_efficiency, ["store_id", "month"]),
    "monthly_sales_totals": (history.monthly_sales_totals, ["store_id", "month"]),
    "monthly_ad_spend": (history.monthly_ad_spend, ["store_id", "month"]),
    "monthly_adjustments": (history.monthly_adjustments, ["store_id", "month"]),
    "daily_pnl_history": (history.daily_pnl_history, ["store_id", "date"]),
    "doubled_order_lines": (batch.doubled_order_lines, ["order_id"]),
    "constraint_audit": (actions.constraint_audit, ["table_name", "rule"]),
    "ingest_orders": (feeds.ingest_orders, ["order_id"]),
    "ingest_order_items": (feeds.ingest_order_items, ["order_id", "line_no"]),
    "ingest_products": (feeds.ingest_products, ["product_id"]),
    "ingest_variants": (feeds.ingest_variants, ["variant_id"]),
    "ingest_inventory_costs": (feeds.ingest_inventory_costs, ["inventory_item_id"]),
    "match_inventory_costs": (feeds.match_inventory_costs, ["sync_id", "variant_id"]),
    "ingest_ad_days": (feeds.ingest_ad_days, ["store_id", "date"]),
    "ingest_ad_actions": (feeds.ingest_ad_actions, ["store_id", "date", "action_type"]),
    "pivot_ad_actions": (feeds.pivot_ad_actions, ["store_id", "date"]),
    "ingest_fx_rates": (feeds.ingest_fx_rates, ["base", "target"]),
    "convert_ad_spend": (feeds.convert_ad_spend, ["store_id", "date"]),
    "sync_orders": (feeds.sync_orders, ["order_id"]),
    "sync_products": (feeds.sync_products, ["product_id"]),
    "stored_summary": (feeds.stored_summary, ["store_id"]),
    "apply_cost_edits": (actions.apply_cost_edits, ["variant_id"]),
    "update_cost_settings": (actions.update_cost_settings, ["store_id"]),
    "update_revenue_goals": (actions.update_revenue_goals, ["store_id"]),
    "feed_connections": (actions.feed_connections, ["store_id", "provider"]),
    "feed_status": (actions.feed_status, ["store_id"]),
    "load_shop_orders": (catalog.load_shop_orders, ["order_id"]),
    "lookback_orders": (catalog.lookback_orders, ["order_id"]),
    "lookback_ad_days": (catalog.lookback_ad_days, ["store_id", "date"]),
    "sync_ad_spend": (feeds.sync_ad_spend, ["store_id", "date"]),
    "sync_summary": (feeds.sync_summary, ["store_id"]),
    "dashboard_currency": (dashboard.dashboard_currency, ["request_id"]),
    "sync_variants": (feeds.sync_variants, ["variant_id"]),
    "missed_refunds": (catalog.missed_refunds, ["order_id"]),
    "account_pnl": (history.account_pnl, ["account_id", "month"]),
    "cogs_at_sale": (history.cogs_at_sale, ["store_id", "month"]),
    "product_profit": (history.product_profit, ["store_id", "product_id", "month"]),
}

CONTENT_JOBS = {
    "sync_order_lines": (feeds.sync_order_lines, "line_id"),
    "apply_adjustment_actions": (actions.apply_adjustment_actions, "adjustment_id"),
    "provision_tenants": (actions.provision_tenants, ["account_id", "store_id"]),
}


def test_every_reference_sql_has_a_job():
    assert set(reference_sql()) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(name, spark, sf001, duck):
    sql = reference_sql().get(name)
    if sql is None:
        pytest.skip("no reference SQL")
    job, key = JOBS[name]
    df = job(spark, sf001)
    got = [r.asDict() for r in df.collect()]
    want = duck_rows(duck, sql)
    assert_same_rows(got, want, df.columns, key)
