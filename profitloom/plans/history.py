"""Whole-history jobs: monthly sales, ads, adjustments, profit and loss,
efficiency, and the dense daily ledger of every shop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitloom.operators import accounts, economics, kpis, ledger, sale_costs
from profitloom.operators.settings import effective_settings
from profitloom.sources import feeds
from profitloom.sources.tables import TableSet

# Calendar span of the reports.
HISTORY_START = "2025-01-01"
HISTORY_END = "2026-12-31"


def _inputs(spark: SparkSession, root: str):
    t = TableSet(spark, root)
    settings = effective_settings(t.shops, t.shop_settings)
    led = ledger.fact_ledger(t.shop_orders, t.order_lines, t.ad_days, t.adjustments)
    return t, settings, led


def monthly_pnl(spark: SparkSession, root: str, start: str = HISTORY_START, end: str = HISTORY_END) -> DataFrame:
    t, settings, led = _inputs(spark, root)
    m = ledger.monthly_totals(t.shops, led, settings, start, end)
    return m.select(
        "store_id", "month", "revenue", "cogs", "ad_spend", "gateway_fees", "shipping", "operational", "tax",
        "extras", "total_costs", "profit", "orders",
    )


def monthly_efficiency(spark: SparkSession, root: str, start: str = HISTORY_START, end: str = HISTORY_END) -> DataFrame:
    t, settings, led = _inputs(spark, root)
    m = ledger.monthly_totals(t.shops, led, settings, start, end)
    m = kpis.with_ratios(m).join(settings.select("store_id", "revenue_goal"), "store_id", "left")
    m = kpis.with_goal(m)
    return m.select("store_id", "month", "margin", "roas", "roi", "cpa", "aov", "conversion", "goal_pct")


def monthly_sales_totals(spark: SparkSession, root: str, start: str = HISTORY_START, end: str = HISTORY_END) -> DataFrame:
    t, settings, led = _inputs(spark, root)
    m = ledger.monthly_totals(t.shops, led, settings, start, end)
    return m.select(
        "store_id", "month", "revenue", "cogs", "gateway_fees", "shipping", "tax",
        F.col("units").cast("bigint").alias("units"), F.col("orders").cast("bigint").alias("orders"),
    )


def monthly_ad_spend(spark: SparkSession, root: str, start: str = HISTORY_START, end: str = HISTORY_END) -> DataFrame:
    t = TableSet(spark, root)
    a = t.ad_days.withColumn("month", F.trunc("date", "month")).groupBy("store_id", "month").agg(
        F.sum("spend").cast("decimal(22,2)").alias("ad_spend"),
        F.sum("page_views").cast("bigint").alias("page_views"),
        F.sum("purchases").cast("bigint").alias("purchases"),
        F.count(F.lit(1)).alias("ad_days"),
    )
    grid = ledger.shop_months(t.shops.select("store_id"), start, end)
    z = F.lit(0).cast("bigint")
    return grid.join(a, ["store_id", "month"], "left").select(
        "store_id",
        "month",
        F.coalesce("ad_spend", F.lit(0).cast("decimal(22,2)")).alias("ad_spend"),
        F.coalesce("page_views", z).alias("page_views"),
        F.coalesce("purchases", z).alias("purchases"),
        F.coalesce("ad_days", z).alias("ad_days"),
    )


def monthly_adjustments(spark: SparkSession, root: str, start: str = HISTORY_START, end: str = HISTORY_END) -> DataFrame:
    t = TableSet(spark, root)
    a = t.adjustments.withColumn("month", F.trunc("date", "month")).groupBy("store_id", "month").agg(
        F.sum("amount").cast("decimal(22,2)").alias("extras"), F.count(F.lit(1)).alias("n_adjustments")
    )
    grid = ledger.shop_months(t.shops.select("store_id"), start, end)
    return grid.join(a, ["store_id", "month"], "left").select(
        "store_id",
        "month",
        F.coalesce("extras", F.lit(0).cast("decimal(22,2)")).alias("extras"),
        F.coalesce("n_adjustments", F.lit(0).cast("bigint")).alias("n_adjustments"),
    )


def daily_pnl_history(spark: SparkSession, root: str, start: str = HISTORY_START, end: str = HISTORY_END) -> DataFrame:
    t, settings, led = _inputs(spark, root)
    return ledger.daily_pnl_history(t.shops, led, settings, start, end)


def product_profit(spark: SparkSession, root: str) -> DataFrame:
    """Profit per product and month; products add up to their shop."""
    t = TableSet(spark, root)
    settings = effective_settings(t.shops, t.shop_settings)
    return economics.product_profit(t.shop_orders, t.order_lines, t.products, settings)


def account_pnl(spark: SparkSession, root: str, start: str = HISTORY_START, end: str = HISTORY_END) -> DataFrame:
    """Monthly profit and loss per account in GBP, each order converted from its own currency."""
    t, settings, led = _inputs(spark, root)
    rates = feeds.ingest_fx_rates(t.feed_pages)
    months = ledger.monthly_totals(t.shops, led, settings, start, end)
    return accounts.account_pnl(t.shops, months, accounts.converted_sales(t.shop_orders, settings, rates), rates)


def cogs_at_sale(spark: SparkSession, root: str, start: str = HISTORY_START, end: str = HISTORY_END) -> DataFrame:
    """Monthly profit per shop restated with the cost that every item had when it was sold."""
    t = TableSet(spark, root)
    changes = sale_costs.cost_changes_since_sale(t.shop_orders, t.order_lines, t.variants, t.app_actions, start, end)
    return sale_costs.cogs_at_sale(monthly_pnl(spark, root, start, end), changes)
