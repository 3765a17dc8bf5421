"""Order and product jobs: economics, listings, nested exports and filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitloom.operators import economics, listings, periods, refunds
from profitloom.operators.settings import effective_settings
from profitloom.sources.tables import TableSet, split_shop_orders


def _settings(t: TableSet) -> DataFrame:
    return effective_settings(t.shops, t.shop_settings)


def load_shop_orders(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    clean, _ = split_shop_orders(t.shop_orders, t.shops)
    return clean


def order_economics(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return economics.order_economics(t.shop_orders, t.order_lines, _settings(t))


def orders_in_period(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    p = periods.resolve_periods(t.report_requests, periods.resolve_user_store(t.profiles, t.shops))
    return economics.orders_in_period(p, t.shop_orders)


def order_profit(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return economics.order_profit(t.shop_orders, t.order_lines, _settings(t))


def classify_order_status(spark: SparkSession, root: str) -> DataFrame:
    return economics.classify_order_status(TableSet(spark, root).shop_orders)


def order_listing(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return listings.order_listing(t.shop_orders, t.order_lines, _settings(t))


def product_stats(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return listings.product_stats(t.products, t.variants, t.order_lines)


def product_cost_listing(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return listings.product_cost_listing(listings.product_stats(t.products, t.variants, t.order_lines))


def products_bundle(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    listing = listings.product_cost_listing(listings.product_stats(t.products, t.variants, t.order_lines))
    return listings.products_bundle(t.shops, listing)


def recent_adjustments(spark: SparkSession, root: str) -> DataFrame:
    return listings.recent_adjustments(TableSet(spark, root).adjustments)


def nest_order_items(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return listings.nest_order_items(t.shop_orders, t.order_lines)


def default_store_orders(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return listings.default_store_orders(t.shop_orders, periods.resolve_user_store(t.profiles, t.shops))


def recost_order_lines(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return listings.recost_order_lines(t.order_lines, t.variants)


def latest_value(df: DataFrame, col: str):
    """The greatest value of one column (a single scalar brought to the driver)."""
    return df.agg(F.max(col)).first()[0]


def lookback_orders(spark: SparkSession, root: str, as_of=None, days: int = 90) -> DataFrame:
    """Orders a re-sync at ``as_of`` would re-fetch; by default as_of is the
    latest stored fetched_at, the time of the last sync."""
    orders = TableSet(spark, root).shop_orders
    as_of = latest_value(orders, "fetched_at") if as_of is None else as_of
    return listings.lookback_orders(orders, as_of, days)


def lookback_ad_days(spark: SparkSession, root: str, as_of=None, days: int = 90) -> DataFrame:
    """Ad days a re-sync at ``as_of`` would re-fetch; by default as_of is the
    latest stored updated_at."""
    ads = TableSet(spark, root).ad_days
    as_of = latest_value(ads, "updated_at") if as_of is None else as_of
    return listings.lookback_ad_days(ads, as_of, days)


def missed_refunds(spark, root):
    """Stored orders whose issued refunds exceed the refund their profit counts."""
    t = TableSet(spark, root)
    return refunds.missed_refunds(t.shop_orders, refunds.issued_refunds(t.refund_events))
