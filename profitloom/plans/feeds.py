"""Jobs over landed provider pages: flattening, syncing into the stored
tables, and per-shop summaries of what a batch brought."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitloom.operators import merges
from profitloom.sources import feeds
from profitloom.sources.tables import TableSet


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return TableSet(spark, root).feed_pages


def ingest_products(spark, root):
    return feeds.ingest_products(_pages(spark, root))


def ingest_variants(spark, root):
    return feeds.ingest_variants(_pages(spark, root))


def ingest_inventory_costs(spark, root):
    return feeds.ingest_inventory_costs(_pages(spark, root))


def ingest_orders(spark, root):
    return feeds.ingest_orders(_pages(spark, root))


def ingest_order_items(spark, root):
    return feeds.ingest_order_items(_pages(spark, root))


def ingest_ad_days(spark, root):
    return feeds.ingest_ad_days(_pages(spark, root))


def ingest_ad_actions(spark, root):
    return feeds.ingest_ad_actions(_pages(spark, root))


def ingest_fx_rates(spark, root):
    return feeds.ingest_fx_rates(_pages(spark, root))


def pivot_ad_actions(spark, root):
    return feeds.pivot_ad_actions(_pages(spark, root))


def convert_ad_spend(spark, root):
    return feeds.convert_ad_spend(_pages(spark, root))


def match_inventory_costs(spark, root):
    return feeds.match_inventory_costs(_pages(spark, root)).drop("fetched_at")


def sync_orders(spark, root):
    t = TableSet(spark, root)
    return merges.sync_orders(t.shop_orders, t.feed_pages)


def sync_order_lines(spark, root):
    t = TableSet(spark, root)
    return merges.sync_order_lines(t.order_lines, t.shop_orders, t.feed_pages, t.variants)


def sync_products(spark, root):
    t = TableSet(spark, root)
    return merges.sync_products(t.products, t.feed_pages)


def sync_variants(spark, root, as_of=None):
    """Variants after a sync at ``as_of``; by default the time the newest page
    landed."""
    t = TableSet(spark, root)
    if as_of is None:
        as_of = t.feed_pages.agg(F.max("landed_at")).first()[0]
    return merges.sync_variants(t.variants, t.feed_pages, as_of)


def sync_ad_spend(spark, root):
    t = TableSet(spark, root)
    return merges.sync_ad_spend(t.ad_days, t.feed_pages)


def sync_summary(spark, root):
    return merges.sync_summary(_pages(spark, root))


def stored_summary(spark, root):
    """Per shop: active products, orders, ad days and ad spend in the stored tables."""
    t = TableSet(spark, root)
    return merges.stored_summary(t.shops, t.products, t.shop_orders, t.ad_days)
