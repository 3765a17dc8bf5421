"""Jobs folding the app's action log into the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from profitloom.operators import actions, governance
from profitloom.sources.tables import TableSet


def apply_cost_edits(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return actions.apply_cost_edits(t.variants, t.app_actions)


def update_cost_settings(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return actions.update_cost_settings(t.shop_settings, t.app_actions)


def update_revenue_goals(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return actions.update_revenue_goals(t.shops, t.app_actions)


def apply_adjustment_actions(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return actions.apply_adjustment_actions(t.adjustments, t.app_actions)


def provision_tenants(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return actions.provision_tenants(t.app_actions, t.profiles)


def feed_connections(spark: SparkSession, root: str) -> DataFrame:
    return actions.feed_connections(TableSet(spark, root).app_actions)


def feed_status(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return actions.feed_status(t.shops, actions.feed_connections(t.app_actions))


STORED = ("profiles", "shops", "shop_settings", "shop_orders", "order_lines", "products", "variants", "ad_days",
          "adjustments")


def constraint_audit(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return governance.constraint_audit({name: t[name] for name in STORED})


def abandoned_accounts(t: TableSet) -> DataFrame:
    """Accounts that own shops but have no user left."""
    return t.shops.select("account_id").distinct().join(t.profiles.select("account_id"), "account_id", "left_anti")


def purge_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Purge abandoned accounts (shops whose account has no user) and all rows
    under them; report rows before and after per table."""
    t = TableSet(spark, root)
    tables = {name: t[name] for name in STORED}
    after = governance.purge_cascade(tables, {"accounts": abandoned_accounts(t)})
    return governance.purge_report(tables, after)
