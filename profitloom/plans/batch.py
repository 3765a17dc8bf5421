"""Batch runs that apply changes and write the resulting tables.

Each run reads the stored tables under ``root``, applies a batch of landed
pages or of logged app actions, and writes every changed table as a new
Parquet snapshot under ``out_root`` (``<out_root>/<table>.parquet``).  Nothing
is written over the folder being read; unchanged tables stay where they are.
The order matters and is kept: the catalogue and its costs are written before
order lines copy costs, and each merge reads the snapshot written before it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitloom.operators import actions, doubles, governance, kpis, ledger, merges
from profitloom.operators.settings import effective_settings
from profitloom.plans.actions import STORED, abandoned_accounts
from profitloom.plans.dashboard import DashboardInputs
from profitloom.plans.history import HISTORY_END, HISTORY_START, daily_pnl_history
from profitloom.schemas import TABLE_DDL
from profitloom.session import checkpoint_root
from profitloom.sources.tables import TableSet, load_table, split_shop_orders, table_path, write_split


def _write(spark: SparkSession, df: DataFrame, out_root: str, name: str) -> DataFrame:
    """Write one table snapshot and read it back (later steps start from it)."""
    df.write.mode("errorifexists").parquet(table_path(out_root, name))
    if name in TABLE_DDL:
        return load_table(spark, out_root, name)
    return spark.read.parquet(table_path(out_root, name))


def run_sync(spark: SparkSession, root: str, out_root: str, as_of=None,
             newer: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Apply all landed pages: products, variants and their costs, then
    orders and their re-costed lines, then daily ad spend.  ``newer`` holds tables to start from in place of stored ones."""
    t = TableSet(spark, root, newer)
    pages = t.feed_pages
    if as_of is None:
        as_of = pages.agg(F.max("landed_at")).first()[0]
    out = {"products": _write(spark, merges.sync_products(t.products, pages), out_root, "products")}
    out["variants"] = _write(spark, merges.sync_variants(t.variants, pages, as_of), out_root, "variants")
    out["shop_orders"] = _write(spark, merges.sync_orders(t.shop_orders, pages), out_root, "shop_orders")
    lines = merges.sync_order_lines(t.order_lines, t.shop_orders, pages, out["variants"])
    out["order_lines"] = _write(spark, lines, out_root, "order_lines")
    ads = merges.sync_ad_spend(t.ad_days, pages).drop("fx_missing")
    out["ad_days"] = _write(spark, ads, out_root, "ad_days")
    return out


def run_action_log(spark: SparkSession, root: str, out_root: str) -> dict[str, DataFrame]:
    """Apply the app's action log: cost overrides, saved settings and goals,
    adjustments, and new tenants (appended to profiles, shops and settings)."""
    t = TableSet(spark, root)
    log = t.app_actions
    tenants = actions.provision_tenants(log, t.profiles)
    new = actions.provisioned_tables(tenants)
    out = {
        "variants": _write(spark, actions.apply_cost_edits(t.variants, log), out_root, "variants"),
        "shop_settings": _write(
            spark, actions.update_cost_settings(t.shop_settings, log).unionByName(new["shop_settings"]), out_root,
            "shop_settings",
        ),
        "shops": _write(
            spark, actions.update_revenue_goals(t.shops, log).unionByName(new["shops"]), out_root, "shops"
        ),
        "profiles": _write(spark, t.profiles.unionByName(new["profiles"]), out_root, "profiles"),
        "accounts": _write(spark, new["accounts"], out_root, "new_accounts"),
        "adjustments": _write(spark, actions.apply_adjustment_actions(t.adjustments, log), out_root, "adjustments"),
        "connections": _write(spark, actions.feed_connections(log), out_root, "connections"),
    }
    return out


def run_purge(spark: SparkSession, root: str, out_root: str,
              deleted: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Write every stored table without the rows under ``deleted`` accounts,
    shops, orders or products (by default, under accounts that have no user left)."""
    t = TableSet(spark, root)
    after = governance.purge_cascade({name: t[name] for name in STORED}, deleted or {"accounts": abandoned_accounts(t)})
    return {name: _write(spark, df, out_root, name) for name, df in after.items()}


def run_typed_load(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Typed load of stored orders: write the typed table and the quarantined
    rows (with their reason) as new snapshots."""
    t = TableSet(spark, root)
    clean, quarantined = split_shop_orders(t.shop_orders, t.shops)
    write_split(clean, quarantined, out_root)
    return spark.read.parquet(table_path(out_root, "shop_orders"))


def restated_days(before: DataFrame, after: DataFrame, least: float = 0.005) -> DataFrame:
    """Shop-days whose revenue or costs differ by ``least`` or more between two daily histories."""
    figures = ("revenue", "costs", "profit")
    old = before.select("store_id", "date", *[F.col(c).alias(f"{c}_before") for c in figures])
    new = after.select("store_id", "date", *[F.col(c).alias(f"{c}_after") for c in figures])
    moved = [F.abs(F.col(f"{c}_after") - F.col(f"{c}_before")) >= least for c in ("revenue", "costs")]
    return old.join(new, ["store_id", "date"]).filter(moved[0] | moved[1]).select(
        "store_id", "date", *[f"{c}_{side}" for c in figures for side in ("before", "after")])


def full_sync(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Run the whole sync, write the updated tables under ``out_root`` (a new folder in the
    shared checkpoint folder by default) and return the shop-days whose profit figures it restates."""
    out_root = out_root or f"{checkpoint_root(spark)}/full-sync-{uuid.uuid4().hex}"
    t = TableSet(spark, root)
    new = run_sync(spark, root, out_root)
    settings = effective_settings(t.shops, t.shop_settings)
    facts = ledger.fact_ledger(new["shop_orders"], new["order_lines"], new["ad_days"], t.adjustments)
    after = ledger.daily_pnl_history(t.shops, facts, settings, HISTORY_START, HISTORY_END)
    return restated_days(daily_pnl_history(spark, root), after)


def nightly_refresh(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Bring the stored tables up to date and answer every dashboard request from them.

    First the action log: hand-set costs, saved settings, revenue goals and adjustments.  Then the landed pages, so
    that hand-set costs survive the sync and reach the lines of synced orders.  All changed tables are written under
    ``out_root`` (a new folder in the shared checkpoint folder by default); a run over them changes nothing."""
    out_root = out_root or f"{checkpoint_root(spark)}/nightly-refresh-{uuid.uuid4().hex}"
    t = TableSet(spark, root)
    log = t.app_actions
    edited = {
        "shops": actions.update_revenue_goals(t.shops, log),
        "shop_settings": actions.update_cost_settings(t.shop_settings, log),
        "adjustments": actions.apply_adjustment_actions(t.adjustments, log),
    }
    new = {name: _write(spark, df, out_root, name) for name, df in edited.items()}
    new |= run_sync(spark, root, out_root, newer={"variants": actions.apply_cost_edits(t.variants, log)})
    d = DashboardInputs(spark, root, new)
    goals = d.settings.select("store_id", "revenue_goal")
    answers = kpis.with_goal(kpis.with_ratios(d.totals()).join(goals, "store_id", "left"))
    return answers.select(*ledger.DASHBOARD_COLUMNS, "margin", "roas", "goal_pct")


def doubled_order_lines(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Find orders whose lines were stored twice, write the order lines without the surplus copies under
    ``out_root`` (a new folder in the shared checkpoint folder by default) and return those orders."""
    out_root = out_root or f"{checkpoint_root(spark)}/single-lines-{uuid.uuid4().hex}"
    t = TableSet(spark, root)
    doubled = _write(spark, doubles.doubled_orders(t.shop_orders, t.order_lines), out_root, "doubled_orders")
    _write(spark, doubles.without_surplus(t.order_lines, doubled), out_root, "order_lines")
    return doubled
