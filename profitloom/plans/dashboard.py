"""Dashboard jobs: profit and loss, ratios, deltas, daily series, funnel and
display currency for every report request, all shops in one job."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitloom.functions.columns import order_date
from profitloom.operators import kpis, ledger, periods, reports
from profitloom.operators.settings import effective_settings
from profitloom.sources import feeds
from profitloom.sources.tables import TableSet


class DashboardInputs:
    """The shared building blocks of the dashboard jobs over one folder, or over ``newer`` tables in place of its own."""

    def __init__(self, spark: SparkSession, root: str, newer: dict[str, DataFrame] | None = None):
        self.t = TableSet(spark, root, newer)

    @cached_property
    def user_stores(self) -> DataFrame:
        return periods.resolve_user_store(self.t.profiles, self.t.shops)

    @cached_property
    def periods(self) -> DataFrame:
        return periods.resolve_periods(self.t.report_requests, self.user_stores)

    @cached_property
    def settings(self) -> DataFrame:
        return effective_settings(self.t.shops, self.t.shop_settings)

    @cached_property
    def ledger(self) -> DataFrame:
        """Ledger of the shop-days that some request asks for: other orders are
        left out before lines are joined."""
        t = self.t
        ranges = self.periods.selectExpr("store_id", "stack(2, date_from, date_to, prev_from, prev_to) AS (low, high)")
        asked = ranges.where("low <= high").select(
            F.col("store_id").alias("_store"), F.explode(F.sequence("low", "high")).alias("_date")).distinct()
        orders = t.shop_orders.join(
            asked, (F.col("store_id") == F.col("_store")) & (order_date() == F.col("_date")), "left_semi")
        return ledger.fact_ledger(orders, t.order_lines, t.ad_days, t.adjustments)

    @cached_property
    def ad_ledger(self) -> DataFrame:
        """Ledger of ad days alone."""
        t = self.t
        return ledger.fact_ledger(t.shop_orders.where("false"), t.order_lines.where("false"), t.ad_days,
                                  t.adjustments.where("false"))

    def totals(self) -> DataFrame:
        return ledger.request_totals(self.periods, self.ledger, self.settings)

    def dashboard(self) -> DataFrame:
        return ledger.store_dashboard(self.periods, self.ledger, self.settings)


def resolve_user_store(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return periods.resolve_user_store(t.profiles, t.shops)


def resolve_periods(spark: SparkSession, root: str) -> DataFrame:
    return DashboardInputs(spark, root).periods


def date_spine(spark: SparkSession, root: str) -> DataFrame:
    return periods.date_spine(DashboardInputs(spark, root).periods)


def effective_settings_job(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return effective_settings(t.shops, t.shop_settings)


def store_dashboard(spark: SparkSession, root: str) -> DataFrame:
    return DashboardInputs(spark, root).dashboard()


def prorate_operational(spark: SparkSession, root: str) -> DataFrame:
    d = DashboardInputs(spark, root)
    return ledger.prorate_operational(d.periods, d.settings)


def dashboard_ratios(spark: SparkSession, root: str) -> DataFrame:
    d = DashboardInputs(spark, root)
    return kpis.dashboard_ratios(d.totals(), d.settings)


def dashboard_deltas(spark: SparkSession, root: str) -> DataFrame:
    d = DashboardInputs(spark, root)
    return kpis.dashboard_deltas(ledger.request_totals(d.periods, d.ledger, d.settings, with_previous=True))


def dashboard_daily(spark: SparkSession, root: str) -> DataFrame:
    d = DashboardInputs(spark, root)
    return ledger.dashboard_daily(d.periods, d.ledger, d.settings)


def dashboard_funnel(spark: SparkSession, root: str) -> DataFrame:
    d = DashboardInputs(spark, root)
    return kpis.dashboard_funnel(ledger.request_totals(d.periods, d.ad_ledger, d.settings))


def dashboard_currency(spark: SparkSession, root: str) -> DataFrame:
    d = DashboardInputs(spark, root)
    totals = ledger.request_totals(d.periods, d.ledger, d.settings, carry=["currency"])
    return kpis.dashboard_currency(totals, d.settings, feeds.ingest_fx_rates(d.t.feed_pages))


def dashboard_report(spark: SparkSession, root: str) -> DataFrame:
    d = DashboardInputs(spark, root)
    legs = ledger.request_totals(d.periods, d.ledger, d.settings, with_previous=True, carry=["currency"])
    deltas = kpis.dashboard_deltas(legs)
    current = legs.filter(F.col("leg") == "current").drop("leg")
    currency = kpis.dashboard_currency(current, d.settings, feeds.ingest_fx_rates(d.t.feed_pages))
    return reports.dashboard_report(deltas, currency)


def dashboard_bundle(spark: SparkSession, root: str) -> DataFrame:
    from profitloom.operators.actions import feed_connections

    d = DashboardInputs(spark, root)
    t = d.t
    return reports.dashboard_bundle(
        d.periods, t.shops, feed_connections(t.app_actions), t.shop_settings, t.shop_orders, t.order_lines,
        t.ad_days, t.adjustments,
    )
