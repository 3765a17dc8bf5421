"""Profit and loss per account, in one currency over all of its shops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitloom.functions.columns import counted_status, order_date
from profitloom.operators.economics import net_revenue

BASE_CURRENCY = "GBP"
SUMMED = ("revenue", "cogs", "ad_spend", "gateway_fees", "shipping", "operational", "tax", "extras")


def _with_rate(df: DataFrame, rates: DataFrame) -> DataFrame:
    """``df`` with ``rate``, from its ``currency`` to the base currency; null where none is known."""
    known = rates.filter(F.col("target") == BASE_CURRENCY).select(F.col("base").alias("currency"), F.col("rate").alias("_r"))
    own = F.col("currency") == BASE_CURRENCY
    return df.join(known, "currency", "left").withColumn("rate", F.when(own, F.lit(1.0)).otherwise(F.col("_r"))).drop("_r")


def _or_one(rate: str) -> Column:
    return F.coalesce(rate, F.lit(1.0))


def converted_sales(orders: DataFrame, settings: DataFrame, rates: DataFrame) -> DataFrame:
    """Per shop and month, the counted orders' revenue, gateway fees, shipping and tax in the base
    currency, and the number of orders without a rate, which count unconverted.

    Orders are summed per shop, month and currency first: all figures are linear in the
    amounts, so rates and the shop's rules meet those few rows only."""
    amounts = orders.select(
        "store_id", "currency", F.trunc(order_date(), "month").alias("month"), net_revenue().alias("revenue"),
        "transaction_fee", "total_tax",
    ).filter(counted_status(orders["financial_status"]) & F.col("month").isNotNull())
    recorded = F.col("transaction_fee") > 0
    sums = amounts.groupBy("store_id", "month", "currency").agg(
        F.sum("revenue").alias("revenue"), F.sum("total_tax").alias("tax"), F.count(F.lit(1)).alias("orders"),
        F.sum(F.when(recorded, F.col("transaction_fee"))).alias("recorded"),
        F.sum(F.when(recorded, F.lit(None)).otherwise(F.col("revenue"))).alias("without_fee"),
    )
    rules = settings.select("store_id", "shipping_mode", "shipping_value", "fee_rate")
    priced = _with_rate(sums, rates).join(rules, "store_id")

    def money(amount) -> Column:
        return F.coalesce(F.col(amount).cast("double"), F.lit(0.0)) * _or_one("rate")

    value = F.col("shipping_value").cast("double")
    return priced.groupBy("store_id", "month").agg(
        F.sum(money("revenue")).alias("revenue"),
        F.sum(money("recorded") + money("without_fee") * F.col("fee_rate").cast("double")).alias("gateway_fees"),
        F.sum(F.when(F.col("shipping_mode") == "flat", value * F.col("orders"))
              .when(F.col("shipping_mode") == "percent", value * money("revenue")).otherwise(0.0)).alias("shipping"),
        F.sum(money("tax")).alias("tax"),
        F.sum(F.when(F.col("rate").isNull(), F.col("orders")).otherwise(0)).alias("unconverted_orders"),
    )


def account_pnl(shops: DataFrame, months: DataFrame, sales: DataFrame, rates: DataFrame) -> DataFrame:
    """Profit and loss per account and month.

    ``months`` are the shops' own monthly totals, ``sales`` their ``converted_sales``.  Cost of goods is kept in
    the shop's currency and converts at its rate; ad spend, overhead and adjustments are in the base currency already."""
    owners = _with_rate(shops.select("store_id", "account_id", "currency"), rates).select(
        "store_id", "account_id", _or_one("rate").alias("shop_rate"))
    own = months.select("store_id", "month", "cogs", "ad_spend", "operational", "extras", "orders")
    rows = own.join(owners, "store_id").join(sales, ["store_id", "month"], "left").withColumn(
        "cogs", F.col("cogs") * F.col("shop_rate"))
    totals = rows.groupBy("account_id", "month").agg(
        F.count_distinct("store_id").alias("shops"),
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in SUMMED],
        F.sum("orders").alias("orders"), F.coalesce(F.sum("unconverted_orders"), F.lit(0)).alias("unconverted_orders"),
    )
    costs = sum((F.col(c) for c in SUMMED[2:]), F.col("cogs"))
    return totals.withColumn("total_costs", costs).select(
        "account_id", "month", "shops", *SUMMED, "total_costs", (F.col("revenue") - F.col("total_costs")).alias("profit"),
        "orders", "unconverted_orders")
