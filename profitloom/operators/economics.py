"""Per-order economics: net revenue, cost of goods, fees, shipping and tax."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profitloom.functions.columns import counted_status, order_date
from profitloom.operators.periods import date_spine
from profitloom.operators.settings import DEFAULT_FEE_RATE, DEFAULT_SHIPPING_MODE, DEFAULT_SHIPPING_VALUE

# Status badges of the order list: raw status -> (class, label).
STATUS_UP = ("paid", "partially_refunded")
STATUS_DOWN = ("refunded", "voided")
# Display labels of the five known statuses, in the product's language.
STATUS_LABELS = {
    "paid": "Aprovado",
    "pending": "Pendente",
    "refunded": "Reembolsado",
    "voided": "Cancelado",
    "partially_refunded": "Parcial",
}
EMPTY_LABEL = "—"


def line_rollup(lines: DataFrame) -> DataFrame:
    """Per order_id: cogs = sum(unit_cost * quantity), units, item_count.
    Every line row counts, repeated ones included."""
    return lines.groupBy("order_id").agg(
        F.sum(F.col("unit_cost") * F.col("quantity")).cast("decimal(22,2)").alias("cogs"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("item_count"),
    )


def net_revenue() -> F.Column:
    return (F.col("total") - F.col("refunded_amount")).cast("decimal(14,2)")


def shipping_expr(revenue="revenue", mode="shipping_mode", value="shipping_value") -> F.Column:
    """'flat': the value per order; 'percent': revenue times the value; any
    other spelling: 0.  Compared exactly, so legacy spellings give 0."""
    return (
        F.when(F.col(mode) == "flat", F.col(value).cast("double"))
        .when(F.col(mode) == "percent", (F.col(revenue) * F.col(value)).cast("double"))
        .otherwise(F.lit(0.0))
    )


def recorded_or_fallback_fee(revenue="revenue", fee="transaction_fee", rate="fee_rate") -> F.Column:
    return F.when(F.col(fee) > 0, F.col(fee).cast("double")).otherwise((F.col(revenue) * F.col(rate)).cast("double"))


def _with_rules(df: DataFrame) -> DataFrame:
    """Fill the rules of orders whose shop has no effective-settings row with
    the defaults of a shop that never saved settings."""
    return df.withColumns(
        {
            "shipping_mode": F.coalesce("shipping_mode", F.lit(DEFAULT_SHIPPING_MODE)),
            "shipping_value": F.coalesce("shipping_value", F.lit(DEFAULT_SHIPPING_VALUE).cast("decimal(12,4)")),
            "fee_rate": F.coalesce("fee_rate", F.lit(DEFAULT_FEE_RATE).cast("decimal(6,4)")),
        }
    )


def order_economics(orders: DataFrame, lines: DataFrame, settings: DataFrame) -> DataFrame:
    """One row per stored order, any status: date, counted flag, revenue,
    cogs, units, item_count, fee (recorded if > 0, else fallback rate), shipping
    and tax under the shop's effective settings."""
    rolled = line_rollup(lines)
    o = orders.select(
        "order_id",
        "store_id",
        order_date().alias("order_date"),
        counted_status().alias("counted"),
        net_revenue().alias("revenue"),
        "transaction_fee",
        "total_tax",
    )
    s = settings.select("store_id", "shipping_mode", "shipping_value", "fee_rate")
    return (
        _with_rules(o.join(rolled, "order_id", "left").join(s, "store_id", "left"))
        .select(
            "order_id",
            "store_id",
            "order_date",
            "counted",
            "revenue",
            F.coalesce("cogs", F.lit(0).cast("decimal(22,2)")).alias("cogs"),
            F.coalesce("units", F.lit(0).cast("bigint")).alias("units"),
            F.coalesce("item_count", F.lit(0).cast("bigint")).alias("item_count"),
            recorded_or_fallback_fee().alias("fee"),
            shipping_expr().alias("shipping"),
            F.col("total_tax").alias("tax"),
        )
    )


def order_profit_rows(orders: DataFrame, rolled: DataFrame, settings: DataFrame, keep=()) -> DataFrame:
    """Order-list economics from orders and their line rollup: revenue, cogs,
    units, item_count, shipping, fallback fee, tax, profit and loss, plus the
    order columns named in ``keep``."""
    keep = list(keep)
    s = settings.select("store_id", "shipping_mode", "shipping_value", "fee_rate")
    o = orders.select("order_id", "store_id", *keep, net_revenue().alias("revenue"), F.col("total_tax").alias("tax"))
    zero_cogs = F.lit(0).cast("decimal(22,2)")
    shipping_dec = (
        F.when(F.col("shipping_mode") == "flat", F.col("shipping_value"))
        .when(F.col("shipping_mode") == "percent", F.col("revenue") * F.col("shipping_value"))
        .otherwise(F.lit(0).cast("decimal(12,4)"))
    )
    profit = F.col("revenue") - F.coalesce("cogs", zero_cogs) - F.col("tax") - F.col("revenue") * F.col("fee_rate") - shipping_dec
    out = _with_rules(o.join(rolled, "order_id", "left").join(s, "store_id", "left")).select(
        "order_id",
        "store_id",
        *keep,
        F.col("revenue").cast("double").alias("revenue"),
        F.coalesce("cogs", zero_cogs).cast("double").alias("cogs"),
        F.coalesce("units", F.lit(0).cast("bigint")).alias("units"),
        F.coalesce("item_count", F.lit(0).cast("bigint")).alias("item_count"),
        shipping_expr().alias("shipping"),
        (F.col("revenue") * F.col("fee_rate")).cast("double").alias("fee"),
        F.col("tax").cast("double").alias("tax"),
        profit.cast("double").alias("profit"),
    )
    return out.withColumn("loss", F.col("profit") < 0)


def order_profit(orders: DataFrame, lines: DataFrame, settings: DataFrame) -> DataFrame:
    """Per-order profit as the order list shows it: the fallback fee always
    (recorded fees ignored), no ad or overhead cost."""
    return order_profit_rows(orders, line_rollup(lines), settings).select(
        "order_id", "store_id", "revenue", "cogs", "shipping", "fee", "tax", "profit", "loss"
    )


def product_profit(orders: DataFrame, lines: DataFrame, products: DataFrame, settings: DataFrame) -> DataFrame:
    """Profit per shop, product and month of counted, dated orders of known shops.

    An order's revenue, fee, shipping and tax are shared among its lines by their
    value; when the values add up to 0 or less, or there are no lines, they go to a null
    product, so products always add up to the shop."""
    s = settings.select("store_id", "shipping_mode", "shipping_value", "fee_rate")
    priced = (
        orders.select("order_id", "store_id", F.trunc(order_date(), "month").alias("month"), net_revenue().alias("revenue"),
                      "transaction_fee", F.col("total_tax").cast("double").alias("tax"), counted_status().alias("_counted"))
        .filter(F.col("_counted") & F.col("month").isNotNull()).join(s, "store_id")
        .select("order_id", "store_id", "month", F.col("revenue").cast("double").alias("revenue"),
                recorded_or_fallback_fee().alias("gateway_fees"), shipping_expr().alias("shipping"), "tax")
    )
    value = F.coalesce(F.col("unit_price") * F.col("quantity"), F.lit(0))
    order = Window.partitionBy("order_id")
    sold = lines.filter(F.col("order_id").isNotNull()).select(
        "order_id", "product_id", "quantity", "unit_cost", value.alias("_value"), F.sum(value).over(order).alias("_all"),
        F.row_number().over(order.orderBy("line_id")).alias("_no"),
    )
    shared = F.coalesce(F.col("_all") > 0, F.lit(False))
    part = F.struct(
        "product_id",
        F.when(shared, F.col("_value").cast("double") / F.col("_all").cast("double")).otherwise(0.0).alias("share"),
        F.coalesce(F.col("quantity").cast("bigint"), F.lit(0).cast("bigint")).alias("units"),
        F.when(F.col("unit_cost") == 0, F.col("quantity").cast("bigint")).otherwise(0).alias("uncosted_units"),
        F.coalesce((F.col("unit_cost") * F.col("quantity")).cast("decimal(22,2)"), F.lit(0).cast("decimal(22,2)")).alias("cogs"),
    )
    whole = F.struct(
        F.lit(None).cast("string").alias("product_id"), F.lit(1.0).alias("share"), F.lit(0).cast("bigint").alias("units"),
        F.lit(0).cast("bigint").alias("uncosted_units"), F.lit(0).cast("decimal(22,2)").alias("cogs"),
    )
    # The first row of an order whose amounts cannot be shared also carries them whole.
    first = F.coalesce(F.col("_no") == 1, F.lit(True))
    parts = F.when(~shared & first, F.array(part, whole)).otherwise(F.array(part))
    amounts = ["revenue", "gateway_fees", "shipping", "tax"]
    rows = priced.join(sold, "order_id", "left").select("store_id", "month", *amounts, F.explode(parts).alias("_part"))
    sums = rows.groupBy("store_id", F.col("_part.product_id").alias("product_id"), "month").agg(
        F.sum("_part.units").alias("units"),
        F.sum("_part.uncosted_units").alias("uncosted_units"),
        F.sum("_part.cogs").cast("double").alias("cogs"),
        *[F.sum(F.col(c) * F.col("_part.share")).alias(c) for c in amounts],
    )
    return sums.join(products.select("product_id", "title"), "product_id", "left").select(
        "store_id", "product_id", "month", "title", "units", "uncosted_units", "revenue", "cogs", "gateway_fees", "shipping",
        "tax", (F.col("revenue") - F.col("cogs") - F.col("gateway_fees") - F.col("shipping") - F.col("tax")).alias("profit"),
    )


def classify_status(status="financial_status") -> tuple[F.Column, F.Column]:
    """Badge class and label of a raw status (compared exactly): the five
    known statuses get their label, any other non-empty text shows as it is,
    null or empty shows a dash."""
    s = F.col(status)
    cls = F.when(s.isin(*STATUS_UP), "up").when(s.isin(*STATUS_DOWN), "down").otherwise("flat")
    label = F.when(s.isNull() | (s == ""), F.lit(EMPTY_LABEL))
    for raw, text in STATUS_LABELS.items():
        label = label.when(s == raw, F.lit(text))
    return cls, label.otherwise(s)


def classify_order_status(orders: DataFrame) -> DataFrame:
    cls, label = classify_status()
    return orders.select(
        "order_id",
        F.col("financial_status").alias("status"),
        cls.alias("status_class"),
        label.alias("status_label"),
    )


def orders_in_period(periods: DataFrame, orders: DataFrame) -> DataFrame:
    """Each request with the orders of its shop dated inside its range, any
    status; undated orders never match.  Requests are expanded to their days and
    equi-joined on (store_id, order_date), so no range join is needed."""
    spine = date_spine(periods.filter(F.col("store_id").isNotNull())).select(
        "request_id", "store_id", F.col("date").alias("order_date")
    )
    o = orders.select("order_id", "store_id", order_date().alias("order_date"), counted_status().alias("counted"))
    return spine.join(o.filter(F.col("order_date").isNotNull()), ["store_id", "order_date"]).select(
        "request_id", "order_id", "order_date", "counted"
    )
