"""The daily profit ledger and everything summed from it.

All dashboard, daily and monthly figures come from one pre-aggregated ledger
keyed by (store_id, date).  Orders, ad days and adjustments are unioned at row
level and summed in a single aggregation with map-side partial sums, so a shop
holding a large share of all orders is collapsed to one row per day before any
join.  Gateway fees and shipping are linear in the order values, so the ledger
carries the sums they need and the shop's rules are applied after aggregation:
the settings join then touches (shops x days) rows, never orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitloom.functions.columns import (
    MONTH_DAYS_LCM,
    counted_status,
    order_date,
    overhead_units,
    units_to_money,
)
from profitloom.operators.economics import net_revenue
from profitloom.operators.periods import date_spine

# Ledger value columns and their per-row types before summing.
_LEG_TYPES = {
    "revenue": "decimal(14,2)",
    "cogs": "decimal(22,2)",
    "recorded_fees": "decimal(12,2)",
    "fallback_base": "decimal(14,2)",
    "tax": "decimal(12,2)",
    "units": "bigint",
    "orders": "bigint",
    "ad_spend": "decimal(12,2)",
    "page_views": "bigint",
    "view_content": "bigint",
    "add_to_cart": "bigint",
    "initiate_checkout": "bigint",
    "purchases": "bigint",
    "extras": "decimal(12,2)",
}
FUNNEL_STAGES = ("page_views", "view_content", "add_to_cart", "initiate_checkout", "purchases")
MONEY_TOTALS = ("revenue", "cogs", "ad_spend", "gateway_fees", "shipping", "operational", "tax", "extras")


def _leg(df: DataFrame, values: dict[str, str]) -> DataFrame:
    """Project one source onto the ledger columns; ``values`` maps a ledger
    column to a SQL expression over the source, other columns are null."""
    cols = [f"CAST({values.get(name, 'NULL')} AS {dtype}) AS {name}" for name, dtype in _LEG_TYPES.items()]
    return df.selectExpr("store_id", "date", *cols)


def fact_ledger(orders: DataFrame, lines: DataFrame, ad_days: DataFrame, adjustments: DataFrame,
                excluded_statuses=("cancelled",)) -> DataFrame:
    """Unpriced daily ledger: per (store_id, date) the sums of counted, dated
    orders, their lines, ad days and adjustments.  Lines meet their orders once and
    are summed straight into shop-days; lines of other orders drop out there."""
    o = orders.select(
        "order_id",
        "store_id",
        order_date().alias("date"),
        net_revenue().alias("revenue"),
        "transaction_fee",
        "total_tax",
        counted_status(excluded=excluded_statuses).alias("_counted"),
    ).filter(F.col("_counted") & F.col("date").isNotNull())
    order_leg = _leg(
        o,
        {
            "revenue": "revenue",
            "recorded_fees": "CASE WHEN transaction_fee > 0 THEN transaction_fee ELSE 0 END",
            "fallback_base": "CASE WHEN transaction_fee > 0 THEN 0 ELSE revenue END",
            "tax": "total_tax",
            "orders": "1",
        },
    )
    sold = o.select("order_id", "store_id", "date").join(
        lines.select("order_id", "unit_cost", "quantity"), "order_id")
    line_leg = _leg(sold, {"cogs": "unit_cost * quantity", "units": "quantity"})
    ad_leg = _leg(ad_days, {"ad_spend": "spend", **{c: c for c in FUNNEL_STAGES}})
    adj_leg = _leg(adjustments, {"extras": "amount"})
    rows = order_leg.unionByName(line_leg).unionByName(ad_leg).unionByName(adj_leg)
    sums = [F.expr(f"coalesce(sum({c}), CAST(0 AS {t})) AS {c}") for c, t in _LEG_TYPES.items()]
    return rows.groupBy("store_id", "date").agg(*sums)


def priced_ledger(ledger: DataFrame, settings: DataFrame) -> DataFrame:
    """Apply each shop's rules: gateway_fees = recorded fees + fallback rate x
    revenue of orders without one; shipping = flat value per order or percent of
    revenue.  Keeps shops present in ``settings`` only."""
    s = settings.select("store_id", "shipping_mode", "shipping_value", "fee_rate")
    return ledger.join(s, "store_id").selectExpr(
        "store_id",
        "date",
        "revenue",
        "cogs",
        "recorded_fees + fallback_base * fee_rate AS gateway_fees",
        "CAST(CASE shipping_mode WHEN 'flat' THEN shipping_value * orders "
        "WHEN 'percent' THEN shipping_value * revenue ELSE 0 END AS decimal(38,6)) AS shipping",
        "tax",
        "units",
        "orders",
        "ad_spend",
        *FUNNEL_STAGES,
        "extras",
    )


_SUMMED = ("revenue", "cogs", "gateway_fees", "shipping", "tax", "units", "orders", "ad_spend", *FUNNEL_STAGES, "extras")
_COSTS = "(cogs + ad_spend + gateway_fees + shipping + tax + extras)"
_OPERATIONAL = f"(CAST(_op_units AS double) / {MONTH_DAYS_LCM}.0)"


def _finish_totals(df: DataFrame) -> DataFrame:
    """Decimal sums to the double figures of a report, costs and profit exact
    (overhead is summed exactly in units of 1/LCM and divided once)."""
    money = {c: f"CAST({c} AS double) AS {c}" for c in MONEY_TOTALS if c != "operational"}
    cols = [money.get(c, c) for c in df.columns if c != "_op_units"]
    return df.selectExpr(
        *cols,
        f"{_OPERATIONAL} AS operational",
        f"CAST({_COSTS} AS double) + {_OPERATIONAL} AS total_costs",
        f"CAST(revenue - {_COSTS} AS double) - {_OPERATIONAL} AS profit",
    )


def range_totals(ranges: DataFrame, ledger: DataFrame, settings: DataFrame, keys=("request_id",),
                 carry=()) -> DataFrame:
    """Totals of each range row (request_id [, leg], store_id, date_from, date_to)
    over the priced ledger.  Ranges whose shop has no settings row (not a known
    shop) give no row; a range without facts gives zeros, overhead counted.

    The range is expanded to its days and equi-joined on (store_id, date); the
    per-day overhead comes from the calendar, so idle days still cost."""
    keys = [*keys, "store_id", "date_from", "date_to", *carry]
    days = with_overhead(ranges, settings).select(
        *keys,
        "monthly_operational",
        F.explode(F.sequence("date_from", F.greatest("date_from", "date_to"))).alias("date"),
    )
    priced = priced_ledger(ledger, settings)
    joined = days.join(priced, ["store_id", "date"], "left")
    sums = [F.expr(f"coalesce(sum({c}), 0) AS {c}") for c in _SUMMED]
    agg = joined.groupBy(*keys).agg(
        *sums, F.sum(overhead_units("monthly_operational", "date")).alias("_op_units")
    )
    return _finish_totals(agg)


def request_totals(periods: DataFrame, ledger: DataFrame, settings: DataFrame, with_previous: bool = False,
                   carry=()) -> DataFrame:
    """Totals per request over its current range (and previous, with a
    ``leg`` column, when asked); ``carry`` names request columns passed
    through, such as the display currency."""
    carry = list(carry)
    cur = periods.select("request_id", "store_id", "date_from", "date_to", *carry)
    if not with_previous:
        return range_totals(cur, ledger, settings, carry=carry)
    legs = cur.withColumn("leg", F.lit("current")).unionByName(
        periods.select(
            "request_id",
            "store_id",
            F.col("prev_from").alias("date_from"),
            F.col("prev_to").alias("date_to"),
            *carry,
            F.lit("previous").alias("leg"),
        )
    )
    return range_totals(legs, ledger, settings, keys=("request_id", "leg"), carry=carry)


DASHBOARD_COLUMNS = [
    "request_id", "store_id", "date_from", "date_to", "revenue", "cogs", "ad_spend", "gateway_fees", "shipping",
    "operational", "tax", "extras", "total_costs", "profit", "orders", "units",
]


def store_dashboard(periods: DataFrame, ledger: DataFrame, settings: DataFrame) -> DataFrame:
    """Real profit and loss per request over its resolved range."""
    return request_totals(periods, ledger, settings).select(*DASHBOARD_COLUMNS)


def with_overhead(df: DataFrame, settings: DataFrame) -> DataFrame:
    """``df`` with the monthly overhead of its shops; rows of unknown shops drop out.  Ranges and shops
    take it before they are expanded to days: Spark expects no more days than ranges and would send them all to every executor."""
    return df.join(settings.select("store_id", "monthly_operational"), "store_id")


def daily_rows(days: DataFrame, ledger: DataFrame, settings: DataFrame, keys=("request_id",)) -> DataFrame:
    """Revenue, costs and profit of each (keys, store_id, date) row, idle days
    included; costs add the day's share of the ``monthly_operational`` that ``days`` carry
    (``with_overhead``)."""
    keys = list(keys)
    priced = priced_ledger(ledger, settings)
    j = days.join(priced, ["store_id", "date"], "left")
    z = F.lit(0)
    cost = (
        F.coalesce("cogs", z) + F.coalesce("gateway_fees", z) + F.coalesce("shipping", z) + F.coalesce("tax", z)
        + F.coalesce("ad_spend", z) + F.coalesce("extras", z)
    )
    revenue = F.coalesce("revenue", z)
    op = units_to_money(overhead_units("monthly_operational", "date"))
    return j.select(
        *keys,
        "store_id",
        "date",
        revenue.cast("double").alias("revenue"),
        (cost.cast("double") + op).alias("costs"),
        ((revenue - cost).cast("double") - op).alias("profit"),
    )


def dashboard_daily(periods: DataFrame, ledger: DataFrame, settings: DataFrame) -> DataFrame:
    """Every day of each request's range with bar heights relative to the
    request's peak revenue day (at least 1).  The window is partitioned by
    request, whose size is bounded by its range length."""
    from pyspark.sql import Window

    days = date_spine(with_overhead(periods, settings), carry=["monthly_operational"]).drop("day_no")
    rows = daily_rows(days, ledger, settings)
    peak = F.greatest(F.lit(1.0), F.max("revenue").over(Window.partitionBy("request_id")))
    return rows.withColumn("_peak", peak).select(
        "request_id",
        "date",
        "revenue",
        "costs",
        "profit",
        F.greatest(F.col("revenue") / F.col("_peak"), F.lit(0.0)).alias("revenue_share"),
        (F.greatest(F.col("profit"), F.lit(0.0)) / F.col("_peak")).alias("profit_share"),
        F.greatest(F.col("costs") / F.col("_peak"), F.lit(0.0)).alias("costs_share"),
    )


def prorate_operational(periods: DataFrame, settings: DataFrame) -> DataFrame:
    """Monthly overhead prorated over each request's range, each day costing
    its own month's share (exact: summed in units of 1/LCM of month lengths)."""
    days = with_overhead(periods, settings).select(
        "request_id",
        "store_id",
        "days",
        "monthly_operational",
        F.explode(F.sequence("date_from", F.greatest("date_from", "date_to"))).alias("date"),
    )
    return days.groupBy("request_id", "store_id", "days").agg(
        units_to_money(F.sum(overhead_units("monthly_operational", "date"))).alias("operational")
    )


def shop_days(shops: DataFrame, start: str, end: str) -> DataFrame:
    """Every row of ``shops`` with every date from start to end (a generator per shop row,
    no join)."""
    return shops.select(
        "*", F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("date")
    )


def shop_months(shops: DataFrame, start: str, end: str) -> DataFrame:
    """Every row of ``shops`` with the first day of every month from start's to end's."""
    first = F.trunc(F.lit(start).cast("date"), "month")
    last = F.trunc(F.lit(end).cast("date"), "month")
    return shops.select("*", F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("month"))


def daily_pnl_history(shops: DataFrame, ledger: DataFrame, settings: DataFrame, start: str, end: str) -> DataFrame:
    """Daily revenue, costs and profit for every shop and calendar day."""
    known = with_overhead(shops.select("store_id"), settings)
    return daily_rows(shop_days(known, start, end), ledger, settings, keys=())


def monthly_ledger(ledger: DataFrame, settings: DataFrame) -> DataFrame:
    """The priced ledger summed per shop and calendar month."""
    priced = priced_ledger(ledger, settings).withColumn("month", F.trunc("date", "month"))
    return priced.groupBy("store_id", "month").agg(*[F.sum(c).alias(c) for c in _SUMMED])


def monthly_totals(shops: DataFrame, ledger: DataFrame, settings: DataFrame, start: str, end: str) -> DataFrame:
    """Profit and loss per shop and calendar month (the dashboard totals of the
    month's full range), every shop and month present."""
    grid = shop_months(with_overhead(shops.select("store_id"), settings), start, end)
    j = grid.join(monthly_ledger(ledger, settings), ["store_id", "month"], "left")
    filled = j.select(
        "store_id",
        "month",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in _SUMMED],
        (F.col("monthly_operational") * F.lit(MONTH_DAYS_LCM)).alias("_op_units"),
    )
    return _finish_totals(filled)
