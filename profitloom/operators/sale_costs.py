"""What items cost when they were sold, from the log of hand-set costs.

Stored order lines carry the cost of the last sync.  Each hand-set cost holds from its action to the
next one for the same product or shop; these spans are cut at calendar borders, so that a sale
meets only the spans of its own month or day by an equi-join, however long the log is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profitloom.functions.columns import counted_status, order_date
from profitloom.operators.actions import edited_cost, parsed_actions


def cost_spans(edits: DataFrame, keys: list[str], unit: str, start: str, end: str) -> DataFrame:
    """Spans in which each of the ``edits`` is the latest for its ``keys``, one row per calendar ``unit``
    ('day' or 'month') between the dates ``start`` and ``end`` that it touches.  There are far more of them than Spark
    expects from the edits, so the hint keeps it from sending them to every executor."""
    following = F.lead("at").over(Window.partitionBy(*keys).orderBy("at", "action_id"))
    first, last = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp") + F.expr("interval 1 day")
    spans = edits.withColumn("_to", F.coalesce(following, last)).filter(
        (F.col("at") < F.col("_to")) & (F.col("_to") > first) & (F.col("at") < last))
    units = F.sequence(
        F.date_trunc(unit, F.greatest("at", first)), F.date_trunc(unit, F.least("_to", last)), F.expr(f"interval 1 {unit}"))
    return spans.select(*keys, F.col("at").alias("_from"), "_to", F.struct("at", "action_id", "cost").alias("_edit"),
                        F.explode(units).alias("_unit")).hint("merge")


def _latest(sales: DataFrame, spans: DataFrame, keys: list[str], unit: str, name: str) -> DataFrame:
    """``sales`` with the edit that held at ``sold`` as ``name``, null if there was none yet."""
    s = spans.select(*[F.col(k).alias(f"_{k}") for k in keys], "_from", "_to", "_unit", F.col("_edit").alias(name))
    same = F.date_trunc(unit, "sold") == F.col("_unit")
    for k in keys:
        same &= F.col(k) == F.col(f"_{k}")
    held = same & (F.col("_from") <= F.col("sold")) & (F.col("sold") < F.col("_to"))
    return sales.join(s, held, "left").select(*sales.columns, name)


def cost_changes_since_sale(orders: DataFrame, lines: DataFrame, variants: DataFrame, actions: DataFrame,
                            start: str, end: str) -> DataFrame:
    """Per shop and month of sale, ``cost_change``: what the counted orders' lines cost when they were
    sold, less what they are stored with.

    A line's cost at sale is the latest one set by hand until then for its shop's variant, by product or for the
    whole shop.  Lines without such a variant or edit keep their stored cost, so they change nothing and drop out."""
    log = parsed_actions(actions, ("set_product_cost", "apply_cost_all")).select(
        "action", "store_id", F.col("p.product_id").alias("product_id"), "at", "action_id", edited_cost("p.cost").alias("cost"))
    by_product = log.filter((F.col("action") == "set_product_cost") & (F.col("product_id") != ""))
    by_shop = log.filter("action = 'apply_cost_all'")
    sold = orders.filter(counted_status() & order_date().between(F.lit(start).cast("date"), F.lit(end).cast("date"))).select(
        "order_id", F.col("store_id").alias("sold_by"), F.coalesce("processed_at", "created_at_shop").alias("sold"))
    known = variants.select("store_id", "variant_id", "product_id").join(
        log.select("store_id").distinct(), "store_id", "left_semi")
    sales = lines.select("order_id", "store_id", "variant_id", "unit_cost", "quantity").join(
        known, ["store_id", "variant_id"]).join(sold, "order_id")
    keys = ["store_id", "product_id"]
    sales = _latest(sales, cost_spans(by_product, keys, "month", start, end), keys, "month", "_product")
    sales = _latest(sales, cost_spans(by_shop, keys[:1], "day", start, end), keys[:1], "day", "_shop")
    # Structs compare by time, then action_id; greatest() skips nulls.
    change = (F.greatest("_product", "_shop").getField("cost") - F.col("unit_cost")) * F.col("quantity")
    return sales.groupBy(F.col("sold_by").alias("store_id"), F.trunc("sold", "month").alias("month")).agg(
        F.sum(change).alias("cost_change"))


def cogs_at_sale(months: DataFrame, changes: DataFrame) -> DataFrame:
    """Monthly totals of shops beside their cost of goods and profit at the costs that held at each sale."""
    change = F.coalesce(F.col("cost_change").cast("double"), F.lit(0.0))
    return months.join(changes, ["store_id", "month"], "left").select(
        "store_id", "month", "cogs", (F.col("cogs") + change).alias("cogs_at_sale"), "profit",
        (F.col("profit") - change).alias("profit_at_sale"))
