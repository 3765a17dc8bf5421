"""Order lines that overlapping syncs stored twice, which doubles their orders' cost of goods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profitloom.functions.columns import order_date
from profitloom.schemas import ORDER_LINE_COLUMNS

SAME_LINE = [c for c in ORDER_LINE_COLUMNS if c != "line_id"]


def doubled_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Stored orders whose lines were all stored twice, and what the surplus half of the lines costs.

    Lines are copies if all columns but ``line_id`` are equal, nulls included.  An order is doubled if each
    line occurs an even number of times and its lines are worth more than the order before discounts, so an
    order that really holds an item twice is left alone."""
    units, half = F.col("quantity") * F.col("_n"), F.col("_n") / 2
    copies = lines.groupBy(*SAME_LINE).agg(F.count(F.lit(1)).alias("_n"))
    sums = copies.groupBy("order_id").agg(
        F.sum("_n").alias("lines"),
        F.bool_and(F.col("_n") % 2 == 0).alias("_even"),
        F.sum(F.col("unit_price") * units).alias("_worth"),
        F.sum(half).cast("bigint").alias("surplus_lines"),
        F.sum(F.col("quantity") * half).cast("bigint").alias("surplus_units"),
        (F.sum(F.col("unit_cost") * units) / 2).cast("decimal(22,2)").alias("surplus_cogs"),
    ).filter("_even")
    o = orders.select("order_id", "store_id", order_date().alias("order_date"), "subtotal", "total_discounts")
    return o.join(sums, "order_id").filter(F.col("_worth") > F.col("subtotal") + F.col("total_discounts")).select(
        "order_id", "store_id", "order_date", "lines", "surplus_lines", "surplus_units", "surplus_cogs")


def without_surplus(lines: DataFrame, doubled: DataFrame) -> DataFrame:
    """Order lines without the surplus copies of ``doubled`` orders: of equal lines the half stored first stays."""
    same = Window.partitionBy(*SAME_LINE)
    twice = lines.join(doubled, "order_id", "left_semi").withColumns({
        "_i": F.row_number().over(same.orderBy("line_id")), "_n": F.count(F.lit(1)).over(same)})
    mended = twice.filter("2 * _i <= _n").select(lines.columns)
    return lines.join(doubled, "order_id", "left_anti").select(lines.columns).unionByName(mended)
