"""Refund notices pushed by the shop platform, and refunds that stored orders do not show."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitloom.functions.columns import order_date
from profitloom.functions.parsing import iso_instant, lenient_decimal
from profitloom.schemas import REFUND_PAYLOAD

REFUND_COLUMNS = ["refund_id", "store_id", "order_id", "created_at", "amount"]


def issued_refunds(notices: DataFrame) -> DataFrame:
    """One row per refund id, however often its notice was delivered; the
    amount sums the refund's transactions, unreadable ones counting 0.  A refund without a
    readable time takes the landing time of its first notice."""
    n = notices.select("store_id", "landed_at", "delivery_id", F.from_json("body", REFUND_PAYLOAD).alias("doc"))
    paid = F.transform(F.coalesce("doc.transactions", F.array()), lambda t: lenient_decimal(t.amount))
    rows = n.filter(F.col("doc.id").isNotNull()).select(
        F.col("doc.id").alias("refund_id"),
        F.struct(
            "store_id",
            F.col("doc.order_id").alias("order_id"),
            F.coalesce(iso_instant("doc.created_at"), "landed_at").alias("created_at"),
            F.aggregate(paid, F.lit(0).cast("decimal(12,2)"), lambda a, b: (a + b).cast("decimal(12,2)")).alias("amount"),
        ).alias("_refund"),
        F.struct("landed_at", "delivery_id").alias("_delivery"),
    )
    first = rows.groupBy("refund_id").agg(F.min_by("_refund", "_delivery").alias("_refund"))
    return first.select("refund_id", "_refund.*").select(*REFUND_COLUMNS)


def missed_refunds(orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """Stored orders whose issued refunds exceed the refund that their profit counts."""
    issued = refunds.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.sum("amount").cast("decimal(22,2)").alias("issued"),
        F.count(F.lit(1)).alias("refunds"),
        F.max("created_at").alias("last_refund_at"),
    )
    o = orders.select("order_id", "store_id", order_date().alias("order_date"), "refunded_amount")
    return o.join(issued, "order_id").filter(F.col("issued") > F.col("refunded_amount")).select(
        "order_id",
        "store_id",
        "order_date",
        "refunded_amount",
        "issued",
        (F.col("issued") - F.col("refunded_amount")).cast("decimal(22,2)").alias("missing"),
        "refunds",
        "last_refund_at",
    )
