"""Order, product and adjustment listings, top-k reports and nested exports.

Top-k lists use ``row_number`` filtered by a literal, which Spark plans as a
window group limit: each map task keeps only its k best rows per shop before
the shuffle, so a shop with a third of all orders sends at most k rows per
task to the final ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profitloom.operators.economics import classify_status, line_rollup, order_profit_rows
from profitloom.operators.ids import rank_within

ORDER_LIST_SIZE = 100
ADJUSTMENT_LIST_SIZE = 50


def top_k(df: DataFrame, partition, order, k: int, rank_col: str = "rank") -> DataFrame:
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def order_listing(orders: DataFrame, lines: DataFrame, settings: DataFrame, k: int = ORDER_LIST_SIZE) -> DataFrame:
    """Newest k orders per shop (processed_at desc, nulls last, then order_id)
    with the order list's profit (fallback fee) and status badge."""
    newest = top_k(
        orders.select("order_id", "store_id", "order_name", "processed_at", "financial_status", "gateway",
                      "total", "refunded_amount", "total_tax", "transaction_fee"),
        ["store_id"],
        [F.col("processed_at").desc_nulls_last(), F.col("order_id").asc()],
        k,
    )
    # Lines are rolled up only for the selected orders (at most k per shop).
    rolled = line_rollup(items_of_orders(lines, newest))
    econ = order_profit_rows(
        newest, rolled, settings, keep=["rank", "order_name", "processed_at", "financial_status", "gateway"]
    )
    cls, label = classify_status("financial_status")
    name = F.when(F.col("order_name").isNull() | (F.col("order_name") == ""), F.concat(F.lit("#"), "order_id"))
    return econ.select(
        "store_id",
        F.col("rank").cast("int").alias("rank"),
        "order_id",
        name.otherwise(F.col("order_name")).alias("name"),
        "processed_at",
        F.col("financial_status").alias("status"),
        "gateway",
        "revenue",
        "cogs",
        "units",
        "item_count",
        "shipping",
        "fee",
        "tax",
        "profit",
        "loss",
        cls.alias("status_class"),
        label.alias("status_label"),
    )


def product_stats(products: DataFrame, variants: DataFrame, lines: DataFrame) -> DataFrame:
    """Per product: variant counts, costed variants, cost range, last cost
    change, all-time units sold and cost state.  Variants and lines are each
    aggregated by product_id before joining, so nothing fans out."""
    v = variants.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("variants_total"),
        F.count_if(F.col("cost") > 0).alias("variants_with_cost"),
        F.min("cost").alias("cost_min"),
        F.max("cost").alias("cost_max"),
        F.max("updated_at").alias("cost_updated_at"),
    )
    sold = lines.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("units_sold")
    )
    zero = F.lit(0).cast("decimal(12,2)")
    out = products.select("product_id", "store_id", "title", "image").join(v, "product_id", "left").join(
        sold, "product_id", "left"
    )
    out = out.select(
        "product_id",
        "store_id",
        "title",
        "image",
        F.coalesce("variants_total", F.lit(0).cast("bigint")).alias("variants_total"),
        F.coalesce("variants_with_cost", F.lit(0).cast("bigint")).alias("variants_with_cost"),
        F.coalesce("cost_min", zero).alias("cost_min"),
        F.coalesce("cost_max", zero).alias("cost_max"),
        "cost_updated_at",
        F.coalesce("units_sold", F.lit(0).cast("bigint")).alias("units_sold"),
    )
    state = (
        F.when(F.col("cost_max") == 0, "none").when(F.col("cost_min") == F.col("cost_max"), "single").otherwise("range")
    )
    return out.withColumn("cost_state", state)


def product_cost_listing(stats: DataFrame) -> DataFrame:
    """Every product ranked within its shop: best sellers first, then title
    (binary, nulls last), then product_id.  Products are ranked in buckets of
    equal sales, and large buckets in pieces cut between titles, so a shop with a very
    large catalogue, sold or not, is ranked by many tasks rather than one."""
    order = [F.col("units_sold").desc(), F.col("title").asc_nulls_last(), F.col("product_id").asc()]
    return rank_within(stats, "store_id", order, [(F.col("units_sold"), True)], fine=["title", "product_id"]).select(
        "store_id", "rank", "product_id", "title", "units_sold", "variants_with_cost", "variants_total",
        "cost_min", "cost_max", "cost_state",
    )


def products_bundle(shops: DataFrame, listing: DataFrame) -> DataFrame:
    """One JSON array per shop of its cost-listing rows in rank order, '[]' for
    shops without products.  A shop's array holds its catalogue, so its size is
    bounded by the catalogue, not by order volume."""
    rows = listing.groupBy("store_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct("rank", "product_id", "title", "units_sold", "variants_with_cost", "variants_total",
                         "cost_min", "cost_max", "cost_state")
            )
        ).alias("items")
    )
    out = shops.select("store_id").join(rows, "store_id", "left")
    items = F.coalesce("items", F.array())
    return out.select(
        "store_id",
        F.size(items).cast("bigint").alias("n_products"),
        F.to_json(items, {"ignoreNullFields": "false"}).alias("products_json"),
    )


def recent_adjustments(adjustments: DataFrame, k: int = ADJUSTMENT_LIST_SIZE) -> DataFrame:
    """Newest k manual adjustments per shop (ties to the larger id)."""
    ranked = top_k(
        adjustments, ["store_id"], [F.col("date").desc(), F.col("adjustment_id").desc()], k
    )
    return ranked.select(
        "store_id", F.col("rank").cast("int").alias("rank"), "adjustment_id", "date", "label", "amount"
    )


LINE_STRUCT = ["line_id", "product_id", "variant_id", "title", "quantity", "unit_price", "unit_cost"]


def nest_order_items(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each order with its lines as one array sorted by line_id, [] when it has
    none.  An order's array is bounded by its own line count."""
    nested = lines.groupBy("order_id").agg(F.sort_array(F.collect_list(F.struct(*LINE_STRUCT))).alias("items"))
    empty = F.array().cast(nested.schema["items"].dataType)
    return orders.select("order_id", "store_id", "processed_at", "financial_status").join(
        nested, "order_id", "left"
    ).select("order_id", "store_id", "processed_at", "financial_status", F.coalesce("items", empty).alias("items"))


def items_of_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """The lines of the given orders (a semi-join: never collects order ids)."""
    return lines.join(orders.select("order_id"), "order_id", "left_semi")


def default_store_orders(orders: DataFrame, user_stores: DataFrame) -> DataFrame:
    """Orders of shops that are some user's default shop, each once (a data
    filter, not access control)."""
    return orders.join(user_stores.select("store_id"), "store_id", "left_semi").select("order_id", "store_id")


def with_variant_cost(lines: DataFrame, variants: DataFrame, name: str) -> DataFrame:
    """``lines`` with the current cost of their shop's variant as ``name``, 0
    when the variant is null or unknown.  Lines without a variant match nothing
    and are dealt out by their order, so those of a large shop never meet in one task."""
    v = variants.select("store_id", "variant_id", F.xxhash64("variant_id").alias("_dealt"), F.col("cost").alias("_cost"))
    dealt = lines.withColumn("_dealt", F.xxhash64(F.coalesce("variant_id", "order_id")))
    cost = F.coalesce("_cost", F.lit(0).cast("decimal(12,2)"))
    return dealt.join(v, ["store_id", "variant_id", "_dealt"], "left").withColumn(name, cost).drop("_dealt", "_cost")


def recost_order_lines(lines: DataFrame, variants: DataFrame) -> DataFrame:
    """Re-copy each line's unit cost from its shop's current variant cost,
    keeping the old cost alongside."""
    return with_variant_cost(lines.withColumnRenamed("unit_cost", "old_unit_cost"), variants, "unit_cost").select(
        "line_id", "order_id", "store_id", "variant_id", "quantity", "old_unit_cost", "unit_cost"
    )


def lookback_orders(orders: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Stored orders created within ``days`` x 24 hours before as_of, any
    status; a literal bound, so the filter reaches the Parquet scan."""
    bound = F.lit(as_of).cast("timestamp") - F.expr(f"INTERVAL {int(days) * 24} HOURS")
    return orders.filter(F.col("created_at_shop") >= bound)


def lookback_ad_days(ad_days: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Stored ad days dated from as_of's UTC date minus ``days`` to that date."""
    d = F.to_date(F.lit(as_of).cast("timestamp"))
    return ad_days.filter(F.col("date").between(F.date_sub(d, int(days)), d))
