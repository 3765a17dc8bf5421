"""Key and reference checks of the stored tables, and cascading deletes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Primary key of each stored table.
PRIMARY_KEYS = {
    "shops": ["store_id"],
    "shop_settings": ["store_id"],
    "shop_orders": ["order_id"],
    "order_lines": ["line_id"],
    "products": ["product_id"],
    "variants": ["variant_id"],
    "ad_days": ["store_id", "date"],
    "adjustments": ["adjustment_id"],
}
STORE_CHILDREN = ("shop_settings", "shop_orders", "order_lines", "products", "variants", "ad_days", "adjustments")


def _count(df: DataFrame, table: str, rule: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "violations"
    )


def pk_violation_count(df: DataFrame, keys: list[str]) -> DataFrame:
    """One-row frame: rows whose key is null or shared with another row, in one
    grouping by key (map-side partial counts) and one global sum."""
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    bad = F.when(null_key | (F.col("_n") > 1), F.col("_n")).otherwise(F.lit(0))
    return per_key.agg(F.coalesce(F.sum(bad), F.lit(0)).cast("bigint").alias("violations"))


def constraint_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Count per table and rule the rows the source database would reject:
    'pk' (null or duplicate key), 'fk_store', 'fk_order', 'fk_product'.  Every
    rule is reported, zero counts included."""
    parts = [
        pk_violation_count(tables[t], k).select(F.lit(t).alias("table_name"), F.lit("pk").alias("rule"), "violations")
        for t, k in PRIMARY_KEYS.items()
    ]
    shops = tables["shops"].select("store_id").filter(F.col("store_id").isNotNull())
    for t in STORE_CHILDREN:
        orphans = tables[t].filter(F.col("store_id").isNotNull()).join(shops, "store_id", "left_anti")
        parts.append(_count(orphans, t, "fk_store"))
    orders = tables["shop_orders"].select("order_id").filter(F.col("order_id").isNotNull())
    parts.append(_count(tables["order_lines"].join(orders, "order_id", "left_anti"), "order_lines", "fk_order"))
    products = tables["products"].select("product_id").filter(F.col("product_id").isNotNull())
    orphan_variants = tables["variants"].filter(F.col("product_id").isNotNull()).join(products, "product_id", "left_anti")
    parts.append(_count(orphan_variants, "variants", "fk_product"))
    return reduce(DataFrame.unionByName, parts)


def purge_cascade(tables: dict[str, DataFrame], deleted: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Remove every row under a deleted account, shop, order or product, parent
    to child: accounts -> profiles, shops; shops -> settings, orders, lines,
    products, variants, ad days, adjustments; orders -> lines; products ->
    variants.  ``deleted`` maps 'accounts', 'shops', 'orders', 'products' to
    frames of their key column (account_id, store_id, order_id, product_id)."""
    def keys(name: str, col: str) -> DataFrame | None:
        df = deleted.get(name)
        return None if df is None else df.select(col).filter(F.col(col).isNotNull())

    def drop(df: DataFrame, gone: DataFrame | None, col: str) -> DataFrame:
        return df if gone is None else df.join(gone, col, "left_anti")

    def union(a: DataFrame | None, b: DataFrame | None) -> DataFrame | None:
        if a is None:
            return b
        return a if b is None else a.unionByName(b)

    out = dict(tables)
    gone_accounts = keys("accounts", "account_id")
    gone_shops = keys("shops", "store_id")
    if gone_accounts is not None:
        out["profiles"] = drop(tables["profiles"], gone_accounts, "account_id")
        gone_shops = union(gone_shops, tables["shops"].join(gone_accounts, "account_id", "left_semi").select("store_id"))
    out["shops"] = drop(tables["shops"], gone_shops, "store_id")
    for t in STORE_CHILDREN:
        out[t] = drop(tables[t], gone_shops, "store_id")
    gone_orders = union(
        keys("orders", "order_id"),
        None if gone_shops is None else tables["shop_orders"].join(gone_shops, "store_id", "left_semi").select("order_id"),
    )
    out["order_lines"] = drop(out["order_lines"], gone_orders, "order_id")
    out["shop_orders"] = drop(out["shop_orders"], keys("orders", "order_id"), "order_id")
    gone_products = union(
        keys("products", "product_id"),
        None if gone_shops is None else tables["products"].join(gone_shops, "store_id", "left_semi").select("product_id"),
    )
    out["products"] = drop(out["products"], keys("products", "product_id"), "product_id")
    out["variants"] = drop(out["variants"], gone_products, "product_id")
    return out


def purge_report(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Rows before and after a purge, per table."""
    counts = [
        df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(t).alias("table_name"), F.lit(kind).alias("kind"), "n")
        for kind, tables in (("before", before), ("after", after))
        for t, df in tables.items()
        if t in after
    ]
    rows = reduce(DataFrame.unionByName, counts).groupBy("table_name").agg(
        F.sum(F.when(F.col("kind") == "before", F.col("n"))).alias("rows_before"),
        F.sum(F.when(F.col("kind") == "after", F.col("n"))).alias("rows_after"),
    )
    return rows.withColumn("rows_removed", F.col("rows_before") - F.col("rows_after"))
