"""Flatten landed provider pages into typed rows.

A landed page is a row of ``feed_pages``: (sync_id, feed, store_id, fetched_at,
landed_at, page_no, body).  Bodies are parsed with declared schemas; a
malformed body parses to null and yields no rows instead of failing the job.
Every element is a *version* of its key; versions rank by the page's
fetched_at, then page_no, then the element's position, and the latest wins.
Pages landed twice carry the same rank and content, so they change nothing.
The latest version per key is one hash aggregation (``max_by``) with map-side
partial aggregation, so no key's versions are ever gathered in one place.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitloom.functions.parsing import iso_date, iso_instant, lenient_decimal, lenient_number
from profitloom.schemas import AD_ACCOUNT_PAYLOAD, AD_INSIGHTS_PAYLOAD, INVENTORY_PAYLOAD, ORDERS_PAYLOAD, PRODUCTS_PAYLOAD

PAGE_KEYS = ("sync_id", "store_id", "fetched_at", "page_no")
ACTIVE = "active"


def feed(pages: DataFrame, name: str) -> DataFrame:
    return pages.filter(F.col("feed") == name)


def _elements(pages: DataFrame, name: str, payload: str, field: str) -> DataFrame:
    """One row per element of ``body.<field>`` with its page keys and position."""
    doc = feed(pages, name).select(*PAGE_KEYS, F.from_json("body", payload).alias("doc"))
    return doc.select(*PAGE_KEYS, F.posexplode(F.col("doc").getField(field)).alias("pos", "el"))


def latest(df: DataFrame, keys, rank: Column, value_cols) -> DataFrame:
    """Latest version per key: the row with the greatest ``rank``."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    packed = F.struct(*value_cols)
    out = df.groupBy(*keys).agg(F.max_by(packed, rank).alias("_v"))
    return out.select(*keys, "_v.*")


def version_rank(*extra: str) -> Column:
    """Rank of a version: page fetched_at, page_no, then element positions;
    an exact tie (one page landed under two sync calls) goes to the larger
    sync_id so the choice is deterministic."""
    return F.struct("fetched_at", "page_no", *extra, "sync_id")


# ---- products, variants, inventory -------------------------------------------------------


def product_elements(pages: DataFrame) -> DataFrame:
    return _elements(pages, "products", PRODUCTS_PAYLOAD, "products").withColumnRenamed("pos", "ppos")


def ingest_products(pages: DataFrame) -> DataFrame:
    """One row per active product id, latest version; image is image.src."""
    el = product_elements(pages).filter(F.col("el.status") == ACTIVE).filter(F.col("el.id").isNotNull())
    el = el.select(
        F.col("el.id").alias("product_id"),
        "store_id",
        F.col("el.title").alias("title"),
        F.col("el.image.src").alias("image"),
        F.col("el.status").alias("status"),
        "sync_id",
        "fetched_at",
        "page_no",
        "ppos",
    )
    return latest(
        el, "product_id", version_rank("ppos"), ["store_id", "title", "image", "status", "fetched_at"]
    )


def variant_elements(pages: DataFrame) -> DataFrame:
    """Variants of active product elements, with their full version rank."""
    el = product_elements(pages).filter(F.col("el.status") == ACTIVE)
    return el.select(
        *PAGE_KEYS,
        "ppos",
        F.col("el.id").alias("product_id"),
        F.posexplode("el.variants").alias("vpos", "v"),
    ).select(
        F.col("v.id").alias("variant_id"),
        "product_id",
        "store_id",
        F.col("v.title").alias("title"),
        F.col("v.sku").alias("sku"),
        lenient_decimal("v.price").alias("price"),
        F.col("v.inventory_item_id").alias("inventory_item_id"),
        "sync_id",
        "fetched_at",
        "page_no",
        "ppos",
        "vpos",
    )


def ingest_variants(pages: DataFrame) -> DataFrame:
    """One row per variant id of an active product, latest version."""
    el = variant_elements(pages).filter(F.col("variant_id").isNotNull())
    return latest(
        el,
        "variant_id",
        version_rank("ppos", "vpos"),
        ["product_id", "store_id", "title", "sku", "price", "inventory_item_id", "sync_id", "fetched_at"],
    )


def inventory_elements(pages: DataFrame) -> DataFrame:
    """Inventory elements with a cost (null or absent costs dropped; empty or
    unparsable text is 0, zero kept)."""
    el = _elements(pages, "inventory", INVENTORY_PAYLOAD, "inventory_items")
    return el.filter(F.col("el.cost").isNotNull() & F.col("el.id").isNotNull()).select(
        F.col("el.id").alias("inventory_item_id"),
        "store_id",
        lenient_decimal("el.cost").alias("cost"),
        "sync_id",
        "fetched_at",
        "page_no",
        "pos",
    )


def ingest_inventory_costs(pages: DataFrame) -> DataFrame:
    """One cost per inventory item id, latest page wins."""
    return latest(
        inventory_elements(pages),
        "inventory_item_id",
        version_rank("pos"),
        ["store_id", "cost", "sync_id", "fetched_at"],
    )


def match_inventory_costs(pages: DataFrame) -> DataFrame:
    """Within each sync call, map inventory costs to the variants carrying
    their item (the last variant in page order wins a shared item); when one
    variant gets several costs, the latest inventory page, then position, wins.
    One row per (sync_id, variant_id)."""
    carriers = latest(
        variant_elements(pages).filter(F.col("inventory_item_id").isNotNull() & F.col("variant_id").isNotNull()),
        ["sync_id", "inventory_item_id"],
        version_rank("ppos", "vpos"),
        ["variant_id"],
    )
    inv = inventory_elements(pages).join(carriers, ["sync_id", "inventory_item_id"])
    return latest(
        inv,
        ["sync_id", "variant_id"],
        version_rank("pos"),
        ["store_id", "inventory_item_id", "cost", "fetched_at"],
    ).select("sync_id", "store_id", "variant_id", "inventory_item_id", "cost", "fetched_at")


# ---- orders ----------------------------------------------------------------------------------


def order_versions(pages: DataFrame) -> DataFrame:
    """Every landed order element, typed, with its version rank columns."""
    el = _elements(pages, "orders", ORDERS_PAYLOAD, "orders").filter(F.col("el.id").isNotNull())
    total = lenient_decimal("el.total_price")
    current = F.when(F.col("el.current_total_price").isNull(), total).otherwise(
        lenient_decimal("el.current_total_price")
    )
    created = iso_instant("el.created_at")
    return el.select(
        F.col("el.id").alias("order_id"),
        "store_id",
        F.col("el.name").alias("order_name"),
        created.alias("created_at_shop"),
        F.coalesce(iso_instant("el.processed_at"), created).alias("processed_at"),
        F.col("el.financial_status").alias("financial_status"),
        total.alias("total"),
        lenient_decimal("el.subtotal_price").alias("subtotal"),
        lenient_decimal("el.total_discounts").alias("total_discounts"),
        lenient_decimal("el.total_tax").alias("total_tax"),
        F.col("el.currency").alias("currency"),
        F.get("el.payment_gateway_names", 0).alias("gateway"),
        F.greatest(F.lit(0).cast("decimal(12,2)"), total - current).cast("decimal(12,2)").alias("refunded_amount"),
        F.col("el.line_items").alias("line_items"),
        "sync_id",
        "fetched_at",
        "page_no",
        "pos",
    )


ORDER_VERSION_COLUMNS = [
    "store_id", "order_name", "created_at_shop", "processed_at", "financial_status", "total", "subtotal",
    "total_discounts", "total_tax", "currency", "gateway", "refunded_amount", "line_items", "sync_id",
    "fetched_at", "page_no", "pos",
]


def latest_orders(pages: DataFrame) -> DataFrame:
    """The latest landed version of every order id, line items attached."""
    return latest(order_versions(pages), "order_id", version_rank("pos"), ORDER_VERSION_COLUMNS)


def ingest_orders(pages: DataFrame) -> DataFrame:
    return latest_orders(pages).drop("line_items", "page_no", "pos")


def explode_line_items(orders: DataFrame) -> DataFrame:
    """One row per line item of each order version, with its 0-based line_no."""
    return orders.select(
        "order_id", "store_id", F.posexplode("line_items").alias("line_no", "li")
    ).select(
        "order_id",
        F.col("line_no").cast("int").alias("line_no"),
        "store_id",
        F.col("li.product_id").alias("product_id"),
        F.col("li.variant_id").alias("variant_id"),
        F.col("li.title").alias("title"),
        F.col("li.quantity").alias("quantity"),
        lenient_decimal("li.price").alias("unit_price"),
    )


def ingest_order_items(pages: DataFrame) -> DataFrame:
    return explode_line_items(latest_orders(pages))


# ---- ads -------------------------------------------------------------------------------------


def failed_syncs(pages: DataFrame) -> DataFrame:
    """sync_ids with any ad insight page carrying an error object."""
    doc = feed(pages, "ad_insights").select("sync_id", F.from_json("body", AD_INSIGHTS_PAYLOAD).alias("doc"))
    return doc.filter(F.col("doc.error").isNotNull()).select("sync_id").distinct()


def ad_reports(pages: DataFrame) -> DataFrame:
    """Every daily report element of successful sync calls."""
    el = _elements(pages, "ad_insights", AD_INSIGHTS_PAYLOAD, "data").join(failed_syncs(pages), "sync_id", "left_anti")
    return el.select(
        "store_id",
        iso_date("el.date_start").alias("date"),
        lenient_decimal("el.spend").alias("spend"),
        F.col("el.actions").alias("actions"),
        "sync_id",
        "fetched_at",
        "page_no",
        "pos",
    ).filter(F.col("date").isNotNull() & F.col("store_id").isNotNull())


def winning_reports(pages: DataFrame) -> DataFrame:
    """Latest report per (store_id, date), actions attached."""
    return latest(
        ad_reports(pages),
        ["store_id", "date"],
        version_rank("pos"),
        ["spend", "actions", "sync_id", "fetched_at", "page_no", "pos"],
    )


def ingest_ad_days(pages: DataFrame) -> DataFrame:
    return winning_reports(pages).select(
        "store_id",
        "date",
        "spend",
        # size(null) is -1 or null depending on the session; an absent array counts 0
        F.when(F.col("actions").isNull(), F.lit(0)).otherwise(F.size("actions")).cast("int").alias("n_actions"),
        "sync_id",
        "fetched_at",
    )


def report_actions(reports: DataFrame) -> DataFrame:
    """One row per (store_id, date, action_type) of the given reports; the
    last duplicate of a type within a report wins."""
    a = reports.select("store_id", "date", F.posexplode("actions").alias("apos", "a")).filter(
        F.col("a.action_type").isNotNull()
    )
    return a.groupBy("store_id", "date", F.col("a.action_type").alias("action_type")).agg(
        lenient_number(F.max_by("a.value", "apos")).alias("value")
    )


def ingest_ad_actions(pages: DataFrame) -> DataFrame:
    return report_actions(winning_reports(pages))


# Funnel stages and the provider action types summed into each.
FUNNEL_ACTIONS = {
    "page_views": ("landing_page_view",),
    "view_content": ("view_content", "omni_view_content", "offsite_conversion.fb_pixel_view_content"),
    "add_to_cart": ("add_to_cart", "omni_add_to_cart", "offsite_conversion.fb_pixel_add_to_cart"),
    "initiate_checkout": (
        "initiate_checkout",
        "omni_initiated_checkout",
        "offsite_conversion.fb_pixel_initiate_checkout",
    ),
    "purchases": ("purchase", "omni_purchase", "offsite_conversion.fb_pixel_purchase"),
}


def action_value(action_type: str) -> Column:
    """Number a report's ``actions`` give for a type: that of the last duplicate, 0 without one."""
    own = F.filter("actions", lambda a: a.getField("action_type") == action_type)
    return lenient_number(F.get(own, F.size(own) - 1).getField("value"))


def funnel_counters(funnel=FUNNEL_ACTIONS) -> list[Column]:
    """Five funnel counters from a report's ``actions``: the sum of each stage's
    action types (exact match), truncated toward zero."""
    return [reduce(add, map(action_value, types)).cast("bigint").alias(stage) for stage, types in funnel.items()]


def pivot_ad_actions(pages: DataFrame) -> DataFrame:
    return winning_reports(pages).select("store_id", "date", *funnel_counters())


def ad_account_currency(pages: DataFrame) -> DataFrame:
    """Currency of each sync call's ad account page."""
    acc = feed(pages, "ad_account").select(
        "sync_id", "fetched_at", "page_no", F.from_json("body", AD_ACCOUNT_PAYLOAD).getField("currency").alias("c")
    ).filter(F.col("c").isNotNull())
    return acc.groupBy("sync_id").agg(F.max_by("c", F.struct("fetched_at", "page_no")).alias("currency"))


# ---- exchange rates --------------------------------------------------------------------------

_NUMERIC_VARIANTS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def fx_pages(pages: DataFrame) -> DataFrame:
    v = feed(pages, "fx").select("sync_id", "fetched_at", F.try_parse_json("body").alias("v"))
    return v.select(
        "sync_id",
        "fetched_at",
        F.try_variant_get("v", "$.base", "string").alias("base"),
        F.try_variant_get("v", "$.rates", "map<string,variant>").alias("rates"),
    ).filter(F.col("base").isNotNull())


def ingest_fx_rates(pages: DataFrame) -> DataFrame:
    """Latest rate per (base, target): only each base's latest page counts
    (ties to the larger sync_id); values that are not JSON numbers give no row;
    every base also maps to itself at 1."""
    p = fx_pages(pages)
    newest = p.groupBy("base").agg(
        F.max_by(F.struct("rates", "fetched_at"), F.struct("fetched_at", "sync_id")).alias("_p")
    )
    kv = newest.select("base", "_p.fetched_at", F.explode("_p.rates").alias("target", "val"))
    t = F.schema_of_variant("val")
    numeric = t.isin(*_NUMERIC_VARIANTS) | t.startswith("DECIMAL")
    rates = kv.filter(numeric).select(
        "base", "target", F.try_variant_get("val", "$", "double").alias("rate"), "fetched_at"
    )
    own = newest.select("base", F.col("base").alias("target"), F.lit(1.0).alias("rate"), "_p.fetched_at")
    return rates.filter(F.col("target") != F.col("base")).unionByName(own)


def spend_in_gbp(reports: DataFrame, pages: DataFrame, rates: DataFrame | None = None) -> DataFrame:
    """``reports`` with ``currency``, ``rate``, ``spend_gbp`` and ``fx_missing``:
    spend converted from the sync call's ad account currency to GBP at the rate
    of the currency's latest fx page, 1 (flagged) when missing; rounded to
    cents, halves up."""
    rates = ingest_fx_rates(pages) if rates is None else rates
    to_gbp = rates.filter(F.col("target") == "GBP").select(F.col("base").alias("currency"), F.col("rate").alias("_r"))
    days = reports.join(ad_account_currency(pages), "sync_id", "left")
    # One row per base currency: a table bounded by the number of currencies.
    days = days.withColumn("currency", F.coalesce("currency", F.lit("GBP"))).join(F.broadcast(to_gbp), "currency", "left")
    is_gbp = F.col("currency") == "GBP"
    rate = F.when(is_gbp, F.lit(1.0)).otherwise(F.coalesce("_r", F.lit(1.0)))
    return days.withColumns({
        "rate": rate,
        "spend_gbp": F.round(F.col("spend") * rate.cast("decimal(20,10)"), 2).cast("decimal(12,2)"),
        "fx_missing": ~is_gbp & F.col("_r").isNull(),
    }).drop("_r")


def convert_ad_spend(pages: DataFrame, rates: DataFrame | None = None) -> DataFrame:
    """Winning ad days with their spend as reported and in GBP."""
    days = winning_reports(pages).select("store_id", "date", "sync_id", "spend")
    return spend_in_gbp(days, pages, rates).select(
        "store_id", "date", "currency", F.col("spend").alias("raw_spend"), "rate", "spend_gbp", "fx_missing"
    )
