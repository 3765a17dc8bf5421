"""Declared schemas of the stored tables and of the landed provider payloads.

Tables are always read with these schemas, never inferred, so a file with a
missing or re-typed column fails loudly instead of silently changing a result.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

TABLE_DDL = {
    "shops": "store_id string, account_id string, name string, currency string, "
    "revenue_goal decimal(12,2), created_at timestamp",
    "profiles": "user_id string, account_id string, role string, created_at timestamp",
    "shop_settings": "store_id string, monthly_operational decimal(12,2), shipping_mode string, "
    "shipping_value decimal(12,4), gateway_fee_percent_fallback decimal(6,4), updated_at timestamp",
    "shop_orders": "order_id string, store_id string, order_name string, created_at_shop timestamp, "
    "processed_at timestamp, financial_status string, total decimal(12,2), subtotal decimal(12,2), "
    "total_discounts decimal(12,2), total_tax decimal(12,2), currency string, gateway string, "
    "transaction_fee decimal(12,2), refunded_amount decimal(12,2), fetched_at timestamp",
    "order_lines": "line_id bigint, order_id string, store_id string, product_id string, variant_id string, "
    "title string, quantity int, unit_price decimal(12,2), unit_cost decimal(12,2)",
    "products": "product_id string, store_id string, title string, image string, status string, fetched_at timestamp",
    "variants": "variant_id string, product_id string, store_id string, title string, sku string, "
    "price decimal(12,2), cost decimal(12,2), cost_source string, updated_at timestamp",
    "ad_days": "store_id string, date date, spend decimal(12,2), page_views int, view_content int, "
    "add_to_cart int, initiate_checkout int, purchases int, updated_at timestamp",
    "adjustments": "adjustment_id bigint, store_id string, date date, label string, amount decimal(12,2), "
    "created_at timestamp",
    "feed_pages": "sync_id bigint, feed string, store_id string, fetched_at timestamp, landed_at timestamp, "
    "page_no int, body string",
    "app_actions": "action_id bigint, at timestamp, user_id string, store_id string, action string, payload string",
    "refund_events": "delivery_id bigint, store_id string, landed_at timestamp, body string",
    "sync_calls": "sync_id bigint, store_id string, started_at timestamp, ended_at timestamp, pages int",
    "report_requests": "request_id bigint, user_id string, store_id string, requested_at timestamp, "
    "period string, date_from string, date_to string, currency string",
}

# Column order of the stored orders table, used by every job that writes it.
ORDER_COLUMNS = [
    "order_id", "store_id", "order_name", "created_at_shop", "processed_at", "financial_status",
    "total", "subtotal", "total_discounts", "total_tax", "currency", "gateway", "transaction_fee",
    "refunded_amount", "fetched_at",
]
ORDER_LINE_COLUMNS = [
    "line_id", "order_id", "store_id", "product_id", "variant_id", "title", "quantity", "unit_price", "unit_cost",
]
PRODUCT_COLUMNS = ["product_id", "store_id", "title", "image", "status", "fetched_at"]
VARIANT_COLUMNS = [
    "variant_id", "product_id", "store_id", "title", "sku", "price", "cost", "cost_source", "updated_at",
]
AD_DAY_COLUMNS = [
    "store_id", "date", "spend", "page_views", "view_content", "add_to_cart", "initiate_checkout",
    "purchases", "updated_at",
]
SETTINGS_COLUMNS = [
    "store_id", "monthly_operational", "shipping_mode", "shipping_value", "gateway_fee_percent_fallback",
    "updated_at",
]
SHOP_COLUMNS = ["store_id", "account_id", "name", "currency", "revenue_goal", "created_at"]
ADJUSTMENT_COLUMNS = ["adjustment_id", "store_id", "date", "label", "amount", "created_at"]

# Landed payloads.  Money and counts arrive as text; a JSON number in a string
# field keeps its literal text, so lenient parsing sees both forms alike.
ORDERS_PAYLOAD = (
    "orders array<struct<id:string, name:string, created_at:string, processed_at:string, "
    "financial_status:string, currency:string, total_price:string, current_total_price:string, "
    "subtotal_price:string, total_discounts:string, total_tax:string, payment_gateway_names:array<string>, "
    "line_items:array<struct<product_id:string, variant_id:string, title:string, quantity:int, price:string>>>>"
)
PRODUCTS_PAYLOAD = (
    "products array<struct<id:string, title:string, status:string, image:struct<src:string>, "
    "variants:array<struct<id:string, title:string, sku:string, price:string, inventory_item_id:string>>>>"
)
INVENTORY_PAYLOAD = "inventory_items array<struct<id:string, cost:string>>"
AD_INSIGHTS_PAYLOAD = (
    "data array<struct<date_start:string, spend:string, "
    "actions:array<struct<action_type:string, value:string>>>>, error struct<message:string>"
)
REFUND_PAYLOAD = "id string, order_id string, created_at string, transactions array<struct<amount:string>>"
AD_ACCOUNT_PAYLOAD = "id string, currency string"
ACTION_PAYLOAD = (
    "email string, raw_user_meta_data string, provider string, shop_domain string, ad_account_id string, "
    "detail string, product_id string, cost string, channel string, monthly_operational string, "
    "shipping_mode string, shipping_value string, gateway_fee string, revenue_goal string, date string, "
    "label string, amount string, adjustment_id string"
)


# Column defaults of the stored tables, applied to nulls by a typed load.
TABLE_DEFAULTS = {
    "shops": {"currency": "'GBP'", "revenue_goal": "0"},
    "profiles": {"role": "'owner'"},
    "shop_settings": {
        "monthly_operational": "0", "shipping_mode": "'none'", "shipping_value": "0",
        "gateway_fee_percent_fallback": "0.029",
    },
    "shop_orders": {
        "total": "0", "subtotal": "0", "total_discounts": "0", "total_tax": "0", "transaction_fee": "0",
        "refunded_amount": "0", "currency": "'GBP'",
    },
    "order_lines": {"quantity": "1", "unit_price": "0", "unit_cost": "0"},
    "variants": {"price": "0", "cost": "0", "cost_source": "'none'"},
    "ad_days": {
        "spend": "0", "page_views": "0", "view_content": "0", "add_to_cart": "0", "initiate_checkout": "0",
        "purchases": "0",
    },
}


def table_schema(name: str) -> T.StructType:
    return T.StructType.fromDDL(TABLE_DDL[name])
