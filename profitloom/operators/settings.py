"""Effective cost rules per shop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Values a shop gets before it ever saves settings.
DEFAULT_MONTHLY_OPERATIONAL = "0"
DEFAULT_SHIPPING_MODE = "none"
DEFAULT_SHIPPING_VALUE = "0"
DEFAULT_FEE_RATE = "0.029"


def effective_settings(shops: DataFrame, shop_settings: DataFrame) -> DataFrame:
    """One row per shop: its stored cost rules (shipping_mode kept as stored) or
    the defaults, plus the shop's revenue goal."""
    s = shop_settings.select(
        "store_id",
        "monthly_operational",
        "shipping_mode",
        "shipping_value",
        F.col("gateway_fee_percent_fallback").alias("fee_rate"),
        F.lit(True).alias("has_settings"),
    )
    return shops.select("store_id", "revenue_goal").join(s, "store_id", "left").select(
        "store_id",
        F.coalesce("monthly_operational", F.lit(DEFAULT_MONTHLY_OPERATIONAL).cast("decimal(12,2)")).alias(
            "monthly_operational"
        ),
        F.when(F.col("has_settings"), F.col("shipping_mode"))
        .otherwise(F.lit(DEFAULT_SHIPPING_MODE))
        .alias("shipping_mode"),
        F.coalesce("shipping_value", F.lit(DEFAULT_SHIPPING_VALUE).cast("decimal(12,4)")).alias("shipping_value"),
        F.coalesce("fee_rate", F.lit(DEFAULT_FEE_RATE).cast("decimal(6,4)")).alias("fee_rate"),
        "revenue_goal",
        F.coalesce("has_settings", F.lit(False)).alias("has_settings"),
    )
