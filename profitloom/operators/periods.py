"""Users' default shops, dashboard request ranges and the daily calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitloom.functions.parsing import iso_date

# Period names a request may carry; anything else resolves as "30d".
PERIODS = ("today", "yesterday", "7d", "30d", "this_month", "last_month", "custom")
DEFAULT_PERIOD = "30d"
# Display currencies; anything else resolves as GBP.
CURRENCIES = ("GBP", "USD", "EUR", "BRL")
BASE_CURRENCY = "GBP"


def resolve_user_store(profiles: DataFrame, shops: DataFrame) -> DataFrame:
    """Each user's default shop: the oldest shop of the user's account
    (earliest created_at, ties to the smaller store_id).  Users whose account
    has no shop give no row."""
    oldest = shops.groupBy("account_id").agg(
        F.min(F.struct("created_at", "store_id")).getField("store_id").alias("store_id")
    )
    return profiles.select("user_id", "account_id").join(oldest, "account_id").select(
        "user_id", "account_id", "store_id"
    )


def resolve_periods(requests: DataFrame, user_stores: DataFrame) -> DataFrame:
    """Resolve each dashboard request into its shop, current range, equal-length
    previous range and display currency.  ``as_of`` is the UTC date of the
    request; custom bounds that are null, blank or not ISO dates mean as_of,
    reversed bounds swap."""
    as_of = F.to_date("requested_at")
    period = F.when(F.col("period").isin(*PERIODS), F.col("period")).otherwise(F.lit(DEFAULT_PERIOD))
    r = requests.join(
        user_stores.select("user_id", F.col("store_id").alias("_default_store")), "user_id", "left"
    ).select(
        "request_id",
        F.coalesce("store_id", "_default_store").alias("store_id"),
        as_of.alias("as_of"),
        period.alias("period"),
        F.coalesce(iso_date("date_from"), as_of).alias("_cf"),
        F.coalesce(iso_date("date_to"), as_of).alias("_ct"),
        F.when(F.col("currency").isin(*CURRENCIES), F.col("currency")).otherwise(F.lit(BASE_CURRENCY)).alias(
            "currency"
        ),
    )
    p, d = F.col("period"), F.col("as_of")
    month_start = F.trunc(d, "month")
    date_from = (
        F.when(p == "today", d)
        .when(p == "yesterday", F.date_sub(d, 1))
        .when(p == "7d", F.date_sub(d, 6))
        .when(p == "30d", F.date_sub(d, 29))
        .when(p == "this_month", month_start)
        .when(p == "last_month", F.add_months(month_start, -1))
        .otherwise(F.least("_cf", "_ct"))
    )
    date_to = (
        F.when(p == "yesterday", F.date_sub(d, 1))
        .when(p == "last_month", F.date_sub(month_start, 1))
        .when(p == "custom", F.greatest("_cf", "_ct"))
        .otherwise(d)
    )
    r = r.withColumns({"date_from": date_from, "date_to": date_to})
    r = r.withColumn("days", (F.datediff("date_to", "date_from") + 1).cast("int"))
    return r.select(
        "request_id",
        "store_id",
        "as_of",
        "period",
        "date_from",
        "date_to",
        "days",
        F.date_sub("date_from", F.col("days")).alias("prev_from"),
        F.date_sub("date_from", 1).alias("prev_to"),
        "currency",
    )


def date_spine(periods: DataFrame, from_col: str = "date_from", to_col: str = "date_to", carry=()) -> DataFrame:
    """One row per request and day of its range (day_no from 1), with the columns named in ``carry``.  A range whose
    end precedes its start yields its first day only."""
    days = F.sequence(F.col(from_col), F.greatest(F.col(from_col), F.col(to_col)))
    return periods.select("request_id", "store_id", *carry, F.posexplode(days).alias("_pos", "date")).select(
        "request_id", "store_id", *carry, "date", (F.col("_pos") + 1).cast("int").alias("day_no")
    )
