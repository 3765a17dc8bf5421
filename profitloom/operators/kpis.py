"""Efficiency ratios, goal progress, funnel, period deltas and display currency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitloom.functions.columns import safe_ratio, signed_change
from profitloom.operators.ledger import FUNNEL_STAGES

RATIO_COLUMNS = ["margin", "roas", "roi", "cpa", "aov", "conversion"]
# Metrics compared between periods; up is good for the first group, bad for the second.
UP_IS_GOOD = ("profit", "revenue", "margin", "roi", "roas", "orders", "aov", "conversion")
UP_IS_BAD = ("total_costs", "gateway_fees", "ad_spend", "cpa", "cogs")
DELTA_METRICS = UP_IS_GOOD + UP_IS_BAD
# Money metrics scaled into the display currency.
CONVERTED_MONEY = (
    "revenue", "cogs", "ad_spend", "gateway_fees", "shipping", "operational", "tax", "extras", "total_costs",
    "profit", "cpa", "aov", "goal_remaining",
)


def with_ratios(totals: DataFrame) -> DataFrame:
    """margin, ROAS, ROI, CPA, AOV and conversion from a row of totals; each 0
    unless its denominator is > 0."""
    return totals.withColumns(
        {
            "margin": safe_ratio("profit", "revenue"),
            "roas": safe_ratio("revenue", "ad_spend"),
            "roi": safe_ratio("profit", "ad_spend"),
            "cpa": safe_ratio("ad_spend", "orders"),
            "aov": safe_ratio("revenue", "orders"),
            "conversion": safe_ratio("purchases", "page_views"),
        }
    )


def with_goal(df: DataFrame, goal: str = "revenue_goal") -> DataFrame:
    """Revenue goal progress; the goal is not scaled to the range length."""
    g = F.col(goal).cast("double")
    pct = safe_ratio("revenue", g)
    return df.withColumns(
        {
            "goal_pct": pct,
            "goal_capped": F.least(pct, F.lit(1.0)),
            "goal_remaining": F.when(g > 0, F.greatest(g - F.col("revenue"), F.lit(0.0))),
        }
    )


def dashboard_ratios(totals: DataFrame, settings: DataFrame) -> DataFrame:
    goals = settings.select("store_id", "revenue_goal")
    df = with_goal(with_ratios(totals).join(goals, "store_id", "left"))
    return df.select("request_id", *RATIO_COLUMNS, "goal_pct", "goal_capped", "goal_remaining")


def dashboard_deltas(leg_totals: DataFrame) -> DataFrame:
    """Change of 13 metrics between each request's current and previous range,
    marked good, bad or flat.  ``leg_totals`` has one row per (request_id, leg)."""
    r = with_ratios(leg_totals)
    pick = []
    for m in DELTA_METRICS:
        pick.append(F.max(F.when(F.col("leg") == "current", F.col(m).cast("double"))).alias(f"c_{m}"))
        pick.append(F.max(F.when(F.col("leg") == "previous", F.col(m).cast("double"))).alias(f"p_{m}"))
    wide = r.groupBy("request_id").agg(*pick)
    stack = ", ".join(f"'{m}', c_{m}, p_{m}" for m in DELTA_METRICS)
    long = wide.selectExpr("request_id", f"stack({len(DELTA_METRICS)}, {stack}) as (metric, current, previous)")
    delta = signed_change("current", "previous")
    good_up = F.col("metric").isin(*UP_IS_GOOD)
    direction = (
        F.when(F.col("delta") == 0, "flat")
        .when((good_up & (F.col("delta") > 0)) | (~good_up & (F.col("delta") < 0)), "good")
        .otherwise("bad")
    )
    return long.withColumn("delta", delta).withColumn("direction", direction).select(
        "request_id", "metric", "current", "previous", "delta", "direction"
    )


def dashboard_funnel(totals: DataFrame) -> DataFrame:
    """Five ordered funnel stages per request with counts, share of page views
    (raw counts when there are none) and conversion."""
    stack = ", ".join(f"{i + 1}, '{s}', {s}" for i, s in enumerate(FUNNEL_STAGES))
    long = totals.select(
        "request_id",
        *FUNNEL_STAGES,
        safe_ratio("purchases", "page_views").alias("conversion"),
    ).selectExpr(
        "request_id", "conversion", "page_views as _top", f"stack(5, {stack}) as (stage_no, stage, count)"
    )
    top = F.when(F.col("_top") > 0, F.col("_top")).otherwise(F.lit(1)).cast("double")
    share = F.when(
        F.col("stage_no") == 1, F.when(F.col("_top") > 0, F.lit(1.0)).otherwise(F.lit(0.0))
    ).otherwise(F.col("count").cast("double") / top)
    return long.select(
        "request_id",
        F.col("stage_no").cast("int").alias("stage_no"),
        "stage",
        F.col("count").cast("bigint").alias("count"),
        share.alias("share_of_top"),
        "conversion",
    )


def display_rates(rates: DataFrame, base: str = "GBP") -> DataFrame:
    """Usable display rates from ``base``: target -> rate, zero rates dropped."""
    return rates.filter((F.col("base") == base) & (F.col("rate") != 0)).select(
        F.col("target").alias("currency"), F.col("rate").alias("_rate")
    )


def dashboard_currency(totals: DataFrame, settings: DataFrame, rates: DataFrame) -> DataFrame:
    """Money metrics in each request's display currency; GBP at rate 1 when the
    currency's rate is missing or zero.  ``totals`` are the request totals
    carrying the requested ``currency``."""
    goals = settings.select("store_id", "revenue_goal")
    df = with_goal(with_ratios(totals).join(goals, "store_id", "left")).withColumnRenamed("currency", "_want")
    # At most one row per currency: a fixed, tiny table.
    df = df.join(F.broadcast(display_rates(rates)), df["_want"] == F.col("currency"), "left").drop("currency")
    in_gbp = (F.col("_want") == "GBP") | F.col("_rate").isNull()
    df = df.withColumns(
        {
            "currency": F.when(in_gbp, F.lit("GBP")).otherwise(F.col("_want")),
            "rate": F.when(in_gbp, F.lit(1.0)).otherwise(F.col("_rate")),
        }
    )
    return df.select(
        "request_id", "currency", "rate", *[(F.col(c) * F.col("rate")).alias(c) for c in CONVERTED_MONEY]
    )
