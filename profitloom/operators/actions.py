"""Fold the app's action log into the stored tables.

The log is delivered at least once: rows with equal action_id are copies and
count once.  Actions apply in order of (at, action_id); each fold picks the
latest action per target key with one aggregation, so no key's history is
gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitloom.functions.parsing import iso_date, js_trim
from profitloom.operators.ids import stable_id
from profitloom.operators.settings import DEFAULT_FEE_RATE
from profitloom.schemas import ACTION_PAYLOAD, ADJUSTMENT_COLUMNS, SETTINGS_COLUMNS, SHOP_COLUMNS, VARIANT_COLUMNS

SHIPPING_MODES = ("none", "flat", "percent")
CONNECTION_EVENTS = ("connect", "connecting", "sync", "error", "disconnect")


def parsed_actions(actions: DataFrame, kinds=None) -> DataFrame:
    """Distinct actions (by action_id) of the given kinds with their payload
    parsed into typed-as-text fields ``p.*``."""
    a = actions if kinds is None else actions.filter(F.col("action").isin(*kinds))
    return a.dropDuplicates(["action_id"]).withColumn("p", F.from_json("payload", ACTION_PAYLOAD))


def action_order() -> Column:
    return F.struct("at", "action_id")


def parse_amount(c: Column, precision: int, scale: int) -> Column:
    """Lenient number text (white space, exponents) to a decimal of the given
    scale, rounded half up; null when it does not parse or does not fit."""
    wide = F.coalesce(c.try_cast("decimal(38,10)"), c.try_cast("double").try_cast("decimal(38,10)"))
    return wide.try_cast(f"decimal({precision},{scale})")


def _or_zero(c: Column, precision: int, scale: int) -> Column:
    return F.coalesce(c, F.lit(0).cast(f"decimal({precision},{scale})"))


# ---- product costs ---------------------------------------------------------------------------


def edited_cost(text) -> Column:
    """The cost that an edit's text sets; empty or unparsable text sets 0."""
    return _or_zero(parse_amount(F.col(text), 12, 2), 12, 2)


def apply_cost_edits(variants: DataFrame, actions: DataFrame) -> DataFrame:
    """Hand-set costs: set_product_cost sets every variant of (store, product),
    apply_cost_all every variant of the store; the latest action touching a
    variant wins and marks it manual."""
    a = parsed_actions(actions, ("set_product_cost", "apply_cost_all"))
    rank = action_order()
    value = F.struct(F.col("at"), F.col("action_id"), F.col("p.cost").alias("cost"))
    per_product = (
        a.filter((F.col("action") == "set_product_cost") & (F.coalesce(F.col("p.product_id"), F.lit("")) != ""))
        .groupBy("store_id", F.col("p.product_id").alias("product_id"))
        .agg(F.max_by(value, rank).alias("_pa"))
    )
    per_store = a.filter(F.col("action") == "apply_cost_all").groupBy("store_id").agg(F.max_by(value, rank).alias("_sa"))
    j = variants.join(per_product, ["store_id", "product_id"], "left").join(per_store, "store_id", "left")
    pa, sa = F.col("_pa"), F.col("_sa")
    use_store = sa.isNotNull() & (pa.isNull() | (F.struct(sa.at, sa.action_id) > F.struct(pa.at, pa.action_id)))
    win = F.when(use_store, sa).otherwise(pa)
    j = j.withColumn("_w", win)
    hit = F.col("_w").isNotNull()
    return j.select(
        "variant_id",
        "product_id",
        "store_id",
        "title",
        "sku",
        "price",
        F.when(hit, edited_cost("_w.cost")).otherwise(F.col("cost")).alias("cost"),
        F.when(hit, F.lit("manual")).otherwise(F.col("cost_source")).alias("cost_source"),
        F.when(hit, F.col("_w.at")).otherwise(F.col("updated_at")).alias("updated_at"),
    ).select(*VARIANT_COLUMNS)


# ---- settings and goals ----------------------------------------------------------------------


def latest_saved_settings(actions: DataFrame) -> DataFrame:
    """The latest save_settings action per store_id."""
    a = parsed_actions(actions, ("save_settings",)).filter(F.col("store_id").isNotNull())
    return a.groupBy("store_id").agg(F.max_by(F.struct("at", "action_id", "p"), action_order()).alias("_s")).select(
        "store_id", "_s.at", "_s.action_id", "_s.p"
    )


def saved_settings_row(s: DataFrame) -> DataFrame:
    """Cost rules from a save_settings payload.  The form sends the fee as a
    percent and keeps any shipping text; the API sends a fraction (0 or bad
    means the default) and allows only known shipping modes."""
    api = F.col("p.channel") == "api"
    mode_text = F.col("p.shipping_mode")
    mode = F.when(
        api, F.when(mode_text.isin(*SHIPPING_MODES), mode_text).otherwise(F.lit("none"))
    ).otherwise(F.when(F.coalesce(mode_text, F.lit("")) == "", F.lit("none")).otherwise(mode_text))
    fee_raw = parse_amount(F.col("p.gateway_fee"), 38, 10)
    fee = F.when(
        api,
        F.when(F.coalesce(fee_raw, F.lit(0)) == 0, F.lit(DEFAULT_FEE_RATE).cast("decimal(38,10)")).otherwise(fee_raw),
    ).otherwise(F.coalesce(fee_raw, F.lit(0)) / 100)
    return s.select(
        "store_id",
        _or_zero(parse_amount(F.col("p.monthly_operational"), 12, 2), 12, 2).alias("monthly_operational"),
        mode.alias("shipping_mode"),
        _or_zero(parse_amount(F.col("p.shipping_value"), 12, 4), 12, 4).alias("shipping_value"),
        _or_zero(fee.try_cast("decimal(6,4)"), 6, 4).alias("gateway_fee_percent_fallback"),
        F.col("at").alias("updated_at"),
    )


def update_cost_settings(settings: DataFrame, actions: DataFrame) -> DataFrame:
    """The latest saved settings of each store replace its whole row."""
    saved = saved_settings_row(latest_saved_settings(actions))
    kept = settings.join(saved.select("store_id"), "store_id", "left_anti")
    return kept.select(*SETTINGS_COLUMNS).unionByName(saved.select(*SETTINGS_COLUMNS))


def update_revenue_goals(shops: DataFrame, actions: DataFrame) -> DataFrame:
    """Each shop's goal from its latest saved settings (bad text is 0)."""
    saved = latest_saved_settings(actions).select(
        "store_id", _or_zero(parse_amount(F.col("p.revenue_goal"), 12, 2), 12, 2).alias("_goal")
    )
    return shops.join(saved, "store_id", "left").withColumn(
        "revenue_goal", F.coalesce("_goal", "revenue_goal")
    ).select(*SHOP_COLUMNS)


# ---- adjustments -----------------------------------------------------------------------------


def added_adjustments(actions: DataFrame) -> DataFrame:
    """Valid add_adjustment actions as adjustment rows: a trimmed ISO date and
    a non-zero amount.  The id is derived from the action (negated action_id),
    so a replay recognises rows it already added."""
    a = parsed_actions(actions, ("add_adjustment",)).filter(F.col("store_id").isNotNull())
    text = js_trim(F.col("p.amount"))
    amount = parse_amount(text, 12, 2)
    rows = a.select(
        (-F.col("action_id")).cast("bigint").alias("adjustment_id"),
        "store_id",
        iso_date(js_trim(F.col("p.date"))).alias("date"),
        js_trim(F.coalesce(F.col("p.label"), F.lit(""))).alias("label"),
        amount.alias("amount"),
        F.col("at").alias("created_at"),
        (parse_amount(text, 30, 12) != 0).alias("_counts"),
    )
    return rows.filter(F.col("date").isNotNull() & F.col("amount").isNotNull() & F.col("_counts")).drop("_counts")


def apply_adjustment_actions(adjustments: DataFrame, actions: DataFrame) -> DataFrame:
    """Append valid adds and remove stored rows named by deletes (matching id
    and store); invalid, zero or unmatched deletes do nothing.  An added row that
    a delete names stays away, also when the same log is applied again."""
    d = parsed_actions(actions, ("delete_adjustment",))
    doomed = d.select(
        F.col("store_id"),
        parse_amount(js_trim(F.col("p.adjustment_id")), 38, 0).try_cast("bigint").alias("adjustment_id"),
    ).filter(F.col("adjustment_id").isNotNull() & (F.col("adjustment_id") != 0))
    kept = adjustments.join(doomed, ["adjustment_id", "store_id"], "left_anti")
    fresh = (
        added_adjustments(actions)
        .join(kept.select("adjustment_id"), "adjustment_id", "left_anti")
        .join(doomed, ["adjustment_id", "store_id"], "left_anti")
    )
    return kept.select(*ADJUSTMENT_COLUMNS).unionByName(fresh.select(*ADJUSTMENT_COLUMNS))


# ---- tenants ---------------------------------------------------------------------------------


def new_signups(actions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Users not yet in profiles with the workspace name of their first signup that
    gives one: the trimmed workspace_name from the metadata when non-empty, else
    the email's part before the first '@'."""
    a = parsed_actions(actions, ("signup",)).filter(F.col("user_id").isNotNull())
    ws = F.trim(F.get_json_object("p.raw_user_meta_data", "$.workspace_name"))
    local = F.split_part(F.col("p.email"), F.lit("@"), F.lit(1))
    workspace = F.when(ws.isNotNull() & (ws != ""), ws).otherwise(F.when(local != "", local))
    named = a.withColumn("workspace", workspace).filter(F.col("workspace").isNotNull())
    first = named.groupBy("user_id").agg(F.min_by("workspace", action_order()).alias("workspace"))
    return first.join(profiles.select("user_id"), "user_id", "left_anti")


def provision_tenants(actions: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per new signup: account, owner role and shop named after the
    workspace, GBP, no goal.  Ids derive from the user id, so reruns agree and
    a rerun after the outputs are stored creates nothing."""
    s = new_signups(actions, profiles)
    return s.select(
        "user_id",
        stable_id("acct-", "user_id").alias("account_id"),
        stable_id("shop-", "user_id").alias("store_id"),
        "workspace",
        F.lit("owner").alias("role"),
        F.lit("GBP").alias("currency"),
        F.lit(0).cast("decimal(12,2)").alias("revenue_goal"),
    )


def provisioned_tables(tenants: DataFrame, at: Column | None = None) -> dict[str, DataFrame]:
    """The rows to append for provisioned tenants: accounts, owner profiles,
    shops and default cost settings."""
    at = F.current_timestamp() if at is None else at
    return {
        "accounts": tenants.select("account_id", F.col("workspace").alias("name")),
        "profiles": tenants.select("user_id", "account_id", "role", at.alias("created_at")),
        "shops": tenants.select(
            "store_id", "account_id", F.col("workspace").alias("name"), "currency", "revenue_goal",
            at.alias("created_at"),
        ),
        "shop_settings": tenants.select(
            "store_id",
            F.lit(0).cast("decimal(12,2)").alias("monthly_operational"),
            F.lit("none").alias("shipping_mode"),
            F.lit(0).cast("decimal(12,4)").alias("shipping_value"),
            F.lit(DEFAULT_FEE_RATE).cast("decimal(6,4)").alias("gateway_fee_percent_fallback"),
            at.alias("updated_at"),
        ),
    }


# ---- feed connections ------------------------------------------------------------------------


def normalise_domain(c: Column) -> Column:
    """Shop domain: trim, drop the scheme and one trailing slash; an admin URL
    or a bare handle becomes <handle>.myshopify.com."""
    d = F.regexp_replace(F.regexp_replace(js_trim(c), r"^https?://", ""), r"/$", "")
    admin = F.regexp_extract(d, r"admin\.shopify\.com/store/([^/]+)", 1)
    return (
        F.when(admin != "", F.concat(admin, F.lit(".myshopify.com")))
        .when((d != "") & ~d.contains("."), F.concat(d, F.lit(".myshopify.com")))
        .otherwise(d)
    )


def ad_account(c: Column) -> Column:
    return F.when(c.isNull(), c).when(c.startswith("act_"), c).otherwise(F.concat(F.lit("act_"), c))


def _latest_where(cond: Column, value: Column) -> Column:
    """Value of the latest (at, action_id) event satisfying cond."""
    return F.max(F.when(cond, F.struct(F.col("at"), F.col("action_id"), value.alias("v")))).getField("v")


def feed_connections(actions: DataFrame) -> DataFrame:
    """One current row per (store_id, provider) once a connect, connecting or
    error happened: status of the latest status event, last sync time (set by
    connect and sync, cleared by error, kept by connecting and disconnect),
    latest error detail, domain and ad account.  One aggregation per pair
    replays the event order without gathering the pair's events."""
    a = parsed_actions(actions, CONNECTION_EVENTS).select(
        "store_id", F.col("p.provider").alias("provider"), "action", "at", "action_id", "p"
    ).filter(F.col("store_id").isNotNull() & F.col("provider").isNotNull())
    act = F.col("action")
    status = F.when(act == "connect", "connected").when(act == "connecting", "connecting").when(
        act == "error", "error"
    ).when(act == "disconnect", "disconnected")
    opens = act.isin("connect", "connecting", "error")
    stamps = act.isin("connect", "sync", "error")
    g = a.groupBy("store_id", "provider").agg(
        F.count_if(opens).alias("_opened"),
        F.min(F.when(opens, F.struct("at", "action_id"))).alias("_first_open"),
        F.max(F.when(stamps, F.struct("at", "action_id", act.alias("kind")))).alias("_last_stamp"),
        _latest_where(act != "sync", status).alias("status"),
        _latest_where(act == "error", F.col("p.detail")).alias("detail"),
        _latest_where(F.col("p.shop_domain").isNotNull(), F.col("p.shop_domain")).alias("_domain"),
        _latest_where(F.col("p.ad_account_id").isNotNull(), F.col("p.ad_account_id")).alias("_account"),
    )
    # A sync before the pair's row exists changes nothing; after it, the
    # latest connect or sync sets the time and a later error clears it.
    stamp = F.col("_last_stamp")
    effective = F.struct(stamp.at, stamp.action_id) >= F.col("_first_open")
    last_synced = F.when(effective & (stamp.kind != "error"), stamp.at)
    return g.filter(F.col("_opened") > 0).select(
        "store_id",
        "provider",
        "status",
        last_synced.alias("last_synced_at"),
        "detail",
        normalise_domain(F.col("_domain")).alias("domain"),
        ad_account(F.col("_account")).alias("ad_account_id"),
    )


def feed_status(shops: DataFrame, connections: DataFrame) -> DataFrame:
    """Per shop: shop-feed and ad-feed status, sync times, public fields and
    whether nothing is connected."""
    c = connections.groupBy("store_id").agg(
        _pick_provider("shopify", "status").alias("shop_status"),
        _pick_provider("shopify", "last_synced_at").alias("shop_synced_at"),
        _pick_provider("shopify", "domain").alias("domain"),
        _pick_provider("facebook", "status").alias("ad_status"),
        _pick_provider("facebook", "last_synced_at").alias("ad_synced_at"),
        _pick_provider("facebook", "ad_account_id").alias("ad_account_id"),
    )
    out = shops.select("store_id").join(c, "store_id", "left")
    connected = F.coalesce(F.col("shop_status") == "connected", F.lit(False)) | F.coalesce(
        F.col("ad_status") == "connected", F.lit(False)
    )
    return out.withColumn("nothing_connected", ~connected)


def _pick_provider(provider: str, col: str) -> Column:
    """The column of the shop's row for ``provider`` (one row per pair)."""
    return F.max(F.when(F.col("provider") == provider, F.col(col)))
