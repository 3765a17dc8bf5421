"""Display formatting, export round trips and the cascading purge."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from profitloom.functions import formatting as fmt
from profitloom.operators import governance, listings
from profitloom.plans import actions, batch, catalog, dashboard
from profitloom.sources.tables import TableSet
from tests.frames import day, table


def _texts(spark, rows, expr):
    df = spark.createDataFrame(rows, "x double, cur string")
    return [r[0] for r in df.select(expr).collect()]


def test_money_text_per_locale(spark):
    got = _texts(
        spark,
        [(1234.5, "GBP"), (1.0, "GBP"), (10.0, "BRL"), (1234.5, "EUR"), (-1234.5, "USD"), (0.005, "GBP")],
        fmt.money_text(F.col("x"), F.col("cur")),
    )
    assert got[0] == "£1,234.50" and "£" in got[1]
    assert got[2] == "R$\u00a010,00" and got[3] == "1.234,50\u00a0€" and got[4] == "-$1,234.50"
    assert got[5] == "£0.01"


def test_percent_multiple_and_delta_text(spark):
    df = spark.createDataFrame([(0.1, 0.0, 1.2345, -0.5)], "d double, z double, m double, n double")
    r = df.select(
        fmt.delta_text("d"), fmt.delta_text("z"), fmt.multiple_text("m"), fmt.multiple_text("z"),
        fmt.percent_text("n"), fmt.delta_text("n"),
    ).first()
    assert list(r) == ["+10%", "0%", "1.23", fmt.DASH, "-50.0%", "-50%"]


def test_dashboard_report_covers_every_request_and_metric(spark, sf001):
    report = dashboard.dashboard_report(spark, sf001)
    deltas = dashboard.dashboard_deltas(spark, sf001)
    assert report.count() == deltas.count()
    assert report.filter(F.col("value_text").isNull() | F.col("delta_text").isNull()).count() == 0


def test_items_are_nested_in_line_order(spark):
    orders = table(spark, "shop_orders", [dict(order_id="1", store_id="s"), dict(order_id="2", store_id="s")])
    lines = table(spark, "order_lines", [dict(line_id=n, order_id="1", store_id="s", quantity=n * 10) for n in (3, 1, 2)])
    got = {r["order_id"]: [(i["line_id"], i["quantity"]) for i in r["items"]]
           for r in listings.nest_order_items(orders, lines).collect()}
    assert got == {"1": [(1, 10), (2, 20), (3, 30)], "2": []}


def test_products_bundle_round_trips_to_the_listing(spark, sf001):
    t = TableSet(spark, sf001)
    listing = listings.product_cost_listing(listings.product_stats(t.products, t.variants, t.order_lines))
    bundle = catalog.products_bundle(spark, sf001)
    assert bundle.count() == t.shops.count()
    schema = "array<struct<rank:int, product_id:string, units_sold:bigint>>"
    back = bundle.select("store_id", F.explode(F.from_json("products_json", schema)).alias("p")).select(
        "store_id", "p.rank", "p.product_id", "p.units_sold"
    )
    want = listing.select("store_id", "rank", "product_id", "units_sold")
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_purge_of_a_shop_an_order_and_a_product(spark):
    rows = {
        "profiles": [dict(user_id="u", account_id="a")],
        "shops": [dict(store_id=s, account_id="a") for s in "pq"],
        "shop_settings": [dict(store_id=s) for s in "pq"],
        "shop_orders": [dict(order_id=o, store_id=s) for o, s in ("1p", "2q", "3q")],
        "order_lines": [dict(line_id=int(o), order_id=o, store_id=s) for o, s in ("1p", "2q", "3q")],
        "products": [dict(product_id=p, store_id=s) for p, s in ("wp", "xq", "yq")],
        "variants": [dict(variant_id="v" + p, product_id=p, store_id=s) for p, s in ("wp", "xq", "yq")],
        "ad_days": [dict(store_id=s, date=day("2026-06-01")) for s in "pq"],
        "adjustments": [dict(adjustment_id=n, store_id=s) for n, s in enumerate("pq")],
    }
    after = governance.purge_cascade(
        {name: table(spark, name, own) for name, own in rows.items()},
        {"shops": spark.createDataFrame([("p",)], "store_id string"), "orders": spark.createDataFrame([("2",)], "order_id string"),
         "products": spark.createDataFrame([("x",)], "product_id string")},
    )
    left = {"profiles": ("user_id", ["u"]), "shops": ("store_id", ["q"]), "shop_settings": ("store_id", ["q"]),
            "shop_orders": ("order_id", ["3"]), "order_lines": ("line_id", [3]), "products": ("product_id", ["y"]),
            "variants": ("variant_id", ["vy"]), "ad_days": ("store_id", ["q"]), "adjustments": ("adjustment_id", [1])}
    assert {name: (key, [r[key] for r in after[name].collect()]) for name, (key, _) in left.items()} == left


def test_purged_tables_are_written(spark, sf001, tmp_path):
    written = batch.run_purge(spark, sf001, str(tmp_path / "purged"))
    want = {r["table_name"]: r["rows_after"] for r in actions.purge_cascade(spark, sf001).collect()}
    assert {name: df.count() for name, df in written.items()} == want


def test_purge_removes_everything_under_abandoned_accounts(spark, sf001):
    t = TableSet(spark, sf001)
    tables = {n: t[n] for n in actions.STORED}
    gone = actions.abandoned_accounts(t)
    after = governance.purge_cascade(tables, {"accounts": gone})
    gone_shops = t.shops.join(gone, "account_id", "left_semi").select("store_id")
    for name in ("shop_settings", "shop_orders", "order_lines", "products", "variants", "ad_days", "adjustments"):
        assert after[name].join(gone_shops, "store_id", "left_semi").count() == 0, name
        kept = tables[name].join(gone_shops, "store_id", "left_anti")
        if name not in ("order_lines", "variants"):
            assert after[name].exceptAll(kept).count() == 0 and kept.exceptAll(after[name]).count() == 0, name
    report = {r["table_name"]: r for r in actions.purge_cascade(spark, sf001).collect()}
    assert all(r["rows_before"] - r["rows_removed"] == r["rows_after"] for r in report.values())
