"""Action-log folds on small made-up logs (repeated deliveries included)."""

from __future__ import annotations

import json

from profitloom.operators import actions
from tests.frames import D, day, table, ts


def act(i, action, payload, store="s1", user="u1", at=None):
    return dict(action_id=i, at=ts(at or f"2026-06-01T00:00:{i:02d}Z"), user_id=user, store_id=store,
                action=action, payload=json.dumps(payload))


def test_cost_edits_last_action_wins(spark):
    variants = table(spark, "variants", [
        dict(variant_id=v, product_id=p, store_id="s1", price=D(1), cost=D(1), cost_source="shopify",
             updated_at=ts("2026-01-01T00:00:00Z")) for v, p in (("v1", "p1"), ("v2", "p1"), ("v3", "p2"))
    ] + [dict(variant_id="v9", product_id="p1", store_id="s2", price=D(1), cost=D(1), cost_source="none",
              updated_at=ts("2026-01-01T00:00:00Z"))])
    log = table(spark, "app_actions", [
        act(1, "set_product_cost", {"product_id": "p1", "cost": "12,50"}),
        act(2, "apply_cost_all", {"cost": "4"}),
        act(3, "set_product_cost", {"product_id": "p1", "cost": "-2"}),
        act(3, "set_product_cost", {"product_id": "p1", "cost": "-2"}),
        act(4, "set_product_cost", {"product_id": "", "cost": "8"}),
    ])
    out = {r["variant_id"]: r for r in actions.apply_cost_edits(variants, log).collect()}
    assert out["v1"]["cost"] == D(-2) and out["v1"]["cost_source"] == "manual"
    assert out["v3"]["cost"] == D(4) and out["v3"]["updated_at"] == ts("2026-06-01T00:00:02Z")
    assert out["v9"]["cost"] == D(1) and out["v9"]["cost_source"] == "none"


def test_settings_form_and_api(spark):
    stored = table(spark, "shop_settings", [dict(store_id="s3", monthly_operational=D(1), shipping_mode="flat",
                                                 shipping_value=D(1), gateway_fee_percent_fallback=D("0.01"),
                                                 updated_at=ts("2026-01-01T00:00:00Z"))])
    log = table(spark, "app_actions", [
        act(1, "save_settings", {"channel": "form", "monthly_operational": " 1.5e3 ", "shipping_mode": "",
                                 "shipping_value": "bad", "gateway_fee": "2.9", "revenue_goal": "100"}),
        act(2, "save_settings", {"channel": "api", "monthly_operational": "10", "shipping_mode": "Flat",
                                 "shipping_value": "0.05", "gateway_fee": "0", "revenue_goal": "x"}, store="s2"),
        act(3, "save_settings", {"channel": "form", "gateway_fee": "", "shipping_mode": "percent "}, store="s4"),
    ])
    out = {r["store_id"]: r for r in actions.update_cost_settings(stored, log).collect()}
    assert out["s1"]["monthly_operational"] == D(1500) and out["s1"]["shipping_mode"] == "none"
    assert out["s1"]["gateway_fee_percent_fallback"] == D("0.029") and out["s1"]["shipping_value"] == 0
    assert out["s2"]["shipping_mode"] == "none" and out["s2"]["gateway_fee_percent_fallback"] == D("0.029")
    assert out["s4"]["shipping_mode"] == "percent " and out["s4"]["gateway_fee_percent_fallback"] == 0
    assert out["s3"]["monthly_operational"] == D(1)
    shops = table(spark, "shops", [dict(store_id=s, account_id="a", name="n", currency="GBP", revenue_goal=D(7),
                                        created_at=ts("2026-01-01T00:00:00Z")) for s in ("s1", "s2", "s5")])
    goals = {r["store_id"]: r["revenue_goal"] for r in actions.update_revenue_goals(shops, log).collect()}
    assert goals == {"s1": D(100), "s2": D(0), "s5": D(7)}


def test_adjustments_add_delete_and_replay(spark):
    stored = table(spark, "adjustments", [
        dict(adjustment_id=5, store_id="s1", date=day("2026-06-01"), label="a", amount=D(3),
             created_at=ts("2026-06-01T00:00:00Z")),
        dict(adjustment_id=6, store_id="s1", date=day("2026-06-01"), label="b", amount=D(3),
             created_at=ts("2026-06-01T00:00:00Z")),
    ])
    log = table(spark, "app_actions", [
        act(1, "add_adjustment", {"date": " 2026-06-03 ", "label": "  Box ", "amount": "\t-12.5\n"}),
        act(2, "add_adjustment", {"date": "2026-06-03", "label": "zero", "amount": "0"}),
        act(3, "add_adjustment", {"date": "03/06/2026", "label": "bad", "amount": "4"}),
        act(4, "delete_adjustment", {"adjustment_id": "5"}),
        act(5, "delete_adjustment", {"adjustment_id": "6"}, store="other"),
        act(6, "delete_adjustment", {"adjustment_id": "abc"}),
    ])
    out = actions.apply_adjustment_actions(stored, log)
    rows = {r["label"]: r for r in out.collect()}
    assert set(rows) == {"b", "Box"} and rows["Box"]["amount"] == D("-12.50")
    again = actions.apply_adjustment_actions(out, log)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))


def test_tenants_and_connections(spark):
    profiles = table(spark, "profiles", [dict(user_id="old", account_id="a", role="owner",
                                              created_at=ts("2026-01-01T00:00:00Z"))])
    log = table(spark, "app_actions", [
        act(1, "signup", {"email": "ann@x.example", "raw_user_meta_data": json.dumps({"workspace_name": "  Ann Co "})},
            store=None, user="u1"),
        act(2, "signup", {"email": "bob@x.example", "raw_user_meta_data": json.dumps({"workspace_name": " "})},
            store=None, user="u2"),
        act(3, "signup", {"email": "nobody", "raw_user_meta_data": "{}"}, store=None, user="u3"),
        act(4, "signup", {"email": "old@x.example", "raw_user_meta_data": "{}"}, store=None, user="old"),
        act(5, "connect", {"provider": "shopify", "shop_domain": " https://admin.shopify.com/store/acme/ "}),
        act(6, "sync", {"provider": "shopify"}),
        act(7, "error", {"provider": "facebook", "detail": "token expired"}),
        act(8, "connecting", {"provider": "facebook", "ad_account_id": "123"}),
        act(9, "sync", {"provider": "facebook"}, store="s2"),
        act(10, "sync", {"provider": "shopify"}, store="s3"),
        act(11, "connecting", {"provider": "shopify", "shop_domain": "beta"}, store="s3"),
    ])
    t = {r["user_id"]: r for r in actions.provision_tenants(log, profiles).collect()}
    assert {u: r["workspace"] for u, r in t.items()} == {"u1": "Ann Co", "u2": "bob", "u3": "nobody"}
    assert len({r["store_id"] for r in t.values()}) == 3
    again = {r["user_id"]: r["store_id"] for r in actions.provision_tenants(log, profiles).collect()}
    assert again == {u: r["store_id"] for u, r in t.items()}
    c = {(r["store_id"], r["provider"]): r for r in actions.feed_connections(log).collect()}
    assert set(c) == {("s1", "shopify"), ("s1", "facebook"), ("s3", "shopify")}
    assert c[("s3", "shopify")]["last_synced_at"] is None and c[("s3", "shopify")]["domain"] == "beta.myshopify.com"
    shop = c[("s1", "shopify")]
    assert shop["status"] == "connected" and shop["domain"] == "acme.myshopify.com"
    assert shop["last_synced_at"] == ts("2026-06-01T00:00:06Z")
    fb = c[("s1", "facebook")]
    assert fb["status"] == "connecting" and fb["last_synced_at"] is None and fb["ad_account_id"] == "act_123"
    assert fb["detail"] == "token expired"


def test_provisioned_tables_and_rerun(spark):
    profiles = table(spark, "profiles", [])
    log = table(spark, "app_actions", [
        act(1, "signup", {"email": "cy@x.example", "raw_user_meta_data": "{}"}, store=None, user="u9"),
    ])
    tenants = actions.provision_tenants(log, profiles)
    out = actions.provisioned_tables(tenants)
    assert {k: v.count() for k, v in out.items()} == {"accounts": 1, "profiles": 1, "shops": 1, "shop_settings": 1}
    s = out["shop_settings"].first()
    assert s["shipping_mode"] == "none" and s["gateway_fee_percent_fallback"] == D("0.029")
    assert out["shops"].first()["name"] == "cy"
    # a rerun after the new profiles are stored provisions nothing
    assert actions.provision_tenants(log, profiles.unionByName(out["profiles"])).count() == 0


def test_batch_runs_write_new_snapshots(spark, sf001, tmp_path):
    from profitloom.plans import batch

    out = batch.run_action_log(spark, sf001, str(tmp_path / "actions"))
    assert out["variants"].filter("cost_source = 'manual'").count() > 0
    synced = batch.run_sync(spark, sf001, str(tmp_path / "sync"))
    assert synced["order_lines"].select("line_id").distinct().count() == synced["order_lines"].count()
    typed = batch.run_typed_load(spark, sf001, str(tmp_path / "typed"))
    assert typed.count() > 0


def test_shop_domains_from_every_kind_of_text(spark):
    from pyspark.sql import functions as F

    from profitloom.operators.actions import normalise_domain

    texts = {"acme": "acme.myshopify.com", "http://acme.myshopify.com/": "acme.myshopify.com", "": "",
             "https://admin.shopify.com/store/acme": "acme.myshopify.com",
             "https://admin.shopify.com/store/acme/settings/apps": "acme.myshopify.com"}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", normalise_domain(F.col("t"))).collect()
    assert {t: d for t, d in rows} == texts
