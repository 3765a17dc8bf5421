"""Stream jobs over small made-up landings written as files, one per delivery."""

from __future__ import annotations

import json

from tests.frames import D, pages, table, ts


def land(spark, folder, deliveries):
    """Write each delivery (a list of page dicts) as its own file, in order."""
    for rows in deliveries:
        pages(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def page(sync_id, feed, body, landed, fetched=None, store="s1", page_no=0):
    return dict(sync_id=sync_id, feed=feed, store_id=store, fetched_at=ts(fetched or landed), landed_at=ts(landed),
                page_no=page_no, body=json.dumps(body))


def insights(day_spend):
    return {"data": [{"date_start": d, "spend": s, "actions": [{"action_type": "purchase", "value": "2"}]}
                     for d, s in day_spend]}


def ended_calls(spark, pages_of_calls):
    """Ended sync calls with their numbers of pages."""
    return table(spark, "sync_calls", [dict(sync_id=i, pages=n) for i, n in pages_of_calls.items()])


def test_refund_stream_records_each_refund_once(spark, tmp_path):
    from profitloom.operators.refunds import issued_refunds, missed_refunds
    from profitloom.streaming import refunds

    def notice(delivery, refund, order, amounts, landed):
        body = {"id": refund, "order_id": order, "created_at": "2026-06-02T10:00:00+01:00",
                "transactions": [{"amount": a} for a in amounts]}
        return dict(delivery_id=delivery, store_id="s1", landed_at=ts(landed), body=json.dumps(body))

    deliveries = [
        [notice(1, "r1", "A", ["30", "10"], "2026-06-02T10:00:00Z"), notice(2, "r2", None, ["5"], "2026-06-02T10:00:00Z")],
        [notice(3, "r1", "A", ["30", "10"], "2026-06-03T10:00:00Z")],  # the same refund, delivered again
        [notice(4, "r3", "A", ["60", "junk", None], "2026-09-02T10:00:00Z"), notice(5, "r4", "B", [], "2026-09-02T10:00:00Z")],
    ]
    landing = str(tmp_path / "landing")
    for rows in deliveries:
        table(spark, "refund_events", rows).coalesce(1).write.mode("append").parquet(landing)
    none = issued_refunds(table(spark, "refund_events", []))
    store = refunds.stream_refund_events(spark, landing, str(tmp_path / "state"), str(tmp_path / "ckpt"), none)
    got = store.read("refunds", store.latest())
    assert sorted((r["refund_id"], r["amount"]) for r in got.collect()) == [("r1", D(40)), ("r2", D(5)), ("r3", D(60)), ("r4", D(0))]
    orders = table(spark, "shop_orders", [dict(order_id=o, store_id="s1", refunded_amount=D(40)) for o in "AB"])
    (missed,) = missed_refunds(orders, got).collect()
    assert (missed["order_id"], missed["issued"], missed["missing"], missed["refunds"]) == ("A", D(100), D(60), 2)
    assert missed["order_date"] is None and missed["last_refund_at"] == ts("2026-06-02T09:00:00Z")
