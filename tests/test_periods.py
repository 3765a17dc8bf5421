"""Request ranges, previous ranges, currencies and default shops."""

from __future__ import annotations

import datetime as dt

from profitloom.operators import periods
from tests.frames import D, day, table, ts


def _resolve(spark, rows):
    shops = table(spark, "shops", [
        dict(store_id="b", account_id="a1", name="n", currency="GBP", revenue_goal=D(0),
             created_at=ts("2025-01-01T00:00:00Z")),
        dict(store_id="a", account_id="a1", name="n", currency="GBP", revenue_goal=D(0),
             created_at=ts("2025-01-01T00:00:00Z")),
        dict(store_id="c", account_id="a1", name="n", currency="GBP", revenue_goal=D(0),
             created_at=ts("2025-02-01T00:00:00Z")),
    ])
    profiles = table(spark, "profiles", [
        dict(user_id="u1", account_id="a1", role="owner", created_at=ts("2025-01-01T00:00:00Z")),
        dict(user_id="u2", account_id="zz", role="owner", created_at=ts("2025-01-01T00:00:00Z")),
    ])
    reqs = table(spark, "report_requests", rows)
    out = periods.resolve_periods(reqs, periods.resolve_user_store(profiles, shops))
    return {r["request_id"]: r for r in out.collect()}


def req(i, period, at="2026-03-15T12:00:00Z", f=None, t=None, cur="GBP", user="u1", store=None):
    return dict(request_id=i, user_id=user, store_id=store, requested_at=ts(at), period=period, date_from=f,
                date_to=t, currency=cur)


def test_named_periods(spark):
    r = _resolve(spark, [req(1, "30d"), req(2, "last_month"), req(3, "this_month"), req(4, "today"),
                         req(5, "yesterday"), req(6, "7d")])
    assert (r[1]["date_from"], r[1]["date_to"], r[1]["days"]) == (day("2026-02-14"), day("2026-03-15"), 30)
    assert (r[1]["prev_from"], r[1]["prev_to"]) == (day("2026-01-15"), day("2026-02-13"))
    assert (r[2]["date_from"], r[2]["date_to"]) == (day("2026-02-01"), day("2026-02-28"))
    assert (r[2]["prev_from"], r[2]["prev_to"]) == (day("2026-01-04"), day("2026-01-31"))
    assert (r[3]["date_from"], r[3]["date_to"]) == (day("2026-03-01"), day("2026-03-15"))
    assert r[4]["date_from"] == r[4]["date_to"] == day("2026-03-15")
    assert r[5]["date_from"] == r[5]["date_to"] == day("2026-03-14")
    assert r[6]["date_from"] == day("2026-03-09")


def test_custom_bounds(spark):
    r = _resolve(spark, [
        req(1, "custom", f="2026-06-01", t="2026-06-10"),
        req(2, "custom", f="2026-06-10", t="2026-06-01"),
        req(3, "custom", f="", t=None),
        req(4, "custom", f="2026-02-30", t="junk"),
        req(5, " 30d"), req(6, None), req(7, "quarter"),
    ])
    assert (r[1]["prev_from"], r[1]["prev_to"]) == (day("2026-05-22"), day("2026-05-31"))
    assert (r[2]["date_from"], r[2]["date_to"]) == (day("2026-06-01"), day("2026-06-10"))
    assert r[3]["date_from"] == r[3]["date_to"] == day("2026-03-15")
    assert r[4]["date_from"] == r[4]["date_to"] == day("2026-03-15")
    assert all(r[i]["period"] == "30d" for i in (5, 6, 7))


def test_store_and_currency(spark):
    r = _resolve(spark, [req(1, "30d", cur="usd"), req(2, "30d", cur="BRL", store="x"), req(3, "30d", user="u2"),
                         req(4, "30d", cur=None)])
    assert r[1]["store_id"] == "a" and r[1]["currency"] == "GBP"
    assert r[2]["store_id"] == "x" and r[2]["currency"] == "BRL"
    assert r[3]["store_id"] is None
    assert r[4]["currency"] == "GBP"


def test_reversed_spine_gives_first_day(spark):
    p = spark.createDataFrame([(1, "s", dt.date(2026, 6, 3), dt.date(2026, 6, 1))],
                              "request_id bigint, store_id string, date_from date, date_to date")
    rows = periods.date_spine(p).collect()
    assert [(r["date"], r["day_no"]) for r in rows] == [(dt.date(2026, 6, 3), 1)]
