"""Profit per product, and the whole sync with the days that it restates."""

from __future__ import annotations

import pytest

from profitloom.plans import batch, history
from profitloom.sources.tables import TableSet
from tests.compare import _close
from tests.frames import D, table


def test_products_add_up_to_their_shop(spark, sf001):
    figures = ("revenue", "cogs", "gateway_fees", "shipping", "tax", "units")
    sums = {}
    for r in history.product_profit(spark, sf001).collect():
        month = sums.setdefault((r["store_id"], r["month"]), dict.fromkeys(figures, 0))
        for f in figures:
            month[f] += r[f]
    for r in history.monthly_sales_totals(spark, sf001).collect():
        got = sums.get((r["store_id"], r["month"]), dict.fromkeys(figures, 0))
        assert all(_close(float(got[f]), float(r[f]), 1e-6) for f in figures), r


def test_a_second_full_sync_restates_nothing(spark, data_dir, tmp_path):
    root, first, second = str(data_dir / "sf0.001"), str(tmp_path / "first"), str(tmp_path / "second")
    restated = batch.full_sync(spark, root, first).collect()
    assert restated
    for r in restated:
        assert max(abs(r["revenue_after"] - r["revenue_before"]), abs(r["costs_after"] - r["costs_before"])) >= 0.005
        assert r["profit_after"] == pytest.approx(r["revenue_after"] - r["costs_after"])
    unchanged = TableSet(spark, root)
    for name in ("shops", "shop_settings", "adjustments", "feed_pages"):
        unchanged[name].write.parquet(f"{first}/{name}.parquet")
    assert batch.full_sync(spark, first, second).count() == 0


def test_lines_stored_twice_are_found_and_mended(spark):
    """Order A was stored twice; B really holds an item twice; C has one line once and one twice."""
    from profitloom.operators import doubles

    def line(i, order, price, cost, title=None, quantity=1):
        return dict(line_id=i, order_id=order, store_id="s", title=title, quantity=quantity, unit_price=D(price), unit_cost=D(cost))

    lines = table(spark, "order_lines", [
        line(1, "A", 10, 4, quantity=2), line(2, "A", 5, 1, "t"), line(3, "A", 10, 4, quantity=2), line(4, "A", 5, 1, "t"),
        line(5, "B", 10, 4), line(6, "B", 10, 4), line(7, "C", 10, 4), line(8, "C", 5, 1), line(9, "C", 5, 1), line(10, "gone", 1, 1),
        line(11, "gone", 1, 1)])
    orders = table(spark, "shop_orders", [
        dict(order_id=o, store_id="s", subtotal=D(total), total_discounts=D(2)) for o, total in (("A", 23), ("B", 18), ("C", 13))])
    doubled = doubles.doubled_orders(orders, lines)
    assert [tuple(r) for r in doubled.collect()] == [("A", "s", None, 4, 2, 3, D("9.00"))]
    assert sorted(r["line_id"] for r in doubles.without_surplus(lines, doubled).collect()) == [1, 2, 5, 6, 7, 8, 9, 10, 11]
