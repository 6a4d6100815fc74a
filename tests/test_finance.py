"""Unearned revenue, restated MRR and proposed subscriptions on order lines made up for the tests."""

from __future__ import annotations

import datetime as dt

from frames import compare_rows
from mrrkit.operators import cleaning, finance, linking
from mrrkit.sources.exports import ORDER_EXPORT, PRODUCT_EXPORT


def _line(day, price=12.0, term="12", subscription="7", expires=None, product=1, client=1, landed="2024-01-02", quantity=1):
    at = landed and dt.datetime.fromisoformat(landed).replace(tzinfo=dt.timezone.utc)
    return (client, "SO-1", None, day, expires, subscription, product, quantity, price, "EUR", term, 1, at)


def _orders(spark, *lines):
    return spark.createDataFrame(list(lines), ORDER_EXPORT)


def test_revenue_is_earned_over_the_term(spark):
    orders = _orders(
        spark,
        _line("2024-08-20", price=10.0, term="2.5"),
        _line("2024-11-30", price=100.0, term="3"),
        _line("2024-11-02", price=5.0, term=None),
        _line("2025-01-01", price=99.0),
        _line("2024-07-01", price=0.01),
    )
    got = finance.deferred_revenue(cleaning.stage_orders(orders), "2025-01-01").collect()
    want = [
        (dt.date(2024, 8, 1), 0.0, 10.0, 4.0, 6.0, 6.0),
        (dt.date(2024, 9, 1), 6.0, 0.0, 4.0, 2.0, 2.0),
        (dt.date(2024, 10, 1), 2.0, 0.0, 2.0, 0.0, 0.0),
        (dt.date(2024, 11, 1), 0.0, 105.0, 38.3333, 66.6667, 66.6667),
        (dt.date(2024, 12, 1), 66.6667, 0.0, 33.3333, 33.3333, 33.3333),
    ]
    assert compare_rows([tuple(r) for r in got], want) is None, got


def test_only_a_year_of_a_long_term_is_due_within_a_year(spark):
    orders = _orders(spark, _line("2024-12-01", price=0.12, term="120", quantity=1000))
    row = finance.deferred_revenue(cleaning.stage_orders(orders), "2025-01-01").first()
    assert tuple(row)[1:] == (0.0, 120.0, 1.0, 119.0, 12.0)
    assert finance.deferred_revenue(cleaning.stage_orders(_orders(spark)), "2025-01-01").count() == 0


def test_mrr_counts_from_the_first_landing_of_a_line(spark):
    orders = _orders(
        spark,
        _line("2024-01-10", price=12.0, landed="2024-01-31T23:59:59"),
        _line("2024-01-10", price=12.0, landed="2024-06-01"),
        _line("2024-01-11", price=24.0, landed="2024-02-01"),
        _line("2024-01-12", price=36.0, landed="2026-01-01"),
        _line("2024-01-13", price=48.0, landed=None),
    )
    rows = finance.mrr_restatements(orders, cleaning.clean_products(spark.createDataFrame([], PRODUCT_EXPORT))).collect()
    by_age = {r.months_later: r for r in rows}
    assert sorted(by_age) == list(range(13)) and len(rows) == 13
    assert [by_age[n].known_mrr for n in (0, 1, 12)] == [1.0, 3.0, 3.0]
    assert by_age[0].report_date == dt.date(2024, 2, 1) and by_age[0].final_mrr == 10.0
    assert (by_age[0].known_pct, by_age[1].known_pct) == (10.0, 30.0)


def test_only_a_single_neighbour_is_proposed(spark):
    a, b, c = "2024-01-01", "2024-02-01", "2024-03-01"
    orders = _orders(
        spark,
        _line(a, subscription="7", expires=b),
        _line(b, subscription=None, expires=c),  # follows 7
        _line(b, subscription="NULL", expires=None, price=5.0),  # follows 7 too
        _line(a, subscription="8", expires=b, product=2),
        _line(c, subscription="9", expires=None, product=2),
        _line(b, subscription=None, expires=c, product=2),  # between 8 and 9
        _line(b, subscription=None, expires=c, product=3),  # nothing adjoins
        _line(b, subscription=None, expires=c, product=None),
        _line(b, subscription=None, expires=c, client=2),
    )
    lines = cleaning.dedup_orders(cleaning.clean_orders(orders))
    got = linking.link_orders_to_subscriptions(lines).collect()
    found = sorted((r.client_id, r.product_id or "", r.productprice, r.candidates, r.proposed_subscription_id) for r in got)
    assert found == [
        (1, "", 12.0, 0, None), (1, "1", 5.0, 1, 7), (1, "1", 12.0, 1, 7),
        (1, "2", 12.0, 2, None), (1, "3", 12.0, 0, None), (2, "1", 12.0, 0, None),
    ]
