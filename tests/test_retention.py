"""Retention, renewals, the subscription base and category paths, by hand or by counting day by day."""

from __future__ import annotations

import datetime as dt
import random

import golden
from mrrkit.operators import cleaning, kpis, marts, retention

D = dt.date
MONTHLY = "client_id long, month_date date, product_cat_desc string, mrr double"


def rows(df):
    return [tuple(r) for r in df.collect()]


def random_days(rng, n):
    return [D(2023, 1, 1) + dt.timedelta(rng.randrange(n)) for _ in range(2)]


def test_revenue_retention(spark):
    monthly = spark.createDataFrame(
        [
            (1, D(2023, 1, 1), "a", 10.0), (1, D(2023, 1, 1), None, 5.0), (1, D(2024, 1, 1), "a", 20.0),
            (2, D(2023, 1, 1), "a", 10.0), (2, D(2024, 1, 1), "b", 4.0),
            (3, D(2024, 1, 1), "a", 100.0), (4, D(2023, 2, 1), "a", 5.0), (5, D(2023, 1, 1), "a", 0.0),
        ],
        MONTHLY,
    )
    assert rows(retention.revenue_retention(monthly, "2024-03-01")) == [
        (D(2024, 1, 1), 2, 25.0, 24.0, 19.0, 96.0, 76.0),
        (D(2024, 2, 1), 1, 5.0, 0.0, 0.0, 0.0, 0.0),
    ]
    assert rows(retention.revenue_retention(monthly.limit(0), "2024-03-01")) == []


def test_renewals_equal_a_search_over_all_lines(spark):
    rng = random.Random(3)
    lines = [
        (rng.choice([None, *range(1, 90)]), *random_days(rng, 500), rng.choice([1, 1, 1, 0, None]), rng.choice([5.0, 5.0, None, -1.0]))
        for _ in range(300)
    ]
    lines += lines[:20] + [(99, D(2023, 1, 1), None, 1, 5.0)]
    for sub, days_late in ((101, 1), (102, 30), (103, 31), (104, 0)):
        expiry = D(2023, 6, 1)
        lines += [(sub, D(2023, 1, 1), expiry, 1, 5.0), (sub, expiry + dt.timedelta(days_late), D(2024, 6, 1), 1, 5.0)]
    staged = spark.createDataFrame(
        lines, "subscription_id long, orderdate date, expiredate date, flag_recurring long, productprice double"
    )
    counted = [x for x in lines if x[0] and x[2] and x[2] > x[1] and x[3] == 1 and not (x[4] or 0) < 0]
    want = set()
    for sub, expiry in {(x[0], x[2]) for x in counted}:
        gaps = [(x[1] - expiry).days for x in counted if x[0] == sub and x[2] > expiry and (x[1] - expiry).days <= 30]
        want.add((sub, expiry, bool(gaps), bool(gaps) and min(gaps) > 0))
    got = rows(retention.renewal_terms(staged))
    assert len(got) == len(want) and set(got) == want and any(late for *_, late in got)
    months = rows(retention.renewal_rate_by_month(staged, "2024-01-01"))
    decided = [t for t in want if t[1] < D(2023, 12, 2)]
    assert sum(m[1] for m in months) == len(decided) and sum(m[2] for m in months) == sum(t[2] for t in decided)


def test_subscription_base_equals_a_count_of_each_first_day(spark):
    rng = random.Random(5)
    subs = [(rng.randrange(40), *random_days(rng, 400)) for _ in range(120)]
    subs += [*subs[:5], (90, None, D(2023, 5, 5)), (91, D(2023, 1, 1), None), (92, D(2023, 2, 1), D(2023, 2, 1)), (93, D(2023, 1, 1), D(2030, 1, 1))]
    got = rows(
        retention.subscription_base_by_month(spark.createDataFrame(subs, "subscription_id long, start_date date, expire_date date"), "2024-06-01")
    )

    def running(day):
        return {s for s, start, end in subs if start and end and start <= day <= end}

    firsts = [D(2023 + m // 12, m % 12 + 1, 1) for m in range(19)]
    want = []
    for day, following in zip(firsts, firsts[1:]):
        now, then = running(day), running(following)
        want.append((day, len(now), len(then - now), len(now - then), len(then)))
    assert [r[:5] for r in got] == want
    assert all((r[5] is None) == (r[1] == 0) for r in got)


def test_cross_sell_paths(spark):
    monthly = spark.createDataFrame(
        [
            (1, D(2023, 1, 1), "a", 1.0), (1, D(2023, 4, 1), "b", 0.0), (1, D(2023, 2, 1), "a", 1.0),
            (2, D(2023, 1, 1), "a", 1.0), (2, D(2023, 1, 1), "b", 1.0), (2, D(2024, 1, 1), None, 1.0),
            (3, D(2022, 12, 1), "a", 1.0), (3, D(2023, 1, 1), "b", 1.0), (3, D(2023, 1, 1), "c", 1.0),
        ],
        MONTHLY,
    )
    assert rows(retention.cross_sell_paths(monthly)) == [("a", "b", 3, 2, 66.67, 2.0), ("a", "c", 3, 1, 33.33, 1.0)]


def _golden(spark):
    orders = cleaning.stage_orders(golden.orders(spark))
    subs = marts.subscription_dim(cleaning.stage_subscriptions(golden.subscriptions(spark), golden.AS_OF), golden.AS_OF)
    return orders, subs, marts.order_fact(orders, cleaning.clean_products(golden.products(spark)))


def test_churn_by_product_category(spark):
    _, subs, fact = _golden(spark)
    assert rows(retention.churn_by_product_category(subs, fact)) == [
        (D(2024, 2, 1), "Applications", 1, 1), (D(2024, 5, 1), None, 1, 1), (D(2024, 5, 1), "Domains", 1, 1),
    ]


def test_kpi_period_report(spark):
    orders, subs, fact = _golden(spark)
    monthly = marts.mrr_monthly(fact)
    before, quarter = kpis.kpi_period_report(monthly, subs, orders, "2024-01-01", "2024-03-01").collect()
    assert tuple(before) == (D(2023, 10, 1), D(2023, 12, 1), 0.0, 0.0, 0, None, 0, None, None)
    # Clients 1 (15 and 20), 2 (3.3333 and 0) and 4 (2 and 2); client 3 churned in February without MRR.
    assert tuple(quarter) == (D(2024, 1, 1), D(2024, 3, 1), 42.3333, 20.3333, 3, 14.11, 1, 33.33, 33.33)
    for month in kpis.monthly_kpi_board(monthly, subs, orders).collect():
        one = kpis.kpi_period_report(monthly, subs, orders, month.month_date, month.month_date).collect()[1]
        shared = ["total_mrr", "new_mrr", "active_clients", "arpu", "churned_clients", "churn_rate_pct"]
        assert [one[c] for c in shared] == [month[c] for c in shared]
