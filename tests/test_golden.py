"""The hand-worked example: every operator against results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

import golden
from mrrkit.operators import checks, cleaning, kpis, marts, recognition

D = dt.date


@pytest.fixture(scope="module")
def built(spark):
    stg_orders = cleaning.stage_orders(golden.orders(spark))
    products = cleaning.clean_products(golden.products(spark))
    customers = marts.customer_dim(cleaning.clean_customers(golden.customers(spark)))
    classified = cleaning.stage_subscriptions(golden.subscriptions(spark), golden.AS_OF)
    subs = marts.subscription_dim(classified, golden.AS_OF)
    fact = marts.order_fact(stg_orders, products)
    monthly = marts.mrr_monthly(fact)
    return dict(orders=stg_orders, products=products, customers=customers, classified=classified, subs=subs, fact=fact, monthly=monthly)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_customers_are_cleaned(built):
    got = {r.client_id: (r.client_country, r.segment, r.is_migration_cohort, r.join_month) for r in built["customers"].collect()}
    assert got == {
        1: ("IT", "RET-E", False, D(2024, 1, 1)),
        2: ("UNKNOWN", "RET-N", False, D(2024, 1, 1)),
        3: ("UNKNOWN", "RES", False, None),
        4: ("IT", "OBP", True, D(2016, 10, 1)),
    }


def test_products_drop_missing_codes_and_strip_commas(built):
    assert rows(built["products"], "product_id", "product_cat_desc") == [(1, "Domains"), (2, "Applications")]


def test_subscription_classes_and_churn(built):
    got = {r.subscription_id: (r.subscription_status_clean, r.is_at_risk, r.is_churned) for r in built["subs"].collect()}
    assert got == {
        10: ("ACTIVE", None, False),
        11: ("EXPIRED_SILENT", False, False),
        12: ("SUSPENDED", True, True),
        13: ("CANCELLED", False, True),
        14: ("IN_TRANSITION", False, False),
        15: ("OTHER", False, False),
        16: ("OTHER", None, False),
        17: ("CANCELLED", False, False),
    }


def test_contributions(built):
    fact = built["fact"].collect()
    assert len(fact) == 13
    got = {(r.ordercode, r.subscription_id): r.mrr_contribution for r in fact}
    assert got == {
        ("A", 10): 10.0, ("A", 11): 5.0, ("B", None): 20.0, ("C", 10): 0.0, ("D", 10): 5.0,
        ("E", 12): 3.3333, ("F", 12): 0.0, ("G", 12): 8.0, ("H", 13): 0.0, ("I", 13): 0.0,
        ("J", 13): 0.0, ("K", 14): 2.0, ("L", 14): 2.0,
    }
    by_code = {(r.ordercode, r.subscription_id): r for r in fact}
    assert by_code[("F", 12)].is_revenue_valid is True
    assert by_code[("G", 12)].product_cat_desc is None


def test_monthly_mrr(built):
    got = rows(built["monthly"], "client_id", "month_date", "product_cat_desc", "mrr", "active_subscriptions", "distinct_products")
    want = [
        (1, D(2024, 1, 1), "Applications", 5.0, 1, 1),
        (1, D(2024, 1, 1), "Domains", 10.0, 1, 1),
        (1, D(2024, 2, 1), "Domains", 20.0, 0, 1),
        (1, D(2024, 4, 1), "Domains", 5.0, 1, 1),
        (2, D(2024, 1, 1), "Domains", 3.3333, 1, 1),
        (2, D(2024, 2, 1), "Domains", 0.0, 1, 1),
        (2, D(2024, 4, 1), None, 8.0, 1, 1),
        (4, D(2024, 1, 1), "Domains", 2.0, 1, 1),
        (4, D(2024, 2, 1), "Domains", 2.0, 1, 1),
    ]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_waterfall(built):
    got = rows(marts.mrr_waterfall(marts.mrr_movements(built["monthly"])), "month_date", "mrr_movement_type", "clients", "total_mrr", "mrr_change")
    assert got == [
        (D(2024, 1, 1), "new", 3, 20.3333, 20.3333),
        (D(2024, 2, 1), "churn", 1, 0.0, -3.3333),
        (D(2024, 2, 1), "expansion", 1, 20.0, 5.0),
        (D(2024, 2, 1), "flat", 1, 2.0, 0.0),
        (D(2024, 4, 1), "contraction", 1, 5.0, -15.0),
        (D(2024, 4, 1), "expansion", 1, 8.0, 8.0),
    ]


def test_kpis_one_to_three(built):
    m = built["monthly"]
    assert rows(kpis.total_mrr(m), "month_date", "total_mrr") == [(D(2024, 1, 1), 20.3333), (D(2024, 2, 1), 22.0), (D(2024, 4, 1), 13.0)]
    assert rows(kpis.mrr_growth(m), "month_date", "mrr_growth_pct") == [(D(2024, 1, 1), None), (D(2024, 2, 1), 8.2), (D(2024, 4, 1), -40.91)]
    assert rows(kpis.new_mrr(m), "month_date", "new_mrr") == [(D(2024, 1, 1), 20.3333)]


def test_active_base(built):
    r = kpis.active_base(built["subs"], built["orders"]).collect()[0]
    assert (r.active_subscriptions, r.active_clients) == (1, 1)


def test_arpu_and_churn(built):
    m = built["monthly"]
    assert rows(kpis.arpu(m), "month_date", "arpu") == [(D(2024, 1, 1), 6.78), (D(2024, 2, 1), 7.33), (D(2024, 4, 1), 6.5)]
    assert rows(kpis.churned_subscriptions(built["subs"]), "churn_month", "churned_subscriptions") == [(D(2024, 2, 1), 1), (D(2024, 5, 1), 1)]
    got = rows(kpis.customer_churn_rate(m, built["subs"], built["orders"]), "month_date", "active_clients", "churned_clients", "churn_rate_pct")
    assert got == [(D(2024, 1, 1), 3, 0, 0.0), (D(2024, 2, 1), 3, 1, 33.33), (D(2024, 4, 1), 2, 0, 0.0)]


def test_cross_sell_cohorts_and_ltv(built):
    m = built["monthly"]
    r = kpis.cross_sell_rate(m).collect()[0]
    assert (r.total_clients, r.cross_sell_clients, r.cross_sell_rate_pct) == (3, 1, 33.33)
    got = rows(kpis.cohort_retention(built["customers"], m), "cohort_month", "cohort_size", "retained_m3", "retained_m6", "retained_m12")
    assert got == [(D(2016, 10, 1), 0, 0, 0, 0), (D(2024, 1, 1), 2, 2, 0, 0)]
    r = kpis.customer_ltv(m).collect()[0]
    assert (r.avg_lifespan_months, r.avg_total_revenue, r.avg_monthly_arpu, r.simplified_ltv) == (3.3, 18.44, 5.53, 18.44)


def test_all_rules_pass(built):
    rel = {
        "stg_orders": built["orders"],
        "stg_customers": cleaning.clean_customers(golden.customers(built["orders"].sparkSession)),
        "stg_products": built["products"],
        "stg_subscriptions": built["classified"],
        "fct_orders": built["fact"],
        "fct_mrr_monthly": built["monthly"],
        "fct_mrr_waterfall": marts.mrr_waterfall(marts.mrr_movements(built["monthly"])),
        "dim_customers": built["customers"],
        "dim_products": marts.product_dim(built["products"]),
        "dim_subscriptions": built["subs"],
    }
    report = checks.quality_report(rel).collect()
    assert len(report) == 26
    assert all(r.passed for r in report), [r for r in report if not r.passed]


def test_calendar_waterfall_reconciles(built):
    m = built["monthly"]
    wf = recognition.calendar_waterfall(m, "2024-06-01")
    got = {(r.month_date, r.mrr_movement_type): (r.clients, r.total_mrr, r.mrr_change) for r in wf.collect()}
    assert got[(D(2024, 3, 1), "churn")] == (2, 0.0, -22.0)
    assert got[(D(2024, 3, 1), "flat")] == (1, 0.0, 0.0)
    assert got[(D(2024, 4, 1), "reactivation")] == (2, 13.0, 13.0)
    assert got[(D(2024, 5, 1), "churn")] == (2, 0.0, -13.0)
    totals = {r.month_date: r.total_mrr for r in kpis.total_mrr(m).collect()}
    change = {}
    for (month, _), (_, _, c) in got.items():
        change[month] = change.get(month, 0.0) + c
    months = sorted(change)
    for month in months:
        prev = dt.date(month.year - (month.month == 1), (month.month - 2) % 12 + 1, 1)
        assert change[month] == pytest.approx(totals.get(month, 0.0) - totals.get(prev, 0.0))
