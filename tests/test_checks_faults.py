"""Every check must find the faults seeded into otherwise clean hand-worked data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import golden
from mrrkit.operators import checks, cleaning, marts
from mrrkit.sources.exports import PRODUCT_EXPORT


@pytest.fixture(scope="module")
def clean(spark):
    orders = cleaning.stage_orders(golden.orders(spark))
    products = cleaning.clean_products(golden.products(spark))
    customers = marts.customer_dim(cleaning.clean_customers(golden.customers(spark)))
    classified = cleaning.stage_subscriptions(golden.subscriptions(spark), golden.AS_OF)
    monthly = marts.mrr_monthly(marts.order_fact(orders, products))
    return dict(orders=orders, customers=customers, classified=classified, monthly=monthly)


def test_null_ordercode_is_reported(clean):
    faulty = clean["orders"].withColumn("ordercode", F.when(F.col("ordercode") == "B", None).otherwise(F.col("ordercode")))
    got = checks.check_not_null(faulty).collect()
    assert [(r.null_column, r.client_id) for r in got] == [("ordercode", 1)]
    assert checks.check_not_null(clean["orders"]).count() == 0


def test_row_null_in_two_columns_appears_twice(clean):
    faulty = clean["orders"].filter(F.col("ordercode") == "B").withColumn("ordercode", F.lit(None).cast("string")).withColumn(
        "client_id", F.lit(None).cast("long")
    )
    assert sorted(r.null_column for r in checks.check_not_null(faulty).collect()) == ["client_id", "ordercode"]


def test_repeated_customer_is_reported(clean):
    dim = clean["customers"]
    faulty = dim.unionByName(dim.filter(F.col("client_id") == 1))
    got = checks.check_unique({"dim_customers": (faulty, "client_id")}).collect()
    assert [(r.relation, r.key_value, r.occurrences) for r in got] == [("dim_customers", 1, 2)]


def test_unknown_status_class_is_reported(clean):
    faulty = clean["classified"].withColumn(
        "subscription_status_clean",
        F.when(F.col("subscription_id") == 10, "PAUSED").otherwise(F.col("subscription_status_clean")),
    )
    assert [r.subscription_id for r in checks.check_accepted_values(faulty).collect()] == [10]
    assert checks.check_accepted_values(clean["classified"]).count() == 0


def test_negative_mrr_is_reported(clean):
    faulty = clean["monthly"].withColumn("mrr", F.when(F.col("mrr") == 20.0, -1.0).otherwise(F.col("mrr")))
    assert checks.check_mrr_non_negative(faulty).count() == 1


def test_valid_placeholder_price_is_reported(clean):
    faulty = clean["orders"].withColumn(
        "is_revenue_valid", F.when(F.col("ordercode") == "H", True).otherwise(F.col("is_revenue_valid"))
    )
    assert checks.check_valid_price(faulty).count() == 1
    assert checks.check_valid_price(clean["orders"]).count() == 0


def test_missing_customer_is_reported_per_mrr_row(clean):
    faulty = clean["customers"].filter(F.col("client_id") != 2)
    assert [r.client_id for r in checks.check_clients_exist(clean["monthly"], faulty).collect()] == [2, 2, 2]
    assert checks.check_clients_exist(clean["monthly"], clean["customers"]).count() == 0


def test_reconcile_finds_changed_and_missing_keys(clean):
    fact = marts.order_fact(clean["orders"], cleaning.clean_products(golden.products(clean["orders"].sparkSession)))
    monthly = clean["monthly"]
    assert checks.reconcile_mrr(fact, monthly).count() == 0
    changed = monthly.withColumn("mrr", F.when(F.col("mrr") == 20.0, 21.0).otherwise(F.col("mrr")))
    dropped = changed.filter(F.col("product_cat_desc").isNotNull())
    got = sorted((r.expected_mrr, r.stored_mrr) for r in checks.reconcile_mrr(fact, dropped).collect())
    assert got == [(8.0, None), (20.0, 21.0)]


def test_hierarchy_conflict(spark):
    products = cleaning.clean_products(golden.products(spark))
    assert checks.hierarchy_conflicts(products).count() == 0
    # made-up extra catalogue row putting subgroup SG1 under a second group
    extra = spark.createDataFrame(
        [("5", "P-5", "x", "SG1", "G9", "Domains-0", "Domains")], PRODUCT_EXPORT
    )
    got = checks.hierarchy_conflicts(cleaning.clean_products(golden.products(spark).unionByName(extra))).collect()
    assert [(r.level, r.member, r.parents) for r in got] == [("product_subgroup_desc", "SG1", 2)]
