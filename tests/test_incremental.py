"""Incremental refresh and late-line recovery must equal a full rebuild."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from mrrkit.operators import cleaning, marts
from mrrkit.plans import build, incremental
from mrrkit.sources.exports import ORDER_EXPORT, Exports


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _files(path, month):
    return {(f, os.path.getmtime(f)) for f in glob.glob(f"{path}/month_date={month}/*.parquet")}


def test_refresh_equals_rebuild_and_leaves_other_months(spark, sf001, scratch):
    x = Exports(spark, sf001)
    products = cleaning.clean_products(x.products)
    orders = x.orders
    cutoff = F.lit("2024-07-01 00:00:00").cast("timestamp")
    path = f"{scratch}/mrr"
    incremental.store_monthly(incremental.monthly_from_raw(orders.filter(F.col("loaded_at") < cutoff), products), path)
    untouched = _files(path, "2016-03-01")
    assert untouched
    new = orders.filter(F.col("loaded_at") >= cutoff)
    incremental.refresh_mrr_months(orders, new, products, path)
    full = incremental.monthly_from_raw(orders, products)
    assert _same(incremental.read_monthly(spark, path), full)
    assert _files(path, "2016-03-01") == untouched
    incremental.refresh_mrr_months(orders, new, products, path)
    assert _same(incremental.read_monthly(spark, path), full)


def test_recovery_fixes_only_changed_months(spark, sf001, scratch):
    x = Exports(spark, sf001)
    products = cleaning.clean_products(x.products)
    orders = x.orders
    path = f"{scratch}/mrr"
    lossy = orders.filter(~((F.col("orderdate") >= "2023-05-01") & (F.col("orderdate") < "2023-06-01") & (F.col("quantity") == 1)))
    incremental.store_monthly(incremental.monthly_from_raw(lossy, products), path)
    untouched = _files(path, "2019-01-01")
    incremental.recover_late_orders(orders, products, path)
    assert _same(incremental.read_monthly(spark, path), incremental.monthly_from_raw(orders, products))
    assert _files(path, "2019-01-01") == untouched


def test_touched_month_with_empty_result_is_cleared(spark, sf001, scratch):
    x = Exports(spark, sf001)
    products = cleaning.clean_products(x.products)
    orders = x.orders
    path = f"{scratch}/mrr"
    incremental.store_monthly(incremental.monthly_from_raw(orders, products), path)
    in_month = (F.col("orderdate") >= "2022-03-01") & (F.col("orderdate") < "2022-04-01")
    # a corrected export in which March 2022 keeps only lines that earn nothing
    corrected = orders.filter(~in_month).unionByName(orders.filter(in_month).withColumn("quantity", F.lit(0).cast("long")))
    untouched = _files(path, "2022-02-01")
    incremental.refresh_mrr_months(corrected, corrected.filter(in_month), products, path)
    stored = incremental.read_monthly(spark, path)
    assert stored.filter(F.col("month_date") == F.lit("2022-03-01").cast("date")).count() == 0
    assert _same(stored, incremental.monthly_from_raw(corrected, products))
    assert _files(path, "2022-02-01") == untouched


def test_refreshed_marts_equal_a_full_build(spark, data_root, scratch):
    folder, since = f"{data_root}/sf0.001", "2024-07-01T00:00:00Z"
    build.land_orders(Exports(spark, folder, loaded_before=since), f"{scratch}/marts")
    build.build_marts(Exports(spark, folder, loaded_before=since), f"{scratch}/marts")
    months = f"{scratch}/marts/fct_mrr_monthly"
    untouched = _files(months, "2016-03-01")
    report = build.refresh_marts(Exports(spark, folder), since, f"{scratch}/marts").collect()
    assert untouched and _files(months, "2016-03-01") == untouched
    assert {r.refreshed for r in report if str(r.month_date) in ("2016-03-01", "2024-12-01")} == {False, True}
    build.build_marts(Exports(spark, folder), f"{scratch}/full")
    full = build.read_marts(spark, f"{scratch}/full")
    for name, mart in build.read_marts(spark, f"{scratch}/marts").items():
        assert _same(mart, full[name]), name
    assert sum(r.order_lines for r in report) == full["fct_orders"].count()
    assert build.refresh_marts(Exports(spark, folder), since, f"{scratch}/marts").collect() == report


def test_refreshed_order_lines_are_stored_once_and_emptied_months_cleared(spark, scratch, monkeypatch):
    # Made-up order lines: one in each of three months.
    days = ("2024-01-05", "2024-02-05", "2024-03-05")
    line = (None, "2025-01-01", "7", 1, 1, 12.0, "EUR", "12", 1, None)
    raw = spark.createDataFrame([(1, day, line[0], day, *line[1:]) for day in days], ORDER_EXPORT)
    typed = cleaning.clean_orders(raw)
    products = spark.createDataFrame([(1, "Hosting", "Web")], "product_id long, product_cat_desc string, product_subcat_desc string")
    fact, monthly = f"{scratch}/fact", f"{scratch}/monthly"
    incremental.store_fact(marts.order_fact(cleaning.flag_revenue_valid(typed), products), fact)
    incremental.store_monthly(marts.mrr_monthly(incremental.read_fact(spark, fact)), monthly)

    copies, materialize = [], incremental.materialize
    monkeypatch.setattr(incremental, "materialize", lambda df, label: copies.append(label) or materialize(df, label))
    months = spark.sql("SELECT DATE'2024-01-01' AS month_date UNION ALL SELECT DATE'2024-02-01'")
    incremental.refresh_facts(typed.filter("orderdate < '2024-02-01'"), months, products, fact, monthly)

    assert copies == ["monthly"]
    assert sorted(str(r.order_month) for r in incremental.read_fact(spark, fact).collect()) == ["2024-01-01", "2024-03-01"]
    assert sorted(str(r.month_date) for r in incremental.read_monthly(spark, monthly).collect()) == ["2024-01-01", "2024-03-01"]
