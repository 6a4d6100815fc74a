"""The MRR forecast against spread MRR of the exports, and by hand on made-up lines."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mrrkit.operators import forecast, recognition
from mrrkit.plans import from_exports as fx

THROUGH = "2025-12-01"


def _by_key(monthly, column="mrr"):
    sums = monthly.groupBy("product_cat_desc", "month_date").agg(F.sum(column).alias("v")).collect()
    return {(r.product_cat_desc, r.month_date): r.v for r in sums}


def test_contracted_and_actual_are_spread_mrr(spark, sf001):
    fact = fx.order_fact(spark, sf001)
    rows = fx.forecast_mrr(spark, sf001).collect()
    actual = _by_key(recognition.mrr_spread(fact, THROUGH))
    until_2024 = _by_key(recognition.mrr_spread(fact.filter("orderdate < '2024-01-01'"), THROUGH))
    known = {category for category, month in actual if month < dt.date(2024, 1, 1)}
    months = [dt.date(year, month, 1) for year in (2024, 2025) for month in range(1, 13)]
    assert sorted((str(r.product_cat_desc), r.month_date) for r in rows) == sorted((str(c), m) for c in known for m in months)
    for r in rows:
        key = (r.product_cat_desc, r.month_date)
        past = r.month_date.year == 2024
        assert r.contracted_mrr == pytest.approx((until_2024 if past else actual).get(key, 0.0), abs=1e-6)
        assert r.actual_mrr == (pytest.approx(actual.get(key, 0.0), abs=1e-6) if past else None)
        assert r.forecast_mrr >= r.contracted_mrr


def test_last_years_forecast_beats_an_unchanged_total(spark, sf001):
    rows = fx.forecast_mrr(spark, sf001).filter("actual_mrr IS NOT NULL")
    totals = rows.groupBy("month_date").agg(F.sum("forecast_mrr").alias("f"), F.sum("actual_mrr").alias("a")).collect()
    december = recognition.mrr_spread(fx.order_fact(spark, sf001), THROUGH).filter("month_date = '2023-12-01'")
    flat = december.agg(F.sum("mrr")).first()[0]
    assert sum(abs(r.f - r.a) for r in totals) <= sum(abs(flat - r.a) for r in totals)


def test_new_business_grows_as_it_did(spark):
    # Made-up monthly contracts: 10 in May 2022, 15 in May 2023 and 40 in May 2024; one long contract from 2021.
    sold = [("2022-05-03", 10.0, 1.0), ("2023-05-03", 15.0, 1.0), ("2024-05-03", 40.0, 1.0), ("2021-06-01", 48.0, 48.0)]
    fact = spark.createDataFrame(sold, "day string, amount double, duration_months double").select(
        F.col("day").cast("date").alias("orderdate"), F.trunc("day", "month").alias("order_month"), "duration_months",
        F.lit(None).cast("string").alias("product_cat_desc"), F.lit(True).alias("is_revenue_valid"),
        (F.col("amount") / F.col("duration_months")).alias("mrr_contribution"),
    )
    rows = {r.month_date: tuple(r)[2:] for r in forecast.forecast_mrr(fact, "2025-01-01").collect()}
    assert len(rows) == 24
    assert rows[dt.date(2024, 5, 1)] == (1.0, 23.5, 41.0)
    assert rows[dt.date(2025, 5, 1)] == (1.0, 81.0, None)
    assert rows[dt.date(2025, 6, 1)] == (0.0, 0.0, None)
    assert forecast.forecast_mrr(fact.limit(0), "2025-01-01").count() == 0
