"""Laws the marts and KPIs must keep on the export tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mrrkit.functions.money import to_units
from mrrkit.operators import kpis, marts, recognition
from mrrkit.plans import from_exports as fx
from mrrkit.sources.exports import Exports


@pytest.fixture(scope="module")
def fact(spark, sf001):
    return fx.order_fact(spark, sf001).cache()


@pytest.fixture(scope="module")
def monthly(fact):
    return marts.mrr_monthly(fact).cache()


def _units(df, col):
    return df.agg(F.sum(to_units(F.col(col)))).collect()[0][0]


def test_monthly_sums_to_valid_contributions(fact, monthly):
    assert _units(monthly, "mrr") == _units(fact.filter("is_revenue_valid"), "mrr_contribution")
    assert monthly.filter("mrr < 0").count() == 0


def test_monthly_key_is_unique(monthly):
    assert monthly.groupBy("client_id", "month_date", "product_cat_desc").count().filter("count > 1").count() == 0


def test_waterfall_totals_equal_total_mrr(monthly):
    wf = marts.mrr_waterfall(marts.mrr_movements(monthly)).groupBy("month_date").agg(F.sum(to_units(F.col("total_mrr"))).alias("u"))
    total = kpis.total_mrr(monthly).select("month_date", to_units(F.col("total_mrr")).alias("u"))
    assert wf.exceptAll(total).count() == 0 and total.exceptAll(wf).count() == 0


def test_calendar_waterfall_reconciles_every_month(monthly):
    wf = recognition.calendar_waterfall(monthly, "2024-12-01")
    change = wf.groupBy("month_date").agg(F.sum(to_units(F.col("mrr_change"))).alias("chg"))
    total = kpis.total_mrr(monthly).select("month_date", to_units(F.col("total_mrr")).alias("u"))
    prev = total.select(F.add_months("month_date", 1).alias("month_date"), F.col("u").alias("p"))
    joined = change.join(total, "month_date", "left").join(prev, "month_date", "left")
    bad = joined.filter(F.col("chg") != F.coalesce(F.col("u"), F.lit(0)) - F.coalesce(F.col("p"), F.lit(0)))
    assert bad.count() == 0
    assert wf.filter("mrr_movement_type = 'reactivation'").count() > 0


def test_spread_equals_monthly_for_single_month_terms(fact):
    short = fact.filter("duration_months <= 1 OR duration_months IS NULL")
    spread = recognition.mrr_spread(short, "2024-12-01")
    booked = marts.mrr_monthly(short).filter("month_date <= DATE'2024-12-01'")
    assert spread.exceptAll(booked).count() == 0 and booked.exceptAll(spread).count() == 0


def test_spread_total_is_contribution_times_recognised_months(fact):
    valid = fact.filter("is_revenue_valid AND order_month <= DATE'2024-12-01'")
    months = F.least(
        F.when(F.col("duration_months") > 0, F.ceil("duration_months")).otherwise(F.lit(1)),
        (F.lit(2024 * 12 + 12) - (F.year("order_month") * 12 + F.month("order_month")) + 1),
    )
    want = valid.agg(F.sum(to_units(F.col("mrr_contribution")) * months)).collect()[0][0]
    assert _units(recognition.mrr_spread(fact, "2024-12-01"), "mrr") == want


def test_net_of_refunds_equals_monthly_without_refunds(fact, monthly):
    no_refunds = fact.filter("NOT (productprice < 0)")
    assert recognition.mrr_net_of_refunds(no_refunds).exceptAll(marts.mrr_monthly(no_refunds)).count() == 0
    assert _units(recognition.mrr_net_of_refunds(fact), "mrr") < _units(monthly, "mrr")


def test_results_do_not_depend_on_partitioning(spark, sf001):
    x = Exports(spark, sf001)
    base = fx.mrr_monthly(spark, sf001).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = fx.mrr_monthly(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(map(tuple, base), key=str) == sorted(map(tuple, again), key=str)
    assert x.orders.count() > 0


def test_exact_quantiles_match_spark_percentile(spark):
    from mrrkit.operators.profiling import exact_quantiles

    rows = [("a", float(v)) for v in [5, 1, 1, 2, 9, 9, 9, 3]] + [("b", 7.0), ("c", None), ("c", 4.0), ("c", 4.0)]
    rows += [("d", float(i % 37) * 0.5) for i in range(2000)]
    df = spark.createDataFrame(rows, "k string, value double")
    qs = [0.0, 0.25, 0.5, 0.75, 1.0, 0.1]
    want = {r.k: list(r.p) for r in df.groupBy("k").agg(F.percentile("value", qs).alias("p")).collect()}
    for bound in (None, 4):
        result = exact_quantiles(df, ["k"], qs, buckets=7, groups_at_most=bound)
        got = {r.k: [r[f"_q{i}"] for i in range(len(qs))] for r in result.collect()}
        assert got.keys() == want.keys()
        for k in want:
            assert got[k] == pytest.approx(want[k], rel=1e-12), k


def test_quantile_buckets_stay_even_beside_an_extreme_value(spark):
    from mrrkit.operators import profiling

    values = [float(i) for i in range(5000)] + [1e15]
    counts = spark.createDataFrame([("k", v, 1) for v in values], "k string, value double, _c long")
    placed = profiling._in_buckets(counts, ["k"], 64, lambda df: df).orderBy("value").collect()
    buckets = [r["_b"] for r in placed]
    assert len(buckets) == 5001 and buckets == sorted(buckets)
    assert max(buckets.count(b) for b in set(buckets)) < 4 * 5001 / 64


def test_two_stage_top_clients_equals_one_window(monthly):
    from pyspark.sql import Window

    got = kpis.top_clients_by_mrr(monthly, k=3, buckets=2).select("month_date", "rank", "client_id", "mrr")
    cm = monthly.groupBy("client_id", "month_date").agg(F.sum(to_units(F.col("mrr"))).alias("u"))
    w = Window.partitionBy("month_date").orderBy(F.col("u").desc(), F.col("client_id"))
    want = (
        cm.withColumn("rank", F.row_number().over(w).cast("long"))
        .filter("rank <= 3")
        .select("month_date", "rank", "client_id", (F.col("u") / 10000.0).alias("mrr"))
    )
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
