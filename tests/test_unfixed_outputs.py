"""Reports without one fixed answer, checked against exact computations or their own parts."""

from __future__ import annotations

from pyspark.sql import functions as F

from mrrkit.plans import from_exports as fx
from mrrkit.sources.exports import Exports


def test_approximate_quartiles_are_within_one_percent_of_rank(spark, sf001):
    orders = Exports(spark, sf001).orders
    got = {r.column_name: r for r in fx.approx_numeric_summary(spark, sf001).collect()}
    for col in ("quantity", "productprice"):
        values = orders.select(F.col(col).cast("double").alias("v")).filter("v IS NOT NULL")
        n = values.count()
        row = got[col]
        assert row["count"] == n
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            x = row[name]
            below = values.filter(F.col("v") < x).count()
            at_most = values.filter(F.col("v") <= x).count()
            target = q * n
            assert values.filter(F.col("v") == x).count() > 0
            assert below - 0.01 * n <= target <= at_most + 0.01 * n, (col, name, x)


def test_approximate_active_clients_within_five_percent(spark, sf001):
    approx = {r.month_date: r for r in fx.approx_active_clients(spark, sf001).collect()}
    exact = {r.month_date: r for r in fx.arpu(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for month, row in exact.items():
        a = approx[month]
        assert a.total_mrr == row.total_mrr
        assert abs(a.active_clients - row.active_clients) <= 0.05 * row.active_clients


def test_kpi_framework_stores_each_kpi(spark, sf001):
    counts = {r.kpi: r.row_count for r in fx.run_kpi_framework(spark, sf001).collect()}
    assert set(counts) == {
        "total_mrr", "mrr_growth", "new_mrr", "active_base", "arpu", "churned_subscriptions",
        "customer_churn_rate", "cross_sell_rate", "cohort_retention", "customer_ltv",
    }
    assert counts["total_mrr"] == fx.total_mrr(spark, sf001).count()
    assert counts["cohort_retention"] == fx.cohort_retention(spark, sf001).count()
    assert counts["active_base"] == counts["cross_sell_rate"] == counts["customer_ltv"] == 1


def test_exploration_figures_agree_with_the_profiles(spark, sf001):
    figures = fx.explore_raw_exports(spark, sf001)
    rows = {(r.export, r.profile, r.item, r.metric): r.value for r in figures.collect()}
    orders = Exports(spark, sf001).orders
    assert rows[("order_export", "column_profile", "client_id", "row_count")] == orders.count()
    issues = {r.issue: r.lines for r in fx.order_issue_report(spark, sf001).collect()}
    assert rows[("order_export", "issues", "duplicate", "lines")] == issues["duplicate"]
    orphans = fx.orphan_keys(spark, sf001).groupBy("key_name").count().collect()
    for r in orphans:
        assert rows[("order_export", "orphan_keys", r.key_name, "orphans")] == r["count"]
