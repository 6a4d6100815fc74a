"""Physical plans: no Python in the hot path, no cartesian products, pushed filters, pruned partitions."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from mrrkit.plans import from_exports as fx
from mrrkit.plans import incremental, storage


def _plan(df, mode: str = "simple") -> str:
    """The physical plan as ``explain()`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


@pytest.mark.parametrize(
    "job",
    [fx.mrr_monthly, fx.mrr_waterfall, fx.monthly_kpi_board, fx.cohort_retention, fx.calendar_waterfall, fx.mrr_spread, fx.quality_report, fx.numeric_summary, fx.customer_churn_rate, fx.value_counts],
)
def test_no_python_and_no_cartesian(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    text = _plan(fx.mrr_monthly(spark, sf001))
    assert "renewcode" in text
    products_scan = [line for line in text.splitlines() if "product_export" in line]
    assert products_scan and all("product_desc" not in line for line in products_scan)
    assert "IsNotNull(product_code)" in text


def test_catalogue_is_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in _plan(fx.order_fact(spark, sf001))


def test_generated_methods_are_short_enough_to_be_compiled(spark, sf001):
    """The JVM only interprets methods over 8000 bytes, for every line."""
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    # Without it the whole plan is generated before the query runs.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        generated = _plan(fx.order_fact(spark, sf001), "codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", generated)]
    assert sizes and max(sizes) <= 8000


def test_month_range_reads_only_its_partitions(spark, sf001, scratch):
    path = f"{scratch}/monthly"
    storage.write_month_partitioned(fx.mrr_monthly(spark, sf001), path, "month_date")
    df = storage.read_months(spark, path, incremental.MRR_SCHEMA, "month_date", "2024-01-01", "2024-03-01")
    plan = _plan(df)
    scan = [line for line in plan.splitlines() if "PartitionFilters" in line]
    assert scan and "month_date" in scan[0].split("PartitionFilters")[1].split("]")[0]
    assert "2024-01-01" in scan[0] and "2024-03-01" in scan[0]
    months = {r.month_date.isoformat() for r in df.select("month_date").distinct().collect()}
    assert months == {"2024-01-01", "2024-02-01", "2024-03-01"}


def test_dedup_shuffles_on_every_line_column(spark, sf001):
    import re

    plan = _plan(fx.dedup_orders(spark, sf001))
    keys = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert len(keys) == 1
    assert len([k for k in keys[0].split(",") if "#" in k]) == 12


def test_cohort_retention_joins_on_client_and_month(spark, sf001):
    import re

    plan = _plan(fx.cohort_retention(spark, sf001))
    joins = re.findall(r"(?:BroadcastHashJoin|SortMergeJoin|ShuffledHashJoin) \[([^\]]*)\]", plan)
    assert any("client_id" in j and "," in j for j in joins)


@pytest.mark.parametrize("job", [fx.cohort_retention, fx.retention_rates])
def test_cohort_members_are_not_broadcast(spark, sf001, job):
    import re

    joins = re.findall(r"(\w+Join) \[([^\]]*)\]", _plan(job(spark, sf001)))
    assert [kind for kind, keys in joins if "_target" in keys] == ["SortMergeJoin"]


def test_only_lines_with_equal_hashes_are_compared_in_full(spark):
    from mrrkit.operators.checks import order_issue_report
    from mrrkit.sources.exports import ORDER_EXPORT

    # Hashes skip nulls, so the last two lines have the same one and still differ.
    lines = [(1, a, b, *[None] * 10) for a, b in [("x", "y"), ("x", "y"), ("x", "y"), ("z", None), (None, "z")]]
    report = order_issue_report(spark.createDataFrame(lines, ORDER_EXPORT))
    assert {r.issue: r.lines for r in report.collect()}["duplicate"] == 2
    assert "LeftSemi" in _plan(report)
