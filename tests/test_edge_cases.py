"""Inputs at the edges of what the exports hold."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import golden
from mrrkit.functions.money import contribution_units
from mrrkit.operators import cleaning, profiling
from mrrkit.plans import incremental
from mrrkit.sources.delimited import read_delimited
from mrrkit.sources.exports import ORDER_EXPORT
from mrrkit.streaming import orders as streaming


@pytest.mark.parametrize("term", ["12d", "NaN", "Infinity", "1e2", "twelve", ""])
def test_terms_must_be_plain_numbers(spark, term):
    orders = golden.orders(spark).limit(1).withColumn("duration_months", F.lit(term))
    with pytest.raises(PySparkException):
        cleaning.clean_orders(orders).collect()


def test_contributions_are_exact_for_any_price(spark):
    cases = [(0.00014999999999999, 1, 3.0, 0), (0.00015, 1, 3.0, 1), (1e13, 2, 4.0, 5 * 10**16), (1e-7, 3, 1e-7, 30_000), (-0.00015, 1, 3.0, -1), (5.0, 1, 0.0, None)]
    df = spark.createDataFrame([c[:3] for c in cases], "p double, q long, t double")
    assert [r[0] for r in df.select(contribution_units(F.col("p"), F.col("q"), F.col("t"))).collect()] == [c[3] for c in cases]


@pytest.mark.parametrize("n_months", [3, 260])
def test_unreadable_date_fails_a_refresh_of_any_size(spark, n_months):
    bad = golden.orders(spark).limit(1).withColumn("orderdate", F.lit("15/01/2024"))
    months = spark.range(n_months).select(F.add_months(F.lit("2000-01-01").cast("date"), F.col("id").cast("int")).alias("month_date"))
    with pytest.raises(PySparkException):
        incremental.lines_in_months(golden.orders(spark).unionByName(bad), months).collect()


def test_a_streamed_line_exactly_as_old_as_the_delay_lands(spark, scratch):
    first = golden.orders(spark).limit(1)
    for i, day in enumerate(["2024-03-20", "2024-03-21", "2024-03-13", "2024-03-12"]):
        first.withColumn("orderdate", F.lit(day)).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        if i == 1:
            streaming.land_deduplicated(streaming.read_order_stream(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/ckpt")
    streaming.land_deduplicated(streaming.read_order_stream(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/ckpt")
    days = {str(r.orderdate) for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert {"2024-03-20", "2024-03-21"} <= days
    # The watermark of the second run is seven days behind 21 March: the 14th would land, as would the boundary itself.
    first.withColumn("orderdate", F.lit("2024-03-14")).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    streaming.land_deduplicated(streaming.read_order_stream(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/ckpt")
    assert "2024-03-14" in {str(r.orderdate) for r in spark.read.parquet(f"{scratch}/out").collect()}


def test_summaries_keep_empty_scopes_and_columns(spark):
    linked = golden.orders(spark).filter("subscription_id != 'NULL'")
    rows = {(r.scope, r.column_name): r["count"] for r in profiling.numeric_summary(linked).collect()}
    assert len(rows) == 8 and rows["unlinked", "quantity"] == 0 and rows["all", "quantity"] == linked.count()
    texts = spark.createDataFrame([("x", None), ("x", None), (None, None)], "a string, b string")
    got = {r.column_name: tuple(r)[1:] for r in profiling.text_summary(texts).collect()}
    assert got == {"a": (2, 1, "x", 2), "b": (0, 0, None, None)}


def test_reordered_header_is_refused(spark, scratch):
    spark.createDataFrame([("b;a",), ("1;2",)], "value string").coalesce(1).write.text(f"{scratch}/text")
    with pytest.raises(Exception, match="(?i)header|schema"):
        read_delimited(spark, f"{scratch}/text", "a string, b string").collect()
