"""Strict typing, spelling rules and exact money rounding."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import golden
from mrrkit.functions.money import contribution_units, rounded_ratio
from mrrkit.operators import cleaning
from mrrkit.sources.exports import ORDER_EXPORT


def _one_order(spark, **changes):
    row = dict(zip(ORDER_EXPORT.fieldNames(), golden._order(1, "A", "01-15", "10", 1, 1, 120.0, "12", 1)))
    row.update(changes)
    return spark.createDataFrame([tuple(row[c] for c in ORDER_EXPORT.fieldNames())], ORDER_EXPORT)


@pytest.mark.parametrize("field,value", [("orderdate", "2024-1-15"), ("orderdate", "15/01/2024"), ("expiredate", "2024-02-30"), ("duration_months", "twelve"), ("subscription_id", "12.5"), ("orderdate", "2024-01-15 ")])
def test_unreadable_values_fail_the_job(spark, field, value):
    with pytest.raises(Exception, match="cannot read"):
        cleaning.clean_orders(_one_order(spark, **{field: value})).collect()


def test_sentinels_and_spellings(spark):
    df = _one_order(spark, subscription_id="NULL", duration_months="12.0", expiredate=None).unionByName(_one_order(spark))
    rows = cleaning.clean_orders(df).collect()
    assert rows[0].subscription_id is None and rows[0].expiredate is None and rows[0].duration_months == 12.0
    assert rows[1].orderdate == dt.date(2024, 1, 15) and rows[1].product_id == "1"
    assert cleaning.dedup_orders(cleaning.clean_orders(_one_order(spark, duration_months="12.0").unionByName(_one_order(spark)))).count() == 1


def test_dedup_is_idempotent_and_keeps_splits(spark):
    staged = cleaning.dedup_orders(cleaning.clean_orders(golden.orders(spark)))
    assert staged.count() == 13
    assert cleaning.dedup_orders(staged).exceptAll(staged).count() == 0
    assert staged.filter(F.col("ordercode") == "A").count() == 2


@pytest.mark.parametrize(
    "price,qty,term,units",
    [
        (10.0, 1, "3", 33333),
        (0.00015, 1, "3", 1),
        (0.00005, 1, "1", 1),
        (-0.00005, 1, "1", -1),
        (1.005, 1, "1", 10050),
        (0.1, 3, "1", 3000),
        (119.99, 7, "119", 70582),
        (2.5, 1, "12.0", 2083),
        (10.0, 1, "1.5", 66667),
        (0.1234567, 1, "1", 1235),
        (3.0e9, 2, "7", 8571428571429),
        (-24.0, 1, "12", -20000),
        (0.30000000000000004, 1, "1", 3000),
    ],
)
def test_contribution_rounds_half_away_from_zero_exactly(spark, price, qty, term, units):
    df = spark.createDataFrame([(price, qty, term)], "p double, q bigint, t string")
    got = df.select(contribution_units(F.col("p"), F.col("q"), F.col("t").cast("double")).alias("u")).collect()[0].u
    assert got == units


@pytest.mark.parametrize("num,den,scale,want", [(1, 3, 2, 0.33), (2, 3, 2, 0.67), (1, 8, 2, 0.13), (-1, 8, 2, -0.13), (5, 0, 2, None), (100, 3, 1, 33.3)])
def test_rounded_ratio(spark, num, den, scale, want):
    df = spark.createDataFrame([(num, den)], "n bigint, d bigint")
    assert df.select(rounded_ratio(F.col("n"), F.col("d"), 0, scale).alias("r")).collect()[0].r == want
