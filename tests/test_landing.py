"""Landing by month, and marts that follow new lines and a changed catalogue."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from mrrkit.operators.cleaning import clean_orders
from mrrkit.plans import build, landing
from mrrkit.sources.exports import ORDER_EXPORT, Exports


def _files(path):
    return {(f, os.path.getmtime(f)) for f in glob.glob(f"{path}/**/*.parquet", recursive=True)}


def _line(code, day, subscription="5", term="12", expires="2024-01-01"):
    return (1, code, None, day, expires, subscription, 7, 1, 9.5, "EUR", term, 1, dt.datetime(2024, 1, 1))


def test_lines_land_once_and_unreadable_ones_are_set_aside(spark, scratch):
    first = spark.createDataFrame([_line("a", "2023-01-05"), _line("a", "2023-01-05"), _line("b", "2023-02-01"), _line("c", "05/01/2023")], ORDER_EXPORT)
    # Made up: every kind of value that can't be typed, and a line without a date.
    second = spark.createDataFrame(
        [_line("d", "2023-02-28", "NULL", None, None), _line("e", "2023-02-01", term="12d"), _line("f", "2023-02-01", "x5"), _line("g", "2023-02-01", expires="2023-2-1"), _line("h", None)],
        ORDER_EXPORT,
    )
    landing.land_orders(first, scratch, "one", start_over=True)
    january = _files(f"{scratch}/lines/order_month=2023-01-01")
    for _ in range(2):
        landing.land_orders(second, scratch, "two")
    got = {(str(r.order_month), r.lines, r.new_lines) for r in landing.landed_months(spark, scratch, "two").collect()}
    assert got == {("2023-01-01", 2, 0), ("2023-02-01", 2, 1), ("None", 5, 4)}
    assert january and _files(f"{scratch}/lines/order_month=2023-01-01") == january
    faults = {r.ordercode: (r.fault, r.orderdate) for r in landing.read_quarantine(spark, scratch).collect()}
    assert faults == {
        "c": ("orderdate", "05/01/2023"), "e": ("duration_months", "2023-02-01"), "f": ("subscription_id", "2023-02-01"),
        "g": ("expiredate", "2023-02-01"), "h": ("orderdate", None),
    }
    assert landing.batch_months(spark, scratch, "two") == [dt.date(2023, 2, 1)]
    one_month = landing.read_landed(spark, scratch, [dt.date(2023, 1, 1)])
    assert "PartitionFilters: [isnotnull(order_month" in one_month._jdf.queryExecution().executedPlan().toString()
    typed = clean_orders(first.filter("ordercode = 'a'"), carry=["loaded_at"])
    assert one_month.drop("order_month", "batch").exceptAll(typed).count() == 0
    landing.land_orders(first, scratch, "anew", start_over=True)
    assert landing.landed_months(spark, scratch, "one").agg(F.sum("lines"), F.sum("new_lines")).first() == (4, 0)


class OtherCatalogue(Exports):
    """A catalogue in which one product moved to another category, one is new and one is gone."""

    @property
    def products(self):
        products = super().products
        sold = [r[0] for r in self.orders.filter("product_id IS NOT NULL").groupBy("product_id").count().orderBy("count", "product_id").limit(2).collect()]
        moved = F.when(F.col("product_id").cast("long") == sold[0], "Moved").otherwise(F.col("product_cat_desc"))
        return products.withColumn("product_cat_desc", moved).filter(F.col("product_id").cast("long") != sold[1])


def test_marts_follow_the_catalogue(spark, data_root, scratch):
    folder, store = f"{data_root}/sf0.001", f"{scratch}/marts"
    build.land_orders(OtherCatalogue(spark, folder), store)
    build.build_marts(OtherCatalogue(spark, folder), store)
    before = {path: _files(path) for path in glob.glob(f"{store}/fct_*/*month*=*")}
    report = build.refresh_catalogue(Exports(spark, folder), store).collect()
    refreshed = {str(r.month_date) for r in report if r.refreshed}
    assert 0 < len(refreshed) < len(report) / 2
    assert {path for path, files in before.items() if _files(path) != files} == {
        path for path in before if path[-10:] in refreshed
    }
    build.build_marts(Exports(spark, folder), f"{scratch}/full")
    full = build.read_marts(spark, f"{scratch}/full")
    for name, mart in build.read_marts(spark, store).items():
        assert mart.exceptAll(full[name]).count() == full[name].exceptAll(mart).count() == 0, name
    again = build.refresh_catalogue(Exports(spark, folder), store).collect()
    assert not any(r.refreshed for r in again) and [r[2:] for r in again] == [r[2:] for r in report]


def test_only_lines_set_aside_are_copied(spark, scratch, monkeypatch):
    copied = []

    def counting(df, label):
        copied.append(df.count())
        return materialize(df, label)

    materialize = landing.materialize
    monkeypatch.setattr(landing, "materialize", counting)
    lines = [_line("a", "2023-01-05"), _line("b", "2023-02-01"), _line("c", "05/01/2023")]
    landing.land_orders(spark.createDataFrame(lines, ORDER_EXPORT), scratch, "one", start_over=True)
    assert copied == [1]
