"""Erasure of clients from the stored exports and marts, also after a stop."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from mrrkit.plans import build, erasure
from mrrkit.sources.exports import Exports, LandedExports
from mrrkit.sources.tables import publish_table


class Stopped(Exception):
    pass


def _stop_while_replacing(name):
    """Make the replacement of one table end with half of its rows written."""
    whole = erasure.ErasableTable._replace

    def replace(self, kept, months):
        if self.path.endswith(name):
            publish_table(kept.limit(5), self.path)
            raise Stopped
        whole(self, kept, months)

    return replace


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _modified(*folders):
    return {f: os.path.getmtime(f) for folder in folders for f in glob.glob(f"{folder}/**/part-*.parquet", recursive=True)}


def test_marts_equal_a_build_without_the_clients(spark, data_root, scratch, monkeypatch):
    source, bronze, store = Exports(spark, f"{data_root}/sf0.001"), f"{scratch}/bronze", f"{scratch}/marts"
    build.land_raw_exports(source, bronze)
    build.build_marts(source, store)
    build.land_orders(source, store)
    gone = F.col("client_id") % 10 == 3
    requests = source.orders.filter(gone).select("client_id")
    assert not requests.isEmpty()

    for name in ("subscription_export", "order_export"):
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            patch.setattr(erasure.ErasableTable, "_replace", _stop_while_replacing(name))
            erasure.erase_clients(requests, bronze, store)
    erasure.erase_clients(requests, bronze, store)

    left = LandedExports(spark, bronze)
    assert _same(left.orders, source.orders.filter(~gone)) and _same(left.products, source.products)
    number = F.col("subscription_id").try_cast("long").alias("subscription_id")
    named = {r[0] for r in source.orders.filter(gone).select(number).collect()} - {r[0] for r in left.orders.select(number).collect()}
    assert named and _same(left.subscriptions, source.subscriptions.filter(~F.col("subscription_id").isin(named)))
    build.build_marts(left, f"{scratch}/full")
    full = build.read_marts(spark, f"{scratch}/full")
    for name, mart in build.read_marts(spark, store).items():
        assert _same(mart, full[name]), name
    assert spark.read.parquet(f"{store}/{build.LANDED}/lines").filter(gone).isEmpty()

    tables = [f"{bronze}/order_export", f"{bronze}/customer_export", f"{store}/fct_orders", f"{store}/{build.LANDED}"]
    before = _modified(*tables)
    again = erasure.erase_clients(requests, bronze, store).collect()
    assert len(again) == 10 and all(r.rows_before == r.rows_after for r in again)
    assert _modified(*tables) == before
