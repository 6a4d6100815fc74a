"""Streaming dedup and the streamed MRR table, on small made-up order files."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

from pyspark.sql import functions as F
from pyspark.sql.streaming.readwriter import DataStreamWriter

import golden
from mrrkit.operators import cleaning, marts
from mrrkit.plans import incremental
from mrrkit.sources.exports import ORDER_EXPORT
from mrrkit.streaming import orders as streaming


def _line(code, day, loaded_day, price=10.0):
    # made-up order line for the test
    return (7, code, None, day, "2025-01-01", "70", 1, 1, price, "EUR", "1", 1, dt.datetime.fromisoformat(loaded_day).replace(tzinfo=dt.timezone.utc))


_ARROW = {"bigint": pa.int64(), "string": pa.string(), "double": pa.float64(), "timestamp": pa.timestamp("us", tz="UTC")}
ARROW_ORDERS = pa.schema([(f.name, _ARROW[f.dataType.simpleString()]) for f in ORDER_EXPORT.fields])


def _land(spark, folder, batches):
    """Write each batch as one Parquet file, modification times in batch order."""
    os.makedirs(folder, exist_ok=True)
    names = ORDER_EXPORT.fieldNames()
    for i, rows in enumerate(batches):
        part = f"{folder}/batch-{i:03d}.parquet"
        table = pa.Table.from_pylist([dict(zip(names, r)) for r in rows], schema=ARROW_ORDERS)
        pq.write_table(table, part)
        os.utime(part, (1_000_000 + i * 60, 1_000_000 + i * 60))


def _typed(rows_df):
    return rows_df.select(*cleaning.ORDER_COLUMNS)


def test_dedup_stream_without_late_lines_equals_batch_dedup(spark, scratch):
    batches = [
        [_line("A", "2024-01-01", "2024-01-01"), _line("A", "2024-01-01", "2024-01-01"), _line("B", "2024-01-02", "2024-01-02")],
        [_line("A", "2024-01-01", "2024-01-03"), _line("C", "2024-01-05", "2024-01-05")],
        [_line("B", "2024-01-02", "2024-01-06"), _line("D", "2024-01-06", "2024-01-07")],
    ]
    landing, sink, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    _land(spark, landing, batches)
    streaming.land_deduplicated(streaming.read_order_stream(spark, landing), sink, ckpt)
    got = spark.read.schema(streaming.landed_schema(spark)).parquet(sink)
    allrows = spark.createDataFrame([r for b in batches for r in b], ORDER_EXPORT)
    want = cleaning.dedup_orders(cleaning.clean_orders(allrows))
    assert got.count() == 4 and got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    streaming.land_deduplicated(streaming.read_order_stream(spark, landing), sink, ckpt)
    assert spark.read.schema(streaming.landed_schema(spark)).parquet(sink).count() == 4


def test_each_line_is_looked_up_once(spark, scratch, monkeypatch):
    started = []

    def start(writer, *args, **kwargs):
        started.append(begin(writer, *args, **kwargs))
        return started[-1]

    begin = DataStreamWriter.start
    monkeypatch.setattr(DataStreamWriter, "start", start)
    _land(spark, f"{scratch}/in", [[_line(code, "2024-05-01", "2024-05-01") for code in "ABCDE"]])
    streaming.land_deduplicated(streaming.read_order_stream(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/ckpt")
    state = json.loads(started[0].recentProgress[0].json)["stateOperators"][0]
    assert state["customMetrics"]["rocksdbGetCount"] == 5


def test_only_late_lines_may_be_missing(spark, scratch):
    batches = [
        [_line("A", "2024-03-01", "2024-03-01")],
        [_line("B", "2024-03-20", "2024-03-20")],
        [_line("LATE", "2024-03-02", "2024-03-25"), _line("OK", "2024-03-15", "2024-03-25")],
    ]
    landing, sink, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    _land(spark, landing, batches)
    streaming.land_deduplicated(streaming.read_order_stream(spark, landing), sink, ckpt)
    codes = {r.ordercode for r in spark.read.schema(streaming.landed_schema(spark)).parquet(sink).collect()}
    assert {"A", "B", "OK"} <= codes
    assert codes <= {"A", "B", "OK", "LATE"}


def test_streamed_mrr_table_equals_batch_and_survives_replay(spark, scratch):
    orders = golden.orders(spark)
    rows = orders.collect()
    batches = [rows[:5], rows[3:9], rows[9:]]
    landing = f"{scratch}/in"
    _land(spark, landing, [[tuple(r) for r in b] for b in batches])
    products = cleaning.clean_products(golden.products(spark))
    landed, mrr, ckpt = f"{scratch}/landed", f"{scratch}/mrr", f"{scratch}/ckpt"
    streaming.maintain_mrr_table(streaming.read_order_stream(spark, landing), products, landed, mrr, ckpt)
    want = marts.mrr_monthly(marts.order_fact(cleaning.stage_orders(orders), products))
    got = incremental.read_monthly(spark, mrr)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    handler = streaming.MrrTableMaintainer(products, landed, mrr)
    handler(spark.createDataFrame([tuple(r) for r in batches[1]], ORDER_EXPORT), 1)
    again = incremental.read_monthly(spark, mrr)
    assert again.exceptAll(want).count() == 0 and want.exceptAll(again).count() == 0
    assert spark.read.parquet(landed).count() == 13
    assert again.filter(F.col("client_id") == 1).count() == 4


def test_repeats_are_sought_among_a_batch_only_once(spark, scratch, monkeypatch):
    compared = []

    def counting(lines):
        compared.append(lines.count())
        return dedup(lines)

    dedup = cleaning.dedup_orders
    monkeypatch.setattr(cleaning, "dedup_orders", counting)
    landing, landed = f"{scratch}/in", f"{scratch}/landed"
    a, b, c = (_line(code, "2024-05-01", "2024-05-01") for code in "ABC")
    _land(spark, landing, [[a, a, b], [b, c]])
    products = cleaning.clean_products(golden.products(spark))
    streaming.maintain_mrr_table(streaming.read_order_stream(spark, landing), products, landed, f"{scratch}/mrr", f"{scratch}/ckpt")
    assert compared == [3, 2]
    assert sorted(r.ordercode for r in spark.read.parquet(landed).collect()) == ["A", "B", "C"]


def test_stream_resumes_from_checkpoint_when_more_files_arrive(spark, scratch):
    batches = [
        [_line("A", "2024-05-01", "2024-05-01"), _line("A", "2024-05-01", "2024-05-01")],
        [_line("B", "2024-05-03", "2024-05-03"), _line("A", "2024-05-01", "2024-05-04")],
        [_line("C", "2024-05-06", "2024-05-06"), _line("B", "2024-05-03", "2024-05-07")],
    ]
    landing, sink, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    _land(spark, landing, batches[:2])
    streaming.land_deduplicated(streaming.read_order_stream(spark, landing), sink, ckpt)
    first = {r.ordercode for r in spark.read.schema(streaming.landed_schema(spark)).parquet(sink).collect()}
    assert first == {"A", "B"}
    # The restart below reads dedup state that the first run kept on disk.
    state = [name for _, _, names in os.walk(f"{ckpt}/state") for name in names]
    assert any(name.endswith((".changelog", ".zip")) for name in state)
    _land(spark, f"{scratch}/more", [batches[2]])
    part = f"{scratch}/more/batch-000.parquet"
    os.utime(part, (1_000_000 + 10 * 60, 1_000_000 + 10 * 60))
    os.link(part, f"{landing}/batch-002.parquet")
    streaming.land_deduplicated(streaming.read_order_stream(spark, landing), sink, ckpt)
    got = spark.read.schema(streaming.landed_schema(spark)).parquet(sink)
    assert sorted(r.ordercode for r in got.collect()) == ["A", "B", "C"]
