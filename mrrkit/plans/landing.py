"""Landing order lines by month, so that a refresh reads only the months it touches.

Each delivery is typed once and stored in partitions of order month and batch.
Landing a batch again replaces what it stored before, so a landing that
stopped part way is simply run again. Lines that can't be typed are set aside
with their raw values and don't stop the others.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from mrrkit.functions.parsing import first_of_month
from mrrkit.operators.cleaning import clean_orders, order_fault
from mrrkit.plans.lineage import materialize, releasing
from mrrkit.sources.exports import ORDER_EXPORT

_KEYS = [StructField("order_month", DateType()), StructField("batch", StringType())]


def _lines_path(store: str) -> str:
    return f"{store.rstrip('/')}/lines"


def _quarantine_path(store: str) -> str:
    return f"{store.rstrip('/')}/quarantine"


def _typed(spark: SparkSession) -> StructType:
    return clean_orders(spark.createDataFrame([], ORDER_EXPORT), carry=["loaded_at"]).schema


def land_orders(raw: DataFrame, store: str, batch: str, start_over: bool = False) -> None:
    """Store raw order lines typed, repeated ones included, under the name of their delivery.

    A batch holds the same lines whenever it is landed, and no line is in two
    batches. Months without lines in it keep their files as they are. A line
    without an order date or with a value that can't be typed goes to the
    quarantine, with ``fault``, the first such column. With ``start_over`` the
    batch replaces everything that was landed before.
    """
    checked = raw.withColumn("fault", F.coalesce(order_fault(raw), F.when(raw["orderdate"].isNull(), "orderdate")))
    good = clean_orders(checked.filter("fault IS NULL"), carry=["loaded_at"])
    good = good.withColumns({"order_month": first_of_month(F.col("orderdate")), "batch": F.lit(batch)})
    with releasing():
        # The few lines set aside are stored first, as the delivery may read the quarantine; a copy of all lines would cost more than a second scan.
        bad = materialize(checked.filter("fault IS NOT NULL").withColumn("batch", F.lit(batch)), "faulty")
        _replace(good, _lines_path(store), ["order_month", "batch"], start_over)
        _replace(bad, _quarantine_path(store), ["batch"], start_over)


def _replace(rows: DataFrame, path: str, keys: list[str], everything: bool) -> None:
    """Replace the partitions that ``rows`` have, or the whole table."""
    writer = rows.hint("rebalance", *keys).sortWithinPartitions(*keys).write.mode("overwrite").partitionBy(*keys)
    writer.option("partitionOverwriteMode", "static" if everything else "dynamic").parquet(path)


def read_landed(spark: SparkSession, store: str, months: Collection[dt.date] | None = None) -> DataFrame:
    """The landed lines as :func:`mrrkit.operators.cleaning.clean_orders` gives them, with ``loaded_at``, ``order_month`` and ``batch``.

    With ``months`` (first days), only the files of these months are opened.
    """
    lines = spark.read.schema(StructType([*_typed(spark).fields, *_KEYS])).parquet(_lines_path(store))
    return lines if months is None else lines.filter(F.col("order_month").isin(list(months)))


def read_quarantine(spark: SparkSession, store: str) -> DataFrame:
    """The lines set aside: their raw columns, ``fault`` and ``batch``."""
    extra = [StructField("fault", StringType()), StructField("batch", StringType())]
    return spark.read.schema(StructType([*ORDER_EXPORT.fields, *extra])).parquet(_quarantine_path(store))


def batch_months(spark: SparkSession, store: str, batch: str) -> list[dt.date]:
    """The months in which a batch has lines, read from its own files; as many as the calendar has at most."""
    return [row[0] for row in read_landed(spark, store).filter(F.col("batch") == batch).select("order_month").distinct().collect()]


def landed_months(spark: SparkSession, store: str, new_batch: str) -> DataFrame:
    """Lines per stored month and how many of them ``new_batch`` brought; a null month stands for the quarantine, if it holds any."""
    kept = read_landed(spark, store).select("order_month", "batch")
    aside = read_quarantine(spark, store).select(F.lit(None).cast("date").alias("order_month"), "batch")
    return kept.unionByName(aside).groupBy("order_month").agg(
        F.count("*").alias("lines"), F.count_if(F.col("batch") == new_batch).alias("new_lines")
    )
