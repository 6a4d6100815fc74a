"""Gapless row numbers that no single task has to count."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.plans.lineage import materialize


def number_rows(df: DataFrame, groups: list[str], name: str, label: str = "numbered") -> DataFrame:
    """``df`` with ``name``: 0, 1, 2, ... within each combination of ``groups``, in the row order of ``df``.

    Rows are numbered inside the partition they lie in, then shifted by what
    earlier partitions hold of the same group, so a group with most of the
    rows is still numbered by many tasks. With no ``groups``, all rows form
    one sequence, which keeps an order given by ``repartitionByRange`` and
    ``sortWithinPartitions``. Null group values are a group of their own. The
    rows are written once, which fixes the numbers when a task is repeated.
    """
    part, place, before = "__part", "__place", "__before"
    rows = materialize(
        df.withColumns({part: F.spark_partition_id(), place: F.monotonically_increasing_id()}), label
    )
    keys = [*groups, part]
    earlier = Window.partitionBy(*groups).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(*keys).agg(F.count("*").alias("__n"))
    starts = counts.select(
        *(F.col(k).alias(f"__start_{i}") for i, k in enumerate(keys)),
        F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias(before),
    )
    inside = rows.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(place)) - 1)
    match = [F.col(k).eqNullSafe(F.col(f"__start_{i}")) for i, k in enumerate(keys)]
    return inside.join(starts, match).select(
        *df.columns, (F.col(name) + F.col(before)).cast("long").alias(name)
    )
