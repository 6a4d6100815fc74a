"""Month-partitioned storage of the facts, so BI reads touch only the months they ask for."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_month_partitioned(
    df: DataFrame,
    path: str,
    month_col: str,
    cluster_by: Sequence[str] = ("client_id", "product_cat_desc"),
    replace: str = "all",
    num_partitions: int | None = None,
) -> None:
    """Store ``df`` partitioned by ``month_col``, rows inside a month ordered by ``cluster_by``.

    Rows are gathered by month, and adaptive execution splits a month that is
    large into several tasks and files, from the sizes that the shuffle
    measured: nothing is sampled or computed twice. ``replace='all'``
    replaces the whole table; ``replace='months'`` replaces only the months
    present in ``df`` (dynamic partition overwrite) and leaves other months'
    files untouched.
    """
    keys = [month_col, *cluster_by]
    laid_out = df.hint("rebalance", *([num_partitions] if num_partitions else []), month_col)
    mode = "dynamic" if replace == "months" else "static"
    (
        laid_out.sortWithinPartitions(*keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy(month_col)
        .parquet(path)
    )


def read_months(
    spark: SparkSession,
    path: str,
    schema: StructType,
    month_col: str,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
) -> DataFrame:
    """Read a month-partitioned table, optionally only months in ``[start, end]``.

    The filter is on the partition column, so Spark lists and reads only the
    matching month folders. Columns come back in the order of ``schema``.
    """
    df = spark.read.schema(schema).parquet(path)
    if start is not None:
        df = df.filter(F.col(month_col) >= F.lit(str(start)).cast("date"))
    if end is not None:
        df = df.filter(F.col(month_col) <= F.lit(str(end)).cast("date"))
    return df.select(*schema.fieldNames())


#: Order of stored order lines inside a month's files.
FACT_CLUSTER = ("client_id", "product_cat_desc", "ordercode")


def clear_months(spark: SparkSession, path: str, schema: StructType, month_col: str, months: Sequence[dt.date]) -> None:
    """Replace the given month partitions of a stored table with no rows.

    Uses Spark's static-partition ``INSERT OVERWRITE`` through a temporary
    external table over ``path``: Spark itself replaces each partition's
    contents, exactly as an overwrite replaces a whole table. Dropping the
    temporary table afterwards leaves the data in place.
    """
    if not months:
        return
    name = f"mrrkit_months_{uuid.uuid4().hex}"
    data_cols = [f for f in schema.fields if f.name != month_col]
    month_type = schema[month_col].dataType.simpleString()
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_cols)
    empty = f"{name}_empty"
    spark.createDataFrame([], StructType(data_cols)).createOrReplaceTempView(empty)
    spark.sql(
        f"CREATE TABLE {name} ({ddl}, `{month_col}` {month_type}) USING parquet "
        f"PARTITIONED BY (`{month_col}`) LOCATION '{path}'"
    )
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        for m in months:
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (`{month_col}` = DATE'{m}') SELECT * FROM {empty}")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.dropTempView(empty)


def replace_months(
    df: DataFrame,
    path: str,
    months: DataFrame,
    month_col: str,
    schema: StructType,
    cluster_by: Sequence[str] = ("client_id", "product_cat_desc"),
) -> None:
    """Make the stored months listed in ``months`` hold exactly ``df``'s rows for them.

    Months with rows are replaced by a dynamic partition overwrite; a listed
    month for which ``df`` has no rows is cleared. Months not listed keep
    their files. ``df`` should be checkpointed or stored input, since it is
    read twice (to write, and to find the months it covers). The list of
    emptied months reaches the driver; it is bounded by the listed months.
    """
    write_month_partitioned(df, path, month_col, cluster_by, replace="months")
    clear_emptied(months, df.select(month_col), path, month_col, schema)


def clear_emptied(months: DataFrame, present: DataFrame, path: str, month_col: str, schema: StructType) -> None:
    """Clear the stored months listed in ``months`` that are not in ``present``, whose only column holds the months of the new rows."""
    present = present.toDF("_m").distinct()
    emptied = months.join(present, months[month_col] == present["_m"], "left_anti")
    clear_months(months.sparkSession, path, schema, month_col, [r[0] for r in emptied.select(month_col).collect()])
