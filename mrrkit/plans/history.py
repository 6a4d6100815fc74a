"""History of records whose exports show only the latest state.

The stored table holds changes, not copies: an export adds the versions that it
is the first to hold, and one closing row for each version that it no longer
holds. Both lie in the partition of the export's day, which is replaced as a whole, so taking in
the latest export again, also after a stop halfway, changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from mrrkit.plans.lineage import materialize, releasing
from mrrkit.plans.storage import replace_months

DAY = "export_day"


def _stored_schema(record: StructType) -> StructType:
    dates = [StructField(name, DateType()) for name in ("valid_from", "valid_to", DAY)]
    return StructType([StructField(f.name, f.dataType) for f in record.fields] + dates)


def _versions(changes: DataFrame, record: StructType) -> DataFrame:
    return changes.groupBy(*record.fieldNames(), "valid_from").agg(F.max("valid_to").alias("valid_to"))


def read_history(spark: SparkSession, path: str, record: StructType) -> DataFrame:
    """Every version and unbroken run of exports that held it.

    ``valid_from`` is the day of the run's first export, ``valid_to`` that of the first export without the version,
    null while the latest one holds it.
    """
    return _versions(spark.read.schema(_stored_schema(record)).parquet(path), record)


def take_in_export(export: DataFrame, day: dt.date, path: str, record: StructType, start_over: bool = False) -> None:
    """Bring the history under ``path`` up to date with the export of ``day``.

    A version is a distinct combination of all columns of ``record``, nulls
    being equal; repeated rows count once. Exports come in the order of their days: one older than
    the latest stored change is refused. ``start_over`` begins a new history.
    """
    spark = export.sparkSession
    schema, columns = _stored_schema(record), record.fieldNames()
    empty = spark.createDataFrame([], schema).write.partitionBy(DAY).option("partitionOverwriteMode", "static")
    empty.mode("overwrite" if start_over else "ignore").parquet(path)
    stored = spark.read.schema(schema).parquet(path)
    latest = stored.agg(F.max(DAY)).first()[0]
    if latest is not None and latest > day:
        raise ValueError(f"the history already holds the export of {latest}, later than {day}")

    today = F.lit(day)
    running = _versions(stored.filter(F.col(DAY) < today), record).filter(F.col("valid_to").isNull())
    both = running.select(*columns, "valid_from", F.lit(False).alias("_held")).unionByName(
        export.select(*columns, F.lit(None).cast("date").alias("valid_from"), F.lit(True).alias("_held"))
    )
    compared = both.groupBy(*columns).agg(F.max("valid_from").alias("_since"), F.max("_held").alias("_held"))
    since = F.col("_since")
    changes = compared.filter(since.isNull() | ~F.col("_held")).select(
        *columns,
        F.coalesce(since, today).alias("valid_from"),
        F.when(since.isNotNull(), today).alias("valid_to"),
        today.alias(DAY),
    )
    with releasing():
        days = spark.createDataFrame([(day,)], f"{DAY} date")
        replace_months(materialize(changes, "changes"), path, days, DAY, schema, cluster_by=columns[:1])
