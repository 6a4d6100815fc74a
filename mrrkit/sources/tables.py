"""Publishing relations by name and storing tables that replace the last build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` under ``name`` without storing it.

    The view is evaluated on each read, so a changed input shows on the next
    query of the name. Returns the view as a later query sees it.
    """
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` at ``path`` as Parquet, fully replacing what was stored there.

    Overwriting is idempotent: rerunning after a failed attempt stores the same
    rows, and no row of an earlier build survives. Returns the stored table
    read back.
    """
    df.write.mode("overwrite").parquet(path)
    return read_table(df.sparkSession, path, df.schema)


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a stored Parquet table, optionally under a declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
