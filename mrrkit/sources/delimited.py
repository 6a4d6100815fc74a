"""Semicolon-delimited text exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = ";") -> DataFrame:
    """Load a delimited text export with a header line under a declared schema.

    Text sentinels such as ``'NULL'`` stay text for cleaning to judge; only an
    empty field is null. Nothing is trimmed or deduplicated. A malformed
    numeric field fails the read (``FAILFAST``) rather than silently nulling,
    and so does a header whose names or their order differ from the schema.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", sep)
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("enforceSchema", False)
        .csv(path)
    )


def write_delimited(df: DataFrame, path: str, sep: str = ";") -> None:
    """Write a DataFrame as delimited text with a header, nulls as empty fields."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("sep", sep)
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
