"""The four raw exports and their declared schemas.

Schemas are declared, never inferred: a schema drift in an export fails the
read instead of changing types downstream. Only the columns a job selects are
read, because Parquet scans prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


#: Order lines as exported, plus the time each line landed.
ORDER_EXPORT = _schema(
    ("client_id", LongType()),
    ("ordercode", StringType()),
    ("renewcode", StringType()),
    ("orderdate", StringType()),
    ("expiredate", StringType()),
    ("subscription_id", StringType()),
    ("product_id", LongType()),
    ("quantity", LongType()),
    ("productprice", DoubleType()),
    ("currency", StringType()),
    ("duration_months", StringType()),
    ("flag_recurring", LongType()),
    ("loaded_at", TimestampType()),
)

#: The twelve business columns of an order line (all but ``loaded_at``).
ORDER_BUSINESS_COLUMNS = [f.name for f in ORDER_EXPORT.fields if f.name != "loaded_at"]

#: Customer records as exported.
CUSTOMER_EXPORT = _schema(
    ("client_id", LongType()),
    ("client_country", StringType()),
    ("join_date", StringType()),
    ("segment", StringType()),
)

#: The product catalogue; every column is text.
PRODUCT_EXPORT = _schema(
    ("product_id", StringType()),
    ("product_code", StringType()),
    ("product_desc", StringType()),
    ("product_subgroup_desc", StringType()),
    ("product_group_desc", StringType()),
    ("product_subcat_desc", StringType()),
    ("product_cat_desc", StringType()),
)

#: Subscription records as exported; there is no client column.
SUBSCRIPTION_EXPORT = _schema(
    ("subscription_id", LongType()),
    ("creation_date", StringType()),
    ("start_date", StringType()),
    ("expire_date", StringType()),
    ("status", StringType()),
    ("product_code", StringType()),
)

EXPORT_SCHEMAS: dict[str, StructType] = {
    "order_export": ORDER_EXPORT,
    "customer_export": CUSTOMER_EXPORT,
    "product_export": PRODUCT_EXPORT,
    "subscription_export": SUBSCRIPTION_EXPORT,
}


def export_path(folder: str, name: str) -> str:
    """Location of one export in a folder holding one Parquet dataset per export."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_export(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw export from ``folder`` under its declared schema."""
    return spark.read.schema(EXPORT_SCHEMAS[name]).parquet(export_path(folder, name))


class Exports:
    """Lazy access to the four raw exports of one folder.

    With ``loaded_before``, an instant as text, order lines that landed later are left out.
    """

    def __init__(self, spark: SparkSession, folder: str, loaded_before: str | None = None):
        self.spark = spark
        self.folder = folder
        self.loaded_before = loaded_before

    @property
    def orders(self) -> DataFrame:
        lines = self.table("order_export")
        if self.loaded_before is None:
            return lines
        return lines.filter(F.col("loaded_at") < F.lit(self.loaded_before).cast("timestamp"))

    @property
    def customers(self) -> DataFrame:
        return self.table("customer_export")

    @property
    def products(self) -> DataFrame:
        return self.table("product_export")

    @property
    def subscriptions(self) -> DataFrame:
        return self.table("subscription_export")

    def table(self, name: str) -> DataFrame:
        return read_export(self.spark, self.folder, name)


class LandedExports(Exports):
    """The exports as :func:`mrrkit.plans.build.land_raw_exports` stored them under ``folder``."""

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(EXPORT_SCHEMAS[name]).parquet(f"{self.folder.rstrip('/')}/{name}")
