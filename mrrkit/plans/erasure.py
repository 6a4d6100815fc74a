"""Erasing clients who ask for it from the stored exports and marts.

Files can't lose single rows, so a table is replaced by its remaining rows.
These are stored beside it first: a replacement that stopped halfway is
finished from there, and no other client's rows are lost.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mrrkit.plans import build, incremental, landing
from mrrkit.plans.joins import broadcast_if_bounded
from mrrkit.plans.lineage import materialize, path_exists, releasing
from mrrkit.plans.storage import FACT_CLUSTER, read_months, replace_months
from mrrkit.sources.exports import EXPORT_SCHEMAS, LandedExports
from mrrkit.sources.tables import publish_table, read_table

#: Upper bound on client ids broadcast to the tables' scans; more are joined by a shuffle.
MAX_BROADCAST_CLIENTS = 1_000_000


class ClientsRemain(RuntimeError):
    """Raised when a stored table still holds a client who was to be erased."""


@dataclass(frozen=True)
class ErasableTable:
    """A stored table that can lose rows; with ``month_col``, one stored by month."""

    spark: SparkSession
    path: str
    schema: StructType
    month_col: str | None = None
    cluster_by: tuple[str, ...] = ()

    @property
    def _remaining(self) -> str:
        return f"{self.path}-remaining"

    def read(self) -> DataFrame:
        if self.month_col is None:
            return read_table(self.spark, self.path, self.schema)
        return read_months(self.spark, self.path, self.schema, self.month_col)

    def erase(self, gone: DataFrame, key: str) -> None:
        """Drop the rows whose ``key`` is in ``gone``. A table, or a month of one, without such rows keeps its files."""
        rows = self.read()
        hit = rows.join(gone, key, "left_semi")
        months = []
        if self.month_col is None:
            if hit.isEmpty():
                return
        else:
            # As many as the calendar has.
            months = [row[0] for row in hit.select(self.month_col).distinct().collect()]
            if not months:
                return
            rows = rows.filter(F.col(self.month_col).isin(months))
        kept = rows.join(gone, key, "left_anti").select(*self.schema.fieldNames())
        self._replace(publish_table(kept, self._remaining), months)

    def finish(self) -> None:
        """Complete a replacement that an earlier run began."""
        if not path_exists(self.spark, f"{self._remaining}/_SUCCESS"):
            return
        kept = read_table(self.spark, self._remaining, self.schema)
        if kept.isEmpty():
            return
        months = [] if self.month_col is None else [row[0] for row in kept.select(self.month_col).distinct().collect()]
        self._replace(kept, months)

    def _replace(self, kept: DataFrame, months: Iterable) -> None:
        if self.month_col is None:
            publish_table(kept, self.path)
        else:
            listed = self.spark.createDataFrame([(month,) for month in months], f"{self.month_col} date")
            replace_months(kept, self.path, listed, self.month_col, self.schema, self.cluster_by)
        publish_table(self.spark.createDataFrame([], self.schema), self._remaining)


def subscriptions_of(clients: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Ids (``subscription_id``) that order lines of ``clients`` name and no other client's line does."""
    named = raw_orders.select("client_id", F.col("subscription_id").try_cast("long").alias("subscription_id")).dropna(subset=["subscription_id"])
    theirs = named.join(clients, "client_id", "left_semi").select("subscription_id").distinct()
    return theirs.join(named.join(clients, "client_id", "left_anti"), "subscription_id", "left_anti")


def erase_clients(requests: DataFrame, bronze_dir: str, store_dir: str, as_of: str = build.REPORT_DATE) -> DataFrame:
    """Erase the clients in ``requests`` (column ``client_id``) from the landed exports and the marts built from them.

    Order lines and customer records of these clients go, and so do
    subscriptions that only their lines name. The marts then equal a full
    build from what remains; facts are rewritten only in the months that held
    such a client. Lines landed by month next to the marts are landed anew if they hold one.
    Erasing again changes nothing, and completes an erasure that stopped. Fails with
    :class:`ClientsRemain` if a table still holds an erased client at the end.
    Returns ``table_name``, ``rows_before`` and ``rows_after`` of the ten tables.
    """
    spark = requests.sparkSession
    exports = LandedExports(spark, bronze_dir)
    raw = {name: ErasableTable(spark, f"{bronze_dir.rstrip('/')}/{name}", schema) for name, schema in EXPORT_SCHEMAS.items()}
    facts = {
        "fct_orders": ErasableTable(spark, build.mart_path(store_dir, "fct_orders"), incremental.FACT_SCHEMA, "order_month", FACT_CLUSTER),
        "fct_mrr_monthly": ErasableTable(
            spark, build.mart_path(store_dir, "fct_mrr_monthly"), incremental.MRR_SCHEMA, "month_date", FACT_CLUSTER[:2]
        ),
    }
    for table in (*raw.values(), *facts.values()):
        table.finish()

    def row_counts() -> dict[str, int]:
        stored = {**{name: table.read() for name, table in raw.items()}, **build.read_marts(spark, store_dir)}
        return {name: df.count() for name, df in stored.items()}

    before = row_counts()
    with releasing():
        clients = materialize(requests.select("client_id").distinct(), "clients")
        clients = broadcast_if_bounded(clients, MAX_BROADCAST_CLIENTS)
        # The order lines tell whose the subscriptions are, so they go last: until then a rerun can start over.
        raw["subscription_export"].erase(materialize(subscriptions_of(clients, exports.orders), "subscriptions"), "subscription_id")
        raw["customer_export"].erase(clients, "client_id")
        build.store_dimensions(build.stage(exports, as_of), store_dir, as_of)
        for fact in facts.values():
            fact.erase(clients, "client_id")
        build.store_waterfall(spark, store_dir)
        raw["order_export"].erase(clients, "client_id")
        _erase_landed(exports, clients, store_dir)

        holders = {"order_export": exports.orders, "customer_export": exports.customers, **build.read_marts(spark, store_dir)}
        left = [n for n, df in holders.items() if "client_id" in df.columns and not df.join(clients, "client_id", "left_semi").isEmpty()]
    if left:
        raise ClientsRemain(f"erased clients remain in {', '.join(left)}")
    after = row_counts()
    rows = [(name, before[name], after[name]) for name in before]
    return spark.createDataFrame(rows, "table_name string, rows_before long, rows_after long")


def _erase_landed(exports: LandedExports, clients: DataFrame, store_dir: str) -> None:
    landed = build.mart_path(store_dir, build.LANDED)
    if not path_exists(exports.spark, landed):
        return
    held = landing.read_landed(exports.spark, landed).select("client_id")
    held = held.unionByName(landing.read_quarantine(exports.spark, landed).select("client_id"))
    if not held.join(clients, "client_id", "left_semi").isEmpty():
        build.land_orders(exports, store_dir)
