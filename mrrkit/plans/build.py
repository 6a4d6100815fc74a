"""The nightly build: raw exports to staging relations to stored marts, then the rules.

Marts are stored as Parquet under a store folder, each fully replacing the
last build. Each mart is read back from storage before the next one is built
from it, so the lineage is cut at every stored table, as a nightly build
would do, and no mart is computed twice.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrkit.functions.money import money_sum
from mrrkit.operators import checks, cleaning, kpis, marts
from mrrkit.plans import incremental, landing
from mrrkit.plans.lineage import materialize
from mrrkit.sources.exports import EXPORT_SCHEMAS, Exports
from mrrkit.sources.tables import publish_table, publish_view, read_table

#: The report date of the exports: subscription status and churn are judged on it.
REPORT_DATE = "2025-01-01"

STAGING_NAMES = ("stg_orders", "stg_customers", "stg_products", "stg_subscriptions")
MART_NAMES = (
    "dim_customers",
    "dim_products",
    "dim_subscriptions",
    "fct_orders",
    "fct_mrr_monthly",
    "fct_mrr_waterfall",
)
#: Where the order lines are landed by month, next to the marts.
LANDED = "landed_orders"


class RulesFailed(RuntimeError):
    """Raised when a data rule has violations."""


@dataclass
class Staging:
    """The four staging relations of one set of exports."""

    orders: DataFrame
    customers: DataFrame
    products: DataFrame
    subscriptions: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "stg_orders": self.orders,
            "stg_customers": self.customers,
            "stg_products": self.products,
            "stg_subscriptions": self.subscriptions,
        }


def stage(exports: Exports, as_of: str | dt.date = REPORT_DATE) -> Staging:
    """Clean the four raw exports into the staging relations (lazily)."""
    return Staging(
        orders=cleaning.stage_orders(exports.orders),
        customers=cleaning.clean_customers(exports.customers),
        products=cleaning.clean_products(exports.products),
        subscriptions=cleaning.stage_subscriptions(exports.subscriptions, as_of),
    )


def build_staging_layer(exports: Exports, as_of: str | dt.date = REPORT_DATE) -> DataFrame:
    """Publish the four staging relations by name (stored nowhere); return their row counts."""
    spark = exports.spark
    for name, df in stage(exports, as_of).by_name().items():
        publish_view(df, name)
    parts = [spark.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("relation"), "row_count") for n in STAGING_NAMES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def land_raw_exports(exports: Exports, bronze_dir: str) -> DataFrame:
    """Store each raw export unchanged under its declared schema, replacing an earlier landing.

    The four copies are independent jobs, submitted from one thread each.
    Returns one row per export with the rows read and the rows stored (read
    back from storage).
    """
    spark = exports.spark

    def land(item) -> DataFrame:
        name, schema = item
        raw = exports.table(name)
        path = f"{bronze_dir.rstrip('/')}/{name}"
        publish_table(raw, path)
        read = raw.agg(F.count(F.lit(1)).alias("rows_read"))
        written = read_table(spark, path, schema).agg(F.count(F.lit(1)).alias("rows_written"))
        return kpis.single_row(read, written).select(F.lit(name).alias("table_name"), "rows_read", "rows_written")

    with ThreadPoolExecutor(max_workers=len(EXPORT_SCHEMAS)) as pool:
        parts = list(pool.map(land, EXPORT_SCHEMAS.items()))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def mart_path(store_dir: str, name: str) -> str:
    return f"{store_dir.rstrip('/')}/{name}"


def build_marts(exports: Exports, store_dir: str, as_of: str | dt.date = REPORT_DATE) -> DataFrame:
    """Build and store the six marts, each replacing the previous build; the two large facts by month.

    Overwrites are idempotent, so a rerun after a stop stores the same tables.
    The customer and subscription dimensions do not depend on the facts, so
    their jobs run on a second thread while the fact chain (order fact, then
    monthly MRR, then waterfall, each read back from storage) runs on this
    one; Spark schedules the concurrent jobs side by side. Returns
    (mart, row_count) over the stored tables.
    """
    spark = exports.spark
    stg = stage(exports, as_of)
    products = publish_table(marts.product_dim(stg.products), mart_path(store_dir, "dim_products"))
    fact_path, monthly_path = mart_path(store_dir, "fct_orders"), mart_path(store_dir, "fct_mrr_monthly")
    with ThreadPoolExecutor(max_workers=1) as pool:
        dimensions = pool.submit(store_dimensions, stg, store_dir, as_of)
        incremental.store_fact(marts.order_fact(stg.orders, products), fact_path)
        incremental.store_monthly(marts.mrr_monthly(incremental.read_fact(spark, fact_path)), monthly_path)
        store_waterfall(spark, store_dir)
        dimensions.result()
    return mart_counts(spark, store_dir)


def store_dimensions(stg: Staging, store_dir: str, as_of: str | dt.date) -> None:
    publish_table(marts.customer_dim(stg.customers), mart_path(store_dir, "dim_customers"))
    publish_table(marts.subscription_dim(stg.subscriptions, as_of), mart_path(store_dir, "dim_subscriptions"))


def store_waterfall(spark: SparkSession, store_dir: str) -> None:
    monthly = incremental.read_monthly(spark, mart_path(store_dir, "fct_mrr_monthly"))
    publish_table(marts.mrr_waterfall(marts.mrr_movements(monthly)), mart_path(store_dir, "fct_mrr_waterfall"))


def land_orders(exports: Exports, store_dir: str) -> None:
    """Land all order lines by month next to the marts, for later refreshes; replaces an earlier landing."""
    landing.land_orders(exports.orders, mart_path(store_dir, LANDED), "build", start_over=True)


def refresh_marts(exports: Exports, loaded_since: str, store_dir: str, as_of: str | dt.date = REPORT_DATE) -> DataFrame:
    """Bring the stored marts up to date with order lines that landed at or after ``loaded_since``.

    Needs :func:`build_marts` and :func:`land_orders` before. The new lines are
    landed too. Both facts are rewritten only in the months in which such a
    line was ordered or a changed product was sold, from the landed lines of these months;
    files of other months are neither read nor written. The small marts are
    replaced. The tables equal a full build, and a refresh that stopped can be
    run again. Returns one row per stored month: ``month_date``, ``refreshed``,
    ``order_lines``, ``mrr_rows`` and ``mrr``.
    """
    landed = mart_path(store_dir, LANDED)
    landing.land_orders(exports.orders.filter(F.col("loaded_at") >= F.lit(loaded_since).cast("timestamp")), landed, loaded_since)
    return _refresh(exports, landing.batch_months(exports.spark, landed, loaded_since), store_dir, as_of)


def refresh_catalogue(exports: Exports, store_dir: str, as_of: str | dt.date = REPORT_DATE) -> DataFrame:
    """Carry a changed product catalogue into the stored marts, as :func:`refresh_marts` does when no new lines came."""
    return _refresh(exports, [], store_dir, as_of)


def changed_products(old: DataFrame, new: DataFrame) -> DataFrame:
    """Ids of products (``product_id``) that were added or removed, or whose category or subcategory changed."""
    old, new = (c.select("product_id", "product_cat_desc", "product_subcat_desc") for c in (old, new))
    return old.exceptAll(new).unionByName(new.exceptAll(old)).select("product_id").distinct()


def _refresh(exports: Exports, new_months: list[dt.date], store_dir: str, as_of: str | dt.date) -> DataFrame:
    spark = exports.spark
    stg = stage(exports, as_of)
    fact_path, monthly_path = mart_path(store_dir, "fct_orders"), mart_path(store_dir, "fct_mrr_monthly")
    catalogue_path = mart_path(store_dir, "dim_products")
    products = materialize(marts.product_dim(stg.products), "products")
    changed = changed_products(read_table(spark, catalogue_path, products.schema), products).select(F.col("product_id").alias("changed"))
    sold = incremental.read_fact(spark, fact_path).select("order_month", F.col("product_id").cast("long").alias("product"))
    selling = sold.join(changed, F.col("product") == F.col("changed"), "left_semi").select("order_month").distinct()
    # As many months as the calendar has, however many lines came.
    touched = sorted({*new_months, *(row[0] for row in selling.collect())})
    if touched:
        months = spark.createDataFrame([(month,) for month in touched], "month_date date")
        lines = landing.read_landed(spark, mart_path(store_dir, LANDED), touched)
        incremental.refresh_facts(lines, months, products, fact_path, monthly_path)
    store_dimensions(stg, store_dir, as_of)
    store_waterfall(spark, store_dir)
    # Last, as a refresh that is run again must still find what changed.
    publish_table(products, catalogue_path)

    lines = incremental.read_fact(spark, fact_path).groupBy(F.col("order_month").alias("month_date"))
    mrr = incremental.read_monthly(spark, monthly_path).groupBy("month_date")
    return (
        lines.agg(F.count("*").alias("order_lines"))
        .join(mrr.agg(F.count("*").alias("mrr_rows"), money_sum(F.col("mrr")).alias("mrr")), "month_date", "left")
        .fillna(0, ["mrr_rows", "mrr"])
        .select("month_date", F.col("month_date").isin(touched).alias("refreshed"), "order_lines", "mrr_rows", "mrr")
        .orderBy("month_date")
    )


def read_marts(spark: SparkSession, store_dir: str) -> dict[str, DataFrame]:
    """The stored marts by name."""
    readers = {"fct_orders": incremental.read_fact, "fct_mrr_monthly": incremental.read_monthly}
    return {n: readers.get(n, read_table)(spark, mart_path(store_dir, n)) for n in MART_NAMES}


def mart_counts(spark: SparkSession, store_dir: str) -> DataFrame:
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("mart"), "row_count")
        for n, df in read_marts(spark, store_dir).items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rule_relations(exports: Exports, store_dir: str, as_of: str | dt.date = REPORT_DATE) -> dict[str, DataFrame]:
    """Staging relations (computed) and marts (stored) under the names the rules use."""
    relations = stage(exports, as_of).by_name()
    relations.update(read_marts(exports.spark, store_dir))
    return relations


def build_and_test(exports: Exports, store_dir: str, as_of: str | dt.date = REPORT_DATE) -> DataFrame:
    """Build and store all marts, then evaluate the 26 rules over them; fail when a rule is broken.

    The marts and the report (``quality_report``, see :func:`read_quality_report`)
    stay stored whatever the verdict. Returns the report, or raises
    :class:`RulesFailed` naming the broken rules.
    """
    build_marts(exports, store_dir, as_of).collect()
    report = checks.quality_report(rule_relations(exports, store_dir, as_of))
    return require_passing(publish_table(report, mart_path(store_dir, "quality_report")))


def read_quality_report(spark: SparkSession, store_dir: str) -> DataFrame:
    """The report that the last :func:`build_and_test` stored."""
    return read_table(spark, mart_path(store_dir, "quality_report"))


def require_passing(report: DataFrame) -> DataFrame:
    """Raise :class:`RulesFailed` naming the broken rules when any rule did not pass."""
    failed = report.filter(~F.col("passed")).select("table_name", "rule", "violations").collect()
    if failed:
        listed = ", ".join(f"{r.table_name} {r.rule} ({r.violations})" for r in failed)
        raise RulesFailed(f"{len(failed)} data rule(s) failed: {listed}")
    return report


#: Threads submitting KPI jobs at once in :func:`run_kpi_framework`.
KPI_WRITERS = 4

KPI_NAMES = (
    "total_mrr",
    "mrr_growth",
    "new_mrr",
    "active_base",
    "arpu",
    "churned_subscriptions",
    "customer_churn_rate",
    "cross_sell_rate",
    "cohort_retention",
    "customer_ltv",
)


def kpi_results(spark: SparkSession, store_dir: str) -> dict[str, DataFrame]:
    """The ten KPIs over the stored marts."""
    m = read_marts(spark, store_dir)
    monthly, subs, customers, orders = m["fct_mrr_monthly"], m["dim_subscriptions"], m["dim_customers"], m["fct_orders"]
    return {
        "total_mrr": kpis.total_mrr(monthly),
        "mrr_growth": kpis.mrr_growth(monthly),
        "new_mrr": kpis.new_mrr(monthly),
        "active_base": kpis.active_base(subs, orders),
        "arpu": kpis.arpu(monthly),
        "churned_subscriptions": kpis.churned_subscriptions(subs),
        "customer_churn_rate": kpis.customer_churn_rate(monthly, subs, orders),
        "cross_sell_rate": kpis.cross_sell_rate(monthly),
        "cohort_retention": kpis.cohort_retention(customers, monthly),
        "customer_ltv": kpis.customer_ltv(monthly),
    }


def run_kpi_framework(spark: SparkSession, store_dir: str) -> DataFrame:
    """Run the ten KPIs over the stored marts and store each result for reporting.

    KPI results land under ``<store>/kpis/<name>``. The ten KPIs are
    independent, so their jobs are submitted from a few threads and Spark
    runs them side by side. Returns (kpi, row_count) over the stored
    results. The marts must have been built first.
    """
    results = kpi_results(spark, store_dir)

    def store(item: tuple[str, DataFrame]) -> DataFrame:
        name, df = item
        stored = publish_table(df, mart_path(store_dir, f"kpis/{name}"))
        return stored.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("kpi"), "row_count")

    with ThreadPoolExecutor(max_workers=KPI_WRITERS) as pool:
        parts = list(pool.map(store, results.items()))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
