"""Incremental refresh of the stored monthly MRR table.

Monthly MRR of a month depends only on the order lines of that month (dedup
compares whole lines, and a line's order month is one of its columns), so a
refresh recomputes just the months that new lines touch and replaces those
month partitions, leaving the files of every other month as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DoubleType, LongType, StringType, StructField, StructType

from mrrkit.functions.parsing import first_of_month, strict_date
from mrrkit.operators import cleaning, marts
from mrrkit.plans.joins import broadcast_if_bounded
from mrrkit.plans.storage import FACT_CLUSTER, clear_emptied, read_months, replace_months, write_month_partitioned
from mrrkit.plans.lineage import materialize, releasing

#: Upper bound on distinct months broadcast as a filter (about 800 years of months).
MAX_BROADCAST_MONTHS = 10_000


#: Schema of the stored monthly MRR table.
MRR_SCHEMA = StructType(
    [
        StructField("client_id", LongType()),
        StructField("month_date", DateType()),
        StructField("product_cat_desc", StringType()),
        StructField("mrr", DoubleType()),
        StructField("active_subscriptions", LongType()),
        StructField("distinct_products", LongType()),
    ]
)


#: Schema of the stored order fact.
FACT_SCHEMA = StructType(
    [
        StructField("client_id", LongType()),
        StructField("ordercode", StringType()),
        StructField("subscription_id", LongType()),
        StructField("product_id", StringType()),
        StructField("product_cat_desc", StringType()),
        StructField("product_subcat_desc", StringType()),
        StructField("orderdate", DateType()),
        StructField("order_month", DateType()),
        StructField("expiredate", DateType()),
        StructField("quantity", LongType()),
        StructField("productprice", DoubleType()),
        StructField("duration_months", DoubleType()),
        StructField("flag_recurring", LongType()),
        StructField("is_revenue_valid", BooleanType()),
        StructField("mrr_contribution", DoubleType()),
    ]
)


def order_months(raw_orders: DataFrame) -> DataFrame:
    """Distinct order months of raw order lines."""
    return raw_orders.select(first_of_month(strict_date(F.col("orderdate"), "orderdate")).alias("month_date")).distinct()


def lines_in_months(raw_orders: DataFrame, months: DataFrame) -> DataFrame:
    """Raw order lines whose order month is one of ``months``.

    Every line's date is parsed, so an unreadable one fails the job whichever
    months are asked for. The month list is broadcast when it is small.
    """
    months = broadcast_if_bounded(months.select(F.col("month_date").alias("_m")), MAX_BROADCAST_MONTHS)
    tagged = raw_orders.withColumn("_line_month", first_of_month(strict_date(F.col("orderdate"), "orderdate")))
    return tagged.join(months, tagged["_line_month"] == months["_m"], "left_semi").drop("_line_month")


def monthly_from_raw(raw_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly MRR from raw order lines and the cleaned product catalogue."""
    return marts.mrr_monthly(marts.order_fact(cleaning.stage_orders(raw_orders), products))


def monthly_from_typed(typed_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly MRR from order lines already typed by :func:`mrrkit.operators.cleaning.clean_orders`."""
    staged = cleaning.flag_revenue_valid(cleaning.dedup_orders(typed_orders))
    return marts.mrr_monthly(marts.order_fact(staged, products))


def store_fact(fact: DataFrame, path: str) -> None:
    """Store the order fact partitioned by order month, replacing the whole table."""
    write_month_partitioned(fact, path, "order_month", FACT_CLUSTER, replace="all")


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """The stored order fact, columns in mart order."""
    return read_months(spark, path, FACT_SCHEMA, "order_month")


def store_monthly(monthly: DataFrame, path: str) -> None:
    """Store monthly MRR partitioned by month, replacing the whole table."""
    write_month_partitioned(monthly, path, "month_date", replace="all")


def read_monthly(spark: SparkSession, path: str) -> DataFrame:
    """The stored monthly MRR table, columns in mart order."""
    return read_months(spark, path, MRR_SCHEMA, "month_date")


def refresh_months(raw_orders: DataFrame, months: DataFrame, products: DataFrame, path: str) -> None:
    """Recompute monthly MRR for ``months`` from all raw lines of those months and replace them.

    A month whose new result is empty is cleared; other months' stored files
    are not touched. The month list and the recomputed rows are materialised
    (both are small next to the raw lines), so the raw lines are read once.
    Rerunning gives the same table, so a refresh that stopped part way can
    simply be run again.
    """
    with releasing():
        months = materialize(months, "months")
        fresh = materialize(monthly_from_raw(lines_in_months(raw_orders, months), products), "monthly")
        replace_months(fresh, path, months, "month_date", MRR_SCHEMA)


def refresh_facts(typed_orders: DataFrame, months: DataFrame, products: DataFrame, fact_path: str, monthly_path: str) -> None:
    """Replace ``months`` of the stored order fact and monthly MRR by what ``typed_orders``, all lines of those months, give.

    Other months' stored files are not touched, and a rerun gives the same tables. The fact is written
    straight to its months, so ``typed_orders`` must not be read from it.
    """
    order_month = months.withColumnRenamed("month_date", "order_month")
    staged = cleaning.flag_revenue_valid(cleaning.dedup_orders(typed_orders))
    write_month_partitioned(marts.order_fact(staged, products), fact_path, "order_month", FACT_CLUSTER, replace="months")
    # Every line is in the fact, so a month is empty there only if it has no lines.
    clear_emptied(order_month, typed_orders.select(first_of_month(F.col("orderdate"))), fact_path, "order_month", FACT_SCHEMA)
    with releasing():
        fact = read_fact(months.sparkSession, fact_path).join(F.broadcast(order_month), "order_month", "left_semi")
        monthly = materialize(marts.mrr_monthly(fact), "monthly")
        replace_months(monthly, monthly_path, months, "month_date", MRR_SCHEMA)


def refresh_monthly(typed_orders: DataFrame, months: DataFrame, products: DataFrame, path: str) -> None:
    """Replace ``months`` of the stored monthly MRR by what ``typed_orders``, all lines of those months, give."""
    with releasing():
        replace_months(materialize(monthly_from_typed(typed_orders, products), "monthly"), path, months, "month_date", MRR_SCHEMA)


def refresh_mrr_months(raw_orders: DataFrame, new_lines: DataFrame, products: DataFrame, path: str) -> None:
    """Refresh every month in which a newly landed line has its order month.

    ``raw_orders`` holds all lines, old and new; sums and dedup of a
    refreshed month are over all of its lines.
    """
    refresh_months(raw_orders, order_months(new_lines), products, path)


def changed_months(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Months where the stored rows differ from the expected rows (any key, value or presence).

    Compared null-safely on the whole row, with a full outer join on the
    grain key; only the (few) differing months come out.
    """
    key = ["client_id", "month_date", "product_cat_desc"]
    vals = ["mrr", "active_subscriptions", "distinct_products"]
    e = expected.select(*[F.col(c).alias(f"_e_{c}") for c in key + vals])
    s = stored.select(*[F.col(c).alias(f"_s_{c}") for c in key + vals])
    cond = None
    for c in key:
        term = F.col(f"_e_{c}").eqNullSafe(F.col(f"_s_{c}"))
        cond = term if cond is None else cond & term
    both = e.join(s, cond, "full_outer")
    same = None
    for c in key + vals:
        term = F.col(f"_e_{c}").eqNullSafe(F.col(f"_s_{c}"))
        same = term if same is None else same & term
    return both.filter(~same).select(F.coalesce(F.col("_e_month_date"), F.col("_s_month_date")).alias("month_date")).distinct()


def recover_late_orders(raw_orders: DataFrame, products: DataFrame, path: str) -> None:
    """Re-read every raw line in batch and refresh the months whose stored rows are wrong.

    Months are compared with a full rebuild; only differing months are
    rewritten. The full rebuild and the differing-month list are
    checkpointed before the rewrite, so the raw lines are read once and the
    write does not read the table it replaces.
    """
    spark = raw_orders.sparkSession
    expected = materialize(monthly_from_raw(raw_orders, products), "monthly")
    months = materialize(changed_months(expected, read_monthly(spark, path)), "months")
    fresh = expected.join(broadcast_if_bounded(months, MAX_BROADCAST_MONTHS), "month_date", "left_semi")
    replace_months(fresh, path, months, "month_date", MRR_SCHEMA)
