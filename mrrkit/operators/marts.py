"""Marts: the customer, product and subscription dimensions and the revenue facts.

``order_fact`` joins each staging order line to the product catalogue and
prices its monthly contribution; ``mrr_monthly`` is the core product, MRR per
client, month and category; ``mrr_movements`` and ``mrr_waterfall`` classify
each client's month against its previous observed month.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.functions.money import contribution_units, from_units, money_sum, to_units
from mrrkit.functions.parsing import first_of_month
from mrrkit.plans.joins import broadcast_if_bounded

#: Days after expiry before a lapsed subscription counts as churned.
GRACE_DAYS = 30

MRR_COLUMNS = ["client_id", "month_date", "product_cat_desc", "mrr", "active_subscriptions", "distinct_products"]


def customer_dim(customers: DataFrame) -> DataFrame:
    """Cleaned customers plus ``join_month``, the cohort key; repeated ids kept."""
    return customers.select(
        "client_id",
        "client_country",
        "join_date",
        first_of_month(F.col("join_date")).alias("join_month"),
        "segment",
        "is_migration_cohort",
    )


def product_dim(products: DataFrame) -> DataFrame:
    """The seven cleaned product columns: id, code, description and the hierarchy."""
    return products.select(
        "product_id",
        "product_code",
        "product_desc",
        "product_subgroup_desc",
        "product_group_desc",
        "product_subcat_desc",
        "product_cat_desc",
    )


def subscription_dim(classified: DataFrame, as_of: str | dt.date, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Classified subscriptions plus ``is_churned``.

    Churned: the class is neither ACTIVE nor IN_TRANSITION and the expiry is
    strictly before ``as_of - grace_days``. A null expiry never churns. Never null.
    A raw ``status`` column, when present, is carried at the end.
    """
    cutoff = F.date_sub(F.lit(str(as_of)).cast("date"), grace_days)
    churned = (
        ~F.col("subscription_status_clean").isin("ACTIVE", "IN_TRANSITION")
        & F.col("expire_date").isNotNull()
        & (F.col("expire_date") < cutoff)
    )
    return classified.select(
        "subscription_id",
        "creation_date",
        "start_date",
        "expire_date",
        "status_raw",
        "subscription_status_clean",
        "is_at_risk",
        "product_code",
        F.coalesce(churned, F.lit(False)).alias("is_churned"),
        *(["status"] if "status" in classified.columns else []),
    )


def order_fact(
    staged_orders: DataFrame, products: DataFrame, max_broadcast_products: int = 200_000, carry: Sequence[str] = ()
) -> DataFrame:
    """Order lines with category, order month and monthly revenue contribution.

    Each line pairs with every catalogue row of its product id (left join, so
    lines of unknown products keep null categories). The catalogue is
    broadcast only after checking it is under ``max_broadcast_products`` rows;
    a larger one is shuffle-joined. ``mrr_contribution`` is
    ``price * quantity / term`` rounded half away from zero to 4 places for
    revenue-valid lines with a positive term, else 0. Columns named in
    ``carry`` are passed through after the others.
    """
    catalogue = products.select(
        F.col("product_id").alias("_catalogue_id"),
        "product_cat_desc",
        "product_subcat_desc",
    )
    catalogue = broadcast_if_bounded(catalogue, max_broadcast_products)
    lines = staged_orders.withColumn("_line_product", F.col("product_id").cast("long"))
    joined = lines.join(catalogue, lines["_line_product"] == catalogue["_catalogue_id"], "left")
    earns = F.col("is_revenue_valid") & (F.col("duration_months") > 0)
    units = F.when(
        earns, contribution_units(F.col("productprice"), F.col("quantity"), F.col("duration_months"))
    ).otherwise(F.lit(0).cast("long"))
    return joined.select(
        "client_id",
        "ordercode",
        "subscription_id",
        "product_id",
        "product_cat_desc",
        "product_subcat_desc",
        "orderdate",
        first_of_month(F.col("orderdate")).alias("order_month"),
        "expiredate",
        "quantity",
        "productprice",
        "duration_months",
        "flag_recurring",
        "is_revenue_valid",
        from_units(units).alias("mrr_contribution"),
        *carry,
    )


def aggregate_mrr(lines: DataFrame, units_col: str = "_units", month_col: str = "month_date") -> DataFrame:
    """Sum contribution units and count distinct subscriptions and products per grain key.

    The grain is (client, month, category) with a null category as its own
    group. Sums are exact integer units; the two exact distinct counts are
    planned by Spark with an ``Expand`` so each distinct value is shuffled
    once, which also spreads a very large client over many tasks.
    """
    return lines.groupBy(
        "client_id", F.col(month_col).alias("month_date"), "product_cat_desc"
    ).agg(
        from_units(F.sum(units_col)).alias("mrr"),
        F.countDistinct("subscription_id").alias("active_subscriptions"),
        F.countDistinct("product_id").alias("distinct_products"),
    )


def mrr_monthly(fact: DataFrame) -> DataFrame:
    """MRR per client, month and category from revenue-valid order lines.

    Revenue is booked in the order month only. A month without valid lines has
    no row; zero-term lines can give an MRR of 0.
    """
    valid = fact.filter(F.col("is_revenue_valid")).select(
        "client_id",
        F.col("order_month"),
        "product_cat_desc",
        "subscription_id",
        "product_id",
        to_units(F.col("mrr_contribution")).alias("_units"),
    )
    return aggregate_mrr(valid, month_col="order_month").select(*MRR_COLUMNS)


def client_month_units(monthly: DataFrame) -> DataFrame:
    """MRR units per (client, month), summed over categories, clustered by client.

    The repartition on ``client_id`` lets the aggregate and any later window
    over a client's months share one shuffle. After aggregation a client has
    at most one row per month, so even the largest client is a small partition.
    """
    return (
        monthly.select("client_id", "month_date", to_units(F.col("mrr")).alias("_units"))
        .repartition("client_id")
        .groupBy("client_id", "month_date")
        .agg(F.sum("_units").alias("_units"))
    )


def _movement_type(now: Column, before: Column) -> Column:
    """The movement from the previous observed month's units, null for a first month, to this one's; first match wins."""
    return (
        F.when(before.isNull() & (now > 0), "new")
        .when(now > before, "expansion")
        .when((now < before) & (now > 0), "contraction")
        .when(before.isNotNull() & (now == 0), "churn")
        .otherwise("flat")
    )


def mrr_movements(monthly: DataFrame) -> DataFrame:
    """Each client month against the client's previous observed month.

    ``prev_mrr`` skips gaps; the movement type is new, expansion,
    contraction, churn or flat, first match wins. ``mrr_change`` is the
    difference from the previous month, or the month's MRR for a first month.
    """
    by_client = Window.partitionBy("client_id").orderBy("month_date")
    cm = client_month_units(monthly).withColumn("_prev", F.lag("_units").over(by_client))
    u, p = F.col("_units"), F.col("_prev")
    return cm.select(
        "client_id",
        "month_date",
        from_units(u).alias("mrr"),
        from_units(p).alias("prev_mrr"),
        _movement_type(u, p).alias("mrr_movement_type"),
        from_units(u - F.coalesce(p, F.lit(0))).alias("mrr_change"),
    )


def movement_summary(movements: DataFrame) -> DataFrame:
    """Per month and movement type: distinct clients, summed MRR and summed change.

    Input rows are unique per (client, month), so counting client ids counts
    distinct clients without a second aggregation.
    """
    return (
        movements.groupBy("month_date", "mrr_movement_type")
        .agg(
            F.count("client_id").alias("clients"),
            money_sum(F.col("mrr")).alias("total_mrr"),
            money_sum(F.col("mrr_change")).alias("mrr_change"),
        )
        .orderBy("month_date", "mrr_movement_type")
    )


def mrr_waterfall(movements: DataFrame) -> DataFrame:
    """The MRR waterfall of :func:`mrr_movements`, sorted by month and movement type."""
    return movement_summary(movements)


def mrr_by_category_month(monthly: DataFrame) -> DataFrame:
    """MRR and clients per month and product category (null category its own group)."""
    return monthly.groupBy("month_date", "product_cat_desc").agg(
        money_sum(F.col("mrr")).alias("mrr"),
        F.countDistinct("client_id").alias("clients"),
    )


def category_mrr_movements(monthly: DataFrame) -> DataFrame:
    """Each client's MRR in each product category against its previous observed month there.

    The movement rules are those of :func:`mrr_movements`, applied per
    (client, category) instead of per client, with a null category as its own
    line: a client moving revenue from one category to another shows as
    contraction or churn in one and new or expansion in the other.
    """
    by_line = Window.partitionBy("client_id", "product_cat_desc").orderBy("month_date")
    lines = monthly.select("client_id", "month_date", "product_cat_desc", to_units(F.col("mrr")).alias("_units"))
    lines = lines.withColumn("_prev", F.lag("_units").over(by_line))
    u, p = F.col("_units"), F.col("_prev")
    return lines.select(
        "client_id",
        "month_date",
        "product_cat_desc",
        from_units(u).alias("mrr"),
        _movement_type(u, p).alias("mrr_movement_type"),
        from_units(u - F.coalesce(p, F.lit(0))).alias("mrr_change"),
    )


def category_mrr_waterfall(monthly: DataFrame) -> DataFrame:
    """Per month, product category and movement type: clients, MRR and MRR change.

    Rows are unique per (client, month, category) before grouping, so client
    ids are counted without a distinct aggregate.
    """
    return (
        category_mrr_movements(monthly)
        .groupBy("month_date", "product_cat_desc", "mrr_movement_type")
        .agg(
            F.count("client_id").alias("clients"),
            money_sum(F.col("mrr")).alias("total_mrr"),
            money_sum(F.col("mrr_change")).alias("mrr_change"),
        )
        .orderBy("month_date", F.col("product_cat_desc").asc_nulls_first(), "mrr_movement_type")
    )
