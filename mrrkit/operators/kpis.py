"""The ten recurring-revenue KPIs and the monthly board that joins them.

All KPIs read the monthly MRR mart (or any relation with its columns, such as
the term-spread MRR), the subscription dimension and staging orders. Money is
summed in exact 1/10^4 units and every percentage or ratio is rounded half
away from zero on exact values (see :mod:`mrrkit.functions.money`).
Per-month results are tiny (one row per calendar month), so their final sort
and the global ``lag`` of :func:`mrr_growth` run on a few hundred rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.functions.money import contribution_units, from_units, money_sum, rounded_ratio, to_units
from mrrkit.functions.parsing import first_of_month

#: Months after joining at which cohort retention is measured.
RETENTION_OFFSETS = (3, 6, 12)


def single_row(*parts: DataFrame) -> DataFrame:
    """Combine one-row aggregates with distinct columns into one row (no join needed)."""
    cols = [c for p in parts for c in p.columns]
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p, allowMissingColumns=True)
    return merged.agg(*[F.max(c).alias(c) for c in cols])


def _units_by_month(monthly: DataFrame) -> DataFrame:
    return monthly.groupBy("month_date").agg(
        F.sum(to_units(F.col("mrr"))).alias("_units"),
        F.countDistinct("client_id").alias("active_clients"),
    )


def total_mrr(monthly: DataFrame) -> DataFrame:
    """KPI 1: total MRR per month with rows; months without rows are absent."""
    return (
        monthly.groupBy("month_date")
        .agg(money_sum(F.col("mrr")).alias("total_mrr"))
        .orderBy("month_date")
    )


def _growth_pct(cur: Column, prev: Column) -> Column:
    return F.when(prev != 0, rounded_ratio((cur - prev) * 100, prev, 0, 2))


def mrr_growth(monthly: DataFrame) -> DataFrame:
    """KPI 2: percent change of total MRR from the previous observed month.

    Null for the first month and when the previous month's MRR is 0.
    """
    months = monthly.groupBy("month_date").agg(F.sum(to_units(F.col("mrr"))).alias("_units"))
    prev = F.lag("_units").over(Window.orderBy("month_date"))
    return (
        months.withColumn("_prev", prev)
        .select(
            "month_date",
            from_units(F.col("_units")).alias("mrr"),
            from_units(F.col("_prev")).alias("prev_mrr"),
            _growth_pct(F.col("_units"), F.col("_prev")).alias("mrr_growth_pct"),
        )
        .orderBy("month_date")
    )


def new_mrr(monthly: DataFrame) -> DataFrame:
    """KPI 3: MRR of clients in their first observed month, per month.

    A client's first month comes from a windowed ``min`` over its rows (one
    shuffle by client; the mart has at most a few rows per client and month).
    """
    return _first_month_mrr(monthly).select("month_date", from_units(F.col("_new")).alias("new_mrr")).orderBy("month_date")


def active_base(subscriptions: DataFrame, staged_orders: DataFrame) -> DataFrame:
    """KPI 4: distinct ACTIVE subscriptions and the distinct clients holding them.

    Clients are reached through order lines (valid or not) naming an ACTIVE
    subscription. Lines are first reduced to distinct (subscription, client)
    pairs, hashed on both, so a subscription with very many lines cannot
    overload one task of the semi join.
    """
    active = subscriptions.filter(F.col("subscription_status_clean") == "ACTIVE").select("subscription_id")
    subs = active.agg(F.countDistinct("subscription_id").alias("active_subscriptions"))
    holders = (
        staged_orders.select("client_id", "subscription_id")
        .filter(F.col("subscription_id").isNotNull())
        .distinct()
        .join(active.distinct(), "subscription_id", "left_semi")
        .agg(F.countDistinct("client_id").alias("active_clients"))
    )
    return single_row(subs, holders).select(
        F.col("active_subscriptions").cast("long"), F.col("active_clients").cast("long")
    )


def arpu(monthly: DataFrame) -> DataFrame:
    """KPI 5: MRR per distinct client with a row that month (zero-MRR clients count)."""
    return (
        _units_by_month(monthly)
        .select(
            "month_date",
            from_units(F.col("_units")).alias("total_mrr"),
            "active_clients",
            rounded_ratio(F.col("_units"), F.col("active_clients"), 4, 2).alias("arpu"),
        )
        .orderBy("month_date")
    )


def churned_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """KPI 6: churned subscription rows per month of expiry."""
    return (
        subscriptions.filter(F.col("is_churned"))
        .groupBy(first_of_month(F.col("expire_date")).alias("churn_month"))
        .agg(F.count(F.lit(1)).alias("churned_subscriptions"))
        .orderBy("churn_month")
    )


def subscription_holders(order_lines: DataFrame, *columns: str) -> DataFrame:
    """Distinct (subscription, client) pairs of order lines, with any further ``columns``.

    Reducing lines to pairs first means a join on ``subscription_id`` shuffles each pair once.
    """
    named = order_lines.filter(F.col("subscription_id").isNotNull())
    return named.select("subscription_id", "client_id", *columns).distinct()


def churned_clients(subscriptions: DataFrame, staged_orders: DataFrame, period: Column, name: str) -> DataFrame:
    """Distinct clients with a churned subscription, per ``period`` made of its ``expire_date``; a null period is left out."""
    churned = subscriptions.filter(F.col("is_churned")).select("subscription_id", period.alias(name))
    return (
        churned.filter(F.col(name).isNotNull())
        .distinct()
        .join(subscription_holders(staged_orders), "subscription_id")
        .groupBy(name)
        .agg(F.countDistinct("client_id").alias("churned_clients"))
    )


def churned_clients_by_month(subscriptions: DataFrame, staged_orders: DataFrame) -> DataFrame:
    """Distinct clients per expiry month of their churned subscriptions."""
    return churned_clients(subscriptions, staged_orders, first_of_month(F.col("expire_date")), "month_date")


def customer_churn_rate(monthly: DataFrame, subscriptions: DataFrame, staged_orders: DataFrame) -> DataFrame:
    """KPI 7: clients with a churning subscription as a percent of clients with MRR.

    Churned clients need not have MRR that month, so the rate can pass 100;
    churn in months without MRR rows is not reported.
    """
    active = monthly.groupBy("month_date").agg(F.countDistinct("client_id").alias("active_clients"))
    churned = churned_clients_by_month(subscriptions, staged_orders)
    joined = active.join(churned, "month_date", "left").withColumn(
        "churned_clients", F.coalesce(F.col("churned_clients"), F.lit(0)).cast("long")
    )
    return joined.select(
        "month_date",
        "active_clients",
        "churned_clients",
        rounded_ratio(F.col("churned_clients") * 100, F.col("active_clients"), 0, 2).alias("churn_rate_pct"),
    ).orderBy("month_date")


def cross_sell_rate(monthly: DataFrame, min_categories: int = 2) -> DataFrame:
    """KPI 8: share of clients with MRR in ``min_categories`` or more categories, ever.

    Rows with a null category are ignored, so clients with only such rows are
    in neither count.
    """
    per_client = (
        monthly.filter(F.col("product_cat_desc").isNotNull())
        .groupBy("client_id")
        .agg(F.countDistinct("product_cat_desc").alias("_n"))
    )
    counts = per_client.agg(
        F.count(F.lit(1)).alias("total_clients"),
        F.count_if(F.col("_n") >= min_categories).alias("cross_sell_clients"),
    )
    return counts.select(
        F.col("total_clients").cast("long"),
        F.col("cross_sell_clients").cast("long"),
        rounded_ratio(F.col("cross_sell_clients") * 100, F.col("total_clients"), 0, 2).alias("cross_sell_rate_pct"),
    )


def client_months(monthly: DataFrame) -> DataFrame:
    """Distinct (client, month) pairs with MRR rows."""
    return monthly.select("client_id", "month_date").distinct()


def _retained_at_offsets(members: DataFrame, monthly: DataFrame, offsets: Sequence[int]) -> DataFrame:
    """Distinct (join_month, offset, client) where the client has MRR ``offset`` months after joining.

    Each member row asks for its few target months, and those are matched to
    client months with an equi-join on (client, month): selective, and a
    large client's rows spread over its months instead of one key. Both sides
    are shuffled: the targets are several times the customers, far more than
    their size estimate says, so they must not be broadcast.
    """
    targets = members.select(
        "client_id", "join_month", F.explode(F.array(*[F.lit(k) for k in offsets])).alias("_offset")
    ).withColumn("_target", F.add_months(F.col("join_month"), F.col("_offset")))
    cm = client_months(monthly)
    hits = targets.hint("merge").join(
        cm, (targets["client_id"] == cm["client_id"]) & (targets["_target"] == cm["month_date"])
    )
    return hits.select("join_month", "_offset", targets["client_id"]).distinct()


def cohort_retention(customers: DataFrame, monthly: DataFrame, offsets: Sequence[int] = RETENTION_OFFSETS) -> DataFrame:
    """KPI 9: per join-month cohort, distinct clients with MRR 0, 3, 6 and 12 months in.

    Cohorts are the join months of customers with any MRR row; a null join
    month is its own cohort with zero counts. Counts, not shares.
    """
    members = customers.select("client_id", "join_month")
    with_mrr = monthly.select("client_id").distinct()
    cohorts = members.join(with_mrr, "client_id", "left_semi").select("join_month").distinct()
    all_offsets = [0, *offsets]
    hits = _retained_at_offsets(members.filter(F.col("join_month").isNotNull()), monthly, all_offsets)
    counts = hits.groupBy("join_month").agg(
        *[F.count_if(F.col("_offset") == k).alias(f"_c{k}") for k in all_offsets]
    )
    joined = cohorts.join(counts, cohorts["join_month"].eqNullSafe(counts["join_month"]), "left")
    names = ["cohort_size"] + [f"retained_m{k}" for k in offsets]
    return joined.select(
        cohorts["join_month"].alias("cohort_month"),
        *[F.coalesce(F.col(f"_c{k}"), F.lit(0)).cast("long").alias(n) for k, n in zip(all_offsets, names)],
    ).orderBy("cohort_month")


def retention_rates(
    customers: DataFrame,
    monthly: DataFrame,
    offsets: Sequence[int] = RETENTION_OFFSETS,
    exclude_migration: bool = True,
) -> DataFrame:
    """Cohort retention as a percent of everyone who joined in the month.

    Customers with an unknown join month, and (by default) the migration
    cohort, are left out; a null migration flag does not exclude.
    """
    members = customers.filter(F.col("join_month").isNotNull())
    if exclude_migration:
        members = members.filter(~F.coalesce(F.col("is_migration_cohort"), F.lit(False)))
    members = members.select("client_id", "join_month")
    sizes = members.groupBy("join_month").agg(F.countDistinct("client_id").alias("cohort_clients"))
    hits = _retained_at_offsets(members, monthly, offsets)
    counts = hits.groupBy("join_month").agg(*[F.count_if(F.col("_offset") == k).alias(f"_r{k}") for k in offsets])
    joined = sizes.join(counts, "join_month", "left")
    return joined.select(
        F.col("join_month").alias("cohort_month"),
        "cohort_clients",
        *[
            rounded_ratio(F.coalesce(F.col(f"_r{k}"), F.lit(0)) * 100, F.col("cohort_clients"), 0, 2).alias(
                f"retained_m{k}_pct"
            )
            for k in offsets
        ],
    ).orderBy("cohort_month")


def customer_ltv(monthly: DataFrame) -> DataFrame:
    """KPI 10: average lifespan, average summed MRR, their ratio and the simplified LTV.

    Lifespan is last month minus first month plus one, gaps included. The
    ratio uses the unrounded means.
    """
    idx = F.year("month_date") * 12 + F.month("month_date")
    per_client = monthly.groupBy("client_id").agg(
        (F.max(idx) - F.min(idx) + 1).alias("_life"),
        F.sum(to_units(F.col("mrr"))).alias("_units"),
    )
    sums = per_client.agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("_life").alias("_life"),
        F.sum("_units").alias("_units"),
    )
    revenue = rounded_ratio(F.col("_units"), F.col("_n"), 4, 2)
    return sums.select(
        rounded_ratio(F.col("_life"), F.col("_n"), 0, 1).alias("avg_lifespan_months"),
        revenue.alias("avg_total_revenue"),
        rounded_ratio(F.col("_units"), F.col("_life"), 4, 2).alias("avg_monthly_arpu"),
        revenue.alias("simplified_ltv"),
    )


def _first_month_mrr(monthly: DataFrame) -> DataFrame:
    first = F.min("month_date").over(Window.partitionBy("client_id"))
    return (
        monthly.withColumn("_first", first)
        .filter(F.col("month_date") == F.col("_first"))
        .groupBy("month_date")
        .agg(F.sum(to_units(F.col("mrr"))).alias("_new"))
    )


def monthly_kpi_board(monthly: DataFrame, subscriptions: DataFrame, staged_orders: DataFrame) -> DataFrame:
    """One row per month with MRR, growth, new MRR, active clients, ARPU and churn.

    The figures equal those of the individual KPIs. Total MRR and active
    clients come from one aggregate per month, which also feeds growth, ARPU
    and the churn rate; the joins are between per-month tables of a few
    hundred rows.
    """
    per_month = _units_by_month(monthly).withColumn("_prev", F.lag("_units").over(Window.orderBy("month_date")))
    board = per_month.join(_first_month_mrr(monthly), "month_date", "left").join(
        churned_clients_by_month(subscriptions, staged_orders), "month_date", "left"
    )
    churned = F.coalesce(F.col("churned_clients"), F.lit(0)).cast("long")
    return board.select(
        "month_date",
        from_units(F.col("_units")).alias("total_mrr"),
        _growth_pct(F.col("_units"), F.col("_prev")).alias("mrr_growth_pct"),
        from_units(F.coalesce(F.col("_new"), F.lit(0))).alias("new_mrr"),
        "active_clients",
        rounded_ratio(F.col("_units"), F.col("active_clients"), 4, 2).alias("arpu"),
        churned.alias("churned_clients"),
        rounded_ratio(churned * 100, F.col("active_clients"), 0, 2).alias("churn_rate_pct"),
    ).orderBy("month_date")


def kpi_period_report(
    monthly: DataFrame, subscriptions: DataFrame, staged_orders: DataFrame, from_month: str | dt.date, to_month: str | dt.date
) -> DataFrame:
    """The KPIs over a range of months, both ends included, and over the equally long range before it.

    Clients are counted once per range, which monthly figures can't give. A
    month's own range shows the figures of :func:`monthly_kpi_board`. Ratios are
    null when nothing is there to divide by.
    """
    start, end = (dt.date.fromisoformat(str(m)).replace(day=1) for m in (from_month, to_month))
    length = (end.year - start.year) * 12 + end.month - start.month + 1
    start, end = (F.lit(day).cast("date") for day in (start, end))
    before = F.add_months(start, -length)

    def period(month: Column) -> Column:
        return F.when(month.between(start, end), start).when((month >= before) & (month < start), before)

    first = F.min("month_date").over(Window.partitionBy("client_id"))
    rows = (
        monthly.select("*", first.alias("_first"), to_units(F.col("mrr")).alias("_units"))
        .withColumn("period_start", period(F.col("month_date")))
        .filter(F.col("period_start").isNotNull())
    )
    clients = rows.groupBy("period_start", "client_id").agg(
        F.sum("_units").alias("_units"),
        F.sum(F.when(F.col("month_date") == F.col("_first"), F.col("_units"))).alias("_new"),
        F.countDistinct("product_cat_desc").alias("_categories"),
    )
    sums = clients.groupBy("period_start").agg(
        F.sum("_units").alias("_units"),
        F.sum("_new").alias("_new"),
        F.count("*").alias("active_clients"),
        F.count_if(F.col("_categories") > 0).alias("_buyers"),
        F.count_if(F.col("_categories") > 1).alias("_cross"),
    )
    churned = churned_clients(subscriptions, staged_orders, period(first_of_month(F.col("expire_date"))), "period_start")
    periods = monthly.sparkSession.range(1).select(F.explode(F.array(before, start)).alias("period_start"))
    counts = ["_units", "_new", "active_clients", "_buyers", "_cross", "churned_clients"]
    board = periods.join(sums, "period_start", "left").join(churned, "period_start", "left").fillna(0, counts)
    return board.select(
        "period_start",
        F.add_months("period_start", length - 1).alias("period_end"),
        from_units(F.col("_units")).alias("total_mrr"),
        from_units(F.col("_new")).alias("new_mrr"),
        "active_clients",
        rounded_ratio(F.col("_units"), F.col("active_clients"), 4, 2).alias("arpu"),
        "churned_clients",
        rounded_ratio(F.col("churned_clients") * 100, F.col("active_clients")).alias("churn_rate_pct"),
        rounded_ratio(F.col("_cross") * 100, F.col("_buyers")).alias("cross_sell_rate_pct"),
    ).orderBy("period_start")


def at_risk_by_expiry_month(subscriptions: DataFrame) -> DataFrame:
    """At-risk subscriptions per month of expiry (null expiry its own row), with the churned among them."""
    return (
        subscriptions.filter(F.col("is_at_risk"))
        .groupBy(first_of_month(F.col("expire_date")).alias("expire_month"))
        .agg(F.count(F.lit(1)).alias("at_risk"), F.count_if(F.col("is_churned")).alias("churned"))
        .orderBy(F.col("expire_month").asc_nulls_first())
    )


def subscription_status_summary(subscriptions: DataFrame) -> DataFrame:
    """Rows per status class with churned, at-risk and missing-status counts.

    Expects the subscription dimension with the untrimmed raw ``status``
    carried alongside (see :func:`mrrkit.operators.marts.subscription_dim`).
    """
    missing = F.col("status").isNull() | (F.col("status") == "NULL")
    return subscriptions.groupBy("subscription_status_clean").agg(
        F.count(F.lit(1)).alias("subscriptions"),
        F.count_if(F.col("is_churned")).alias("churned"),
        F.count_if(F.coalesce(F.col("is_at_risk"), F.lit(False))).alias("at_risk"),
        F.count_if(missing).alias("missing_status"),
    )


def documented_active_base(classified: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Subscriptions active by the written definition, counted by status class.

    Active: unexpired on ``as_of`` and a trimmed status that is missing or not
    CANCELLED, TO DELETE or SUSPENDED. The ACTIVE row holds every subscription
    the classification calls active; other rows show where the definitions part.
    """
    excluded = F.col("status_raw").isin("CANCELLED", "TO DELETE", "SUSPENDED")
    keep = (F.col("expire_date") >= F.lit(str(as_of)).cast("date")) & (
        F.col("status_raw").isNull() | ~excluded
    )
    return (
        classified.filter(keep)
        .groupBy("subscription_status_clean")
        .agg(F.count(F.lit(1)).alias("documented_active"))
    )


def approx_active_clients(monthly: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month: exact MRR, approximate distinct clients (HyperLogLog++) and ARPU from it.

    The sketch keeps memory per month fixed however many clients there are;
    ``rsd`` is its relative standard deviation.
    """
    per_month = monthly.groupBy("month_date").agg(
        F.sum(to_units(F.col("mrr"))).alias("_units"),
        F.approx_count_distinct("client_id", rsd).alias("active_clients"),
    )
    return per_month.select(
        "month_date",
        from_units(F.col("_units")).alias("total_mrr"),
        "active_clients",
        rounded_ratio(F.col("_units"), F.col("active_clients"), 4, 2).alias("arpu"),
    ).orderBy("month_date")


def currency_mix(staged_orders: DataFrame) -> DataFrame:
    """Order lines, revenue-valid lines and MRR contribution per currency (null its own row).

    MRR adds up prices in every currency as if they were one; this report
    sizes what that assumption hides. MRR is each valid line's monthly
    contribution (price times quantity over a positive term, rounded half
    away from zero to 4 places), summed exactly.
    """
    earns = F.col("is_revenue_valid") & (F.col("duration_months") > 0)
    units = F.when(earns, contribution_units(F.col("productprice"), F.col("quantity"), F.col("duration_months")))
    return (
        staged_orders.groupBy("currency")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("is_revenue_valid")).alias("valid_lines"),
            from_units(F.coalesce(F.sum(units), F.lit(0))).alias("mrr"),
        )
        .orderBy(F.col("currency").asc_nulls_first())
    )


def churn_by_customer_attribute(
    monthly: DataFrame,
    customers: DataFrame,
    subscriptions: DataFrame,
    staged_orders: DataFrame,
    attribute: str,
) -> DataFrame:
    """KPI 7 per value of a cleaned customer attribute (segment, country, ...).

    A client counts under every value its customer records carry (a null
    value is its own group); clients without a customer record are left out.
    Active and churned clients are defined as in :func:`customer_churn_rate`.
    Customer records are reduced to distinct (client, value) pairs before the
    joins, so repeated records do not multiply clients.
    """
    values = customers.select("client_id", attribute).distinct()
    active = (
        monthly.select("client_id", "month_date").distinct()
        .join(values, "client_id")
        .groupBy("month_date", attribute)
        .agg(F.countDistinct("client_id").alias("active_clients"))
    )
    churned_subs = (
        subscriptions.filter(F.col("is_churned"))
        .select("subscription_id", first_of_month(F.col("expire_date")).alias("month_date"))
        .distinct()
    )
    churned = (
        churned_subs.join(subscription_holders(staged_orders), "subscription_id")
        .select("client_id", "month_date")
        .distinct()
        .join(values, "client_id")
        .groupBy("month_date", attribute)
        .agg(F.countDistinct("client_id").alias("churned_clients"))
    )
    joined = active.join(
        churned,
        (active["month_date"] == churned["month_date"]) & active[attribute].eqNullSafe(churned[attribute]),
        "left",
    )
    n = F.coalesce(churned["churned_clients"], F.lit(0)).cast("long")
    return joined.select(
        active["month_date"],
        active[attribute],
        "active_clients",
        n.alias("churned_clients"),
        rounded_ratio(n * 100, F.col("active_clients"), 0, 2).alias("churn_rate_pct"),
    ).orderBy("month_date", F.col(attribute).asc_nulls_first())


def churn_by_segment(monthly: DataFrame, customers: DataFrame, subscriptions: DataFrame, staged_orders: DataFrame) -> DataFrame:
    """KPI 7 per cleaned customer segment."""
    return churn_by_customer_attribute(monthly, customers, subscriptions, staged_orders, "segment")


def churn_by_country(monthly: DataFrame, customers: DataFrame, subscriptions: DataFrame, staged_orders: DataFrame) -> DataFrame:
    """KPI 7 per cleaned customer country (``UNKNOWN`` where the export had none)."""
    return churn_by_customer_attribute(monthly, customers, subscriptions, staged_orders, "client_country")


#: Client buckets per month for the first ranking stage of :func:`top_clients_by_mrr`.
TOP_CLIENT_BUCKETS = 1024


def top_clients_by_mrr(monthly: DataFrame, k: int = 10, buckets: int = TOP_CLIENT_BUCKETS) -> DataFrame:
    """The ``k`` largest clients by MRR in each month, with their share of the month's MRR.

    A top-k report (the limit is the feature). Ranking is exact and two-stage,
    so no task holds all clients of a month: clients are first ranked inside
    hash buckets of each month and only each bucket's top ``k`` survive, then
    those few candidates are ranked per month. Ties go to the smaller client
    id. ``share_pct`` is the client's MRR over the month's total, rounded half
    away from zero to 2 places (null when the month's total is 0).
    """
    cm = monthly.groupBy("client_id", "month_date").agg(F.sum(to_units(F.col("mrr"))).alias("_units"))
    order = [F.col("_units").desc(), F.col("client_id").asc()]
    bucket = F.pmod(F.xxhash64("client_id"), F.lit(buckets))
    local = cm.withColumn("_bucket", bucket).withColumn(
        "_r", F.row_number().over(Window.partitionBy("month_date", "_bucket").orderBy(*order))
    ).filter(F.col("_r") <= k)
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("month_date").orderBy(*order))).filter(
        F.col("rank") <= k
    )
    totals = cm.groupBy("month_date").agg(F.sum("_units").alias("_total"))
    return (
        ranked.join(totals, "month_date")
        .select(
            "month_date",
            F.col("rank").cast("long").alias("rank"),
            "client_id",
            from_units(F.col("_units")).alias("mrr"),
            rounded_ratio(F.col("_units") * 100, F.col("_total"), 0, 2).alias("share_pct"),
        )
        .orderBy("month_date", "rank")
    )


def cohort_mrr_expansion(customers: DataFrame, monthly: DataFrame, through: str | dt.date = "2024-12-01") -> DataFrame:
    """Per join-month cohort and calendar month: clients with MRR, the cohort's MRR and its change.

    The change is against the cohort's previous calendar month (an absent
    month counts as 0), over months up to ``through`` where the cohort has
    MRR rows in the month or the month before. Customers with an unknown
    join month are left out; a client listed under two join months belongs to
    both cohorts. Client months are summed over categories first, so a
    cohort's rows stay few however large a client is.
    """
    members = customers.filter(F.col("join_month").isNotNull()).select("client_id", "join_month").distinct()
    cm = monthly.groupBy("client_id", "month_date").agg(F.sum(to_units(F.col("mrr"))).alias("_units"))
    per = (
        cm.join(members, "client_id")
        .groupBy("join_month", "month_date")
        .agg(F.count("client_id").alias("_clients"), F.sum("_units").alias("_units"))
    )
    zero = F.lit(0).cast("long")
    current = F.struct("month_date", "_clients", F.col("_units").alias("_cur"), zero.alias("_prev"))
    following = F.struct(
        F.add_months("month_date", 1).alias("month_date"), zero.alias("_clients"), zero.alias("_cur"), F.col("_units").alias("_prev")
    )
    both = (
        per.select("join_month", F.inline(F.array(current, following)))
        .filter(F.col("month_date") <= F.lit(str(through)).cast("date"))
        .groupBy("join_month", "month_date")
        .agg(F.sum("_clients").alias("clients"), F.sum("_cur").alias("_cur"), F.sum("_prev").alias("_prev"))
    )
    return both.select(
        F.col("join_month").alias("cohort_month"),
        "month_date",
        F.col("clients").cast("long").alias("clients"),
        from_units(F.col("_cur")).alias("mrr"),
        from_units(F.col("_cur") - F.col("_prev")).alias("mrr_change"),
    ).orderBy("cohort_month", "month_date")
