"""How long business stays: revenue retention, renewals, the subscription base, and paths between categories."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.functions.money import from_units, rounded_ratio, to_units
from mrrkit.functions.parsing import first_of_month, month_index
from mrrkit.operators.kpis import subscription_holders
from mrrkit.operators.marts import GRACE_DAYS


def _date(day: str | dt.date) -> Column:
    return F.lit(str(day)).cast("date")


def revenue_retention(monthly: DataFrame, through: str | dt.date) -> DataFrame:
    """How much of the MRR of a year ago the same clients bring now, per month up to ``through``.

    The base is every client with MRR above 0 in the same month a year
    earlier. Net retention takes all they bring now; gross retention counts no
    client for more than its base, so growth of one never hides the loss of
    another. Each client month is read once and counts towards its own month
    and the one a year later.
    """
    units, zero = to_units(F.col("mrr")), F.lit(0).cast("long")
    now = F.struct(F.col("month_date"), units.alias("now"), zero.alias("base"))
    later = F.struct(F.add_months("month_date", 12).alias("month_date"), zero.alias("now"), units.alias("base"))
    clients = (
        monthly.select("client_id", F.inline(F.array(now, later)))
        .filter(F.col("month_date") <= _date(through))
        .groupBy("client_id", "month_date")
        .agg(F.sum("now").alias("now"), F.sum("base").alias("base"))
        .filter(F.col("base") > 0)
    )
    months = clients.groupBy("month_date").agg(
        F.count("*").alias("base_clients"),
        F.sum("base").alias("base"),
        F.sum("now").alias("net"),
        F.sum(F.least("now", "base")).alias("gross"),
    )
    return months.select(
        "month_date",
        "base_clients",
        from_units(F.col("base")).alias("base_mrr"),
        from_units(F.col("net")).alias("net_mrr"),
        from_units(F.col("gross")).alias("gross_mrr"),
        rounded_ratio(F.col("net") * 100, F.col("base")).alias("net_retention_pct"),
        rounded_ratio(F.col("gross") * 100, F.col("base")).alias("gross_retention_pct"),
    ).orderBy("month_date")


def recurring_lines(order_lines: DataFrame) -> DataFrame:
    """Recurring lines that give a subscription a term: with an expiry after the order date, refunds left out."""
    refund = F.coalesce(F.col("productprice") < 0, F.lit(False))
    return order_lines.filter((F.col("flag_recurring") == 1) & F.col("subscription_id").isNotNull() & ~refund).filter(
        F.col("expiredate") > F.col("orderdate")
    )


def renewal_terms(staged_orders: DataFrame, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Each subscription term, as (subscription, expiry), with ``renewed`` and ``renewed_late``.

    Terms come from :func:`recurring_lines`. A term is renewed when a line that runs
    longer was ordered at most ``grace_days`` after its expiry, and late when
    all such lines came after the expiry. Lines are reduced to one row per
    term before the window, so a subscription has at most a row per expiry date.
    """
    longer = Window.partitionBy("subscription_id").orderBy(F.desc("expiredate")).rowsBetween(Window.unboundedPreceding, -1)
    late_by = F.datediff(F.min("first_ordered").over(longer), "expiredate")
    return (
        recurring_lines(staged_orders)
        .groupBy("subscription_id", "expiredate")
        .agg(F.min("orderdate").alias("first_ordered"))
        .withColumn("late_by", late_by)
        .select(
            "subscription_id",
            "expiredate",
            F.coalesce(F.col("late_by") <= grace_days, F.lit(False)).alias("renewed"),
            F.coalesce(F.col("late_by").between(1, grace_days), F.lit(False)).alias("renewed_late"),
        )
    )


def renewal_rate_by_month(staged_orders: DataFrame, as_of: str | dt.date, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Terms per month of expiry whose grace period is over at ``as_of``, and how many were renewed."""
    return (
        renewal_terms(staged_orders, grace_days)
        .filter(F.col("expiredate") < F.date_sub(_date(as_of), grace_days))
        .groupBy(first_of_month(F.col("expiredate")).alias("expire_month"))
        .agg(
            F.count("*").alias("terms"),
            F.count_if("renewed").alias("renewed"),
            F.count_if("renewed_late").alias("renewed_late"),
        )
        .withColumn("renewal_rate_pct", rounded_ratio(F.col("renewed") * 100, F.col("terms")))
        .orderBy("expire_month")
    )


def subscription_base_by_month(subscriptions: DataFrame, through: str | dt.date) -> DataFrame:
    """Subscriptions running on the first of each month, and those gained and lost by the next.

    A subscription runs from its start to its expiry, whatever its status. The
    rows of one subscription are joined into unbroken runs of months first, so
    repeated or overlapping rows count once. Each run then adds one gain and
    one loss to its months, and only the sums per month are carried forward.
    """
    start_month = first_of_month(F.col("start_date"))
    first = F.when(F.col("start_date") == start_month, start_month).otherwise(F.add_months(start_month, 1))
    by_start = Window.partitionBy("subscription_id").orderBy("first")
    reached = F.max("until").over(by_start.rowsBetween(Window.unboundedPreceding, 0))
    runs = (
        subscriptions.select(
            "subscription_id", first.alias("first"), F.add_months(first_of_month(F.col("expire_date")), 1).alias("until")
        )
        .filter("subscription_id is not null and first < until")
        .groupBy("subscription_id", "first")
        .agg(F.max("until").alias("until"))
        .withColumns({"reached": reached, "next": F.lead("first").over(by_start)})
        .withColumn("before", F.lag("reached").over(by_start))
    )
    gain = F.struct(F.col("first").alias("at"), F.expr("int(before is null or first > before)").alias("gained"), F.lit(0).alias("lost"))
    loss = F.struct(F.col("reached").alias("at"), F.lit(0).alias("gained"), F.expr("int(next is null or next > reached)").alias("lost"))
    changes = (
        runs.select(F.inline(F.array(gain, loss)))
        .groupBy(F.add_months("at", -1).alias("month_date"))
        .agg(F.sum("gained").alias("gained"), F.sum("lost").alias("lost"))
    )
    # The month before the earliest start carries what already runs on that month's first day.
    earliest = F.add_months(F.min(start_month), -1)
    months = subscriptions.agg(earliest.alias("earliest")).filter(F.col("earliest") < _date(through)).select(
        "earliest", F.explode(F.sequence("earliest", _date(through), F.expr("interval 1 month"))).alias("month_date")
    )
    earlier = Window.orderBy("month_date").rowsBetween(Window.unboundedPreceding, -1)
    counted = months.join(changes, "month_date", "left").fillna(0, ["gained", "lost"])
    opening = F.coalesce(F.sum(F.col("gained") - F.col("lost")).over(earlier), F.lit(0))
    return (
        counted.withColumn("opening", opening)
        .filter(F.col("month_date") > F.col("earliest"))
        .select(
            "month_date",
            "opening",
            "gained",
            "lost",
            (F.col("opening") + F.col("gained") - F.col("lost")).alias("closing"),
            rounded_ratio(F.col("lost") * 100, F.col("opening")).alias("loss_rate_pct"),
        )
        .orderBy("month_date")
    )


def churn_by_product_category(subscriptions: DataFrame, fact: DataFrame) -> DataFrame:
    """Churned subscriptions and their clients per month of expiry and category of their order lines.

    A subscription with lines in several categories counts once in each; lines
    without a category are a group of their own.
    """
    churned = (
        subscriptions.filter("is_churned")
        .select("subscription_id", first_of_month(F.col("expire_date")).alias("churn_month"))
        .distinct()
    )
    return (
        churned.join(subscription_holders(fact, "product_cat_desc"), "subscription_id")
        .groupBy("churn_month", "product_cat_desc")
        .agg(
            F.countDistinct("subscription_id").alias("churned_subscriptions"),
            F.countDistinct("client_id").alias("churned_clients"),
        )
        .orderBy("churn_month", F.col("product_cat_desc").asc_nulls_first())
    )


def cross_sell_paths(monthly: DataFrame) -> DataFrame:
    """For each ordered pair of categories, the clients that entered the second after the first, and how soon.

    A client enters a category in its first month there. Clients are reduced
    to one row per category before those rows meet, so a client gives no more
    pairs than the catalogue has.
    """
    entries = (
        monthly.filter(F.col("product_cat_desc").isNotNull())
        .groupBy("client_id", "product_cat_desc")
        .agg(F.min(month_index(F.col("month_date"))).alias("entered"))
    )
    came = entries.select("client_id", F.col("product_cat_desc").alias("from_category"), F.col("entered").alias("from_month"))
    went = entries.select("client_id", F.col("product_cat_desc").alias("to_category"), F.col("entered").alias("to_month"))
    moves = (
        came.join(went, "client_id")
        .filter(F.col("to_month") > F.col("from_month"))
        .groupBy("from_category", "to_category")
        .agg(F.count("*").alias("moved_clients"), F.sum(F.col("to_month") - F.col("from_month")).alias("months"))
    )
    sizes = came.groupBy("from_category").agg(F.count("*").alias("from_clients"))
    return (
        moves.join(sizes, "from_category")
        .select(
            "from_category",
            "to_category",
            "from_clients",
            "moved_clients",
            rounded_ratio(F.col("moved_clients") * 100, F.col("from_clients")).alias("moved_pct"),
            rounded_ratio(F.col("months"), F.col("moved_clients"), 0, 1).alias("avg_months"),
        )
        .orderBy("from_category", "to_category")
    )
