"""Revenue recognition variants of the monthly MRR mart.

The core mart books a line's whole monthly contribution in its order month
only. These operators give the views the business usually means by MRR:

* :func:`mrr_spread` recognises the contribution in every month of the term;
* :func:`calendar_waterfall` compares calendar months, reading a missing month
  as 0, so churn to zero and reactivation appear and the waterfall reconciles;
* :func:`mrr_net_of_refunds` nets recurring refunds in the month recorded.

All return relations with the mart's columns, so every KPI accepts them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.functions.money import contribution_units, from_units, to_units
from mrrkit.functions.parsing import month_index
from mrrkit.operators.marts import MRR_COLUMNS, aggregate_mrr, movement_summary

#: Last month recognised by the term-spread and calendar views.
THROUGH = "2024-12-01"


def _date(d: str | dt.date):
    return F.lit(str(d)).cast("date")


def mrr_spread(fact: DataFrame, through: str | dt.date = THROUGH) -> DataFrame:
    """Recognise each valid line's contribution in each of the ``ceil(term)`` months from its order month.

    A line without a positive term appears only in its order month, with 0.
    Months past ``through`` are left out.

    A line counts as two events, one where its term starts and one where it
    ends, however long the term is. Running sums over the events of a client
    and category give the MRR between two of them, and the months are written out only then.
    Subscriptions and products are counted from the months in which the first
    of their lines starts and the last one ends.
    """
    last = _date(through)
    valid = fact.filter(F.col("is_revenue_valid") & (F.col("order_month") <= last))
    term = F.col("duration_months")
    start, end = month_index(F.col("order_month")), month_index(last) + 1
    spans = F.when(term > 0, F.ceil(term).cast("long")).otherwise(F.lit(1))
    units = to_units(F.col("mrr_contribution"))
    events = F.array(
        F.struct(start.alias("_at"), F.lit(1).alias("_lines"), units.alias("_units")),
        F.struct(F.least(start + spans, end).cast("int").alias("_at"), F.lit(-1).alias("_lines"), (-units).alias("_units")),
    )
    # One shuffle by everything that is summed or counted; the three views below share it.
    events = (
        valid.select("client_id", "product_cat_desc", "subscription_id", "product_id", F.inline(events))
        .groupBy("client_id", "product_cat_desc", "subscription_id", "product_id", "_at")
        .agg(F.sum("_lines").alias("_lines"), F.sum("_units").alias("_units"))
    )
    line = ["client_id", "product_cat_desc"]
    none = F.lit(0).cast("long")
    changes = (
        events.select(*line, "_at", "_lines", "_units", none.alias("_subscriptions"), none.alias("_products"))
        .unionByName(_presence(events, line, "subscription_id", "_subscriptions"), allowMissingColumns=True)
        .unionByName(_presence(events, line, "product_id", "_products"), allowMissingColumns=True)
        .groupBy(*line, "_at")
        .agg(*(F.sum(F.coalesce(c, none)).alias(c) for c in ("_lines", "_units", "_subscriptions", "_products")))
    )
    by_month = Window.partitionBy(*line).orderBy("_at")
    running = changes.select(
        *line,
        "_at",
        F.lead("_at").over(by_month).alias("_until"),
        *(F.sum(c).over(by_month).alias(c) for c in ("_lines", "_units", "_subscriptions", "_products")),
    ).filter("_lines > 0")
    month = F.make_date(F.floor((F.col("_at") - 1) / 12).cast("int"), ((F.col("_at") - 1) % 12 + 1).cast("int"), F.lit(1))
    return running.withColumn("_at", F.explode(F.sequence("_at", F.col("_until") - 1))).select(
        "client_id",
        month.alias("month_date"),
        "product_cat_desc",
        from_units(F.col("_units")).alias("mrr"),
        F.col("_subscriptions").alias("active_subscriptions"),
        F.col("_products").alias("distinct_products"),
    )


def _presence(events: DataFrame, line: list[str], key: str, name: str) -> DataFrame:
    """1 in ``name`` where the first running line of a key starts, -1 where the last one ends; null keys don't count."""
    by_month = Window.partitionBy(*line, key).orderBy("_at")
    running = (
        events.filter(F.col(key).isNotNull())
        .groupBy(*line, key, "_at")
        .agg(F.sum("_lines").alias("_change"))
        .withColumn("_now", F.sum("_change").over(by_month))
    )
    change = (F.col("_now") > 0).cast("long") - (F.col("_now") - F.col("_change") > 0).cast("long")
    return running.select(*line, "_at", change.alias(name)).filter(F.col(name) != 0)


def calendar_client_months(monthly: DataFrame, through: str | dt.date = THROUGH) -> DataFrame:
    """(client, month) with this and the previous calendar month's MRR units, 0 when absent.

    A client-month is kept when the client has rows in it or in the month
    before, up to ``through``. Each row is read once and counts towards its own
    month and the next; the repartition on client lets the later window reuse
    the shuffle.
    """
    units, zero = to_units(F.col("mrr")), F.lit(0).cast("long")
    current = F.struct(F.col("month_date"), units.alias("_cur"), zero.alias("_prev"))
    following = F.struct(F.add_months("month_date", 1).alias("month_date"), zero.alias("_cur"), units.alias("_prev"))
    return (
        monthly.select("client_id", F.inline(F.array(current, following)))
        .filter(F.col("month_date") <= _date(through))
        .repartition("client_id")
        .groupBy("client_id", "month_date")
        .agg(F.sum("_cur").alias("_cur"), F.sum("_prev").alias("_prev"))
    )


def calendar_movements(monthly: DataFrame, through: str | dt.date = THROUGH) -> DataFrame:
    """Per client and calendar month: MRR, previous month's MRR and the movement type.

    new: from 0 to positive with no earlier positive month; reactivation: the
    same after an earlier positive month; churn: positive to 0; expansion,
    contraction or flat between two positive months; flat from 0 to 0.
    """
    cm = calendar_client_months(monthly, through)
    earlier = Window.partitionBy("client_id").orderBy("month_date").rowsBetween(Window.unboundedPreceding, -1)
    cm = cm.withColumn("_was_positive", F.coalesce(F.max((F.col("_cur") > 0).cast("int")).over(earlier), F.lit(0)))
    cur, prev = F.col("_cur"), F.col("_prev")
    movement = (
        F.when((prev == 0) & (cur > 0) & (F.col("_was_positive") == 0), "new")
        .when((prev == 0) & (cur > 0), "reactivation")
        .when((prev > 0) & (cur == 0), "churn")
        .when((prev > 0) & (cur > prev), "expansion")
        .when((prev > 0) & (cur < prev), "contraction")
        .otherwise("flat")
    )
    return cm.select(
        "client_id",
        "month_date",
        from_units(cur).alias("mrr"),
        from_units(prev).alias("prev_mrr"),
        movement.alias("mrr_movement_type"),
        from_units(cur - prev).alias("mrr_change"),
    )


def calendar_waterfall(monthly: DataFrame, through: str | dt.date = THROUGH) -> DataFrame:
    """Waterfall over calendar months: clients, MRR and change per month and movement type.

    A month's changes add up to its total MRR minus the previous month's.
    """
    return movement_summary(calendar_movements(monthly, through))


def refund_line(fact: DataFrame):
    """Recurring refund lines: negative price, positive quantity and term."""
    return (
        (F.col("flag_recurring") == 1)
        & (F.col("productprice") < 0)
        & (F.col("quantity") > 0)
        & (F.col("duration_months") > 0)
    )


def mrr_net_of_refunds(fact: DataFrame) -> DataFrame:
    """Monthly MRR with recurring refunds netted in the month recorded; may be negative.

    A refund line contributes ``price * quantity / term`` rounded half away
    from zero to 4 places; a valid line its usual contribution.
    """
    refund = F.coalesce(refund_line(fact), F.lit(False))
    counted = fact.filter(F.col("is_revenue_valid") | refund).select(
        "client_id",
        "order_month",
        "product_cat_desc",
        "subscription_id",
        "product_id",
        F.when(
            F.col("is_revenue_valid"), to_units(F.col("mrr_contribution"))
        ).otherwise(contribution_units(F.col("productprice"), F.col("quantity"), F.col("duration_months"))).alias(
            "_units"
        ),
    )
    return aggregate_mrr(counted, month_col="order_month").select(*MRR_COLUMNS)
