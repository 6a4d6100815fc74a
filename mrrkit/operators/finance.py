"""Month-end figures for finance: revenue billed but not yet earned, and MRR as it was known at the time."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mrrkit.functions.money import from_units, round_half_away, to_units
from mrrkit.functions.parsing import first_of_month, month_index
from mrrkit.operators import cleaning, marts

#: Decimal places of the exact amounts that are summed before rounding to money.
_PLACES = 10
_WHOLE = "decimal(38,0)"
_MONTHS = "decimal(24,6)"

SCHEDULE = ("opening", "billed", "earned", "closing", "next_12_months")


def deferred_revenue(staged_orders: DataFrame, report_date: str | dt.date) -> DataFrame:
    """Per calendar month: revenue billed for terms not yet served, from the first sale to the report date.

    A revenue-valid line is billed whole in its order month and earned in
    equal parts over its term, the last part being what is left of it; without a positive term
    it is earned at once. ``opening`` and ``closing`` are the unearned balances,
    ``next_12_months`` is the part of ``closing`` earned within a year. Months
    without sales have rows too; no valid line, no rows.

    Lines are first summed by month, price and term, and only the sums per
    month and term, a table that doesn't grow with the number of clients, are laid out over their months.
    """
    report = F.lit(str(report_date)).cast("date")
    last = first_of_month(F.date_sub(report, 1))
    term = F.when(F.col("duration_months") > 1, F.col("duration_months")).otherwise(F.lit(1.0))
    price = (F.col("productprice").cast(f"decimal(28,{_PLACES})") * F.lit(10**_PLACES)).cast(_WHOLE)
    sold = (
        staged_orders.filter(F.col("is_revenue_valid") & (F.col("orderdate") < report))
        .groupBy(first_of_month(F.col("orderdate")).alias("_from"), term.alias("_term"), "productprice")
        .agg(F.sum("quantity").alias("_quantity"))
        .groupBy("_from", "_term")
        .agg(F.sum(price * F.col("_quantity").cast("decimal(20,0)")).cast(_WHOLE).alias("_amount"))
    )
    until_last = (month_index(last) - month_index(F.col("_from")) + 1).cast("long")
    months = F.sequence(F.lit(1).cast("long"), F.least(F.ceil("_term").cast("long"), until_last))
    running = sold.withColumn("_month", F.explode(months))

    def served(later: int = 0) -> Column:
        """Months of the term served by the end of the row's month, or of one so much later."""
        return F.least(F.col("_month") + later, F.col("_term")).cast(_MONTHS)

    def part(months_of_term: Column) -> Column:
        return F.sum(F.col("_amount") * months_of_term.cast(_MONTHS) / F.col("_term").cast(_MONTHS))

    whole = F.col("_term").cast(_MONTHS)
    first = F.col("_month") == 1
    sums = running.groupBy(F.add_months("_from", F.col("_month").cast("int") - 1).alias("month_date")).agg(
        part(F.when(first, 0).otherwise(whole - served(-1))).alias("opening"),
        F.sum(F.when(first, F.col("_amount"))).alias("billed"),
        part(served() - served(-1)).alias("earned"),
        part(whole - served()).alias("closing"),
        part(served(12) - served()).alias("next_12_months"),
    )
    calendar = sold.agg(F.min("_from").alias("_first")).select(
        F.explode(F.sequence("_first", last, F.expr("INTERVAL 1 MONTH"))).alias("month_date")
    )
    to_money = F.lit(10 ** (_PLACES - 4))

    def money(total: str) -> Column:
        # Parts such as thirds are inexact far behind the last place; they are made whole before the rounding that counts.
        return from_units(round_half_away(F.round(F.coalesce(F.col(total), F.lit(0).cast(_WHOLE)), 0), to_money)).alias(total)

    return calendar.join(sums, "month_date", "left").select("month_date", *map(money, SCHEDULE))


def mrr_restatements(raw_orders: DataFrame, products: DataFrame, months: int = 12) -> DataFrame:
    """How much of each month's MRR was known at its end and up to ``months`` months later.

    A line is known from the first time any of its copies landed (UTC); one
    without a landing time counts only towards ``final_mrr``. Each order month
    with valid lines has a row for every number of months later.
    """
    copies = cleaning.clean_orders(raw_orders, carry=["loaded_at"])
    lines = copies.groupBy(*cleaning.ORDER_COLUMNS).agg(F.min("loaded_at").alias("_known_at"))
    fact = marts.order_fact(cleaning.flag_revenue_valid(lines), products, carry=["_known_at"]).filter("is_revenue_valid")
    known_on = F.date_from_unix_date(F.floor(F.unix_seconds("_known_at") / 86_400).cast("int"))
    late = month_index(known_on) - month_index(F.col("order_month"))
    units = to_units(F.col("mrr_contribution"))
    known = [F.sum(F.when(late <= n, units).otherwise(0)).alias(f"_known{n}") for n in range(months + 1)]
    totals = fact.groupBy(F.col("order_month").alias("month_date")).agg(F.sum(units).alias("_final"), *known)
    return totals.select("month_date", F.col("_final"), F.inline(F.array(*_states(range(months + 1))))).select(
        "month_date",
        "months_later",
        F.add_months("month_date", F.col("months_later").cast("int") + 1).alias("report_date"),
        from_units(F.col("_known")).alias("known_mrr"),
        from_units(F.col("_final")).alias("final_mrr"),
        (round_half_away(F.col("_known").cast(_WHOLE) * 10_000, F.col("_final")) / 100.0).alias("known_pct"),
    )


def _states(later: Sequence[int]) -> list[Column]:
    return [F.struct(F.lit(n).cast("long").alias("months_later"), F.col(f"_known{n}").alias("_known")) for n in later]
