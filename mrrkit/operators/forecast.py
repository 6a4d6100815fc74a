"""Next year's MRR per product category, from running terms and past growth."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.functions.money import from_units, to_units
from mrrkit.functions.parsing import month_index

#: New business is taken to grow from year to year by no less and no more than this.
GROWTH_RANGE = (0.5, 2.0)


def forecast_mrr(fact: DataFrame, report_date: str | dt.date) -> DataFrame:
    """Forecast the twelve months from the report date's month on, beside last year's forecast and outcome.

    MRR is spread over the terms of the lines. ``contracted_mrr`` comes from
    lines ordered before the forecast year began. ``forecast_mrr`` adds what
    orders of the year before brought to the same month of that year, times the growth
    of such new business over the year before that; the forecast of last year knows
    nothing ordered since. ``actual_mrr`` is null for the months ahead. Categories first sold
    within the last year have no forecast; a null category is one of its own.

    Lines are summed by category, order month and term before any month is
    written out, so everything after the first aggregate is as small as the catalogue's categories.
    """
    report = month_index(F.lit(str(report_date)).cast("date"))
    lines = fact.filter(F.col("is_revenue_valid") & (F.col("orderdate") < F.lit(str(report_date)).cast("date")))
    ordered = (month_index(F.col("order_month")) - report).cast("long")
    term = F.when(F.col("duration_months") > 0, F.ceil("duration_months")).otherwise(1).cast("long")
    sold = lines.groupBy("product_cat_desc", ordered.alias("_ordered"), F.least(term, 12 - ordered).alias("_term")).agg(
        F.sum(to_units(F.col("mrr_contribution"))).alias("_units")
    )
    month = F.explode(F.sequence("_ordered", F.col("_ordered") + F.col("_term") - 1)).alias("_month")
    spread = sold.select("product_cat_desc", "_ordered", "_units", month)
    # Every forecast category has all twelve months, also those in which nothing of it ran.
    months = F.explode(F.sequence(F.lit(-12).cast("long"), F.lit(-1).cast("long"))).alias("_month")
    known = sold.filter("_ordered < -12").select("product_cat_desc", "_ordered", F.lit(0).cast("long").alias("_units"))
    spread = spread.unionByName(known.distinct().select("*", months))

    def year(m: str) -> Column:
        """0 for the year that begins at the report date, -1 for the one before it."""
        return F.floor(F.col(m) / 12)

    def total(which: Column) -> Column:
        return F.sum(F.when(which, F.col("_units")).otherwise(0))

    is_new = year("_ordered") == year("_month")
    sums = spread.groupBy("product_cat_desc", F.pmod("_month", F.lit(12)).cast("int").alias("_month")).agg(
        F.min("_ordered").alias("_first"),
        *[total(year("_month") == y).alias(f"_all{-y}") for y in (0, -1)],
        *[total((year("_month") == y) & is_new).alias(f"_new{-y}") for y in (-1, -2, -3)],
    )
    category = Window.partitionBy("product_cat_desc")

    def expected(years_ago: int) -> Column:
        recent, before = (F.sum(f"_new{years_ago + n}").over(category) for n in (1, 2))
        growth = F.when(before > 0, F.greatest(F.least(recent / before, F.lit(GROWTH_RANGE[1])), F.lit(GROWTH_RANGE[0])))
        return F.rint(F.col(f"_new{years_ago + 1}") * F.coalesce(growth, F.lit(1.0))).cast("long")

    start = F.trunc(F.lit(str(report_date)).cast("date"), "month")

    def forecast(years_ago: int, contracted: Column, actual: Column) -> Column:
        return F.struct(
            F.add_months(start, F.col("_month") - 12 * years_ago).alias("month_date"),
            from_units(contracted).alias("contracted_mrr"),
            from_units(contracted + expected(years_ago)).alias("forecast_mrr"),
            from_units(actual).alias("actual_mrr"),
        )

    ahead = forecast(0, F.col("_all0"), F.lit(None).cast("long"))
    past = forecast(1, F.col("_all1") - F.col("_new1"), F.col("_all1"))
    both = sums.select("product_cat_desc", F.min("_first").over(category).alias("_first"), F.array(past, ahead).alias("_years"))
    return both.filter("_first < -12").select("product_cat_desc", F.inline("_years"))
