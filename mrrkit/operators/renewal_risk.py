"""How likely each subscription term is to be renewed, learned from terms already decided."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import RFormula
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.operators.marts import GRACE_DAYS
from mrrkit.operators.retention import recurring_lines, renewal_terms
from mrrkit.plans.lineage import materialize

_FORMULA = "label ~ category + months + price + quantity + earlier_terms + days"


def describe_terms(fact: DataFrame) -> DataFrame:
    """What is known of each (subscription, expiry) term on the day of its first order line.

    Category, contract months, price and quantity of a line of that day, the
    days the term runs, and how many terms the subscription had begun before.
    Amounts are on a logarithmic scale, and a missing one reads as 0.
    """
    line = F.struct("orderdate", "product_cat_desc", "duration_months", "productprice", "quantity")
    earlier = F.rank().over(Window.partitionBy("subscription_id").orderBy("first.orderdate")) - 1

    def scaled(amount: str | Column) -> Column:
        return F.log1p(F.greatest(F.coalesce(F.nanvl(F.col(amount).cast("double"), F.lit(0.0)), F.lit(0.0)), F.lit(0.0)))

    return (
        recurring_lines(fact)
        .groupBy("subscription_id", "expiredate")
        .agg(F.min(line).alias("first"))
        .withColumns({"earlier": earlier, "runs": F.datediff("expiredate", "first.orderdate")})
        .select(
            "subscription_id",
            "expiredate",
            F.coalesce(F.nullif("first.product_cat_desc", F.lit("")), F.lit("none")).alias("category"),
            scaled("first.duration_months").alias("months"),
            scaled("first.productprice").alias("price"),
            scaled("first.quantity").alias("quantity"),
            scaled("earlier").alias("earlier_terms"),
            scaled("runs").alias("days"),
        )
    )


def score_renewal_risk(
    fact: DataFrame, score_from: str | dt.date, as_of: str | dt.date, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Terms expiring on or after ``score_from`` with ``renewal_probability``, and ``renewed`` where decided by ``as_of``.

    A logistic regression learns from the terms whose grace period was over at
    ``score_from``, so nothing that was unknown then enters the estimate. With
    no such term, every probability is 0.5. The terms are stored first, as
    learning reads them several times.
    """
    outcome = renewal_terms(fact, grace_days).select("subscription_id", "expiredate", "renewed")
    terms = materialize(describe_terms(fact).join(outcome, ["subscription_id", "expiredate"]), "terms")

    def decided(day: str | dt.date) -> Column:
        return F.col("expiredate") < F.date_sub(F.lit(str(day)).cast("date"), grace_days)

    past = terms.filter(decided(score_from)).withColumn("label", F.col("renewed").cast("double"))
    current = terms.filter(F.col("expiredate") >= F.lit(str(score_from)).cast("date"))
    if past.isEmpty():
        scored, probability = current, F.lit(0.5)
    else:
        formula = RFormula(formula=_FORMULA, handleInvalid="keep")
        model = Pipeline(stages=[formula, LogisticRegression(regParam=0.001, family="binomial")]).fit(past)
        scored, probability = model.transform(current), vector_to_array("probability")[1]
    return scored.select(
        "subscription_id",
        "expiredate",
        F.when(decided(as_of), F.col("renewed")).alias("renewed"),
        probability.alias("renewal_probability"),
    )
