"""The renewal score: better than the base rate on later terms, and blind to what came after a term began."""

from __future__ import annotations

from pyspark.sql import functions as F

from mrrkit.operators import renewal_risk, retention
from mrrkit.plans import from_exports as fx


def test_score_beats_the_base_rate(spark, sf001):
    scored = fx.score_renewal_risk(spark, sf001).toPandas()
    assert scored.renewal_probability.between(0, 1).all() and not scored.duplicated(["subscription_id", "expiredate"]).any()
    decided = scored.expiredate.astype(str) < "2024-12-02"
    assert (scored.renewed.notna() == decided).all() and 1000 < decided.sum() < len(scored)
    past = retention.renewal_terms(fx.flag_revenue_valid(spark, sf001)).filter("expiredate < date'2023-12-02'")
    share = past.agg(F.avg(F.col("renewed").cast("double"))).first()[0]
    known = scored[decided]
    renewed = known.renewed.astype(float)
    assert ((known.renewal_probability - renewed) ** 2).mean() <= ((share - renewed) ** 2).mean()
    means = known.groupby(renewed).renewal_probability.mean()
    assert means[1.0] > means[0.0]


def test_later_lines_do_not_change_a_description(spark, data_root):
    fact = fx.order_fact(spark, f"{data_root}/sf0.001").filter("orderdate < date'2023-07-01'")
    early = fact.filter("orderdate < date'2022-07-01'")
    assert early.count() and renewal_risk.describe_terms(early).exceptAll(renewal_risk.describe_terms(fact)).count() == 0


def test_without_a_past_every_chance_is_even(spark, data_root):
    fact = fx.order_fact(spark, f"{data_root}/sf0.001").filter("expiredate >= date'2024-01-01'")
    chances = renewal_risk.score_renewal_risk(fact, "2024-01-01", "2025-01-01").select("renewal_probability").distinct()
    assert [r[0] for r in chances.collect()] == [0.5]


def test_order_lines_are_read_once_to_learn_and_score(spark, sf001):
    plan = fx.score_renewal_risk(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "expiredate" in plan and "productprice" not in plan
