"""Proposing the subscription of order lines that were exported without one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrkit.operators.cleaning import ORDER_COLUMNS

#: What decides the proposal: all lines that agree in these get the same one.
TERM = ("client_id", "product_id", "orderdate", "expiredate")


def link_orders_to_subscriptions(orders: DataFrame) -> DataFrame:
    """Deduplicated order lines without a subscription, each with the one that its neighbours in time suggest.

    A candidate is the subscription of a line of the same client and product
    whose term ends on the day this one starts, or starts on the day this one
    ends. ``candidates`` counts them; only a single one is proposed. Nulls
    match nothing, and proposals don't lead to further ones.

    Lines are reduced to distinct terms before the join, whose key includes the
    day, so a client with a large share of all lines is spread over many tasks.
    """
    unlinked = orders.filter(F.col("subscription_id").isNull())
    day = [F.struct(F.col(d).alias("_day"), F.lit(side).alias("_side")) for d, side in (("orderdate", "before"), ("expiredate", "after"))]
    wanted = unlinked.select(*TERM).distinct().select(*TERM, F.inline(F.array(*day)))
    day = [F.struct(F.col(d).alias("_day"), F.lit(side).alias("_side")) for d, side in (("expiredate", "before"), ("orderdate", "after"))]
    offered = (
        orders.filter(F.col("subscription_id").isNotNull())
        .select("client_id", "product_id", "subscription_id", F.inline(F.array(*day)))
        .distinct()
    )
    found = (
        wanted.join(offered, ["client_id", "product_id", "_day", "_side"])
        .groupBy(*[F.col(c).alias(f"_{c}") for c in TERM])
        .agg(F.countDistinct("subscription_id").alias("_candidates"), F.min("subscription_id").alias("_first"))
    )
    same_term = reduce(lambda a, b: a & b, (unlinked[c].eqNullSafe(found[f"_{c}"]) for c in TERM))
    return unlinked.join(found, same_term, "left").select(
        *[c for c in ORDER_COLUMNS if c != "subscription_id"],
        F.coalesce("_candidates", F.lit(0).cast("long")).alias("candidates"),
        F.when(F.col("_candidates") == 1, F.col("_first")).alias("proposed_subscription_id"),
    )
