"""Connected components of a graph that stays spread over the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrkit.plans.lineage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: (node, root).

    ``edges`` has long columns ``a`` and ``b``; direction, repeats and loops
    don't matter. Nodes without an edge to another node have no row.

    Alternates large-star and small-star steps, which point each node at ever
    smaller neighbours and need about log(n) turns whatever the shape of the
    graph. Minima are aggregated before the shuffle and each step joins
    on a node, so a node with very many edges is a skewed join side that
    adaptive execution splits. Only two totals per turn reach the driver.
    """
    links = _distinct(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b"))
    links = materialize(links, "links")
    before = None
    while True:
        links = materialize(_distinct(_small_star(_large_star(links))), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = now


def _distinct(links: DataFrame) -> DataFrame:
    return links.filter("a != b").distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy(F.col("a").alias("centre")).agg(F.min("b").alias("least"))
    return (
        both.join(least, F.col("a") == F.col("centre"))
        .filter("b > a")
        .select(F.col("b").alias("a"), F.least("least", "centre").alias("b"))
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy(F.col("a").alias("centre")).agg(F.min("b").alias("least"))
    return (
        down.join(least, F.col("a") == F.col("centre"))
        .select(F.col("b").alias("a"), F.col("least").alias("b"))
        .unionByName(least.select(F.col("centre").alias("a"), F.col("least").alias("b")))
    )
