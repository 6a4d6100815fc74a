"""Which products to offer a client next, learned from what clients bought together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.functions.parsing import strict_date
from mrrkit.plans.joins import broadcast_if_bounded

#: Rows of learned shares (product subcategories times products) up to which they are broadcast.
MAX_BROADCAST_SHARES = 1_000_000


def purchases(raw_orders: DataFrame, products: DataFrame, since: str | dt.date) -> DataFrame:
    """Distinct (client, product) pairs of order lines, with the product's subcategory.

    ``known`` and ``later`` tell whether the client has a line for it before ``since``, and from then on.
    Products missing from the cleaned catalogue are left out.
    """
    catalogue = products.groupBy(F.col("product_id").cast("long").alias("product_id")).agg(
        F.coalesce(F.min("product_subcat_desc"), F.lit("")).alias("subcategory")
    )
    early = strict_date(F.col("orderdate"), "orderdate") < F.lit(str(since)).cast("date")
    pairs = raw_orders.groupBy("client_id", F.col("product_id").cast("long").alias("product_id")).agg(
        F.coalesce(F.bool_or(early), F.lit(False)).alias("known"), F.coalesce(F.bool_or(~early), F.lit(False)).alias("later")
    )
    return pairs.join(catalogue, "product_id")


def shares_by_subcategory(known: DataFrame) -> DataFrame:
    """For each subcategory, the products that its buyers own, ranked by the share of them who do.

    A client speaks for a product only if it owns another one of the
    subcategory. The subcategory null stands for all clients and lists every
    product; its shares are divided by the number of clients, which puts them
    below any share of a real one.
    """
    owned = known.groupBy("client_id", "subcategory").agg(F.count("*").alias("_owned"))
    buyers = owned.groupBy(F.col("subcategory").alias("_with")).agg(F.count("*").alias("_buyers"))
    # A client meets each of its products once per subcategory, not once per other product.
    together = (
        known.join(owned.withColumnRenamed("subcategory", "_with"), "client_id")
        .filter(F.col("_owned") > (F.col("subcategory") == F.col("_with")).cast("int"))
        .groupBy("_with", "product_id")
        .agg(F.count("*").alias("_both"))
        .join(buyers, "_with")
        .select("_with", "product_id", (F.col("_both") / F.col("_buyers")).alias("score"))
    )
    clients = known.agg(F.countDistinct("client_id").alias("_clients"))
    overall = (
        known.groupBy("product_id")
        .agg(F.count("*").alias("_both"))
        .join(F.broadcast(clients))
        .select(F.lit(None).cast("string").alias("_with"), "product_id", (F.col("_both") / F.col("_clients") / F.col("_clients")).alias("score"))
    )
    best_first = Window.partitionBy("_with").orderBy(F.desc("score"), "product_id")
    return together.unionByName(overall).withColumn("_place", F.row_number().over(best_first))


def recommend_products(raw_orders: DataFrame, products: DataFrame, since: str | dt.date, offers: int = 5) -> DataFrame:
    """The ``offers`` best products for each client with a purchase before ``since``, none of which it had bought by then.

    A product's ``score`` is the largest share of owners among the buyers of
    any subcategory that the client buys from; ties go to the smaller product
    id. Only lines before ``since`` are learned from. ``bought_later`` tells
    whether the client did buy the product afterwards. A client gets fewer
    offers only when fewer products remain.

    A client with n products needs no more than the first n + ``offers``
    places of each list to find its best ones, so the work grows with the purchases.
    """
    pairs = purchases(raw_orders, products, since)
    known = pairs.filter("known").select("client_id", "product_id", "subcategory")
    lists = broadcast_if_bounded(shares_by_subcategory(known), MAX_BROADCAST_SHARES)
    profile = known.groupBy("client_id").agg(F.count("*").alias("_n"), F.collect_set("subcategory").alias("_subcategories"))
    wanted = profile.select(
        "client_id", "_n", F.explode(F.concat("_subcategories", F.array(F.lit(None).cast("string")))).alias("_from")
    ).select("client_id", "_from", F.explode(F.sequence(F.lit(1), (F.col("_n") + offers).cast("int"))).alias("_wanted"))
    candidates = (
        wanted.join(lists, F.col("_from").eqNullSafe(F.col("_with")) & (F.col("_wanted") == F.col("_place")))
        .groupBy("client_id", "product_id")
        .agg(F.max("score").alias("score"))
        .join(known, ["client_id", "product_id"], "left_anti")
    )
    best_first = Window.partitionBy("client_id").orderBy(F.desc("score"), "product_id")
    best = candidates.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= offers)
    later = pairs.filter("later").select("client_id", "product_id", F.lit(True).alias("_later"))
    return best.join(later, ["client_id", "product_id"], "left").select(
        "client_id",
        F.col("rank").cast("long").alias("rank"),
        F.col("product_id").cast("string").alias("product_id"),
        "score",
        F.coalesce("_later", F.lit(False)).alias("bought_later"),
    )
