"""Product offers against a plain computation over all products, and their worth against the best sellers."""

from __future__ import annotations

from collections import Counter, defaultdict

from mrrkit.operators.cleaning import clean_products
from mrrkit.operators.recommendation import purchases, recommend_products
from mrrkit.plans import from_exports as fx
from mrrkit.sources.exports import ORDER_EXPORT, PRODUCT_EXPORT, Exports


def _expected(pairs, offers=5):
    """Score every product for every client."""
    owned, group = defaultdict(set), {}
    for client, product, subcategory, known in pairs:
        if known:
            owned[client].add(product)
            group[product] = subcategory
    buyers, both, overall = Counter(), Counter(), Counter()
    for products in owned.values():
        overall.update(products)
        for g in {group[p] for p in products}:
            buyers[g] += 1
            both.update((g, p) for p in products if any(group[q] == g for q in products - {p}))
    result = {}
    for client, products in owned.items():
        scores = {
            p: max([overall[p] / len(owned) / len(owned), *(both[g, p] / buyers[g] for g in {group[q] for q in products})])
            for p in overall.keys() - products
        }
        for rank, p in enumerate(sorted(scores, key=lambda p: (-scores[p], p))[:offers], 1):
            result[client, rank] = (str(p), scores[p])
    return result


def test_offers_are_the_best_of_all_products(spark, data_root):
    folder = f"{data_root}/sf0.001"
    x = Exports(spark, folder)
    pairs = purchases(x.orders, clean_products(x.products), fx.LEARN_UNTIL)
    later = {(r.client_id, str(r.product_id)) for r in pairs.filter("later").collect()}
    want = _expected([tuple(r) for r in pairs.select("client_id", "product_id", "subcategory", "known").collect()])
    got = fx.recommend_products(spark, folder).collect()
    assert {(r.client_id, r.rank): (r.product_id, r.score) for r in got} == want and len(got) == len(want)
    assert all(r.bought_later == ((r.client_id, r.product_id) in later) for r in got)


def test_offers_find_later_purchases(spark, sf001):
    x = Exports(spark, sf001)
    pairs = purchases(x.orders, clean_products(x.products), fx.LEARN_UNTIL).collect()
    owned = defaultdict(set)
    for r in pairs:
        if r.known:
            owned[r.client_id].add(r.product_id)
    best = [p for p, _ in sorted(Counter(p for ps in owned.values() for p in ps).items(), key=lambda n: (-n[1], n[0]))]
    later = {(r.client_id, r.product_id) for r in pairs if r.later}
    sellers = sum((c, p) in later for c, ps in owned.items() for p in [b for b in best if b not in ps][:5])
    found = fx.recommend_products(spark, sf001).filter("bought_later").count()
    assert found >= sellers / 2


def test_few_products_and_odd_rows(spark):
    # Made-up lines: a repeated catalogue row, a product without subcategory, one that isn't in the catalogue.
    catalogue = [("1", "a", "", "", "", "X", ""), ("1", "a", "", "", "", "X", ""), ("2", "b", "", "", "", None, "")]
    orders = [(c, "o", None, day, None, None, p, 1, 1.0, "EUR", "1", 1, None) for c, day, p in [
        (1, "2023-01-01", 1), (1, "2024-02-01", 2), (2, "2023-05-01", 2), (2, "2023-05-01", 9), (3, "2024-01-01", 1), (4, "2023-01-01", None),
    ]]
    products = clean_products(spark.createDataFrame(catalogue, PRODUCT_EXPORT))
    offers = recommend_products(spark.createDataFrame(orders, ORDER_EXPORT), products, "2024-01-01").collect()
    assert {(r.client_id, r.rank, r.product_id, r.bought_later) for r in offers} == {(1, 1, "2", True), (2, 1, "1", False)}
    none = spark.createDataFrame([], ORDER_EXPORT)
    assert recommend_products(none, products, "2024-01-01").isEmpty()
