"""Nearest neighbours against a comparison with every vector."""

from __future__ import annotations

import numpy as np

from mrrkit.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int"


def nearest(vectors, query, k):
    own = {i: np.array(v, np.float32).astype(float) for i, v in vectors}
    cosine = lambda v: float(v @ own[query] / np.linalg.norm(v) / np.linalg.norm(own[query]))
    return sorted(((-cosine(v), i) for i, v in own.items() if i != query))[:k]


def test_recall_and_scores(spark):
    rng = np.random.default_rng(0)
    vectors = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(1500, 16)))]
    vectors += [(2000 + i, vectors[0][1]) for i in range(300)]
    odd = [(3000, None), (3001, []), (3002, [0.0] * 16), (3003, [float("nan")] * 16), (3004, [None] + [1.0] * 15), (3005, [1.0, 2.0])]
    table = spark.createDataFrame([(i, v, 0) for i, v in vectors + odd], SCHEMA)
    rows = nearest_neighbours(table, table.filter("vec_id % 50 = 0"), leaf_size=20, min_search=1200).collect()
    found = {}
    for r in rows:
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    queries = [i for i, _ in vectors if i % 50 == 0]
    assert sorted(found) == queries and all(sorted(f) == [1, 2, 3, 4, 5] for f in found.values())
    hits = 0
    for q in queries:
        want = nearest(vectors, q, 5)
        hits += len({i for _, i in want} & {i for i, _ in found[q].values()})
    assert hits >= 0.9 * 5 * len(queries)
    assert [found[0][n][0] for n in range(1, 6)] == [2000, 2001, 2002, 2003, 2004]
    assert all(abs(s - 1) < 1e-12 for _, s in found[0].values())


def test_few_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0], 0), (1, [1.0, 1.0], 0), (1, [1.0, 1.0], 0)], SCHEMA)
    rows = nearest_neighbours(table, table.filter("vec_id = 0")).collect()
    assert {(r.query_id, r.vec_id) for r in rows} == {(0, 1)}
    assert nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_ties_of_scaled_copies_go_to_the_smallest_ids(spark):
    vectors = [(i * 37 % 61, [3.0 * 2.0**i, 2.0**i], 0) for i in range(61)]
    table = spark.createDataFrame(vectors, SCHEMA)
    rows = nearest_neighbours(table, table.filter("vec_id >= 50"), trees=1, leaf_size=100).collect()
    assert {(r.query_id, r.rank, r.vec_id) for r in rows} == {(q, n + 1, n) for q in range(50, 61) for n in range(5)}
