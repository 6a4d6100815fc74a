"""Approximate nearest neighbours by cosine with a forest of random-projection trees."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.llm.workers import arrow_udf
from mrrkit.plans.lineage import materialize


@dataclass
class Tree:
    """Splits by hyperplanes. A child below zero is the leaf ``-child - 1``."""

    normals: np.ndarray
    offsets: np.ndarray
    children: np.ndarray
    leaf_sizes: np.ndarray

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each unit vector."""
        node = np.zeros(len(vectors), np.int64) if len(self.normals) else np.full(len(vectors), -1)
        while (inner := np.flatnonzero(node >= 0)).size:
            at = node[inner]
            side = (vectors[inner] * self.normals[at]).sum(axis=1) > self.offsets[at]
            node[inner] = self.children[at, side.astype(int)]
        return -node - 1


def build_tree(sample: np.ndarray, leaf_size: int, rng: np.random.Generator) -> Tree:
    """Split the sample at the median of random projections, each the line between two of its own vectors."""
    normals, offsets, children, sizes = [], [], [], []

    def split(rows: np.ndarray) -> int:
        own = sample[rows]
        if len(rows) > leaf_size:
            a, b = own[rng.choice(len(rows), 2, replace=False)]
            heights = own @ (b - a)
            cut = float(np.median(heights))
            upper = heights > cut
            if upper.any() and not upper.all():
                at = len(normals)
                length = float(np.linalg.norm(b - a))
                normals.append((b - a) / length)
                offsets.append(cut / length)
                children.append([0, 0])
                children[at] = [split(rows[~upper]), split(rows[upper])]
                return at
        sizes.append(len(rows))
        return -len(sizes)

    split(np.arange(len(sample)))
    dims = sample.shape[1]
    return Tree(np.array(normals).reshape(-1, dims), np.array(offsets), np.array(children, np.int64).reshape(-1, 2), np.array(sizes))


def search_forest(forest: list[Tree], vector: np.ndarray, enough: int) -> list[tuple[int, int]]:
    """(tree, leaf) pairs to look through, the most promising first, until they hold ``enough`` sample vectors.

    All trees share one queue, ordered by how far the search had to go beyond a hyperplane.
    """
    margins = [tree.normals @ vector - tree.offsets for tree in forest]
    queue = [(0.0, t, 0 if len(tree.normals) else -1) for t, tree in enumerate(forest)]
    found, held = [], 0
    while queue and held < enough:
        beyond, t, node = heapq.heappop(queue)
        while node >= 0:
            margin = margins[t][node]
            near, far = (1, 0) if margin > 0 else (0, 1)
            heapq.heappush(queue, (max(beyond, abs(margin)), t, int(forest[t].children[node, far])))
            node = int(forest[t].children[node, near])
        found.append((t, -node - 1))
        held += int(forest[t].leaf_sizes[-node - 1])
    return found


def _unit(vectors: pa.Array) -> np.ndarray:
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    trees: int = 12,
    leaf_size: int = 64,
    search_share: float = 0.6,
    min_search: int = 3000,
    max_sample: int = 20_000,
    max_leaf_rows: int = 20_000,
) -> DataFrame:
    """The ``k`` rows of ``vectors`` nearest to each row of ``queries`` by cosine, itself left out.

    Both have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (from
    1), ``vec_id`` and ``score`` (the cosine in double precision), ties to the
    smaller vec_id; fewer rows if there are fewer candidates. Vectors that are
    null, zero or hold a null or non-finite component take no part, nor do
    those of another length than the most common one. Empty tables give an empty result.

    The trees are fitted on at most ``max_sample`` different vectors, chosen
    by a hash, but every vector is indexed and may be found. A search looks
    through leaves of all trees that together hold ``search_share`` times the
    sample, or ``min_search`` vectors of it if more, and ranks all their vectors
    exactly. Vectors without any structure need as much for a recall of 0.9;
    clustered ones need far less. Equal vectors are indexed once, with
    the ``k + 1`` smallest of their ids, which is all that a result can name.
    """
    usable = F.expr(
        "size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND x = x AND abs(x) < double('infinity')) "
        "AND exists(embedding, x -> x != 0)"
    )
    valid = vectors.filter(usable).select("vec_id", "embedding")
    common = valid.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    dims = common["n"] if common else 1
    valid = valid.filter(F.size("embedding") == dims)
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    named = materialize(
        valid.withColumn("place", place)
        .filter(F.col("place") <= k + 1)
        .groupBy("embedding")
        .agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
        .select(F.element_at("ids", 1).alias("key"), "embedding", "ids"),
        "vectors",
    )
    total = named.count()
    sample = named.orderBy(F.xxhash64("key"), "key").limit(max_sample).select("embedding").toArrow()
    rng = np.random.default_rng(0)
    units = _unit(sample["embedding"].combine_chunks()) if total else np.zeros((0, dims))
    forest = [build_tree(units, leaf_size, rng) for _ in range(trees)]
    enough = max(min_search, int(search_share * len(units)))
    # A leaf holds as many times more vectors than of the sample as there are; large ones are dealt out in parts.
    largest = max((int(t.leaf_sizes.max(initial=1)) for t in forest), default=1)
    parts = max(1, -(-largest * total // max(1, len(units)) // max_leaf_rows))

    @arrow_udf("array<struct<tree:int,leaf:int>>")
    def home(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in batches:
            unit = _unit(rows)
            leaves = np.stack([tree.leaves(unit) for tree in forest], axis=1).astype(np.int32).ravel()
            numbers = np.tile(np.arange(trees, dtype=np.int32), len(rows))
            pairs = pa.StructArray.from_arrays([pa.array(numbers), pa.array(leaves)], names=["tree", "leaf"])
            yield pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * trees), pairs)

    @arrow_udf("array<struct<tree:int,leaf:int>>")
    def visited(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("tree", pa.int32()), ("leaf", pa.int32())]))
        for rows in batches:
            found = [[{"tree": t, "leaf": n} for t, n in search_forest(forest, v, enough)] for v in _unit(rows)]
            yield pa.array(found, kind)

    part = F.pmod(F.xxhash64("key"), F.lit(parts)).cast("int")
    index = named.select("key", "embedding", part.alias("part"), F.explode(home("embedding")).alias("at"))
    index = index.select("at.tree", "at.leaf", "part", "key", "embedding")
    asked = queries.filter(usable).filter(F.size("embedding") == dims).select("vec_id", "embedding")
    searches = materialize(
        asked.groupBy("embedding").agg(F.min("vec_id").alias("search")), "searches"
    )
    visits = searches.select("search", "embedding", F.explode(visited("embedding")).alias("at"))
    visits = visits.select("at.tree", "at.leaf", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), "search", "embedding")

    def rank_leaf(rows: pa.Table, searching: pa.Table) -> pa.Table:
        if not (len(rows) and len(searching)):
            return _PAIRS.empty_table()
        keys, searches_ = rows["key"].to_numpy(), searching["search"].to_numpy()
        own, sought = (_doubles(t["embedding"], dims) for t in (rows, searching))
        norms, lengths = np.linalg.norm(own, axis=1), np.linalg.norm(sought, axis=1)
        # A matrix product finds the few that matter; its rounding varies with the leaf, so all within rounding
        # error of the last of them stay, and their scores are then summed pair by pair, which gives a pair the
        # same score wherever it meets.
        directions = own / norms[:, None]
        few, slack, found = min(len(keys), k + 1), 8 * dims * np.finfo(float).eps, []
        for at in range(0, len(searches_), 250):
            part, long = sought[at : at + 250], lengths[at : at + 250]
            rough = part @ directions.T / long[:, None]
            least = np.partition(rough, len(keys) - few, axis=1)[:, len(keys) - few]
            who, near = np.nonzero(rough >= least[:, None] - slack)
            scores = np.concatenate(
                [
                    (own[n] * part[w]).sum(axis=1) / (norms[n] * long[w])
                    for w, n in ((who[i : i + 10_000], near[i : i + 10_000]) for i in range(0, len(who), 10_000))
                ]
            )
            order = np.lexsort((keys[near], -scores, who))
            starts = np.searchsorted(who, np.arange(len(part)))
            best = order[np.arange(len(who)) - starts[who] < few]
            found.append([searches_[at + who[best]], keys[near[best]], scores[best]])
        return pa.table([np.concatenate(column) for column in zip(*found, strict=True)], schema=_PAIRS)

    leaf = ["tree", "leaf", "part"]
    pairs = index.groupBy(*leaf).cogroup(visits.groupBy(*leaf)).applyInArrow(rank_leaf, "search long, key long, score double")
    best = Window.partitionBy("search").orderBy(F.desc("score"), "key")
    near = pairs.groupBy("search", "key").agg(F.max("score").alias("score")).withColumn("n", F.row_number().over(best))
    near = near.filter(F.col("n") <= k + 1).join(named.select("key", "ids"), "key")
    near = near.select("search", "score", F.explode("ids").alias("vec_id"))
    first = Window.partitionBy("search").orderBy(F.desc("score"), "vec_id")
    near = near.withColumn("n", F.row_number().over(first)).filter(F.col("n") <= k + 1).drop("n")
    who = asked.join(searches, "embedding").select(F.col("vec_id").alias("query_id"), "search")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (
        who.join(near, "search")
        .filter("vec_id != query_id")
        .withColumn("rank", rank)
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


_PAIRS = pa.schema([("search", pa.int64()), ("key", pa.int64()), ("score", pa.float64())])


def _doubles(vectors: pa.ChunkedArray, dims: int) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)
