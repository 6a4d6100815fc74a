"""Near-duplicate documents by the Jaccard similarity of their word shingles, found with b-bit MinHash."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from hashlib import blake2b
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mrrkit.llm.components import connected_components
from mrrkit.llm.workers import arrow_udf
from mrrkit.plans.lineage import materialize

#: Two documents as similar as asked for share one of 52 bands of six minima but for one pair in seven million.
BANDS, ROWS = 52, 6
#: Low bits kept of each minimum.
BITS = 2
#: How likely the estimate may turn away a pair that is exactly as similar as asked for.
RISK = 1e-7

_MINIMA = BANDS * ROWS
_LONGS = -(-_MINIMA // 64)
_CHUNK = 1 << 10
_draw = np.random.default_rng(12)
_FACTORS = _draw.integers(1 << 32, size=(_MINIMA, 1), dtype=np.uint32) | np.uint32(1)
_OFFSETS = _draw.integers(1 << 32, size=(_MINIMA, 1), dtype=np.uint32)
_BAND_FACTORS = _draw.integers(1 << 63, size=(BANDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SIGNATURE = pa.struct(
    [("n", pa.int64()), ("digest", pa.binary()), ("bands", pa.list_(pa.int64())), ("bits", pa.list_(pa.int64()))]
)


def shingle_hashes(text: str | None, words_per_shingle: int = 2) -> np.ndarray:
    """The distinct word shingles of a text as sorted 64-bit hashes.

    A-Z are lower-cased and words are what ASCII white space separates. A text
    with fewer words than a shingle is one shingle; one without words has none.
    """
    words = (text or "").encode().lower().split()
    k = min(words_per_shingle, len(words))
    if not k:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    mixed = np.full(len(words) - k + 1, k, np.uint64)
    for i in range(k):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + hashes[i : i + len(mixed)]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return np.unique(mixed ^ (mixed >> np.uint64(31)))


def minima(hashes: np.ndarray) -> np.ndarray:
    """The least value of a non-empty set under each of the permutations."""
    least = np.full(_MINIMA, 0xFFFFFFFF, np.uint32)
    folded = (hashes >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(folded), _CHUNK):
        values = _FACTORS * folded[start : start + _CHUNK]
        values += _OFFSETS
        np.minimum(least, values.min(axis=1), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One 64-bit key a band, equal for sets whose minima in that band are equal."""
    mixed = (least.reshape(BANDS, ROWS).astype(np.uint64) * _BAND_FACTORS).sum(axis=1, dtype=np.uint64)
    return ((mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)


def low_bits(least: np.ndarray) -> np.ndarray:
    """The low bits of all minima, packed: first every lowest bit, then every second lowest, and so on."""
    mixed = least ^ (least >> np.uint32(16))
    planes = np.zeros((BITS, _LONGS * 64), np.uint8)
    for bit in range(BITS):
        planes[bit, :_MINIMA] = mixed >> np.uint32(bit) & np.uint32(1)
    return np.packbits(planes, bitorder="little").view("<i8")


def estimated_similarity(a: str, b: str) -> Column:
    """The similarity that two columns of packed low bits suggest, corrected for minima equal in these bits by chance."""
    differ = [
        reduce(Column.bitwiseOR, (F.col(a)[bit * _LONGS + i].bitwiseXOR(F.col(b)[bit * _LONGS + i]) for bit in range(BITS)))
        for i in range(_LONGS)
    ]
    equal = 1 - sum(map(F.bit_count, differ)) / _MINIMA
    return (equal - 2.0**-BITS) / (1 - 2.0**-BITS)


def least_estimate(similarity: float) -> float:
    """The estimate that sets of the given similarity stay under with a probability of at most :data:`RISK`."""
    equal = similarity + (1 - similarity) * 2.0**-BITS
    below, matches = 0.0, -1
    while below <= RISK:
        matches += 1
        below += comb(_MINIMA, matches) * equal**matches * (1 - equal) ** (_MINIMA - matches)
    return (matches / _MINIMA - 2.0**-BITS) / (1 - 2.0**-BITS) - 1e-9


def _signatures(words_per_shingle: int):
    @arrow_udf("n long, digest binary, bands array<long>, bits array<long>")
    def signatures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = []
            for text in texts:
                hashes = shingle_hashes(text.as_py(), words_per_shingle)
                row = {"n": len(hashes)}
                if len(hashes):
                    least = minima(hashes)
                    digest = blake2b(hashes.tobytes(), digest_size=16).digest()
                    row |= {"digest": digest, "bands": band_keys(least), "bits": low_bits(least)}
                rows.append(row)
            yield pa.array(rows, _SIGNATURE)

    return signatures


def _shared_shingles(words_per_shingle: int):
    @arrow_udf("long")
    def shared(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        # Pairs often come with the same text several times in a row, whose shingles are then at hand.
        hashes = lru_cache(8)(shingle_hashes)
        for left, right in batches:
            sets = ((hashes(a.as_py(), words_per_shingle), hashes(b.as_py(), words_per_shingle)) for a, b in zip(left, right))
            yield pa.array([len(np.intersect1d(a, b, assume_unique=True)) for a, b in sets], pa.int64())

    return shared


def near_duplicates(docs: DataFrame, words_per_shingle: int = 2, percent: int = 80) -> DataFrame:
    """Groups of documents linked by steps between shingle sets at least ``percent`` similar.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest doc_id reachable over links, itself
    included) and ``kept`` (whether the document is that one). Null and blank
    texts have no shingles and are linked with nothing. A row without a doc_id
    takes the group of the texts equal to its own; if none of these has a
    doc_id, ``component_id`` is null and it is kept. Other columns of
    ``docs`` are ignored, and an empty table gives an empty result.

    Documents with equal sets are one node. Nodes that share a band are
    candidates; the estimate from low bits turns most others away, and the
    rest are compared by their full sets. First each node of a band's bucket
    is compared with the bucket's smallest one, which joins most groups
    together; after that only nodes of a bucket that are still in
    different groups are compared with each other. So a large group of copies
    costs a few comparisons a member, and no link between groups is left out.
    """
    sign = _signatures(words_per_shingle)
    prints = materialize(docs.select("doc_id", sign("text").alias("s")).select("doc_id", "s.*"), "signatures")
    groups = prints.filter("n > 0").groupBy("digest").agg(F.min("doc_id").alias("node"))
    nodes = prints.join(groups.select("node", F.col("digest").alias("of")), F.expr("doc_id = node AND digest = of"))
    roots = connected_components(_links(docs, nodes.select("node", "n", "bands", "bits"), words_per_shingle, percent))
    placed = groups.join(roots.withColumnRenamed("node", "at"), F.col("node") == F.col("at"), "left").select(
        F.col("digest").alias("of"), F.coalesce("root", "node").alias("first")
    )
    found = prints.join(placed, F.col("digest") == F.col("of"), "left")
    component = F.when(F.col("n") > 0, F.col("first")).otherwise(F.col("doc_id"))
    return found.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.expr("doc_id = component_id"), F.col("component_id").isNull())
    )


def _links(docs: DataFrame, nodes: DataFrame, words_per_shingle: int, percent: int) -> DataFrame:
    """Pairs (a, b) of nodes at least ``percent`` similar that connect all such nodes."""
    keys = nodes.select("node", F.explode("bands").alias("key"))
    buckets = keys.groupBy("key").agg(F.min("node").alias("a"), F.max("node").alias("last")).filter("a < last")
    members = materialize(keys.join(buckets.select("key", "a"), "key").withColumnRenamed("node", "b"), "buckets")

    used = members.select(F.col("b").alias("used")).distinct()
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(used, F.col("id") == F.col("used"), "left_semi")
    texts = texts.join(nodes.drop("bands"), F.col("id") == F.col("node")).dropDuplicates(["node"])
    texts = materialize(texts.select("node", "n", "bits", "text"), "candidates")

    first = _confirmed(members.filter("a < b").select("a", "b").distinct(), texts, words_per_shingle, percent)
    first = materialize(first, "links")
    roots = connected_components(first)
    near = roots.select(F.col("node").alias("at"), "root")
    grouped = members.join(near, F.col("b") == F.col("at"), "left").select("key", "a", "b", F.coalesce("root", "b").alias("group"))
    centre = grouped.filter("a = b").select("key", F.col("group").alias("main")).distinct()
    grouped = materialize(grouped.join(centre, "key").select("key", "b", "group", "main"), "groups")
    apart = grouped.filter("group != main").select("key", F.col("b").alias("a"), F.col("group").alias("other"))
    # Of two groups besides the main one, each would meet the other: one of the two is enough.
    across = apart.join(grouped, "key").filter("group != other AND (group = main OR a < b)")
    pairs = across.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return first.unionByName(_confirmed(pairs, texts, words_per_shingle, percent))


def _confirmed(pairs: DataFrame, texts: DataFrame, words_per_shingle: int, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough, after the estimate has turned away most others."""

    def side(name: str, *columns: str) -> DataFrame:
        return texts.select(F.col("node").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in columns))

    sized = pairs.join(side("a", "n", "bits"), "a").join(side("b", "n", "bits"), "b")
    likely = sized.filter(
        (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
        & (estimated_similarity("bits_a", "bits_b") >= least_estimate(percent / 100))
    ).select("a", "b", "n_a", "n_b")
    compared = likely.join(side("b", "text"), "b").join(side("a", "text"), "a")
    shared = _shared_shingles(words_per_shingle)("text_a", "text_b")
    return (
        compared.select("a", "b", "n_a", "n_b", shared.alias("shared"))
        .filter(100 * F.col("shared") >= percent * (F.col("n_a") + F.col("n_b") - F.col("shared")))
        .select("a", "b")
    )
