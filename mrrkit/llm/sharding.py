"""Placing documents in shards by weighted draws down a tree of regions, racks and shards."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mrrkit.llm.numbering import number_rows


@dataclass(frozen=True)
class Shard:
    region: int
    rack: int
    shard: int
    weight: float = 1.0


def shard_tree(n_shards: int, founded: int | None = None, racks: int = 3, shards_per_rack: int = 4) -> list[Shard]:
    """Shards 0 to ``n_shards`` - 1 of weight 1.

    The first ``founded`` (all, if not given) share regions and racks; each later one has a region
    of its own. So as long as ``founded`` stays what it was when the documents were
    first placed, more shards take documents only into themselves.
    """
    founded = n_shards if founded is None else founded
    per_region = racks * shards_per_rack
    regions = -(-founded // per_region)
    return [
        Shard(n // per_region, n % per_region // shards_per_rack, n) if n < founded else Shard(regions + n - founded, 0, n)
        for n in range(n_shards)
    ]


def grow(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard, in a new region: it takes documents only into itself."""
    return [*tree, Shard(max(s.region for s in tree) + 1, 0, max(s.shard for s in tree) + 1, weight)]


def _draw(key: Column, level: str, child: Column | int, weight: Column | float) -> Column:
    """A child's draw: exponential with its weight as the rate, so the least draw is the child's with chance ~ weight."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(level), F.lit(child) if isinstance(child, int) else child), 11)
    return -F.log((bits + 0.5) / float(1 << 53)) / weight


def shard_column(key: Column, tree: list[Shard]) -> Column:
    """The shard of a key, found by a weighted draw among regions, then among its racks, then its shards.

    A draw depends on the key, the child and the child's weight alone. When
    weights change, keys move only into or out of the subtrees concerned.
    """

    def choose(level: str, weights: dict[int, float]) -> Column:
        if len(weights) == 1:
            return F.lit(next(iter(weights)))
        return F.array_min(
            F.array(*(F.struct(_draw(key, level, c, w).alias("draw"), F.lit(c).alias("child")) for c, w in weights.items()))
        ).getField("child")

    def descend(level: int, shards: list[Shard]) -> Column:
        name = ("region", "rack", "shard")[level]
        weights: dict[int, float] = {}
        for s in shards:
            weights[getattr(s, name)] = weights.get(getattr(s, name), 0.0) + s.weight
        above = "/".join(str(getattr(shards[0], n)) for n in ("region", "rack")[:level])
        chosen = choose(f"{name}:{above}", weights)
        if level == 2:
            return chosen
        place = None
        for child in weights:
            below = descend(level + 1, [s for s in shards if getattr(s, name) == child])
            place = F.when(chosen == child, below) if place is None else place.when(chosen == child, below)
        return place

    return descend(0, tree)


def shard_documents(docs: DataFrame, tree: list[Shard]) -> DataFrame:
    """Every document with its shard: one row per row of ``docs``.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8), ``text_crc32``,
    ``shard``, ``slot`` (0, 1, 2, ... within the shard) and ``grown_shard``
    (its shard if the tree had one more). Only doc_id and the tree decide,
    so rows that share a doc_id share a shard; null is a doc_id of its own. A null text
    counts as empty. An empty table gives an empty result.
    """
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    text = F.coalesce("text", F.lit(""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_column(key, tree).cast("int").alias("shard"),
        shard_column(key, grow(tree)).cast("int").alias("grown_shard"),
    )
    columns = ["doc_id", "size", "text_crc32", "shard", "slot", "grown_shard"]
    return number_rows(placed, ["shard"], "slot", "shards").select(*columns)
