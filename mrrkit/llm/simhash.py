"""Near-duplicate documents by SimHash fingerprints at a small bit distance."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.llm.components import connected_components
from mrrkit.llm.workers import arrow_udf
from mrrkit.plans.lineage import materialize

#: Fingerprints that differ by so many bits at most are linked. Cutting them into two segments relies on it.
MAX_BITS = 2

#: Shingles hashed at a time, so that a very long text needs little memory.
_CHUNK = 1 << 16
_PRINTS_PER_TASK = 20_000


def fingerprint(text: str | None, words_per_shingle: int = 3) -> int:
    """The 64-bit SimHash of a text, unsigned; 0 if it has no words.

    A-Z are lower-cased, words are what ASCII white space separates, shingles
    count as often as they occur, and a text shorter than one shingle is a
    shingle itself. A bit is set when over half of the shingles' hashes set it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    k = min(words_per_shingle, len(words))
    total = len(words) - k + 1
    ones = np.zeros(64, np.int64)
    for start in range(0, total, _CHUNK):
        part = words[start : start + _CHUNK + k - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(k)), strict=False))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0])


def fingerprint_column(text: str | Column, words_per_shingle: int = 3) -> Column:
    """:func:`fingerprint` of a text column, as a signed long with the same bits."""

    @arrow_udf("long")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [fingerprint(t.as_py(), words_per_shingle) for t in texts]
            yield pa.array(np.array(found, np.uint64).view(np.int64))

    return fingerprints(text)


def near_duplicates(
    docs: DataFrame, words_per_shingle: int = 3, crowded: int = 32
) -> DataFrame:
    """Groups of documents whose fingerprints are linked by steps of at most :data:`MAX_BITS` bits.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16
    lower-case hex digits), ``component_id`` (the smallest doc_id reachable
    over links, itself included) and ``copies`` (rows with the very same
    fingerprint). Null and empty texts have fingerprint 0 and are linked like
    others. Rows with a null doc_id are kept; a group of only such rows has a
    null component_id. An empty table gives an empty result.

    Equal fingerprints are one node, however many documents share them. Each
    64-bit fingerprint is cut into two segments, so of two fingerprints at most two
    bits apart one segment differs by at most one bit. Segments are indexed
    with each bit in turn deleted; equal deletion variants are joined and the
    whole fingerprints verified. A variant shared by more than ``crowded``
    fingerprints isn't joined with itself, as its pairs grow with the square:
    its members are linked through the values one bit away from them, which
    two fingerprints share exactly when they are at most two bits apart.
    """
    prints = materialize(
        docs.select("doc_id", fingerprint_column("text", words_per_shingle).alias("print")), "fingerprints"
    )
    nodes = materialize(
        prints.groupBy("print").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")), "prints"
    )
    roots = connected_components(link_fingerprints(nodes.select("print"), crowded))
    placed = nodes.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "first", "copies", F.coalesce("root", "print").alias("root")
    )
    firsts = placed.groupBy(F.col("root").alias("of")).agg(F.min("first").alias("component_id"))
    placed = placed.join(firsts, F.col("root") == F.col("of")).select(
        F.col("print").alias("node"), "component_id", "copies"
    )
    return prints.join(placed, F.col("print") == F.col("node")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id", "copies"
    )


def link_fingerprints(nodes: DataFrame, crowded: int) -> DataFrame:
    """Pairs (a, b) of fingerprints that connect all those at most :data:`MAX_BITS` bits apart."""
    half = F.when(F.col("segment") == 0, F.col("print").bitwiseAND(0xFFFFFFFF)).otherwise(
        F.shiftrightunsigned("print", 32)
    )
    # A fingerprint has 64 variants, hardly any of them equal.
    tasks = max(1, -(-nodes.count() // _PRINTS_PER_TASK))
    segments = nodes.repartition(tasks, "print").select("print", F.explode(F.array(F.lit(0), F.lit(1))).alias("segment")).withColumn("half", half)
    # The variant keeps which bit was deleted and from which segment, so only like variants meet.
    deleted = F.expr("half & ~shiftleft(1L, bit)")
    where = (F.col("segment") * 32 + F.col("bit")).cast("long")
    variants = segments.select("print", "segment", "half", F.explode(F.expr("sequence(0, 31)")).alias("bit")).select(
        "print", F.shiftleft(where, 32).bitwiseOR(deleted).alias("variant")
    )
    # One shuffle sends a variant to the others like it; most have none and go no further.
    alike = Window.partitionBy("variant")
    shared = materialize(
        variants.withColumns({"members": F.count("*").over(alike), "least": F.min("print").over(alike)}).filter("members > 1"),
        "variants",
    )
    near = F.expr("bit_count(a ^ b)") <= MAX_BITS
    pairs = shared.filter("members = 2 AND print != least").select(F.col("print").alias("a"), F.col("least").alias("b")).filter(near)
    few = shared.filter(f"members > 2 AND members <= {crowded}").select("variant", "print")
    joined = (
        few.withColumnRenamed("print", "a")
        .join(few.withColumnRenamed("print", "b"), "variant")
        .filter("a < b")
        .select("a", "b")
        .filter(near)
    )
    packed = shared.filter(f"members > {crowded}").select("print").distinct()
    spread = packed.select(
        "print", F.explode(F.expr("array_append(transform(sequence(0, 63), i -> print ^ shiftleft(1L, i)), print)")).alias("value")
    )
    least = spread.groupBy(F.col("value").alias("at")).agg(F.min("print").alias("b"))
    through = spread.join(least, F.col("value") == F.col("at")).select(F.col("print").alias("a"), "b").filter("a != b")
    return pairs.unionByName(joined).unionByName(through)


def keep_first(docs: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """``docs`` with one document of each group of :func:`near_duplicates`: that with the smallest doc_id.

    Of repeated rows one stays. Rows with a null doc_id can't be told apart and all stay.
    """
    groups = near_duplicates(docs, words_per_shingle)
    chosen = groups.filter("doc_id = component_id").select(F.col("doc_id").alias("__chosen")).distinct()
    first = docs.join(chosen, F.col("doc_id") == F.col("__chosen")).dropDuplicates(["__chosen"]).select(*docs.columns)
    return first.unionByName(docs.filter("doc_id IS NULL"))
