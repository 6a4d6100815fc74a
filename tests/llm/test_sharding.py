"""Shards: sizes of the parts, what moves when the tree grows, and gapless slots."""

from __future__ import annotations

import zlib
from collections import Counter

from pyspark.sql import functions as F

from mrrkit.llm.sharding import Shard, grow, shard_column, shard_documents, shard_tree


def test_weights_and_movement(spark):
    tree = [Shard(0, 0, 0), Shard(0, 0, 1, 2.0), Shard(0, 1, 2), Shard(1, 0, 3, 4.0)]
    heavier = [*tree[:2], Shard(0, 1, 2, 3.0), tree[3]]
    keys = spark.range(20_000).select(
        *(shard_column(F.col("id").cast("string"), t).alias(n) for t, n in ((tree, "a"), (heavier, "b"), (grow(tree, 2.0), "c")))
    )
    rows = keys.collect()
    counts = Counter(r.a for r in rows)
    assert all(abs(counts[s.shard] / 20_000 - s.weight / 8) < 0.015 for s in tree)
    # Region 0 and its rack 1 gained weight: nothing moves inside rack 0 or into region 1.
    assert not any((r.a, r.b) in {(0, 1), (1, 0)} or (r.a != 3 and r.b == 3) for r in rows)
    assert all(r.c in (r.a, 4) for r in rows) and abs(sum(r.c == 4 for r in rows) / 20_000 - 0.2) < 0.015


def test_no_shard_changes_its_region_at_any_size(spark):
    for founded in range(1, 41):
        tree = shard_tree(founded)
        assert [s.shard for s in tree] == list(range(founded)) and tree == shard_tree(founded, founded)
        for n in range(founded, 41):
            larger = shard_tree(n + 1, founded)
            assert larger == grow(shard_tree(n, founded))
            assert larger[-1].region not in {s.region for s in larger[:-1]}
    sizes = [shard_column(F.col("id").cast("string"), shard_tree(n, 24)).alias(f"s{n}") for n in (35, 36)]
    assert all(r.s36 in (r.s35, 35) for r in spark.range(3000).select(*sizes).collect())


def test_every_row_has_its_slot(odd_docs, no_docs):
    rows = shard_documents(odd_docs, shard_tree(3)).collect()
    texts = {r.doc_id: (r.text or "").encode() for r in odd_docs.collect()}
    assert len(rows) == odd_docs.count()
    assert all((r.size, r.text_crc32) == (len(texts[r.doc_id]) + 8, zlib.crc32(texts[r.doc_id])) for r in rows)
    for shard, n in Counter(r.shard for r in rows).items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    assert shard_documents(no_docs, shard_tree(24)).count() == 0
    assert len({(s.region, s.rack) for s in shard_tree(24)}) == 6
