"""Fingerprints against a plain count of bits, and groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from mrrkit.llm.components import connected_components
from mrrkit.llm.simhash import fingerprint, keep_first, link_fingerprints, near_duplicates


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """{fingerprint: smallest fingerprint reachable over pairs at most two bits apart}"""
    root = {p: p for p in prints}
    for _ in prints:
        changed = False
        for a in prints:
            for b in prints:
                if bin(a ^ b).count("1") <= 2 and root[b] < root[a]:
                    root[a], changed = root[b], True
        if not changed:
            break
    return root


def test_fingerprint_counts_bits(odd_texts):
    for text in [*odd_texts, "A b c a b c A b c", "É Straße\x0bx\x1fy z"]:
        assert fingerprint(text) == plain_fingerprint(text)


@pytest.mark.parametrize("crowded", [1, 32])
def test_links_connect_all_near_fingerprints(spark, crowded):
    rng = random.Random(1)
    prints = {0, 1 << 62, (1 << 62) | 1}
    for _ in range(12):
        base = rng.getrandbits(63)
        for _ in range(12):
            prints.add(base ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) ^ (rng.random() < 0.3 and 1 << rng.randrange(63)))
    nodes = spark.createDataFrame([(p,) for p in sorted(prints)], "print long")
    got = {r.node: r.root for r in connected_components(link_fingerprints(nodes, crowded)).collect()}
    want = plain_groups(sorted(prints))
    assert {p: got.get(p, p) for p in prints} == want


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    hub = [(7, i) for i in range(200, 260)]
    edges = spark.createDataFrame([*chain, *hub, (3, 3), (201, 7)], "a long, b long")
    got = {r.node: r.root for r in connected_components(edges).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in [7, *range(200, 260)]}}


def test_odd_documents_keep_their_rows(odd_docs, no_docs):
    rows = near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    by_id = {r.doc_id: r for r in rows}
    assert all(int(r.fingerprint, 16) == plain_fingerprint(texts[r.doc_id]) for r in rows)
    assert by_id[0].component_id == by_id[1].component_id == by_id[2].component_id == 0
    assert by_id[7].component_id == 6 and by_id[None].component_id is None
    assert near_duplicates(no_docs).count() == 0


def test_one_document_of_each_group_stays(odd_docs):
    kept = keep_first(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [0, 3, 4, 5, 6, 8, 9, None]
