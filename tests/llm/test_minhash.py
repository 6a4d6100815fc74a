"""Groups by shingle similarity against a comparison of all pairs of sets."""

from __future__ import annotations

import random

import numpy as np

from mrrkit.llm.minhash import least_estimate, near_duplicates, shingle_hashes


def plain_set(text):
    words = (text or "").encode().lower().split()
    return frozenset(zip(words, words[1:], strict=False)) if len(words) > 1 else frozenset(words)


def plain_groups(texts):
    """{doc_id: smallest doc_id reachable over pairs whose sets are at least 80 % similar}"""
    sets = {i: plain_set(t) for i, t in texts.items()}
    root = {i: i for i in texts}
    links = [
        (a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if root[a] != root[b]:
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    return root


def made_up_texts():
    """Chains of edits, groups around one text, texts that share a passage, and small sets at the very limit."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(4000)]
    passage = rng.choices(words, k=60)
    texts = []
    for _ in range(4):
        base = rng.choices(words, k=80)
        chain = list(base)
        for _ in range(25):
            chain[rng.randrange(80)] = rng.choice(words)
            texts.append(" ".join(chain))
            copy = list(base)
            for _ in range(rng.randrange(9)):
                copy[rng.randrange(80)] = rng.choice(words)
            texts.append(" ".join(copy).upper())
    texts += [" ".join(passage + rng.choices(words, k=rng.randrange(8, 60))) for _ in range(60)]
    texts += ["a b c d e", "a b c d e f", "a b c d", "lone", "LONE", "lone\tlone", "É é", "é é", "x y x y x", "y x y"]
    return texts


def test_groups_equal_those_of_all_pairs(make_docs):
    texts = made_up_texts()
    random.Random(4).shuffle(texts)
    rows = near_duplicates(make_docs(texts)).collect()
    want = plain_groups(dict(enumerate(texts, 1)))
    assert {r.doc_id: r.component_id for r in rows} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    assert 20 < len(set(want.values())) < 150


def test_odd_documents(odd_docs, no_docs):
    rows = near_duplicates(odd_docs).collect()
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    assert len(rows) == odd_docs.count()
    assert all(r.n_shingles == len(plain_set(texts[r.doc_id])) for r in rows)
    by_id = {r.doc_id: r for r in rows}
    assert [by_id[i].component_id for i in (0, 1, 2, 3, 6, 7)] == [0, 1, 2, 3, 6, 6]
    assert not by_id[7].kept and by_id[None].kept and by_id[None].component_id is None
    assert near_duplicates(no_docs).count() == 0


def test_long_texts_are_read_whole():
    text = " ".join(f"{i} {i % 7}" for i in range(200_000))
    assert len(shingle_hashes(text)) == len(plain_set(text))
    assert 0.6 < least_estimate(0.8) < 0.75 and np.array_equal(shingle_hashes("B a"), shingle_hashes("b A"))
