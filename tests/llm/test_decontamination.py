"""Benchmark passages against a search for every window in every document."""

from __future__ import annotations

import random

import pytest

from mrrkit.llm.decontamination import find_passages, remove_passages, words_of


def plain_search(text, items, window):
    words, hit, named = words_of(text), set(), set()
    for item, item_text in items:
        own = words_of(item_text)
        size = min(window, len(own))
        for w in {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else ():
            for at in range(len(words) - size + 1):
                if tuple(words[at : at + size]) == w:
                    hit |= set(range(at, at + size))
                    named.add(str(item))
    return len(words), hit, sorted(named)


@pytest.mark.parametrize("block", [30, 200_000])
def test_finds_every_window(spark, make_docs, odd_texts, block):
    rng = random.Random(3)
    say = lambda n: " ".join(rng.choice("abcde") for _ in range(n))
    items = [(i, say(rng.choice([2, 4, 5, 9, 20]))) for i in range(12)] + [(50, None), (51, " -- "), (3, "Naïve café"), (None, "ok")]
    texts = [*odd_texts, *(say(60).upper() for _ in range(30)), *(f"x, {t}; y" for _, t in items)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_passages(make_docs(texts), benchmark, window=5, max_block_words=block).collect()
    named = [("" if i is None else i, t) for i, t in items]
    for row in found:
        hit = {w for s in row.found.spans for w in range(s.start, s.end)}
        assert (row.found.n_words, hit, sorted(row.found["items"])) == plain_search(row.text, named, 5)


def test_removes_passages_and_nothing_else(spark, odd_docs, make_docs):
    passage = "one two three four five six seven eight nine ten eleven"
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    docs = make_docs([f"Before it: {passage.upper()}. " + "After it. " * 20, passage, "Clean. " * 5])
    assert [r.text for r in remove_passages(docs, benchmark).collect()] == ["Before it: . " + "After it. " * 20, "Clean. " * 5]
    assert sorted(map(str, remove_passages(odd_docs, benchmark).collect())) == sorted(map(str, odd_docs.collect()))
    assert remove_passages(docs, benchmark.limit(0)).count() == 3
    assert remove_passages(docs.limit(0), benchmark).count() == 0
