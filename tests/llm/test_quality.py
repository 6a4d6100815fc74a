"""Quality scores of made-up clean and broken texts."""

from __future__ import annotations

import random

import numpy as np

from mrrkit.llm.quality import fit_label_model, score_quality

WORDS = "river house morning because window garden between letter people quiet answer under thought little carried".split()


def clean(rng):
    return " ".join(" ".join(rng.choice(WORDS) for _ in range(9)).capitalize() + "." for _ in range(8))


def broken(rng, kind):
    words = [rng.choice(WORDS) for _ in range(70)]
    return [" | ".join(words), "!! ".join(words).upper(), " ".join(w + rng.choice(["%%%", "###"]) for w in words)][kind]


def test_estimates_accuracies_of_labellers():
    rng = np.random.default_rng(0)
    truth = rng.random(20_000) < 0.8
    accuracy, speaks = np.array([0.95, 0.9, 0.7, 0.6]), 0.8
    votes = np.where(rng.random((20_000, 4)) < accuracy, truth[:, None], ~truth[:, None]).astype(int)
    votes[rng.random(votes.shape) > speaks] = -1
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts)
    assert abs(model.good_share - 0.8) < 0.05
    assert np.abs(model.chances[1, :, 2] / (1 - model.chances[1, :, 0]) - accuracy).max() < 0.05


def test_ranks_clean_texts_above_broken_ones(make_docs, odd_docs, no_docs):
    rng = random.Random(1)
    texts = [broken(rng, i // 6 % 3) if i % 6 == 0 else clean(rng) for i in range(360)]
    rows = score_quality(make_docs(texts)).collect()
    right = sum(r.keep == bool((r.doc_id - 1) % 6) for r in rows)
    assert len(rows) == 360 and right >= 350
    odd = score_quality(odd_docs).collect()
    assert len(odd) == odd_docs.count() and all(r.quality == 0 for r in odd if r.doc_id in (0, 1, 2))
    assert score_quality(no_docs).count() == 0
