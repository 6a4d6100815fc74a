"""Document quality learned from heuristics that are each only partly right."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mrrkit.llm.textfeatures import ngram_counts
from mrrkit.llm.workers import arrow_udf

_SYMBOLS = b"#$%&*|<>{}[]~^=\\_@+"
_CAPITALS = bytes(range(65, 91))
#: Letters, white space and bytes of characters beyond ASCII.
_PLAIN = bytes(b for b in range(256) if b >= 0x80 or chr(b).isalpha() or chr(b).isspace())
_BUCKETS = 4096
#: What a heuristic can say.
GOOD, BAD, UNSURE = 1, 0, -1


def _vote(value: float, good: tuple[float, float], fair: tuple[float, float]) -> int:
    """GOOD inside the good range, BAD outside the fair one, UNSURE between them."""
    return GOOD if good[0] <= value <= good[1] else UNSURE if fair[0] <= value <= fair[1] else BAD


def votes(text: str | None) -> list[int]:
    """What each heuristic says about a whole text; a text without words is BAD to all."""
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return [BAD] * N_HEURISTICS
    size, n = len(raw), len(words)
    symbols = size - len(raw.translate(None, _SYMBOLS))
    capitals = size - len(raw.translate(None, _CAPITALS))
    ends = raw.count(b".") + raw.count(b"?") + raw.count(b"!")
    repeated = sum(map(bytes.__eq__, words, words[1:]))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return [
        _vote(symbols / size, (0, 0.004), (0, 0.02)),
        _vote(capitals / size, (0, 0.08), (0, 0.25)),
        _vote(raw.count(b"!") / n, (0, 0.02), (0, 0.15)),
        _vote(n / max(1, ends), (2, 40), (1, 80)),
        _vote(repeated / n, (0, 0.03), (0, 0.15)),
        _vote(len(set(words)) / n ** 0.9, (0.5, 9), (0.25, 9)),
        _vote(len(set(lines)) / len(lines), (0.9, 1), (0.6, 1)),
        _vote(size / n, (3.5, 12), (2.5, 20)),
        _vote(symbols / n, (0, 0.05), (0, 0.3)),
        _vote(len(raw.translate(None, _PLAIN)) / size, (0, 0.06), (0, 0.12)),
    ]


N_HEURISTICS = 10


@dataclass
class LabelModel:
    """How often each heuristic says GOOD, BAD or nothing about good and about bad documents."""

    good_share: float
    #: By class (bad, good), heuristic and vote (unsure, bad, good).
    chances: np.ndarray

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """The probability that a document with these votes is good, by row."""
        own = np.arange(patterns.shape[1])
        logs = [np.log(self.chances[c][own, patterns + 1]).sum(axis=1) for c in (0, 1)]
        odds = logs[1] - logs[0] + np.log(self.good_share / (1 - self.good_share))
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit_label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> LabelModel:
    """Expectation-maximisation over vote patterns and how many documents show each.

    Starts from the votes, of which BAD ones weigh more: a document has one
    defect at a time, which few heuristics see. Each round estimates the heuristics'
    accuracies from the documents' probable classes, then the classes from the accuracies.
    """
    tally = 1.5 + 0.3 * (patterns == GOOD).sum(axis=1) - 1.5 * (patterns == BAD).sum(axis=1)
    good = 1 / (1 + np.exp(-tally))
    model = LabelModel(0.5, np.full((2, patterns.shape[1], 3), 1 / 3))
    for _ in range(rounds):
        chances = np.empty((2, patterns.shape[1], 3))
        for c, share in enumerate((1 - good, good)):
            weight = counts * share
            for vote in (UNSURE, BAD, GOOD):
                chances[c, :, vote + 1] = (weight[:, None] * (patterns == vote)).sum(axis=0) + 1
            chances[c] /= chances[c].sum(axis=1, keepdims=True)
        model = LabelModel(float(np.clip((counts * good).sum() / max(1, counts.sum()), 0.01, 0.99)), chances)
        good = model.posterior(patterns)
    return model


def _features(text: str | None) -> np.ndarray:
    """Shares of hashed character n-grams, by kind of character, scaled so that rare ones count."""
    counts = ngram_counts(text, _BUCKETS, shapes=True)
    return np.sqrt(counts / max(1, counts.sum())).astype(np.float32)


def train_quality_scorer(docs: DataFrame, max_texts: int = 4000) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear scorer of hashed features, trained without hand-made labels.

    The heuristics' votes over all documents are counted by pattern, of which
    there are at most 3 to the power of their number; :func:`fit_label_model` learns their accuracies
    from the counts. Its posterior labels train the scorer on at most
    ``max_texts`` different whole texts, chosen by a hash.
    """

    @arrow_udf("array<int>")
    def vote_column(texts: pa.Array) -> pa.Array:
        return pa.array([votes(t.as_py()) for t in texts], pa.list_(pa.int32()))

    counted = docs.select(vote_column("text").alias("votes")).groupBy("votes").count().toArrow()
    if not counted.num_rows:
        return np.zeros(_BUCKETS, np.float32), 0.0
    patterns = np.array(counted["votes"].to_pylist())
    labels = fit_label_model(patterns, counted["count"].to_numpy())

    @arrow_udf("struct<votes:array<int>,x:array<float>>")
    def example(texts: pa.Array) -> pa.Array:
        own, x = pa.array([votes(t.as_py()) for t in texts], pa.list_(pa.int32())), [_features(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([own, pa.array(x, pa.list_(pa.float32()))], names=["votes", "x"])

    keyed = docs.select("text", F.xxhash64("text").alias("key")).filter("text IS NOT NULL")
    keys = keyed.select("key").distinct().orderBy("key").limit(max_texts)
    last = keys.agg(F.max("key")).first()[0]
    if last is None:
        return np.zeros(_BUCKETS, np.float32), 0.0
    chosen = keyed.filter(F.col("key") <= last).dropDuplicates(["key"])
    table = chosen.select("key", example("text").alias("e")).select("key", "e.*").orderBy("key").toArrow()
    x = table["x"].combine_chunks().flatten().to_numpy().reshape(-1, _BUCKETS)
    target = labels.posterior(np.array(table["votes"].to_pylist()))
    return _descend(x, target)


def _descend(x: np.ndarray, target: np.ndarray, epochs: int = 40, batch: int = 32) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by stochastic gradient descent."""
    rng = np.random.default_rng(0)
    weights, bias = np.zeros(x.shape[1], np.float32), 0.0
    for epoch in range(epochs):
        rate = 4.0 * (1 - epoch / epochs)
        for rows in np.array_split(rng.permutation(len(target)), -(-len(target) // batch)):
            error = 1 / (1 + np.exp(-(x[rows] @ weights + bias))) - target[rows]
            weights -= rate * (x[rows].T @ error / len(rows) + 1e-5 * weights).astype(np.float32)
            bias -= 0.1 * rate * float(error.mean())
    return weights, bias


def quality_column(text: str | Column, weights: np.ndarray, bias: float) -> Column:
    """The probability that a whole text is of good quality; 0 for a null or blank one."""

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = np.full(len(texts), -np.inf)
            for i, text in enumerate(texts.to_pylist()):
                if text and not text.isspace():
                    found[i] = _features(text) @ weights + bias
            yield pa.array(1 / (1 + np.exp(-np.minimum(found, 30))))

    return score(text)


def score_quality(docs: DataFrame, min_quality: float = 0.5, max_texts: int = 4000) -> DataFrame:
    """``doc_id``, ``quality`` (0 to 1) and ``keep`` (quality of at least ``min_quality``), one row per row of ``docs``.

    A null text or one without words has quality 0. An empty table gives an empty result.
    """
    scorer = train_quality_scorer(docs, max_texts)
    scored = docs.select("doc_id", quality_column("text", *scorer).alias("quality"))
    return scored.withColumn("keep", F.col("quality") >= min_quality)
