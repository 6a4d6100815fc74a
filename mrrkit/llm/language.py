"""Language identification with averaged subword embeddings."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.llm.textfeatures import has_letter, ngram_counts
from mrrkit.llm.workers import arrow_udf

#: Given to texts without a letter, and to all texts when no language was learned.
UNDETERMINED = "und"
_BUCKETS = 4096
_DIMENSIONS = 16


@dataclass
class LanguageModel:
    """Languages with their weights for each hashed subword; ``sharpness`` calibrates the probabilities."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    sharpness: float = 1.0

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and the probability that it is right."""
        if not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0
        counts = ngram_counts(text, _BUCKETS)
        # The softmax is linear in the mean embedding, so embeddings and softmax weights multiply out beforehand.
        logits = (counts @ self.weights / counts.sum() + self.bias) * self.sharpness
        chances = np.exp(logits - logits.max())
        best = int(np.argmax(chances))
        return self.languages[best], float(chances[best] / chances.sum())


def train_language_model(labelled: DataFrame, max_texts: int = 3000) -> LanguageModel:
    """Learn languages from rows of ``text`` and ``lang``; rows with a null in either teach nothing.

    Fits on at most ``max_texts`` different whole texts, as many of each
    language where there are enough, chosen by a hash of the text. Each subword
    (one to three characters) has an embedding, a text has their mean, and a
    linear softmax tells the languages apart; both are trained by stochastic
    gradient descent. Every fifth text is held back to calibrate the
    probabilities. Without rows, the model knows no language.
    """
    known = labelled.filter("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    known = known.withColumn("key", F.xxhash64("text"))
    keys = known.select("lang", "key").distinct()
    n_languages = keys.select("lang").distinct().count()
    if not n_languages:
        return LanguageModel([], np.zeros((_BUCKETS, 0)), np.zeros(0))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    share = keys.withColumn("place", place).filter(F.col("place") <= -(-max_texts // n_languages))
    last = F.lit(None)
    for lang, highest in share.groupBy("lang").agg(F.max("key")).collect():
        last = F.when(F.col("lang") == lang, F.lit(highest)).otherwise(last)

    @arrow_udf("array<int>")
    def subwords(texts: pa.Array) -> pa.Array:
        return pa.array([ngram_counts(t.as_py(), _BUCKETS).astype(np.int32) for t in texts], pa.list_(pa.int32()))

    chosen = known.filter(F.col("key") <= last).dropDuplicates(["lang", "key"])
    table = chosen.select("lang", "key", subwords("text").alias("x")).orderBy("key", "lang").toArrow()
    languages = sorted(set(table["lang"].to_pylist()))
    x = table["x"].combine_chunks().flatten().to_numpy().reshape(-1, _BUCKETS).astype(np.float32)
    x /= np.maximum(x.sum(axis=1, keepdims=True), 1)
    y = np.array([languages.index(lang) for lang in table["lang"].to_pylist()])
    held = np.arange(len(y)) % 5 == 4
    weights, bias = _descend(x[~held], y[~held], len(languages))
    model = LanguageModel(languages, weights, bias)
    if held.any():
        model.sharpness = _calibrate(x[held] @ weights + bias, y[held])
    return model


def _descend(x: np.ndarray, y: np.ndarray, n_languages: int, epochs: int = 30, batch: int = 32) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(0)
    embed = rng.normal(0, 0.1, (_BUCKETS, _DIMENSIONS)).astype(np.float32)
    out = rng.normal(0, 0.1, (_DIMENSIONS, n_languages)).astype(np.float32)
    bias = np.zeros(n_languages, np.float32)
    for epoch in range(epochs):
        # Means of embeddings are small, as a text has many subwords, so their steps are long.
        rate = 0.5 * (1 - epoch / epochs)
        for rows in np.array_split(rng.permutation(len(y)), -(-len(y) // batch)):
            mean = x[rows] @ embed
            logits = mean @ out + bias
            error = np.exp(logits - logits.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(rows)), y[rows]] -= 1
            error /= len(rows)
            step = x[rows].T @ (error @ out.T)
            out -= rate * (mean.T @ error)
            bias -= 0.1 * rate * error.sum(axis=0)
            embed -= 100 * rate * step
    return embed @ out, bias


def _calibrate(logits: np.ndarray, y: np.ndarray) -> float:
    """The factor on the logits under which the held-back languages are likeliest."""

    def loss(sharpness: float) -> float:
        scaled = logits * sharpness
        top = scaled.max(axis=1)
        return float((np.log(np.exp(scaled - top[:, None]).sum(axis=1)) + top - scaled[np.arange(len(y)), y]).mean())

    return min(np.geomspace(0.1, 10, 41).tolist(), key=loss)


def language_column(text: str | Column, model: LanguageModel) -> Column:
    """The language of a whole text and the probability that it is right: struct(lang, score)."""

    @arrow_udf("struct<lang:string,score:double>")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [model.predict(t.as_py()) for t in texts]
            columns = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.StructArray.from_arrays(columns, names=["lang", "score"])

    return identify(text)


def keep_identified(docs: DataFrame, model: LanguageModel, min_score: float = 0.5) -> DataFrame:
    """``docs`` whose language the model tells with a probability of at least ``min_score``.

    Texts without a letter are rejected. A model that knows no language can't reject, so all stay.
    """
    if not model.languages:
        return docs
    return docs.filter(language_column("text", model).getField("score") >= min_score)
