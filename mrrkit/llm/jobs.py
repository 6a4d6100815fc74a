"""The operators applied to the tables of a folder: each takes (spark, folder) and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrkit.llm import (
    decontamination,
    filteraudit,
    language,
    minhash,
    neighbours,
    packing,
    quality,
    secrets,
    sharding,
    simhash,
    webpages,
)

N_SHARDS = 24
TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path() -> str:
    """The tokenizer's file in the folder that TOKENIZER_DIR names, which every machine has."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _span_list(spans: str):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a digest of the pattern spans, and all spans."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    digest = F.sha2(_span_list("base").cast("binary"), 256)
    return found.select(
        "doc_id", *map(count, ("assign", "access", "hex")), digest.alias("base_sha256"), _span_list("spans").alias("spans")
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1
    model = language.train_language_model(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language_column("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document and whether to keep it, learned from heuristics alone."""
    return quality.score_quality(_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return webpages.extract_text(_table(spark, folder, "pages"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document among 24, and among 25."""
    placed = sharding.shard_documents(_table(spark, folder, "documents"), sharding.shard_tree(N_SHARDS))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all others."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document occurs in benchmark items, and in which."""
    docs, items = _table(spark, folder, "documents"), _table(spark, folder, "benchmark")
    found = decontamination.find_passages(docs.select("doc_id", "text"), items)
    n_hit = F.expr("aggregate(found.spans, 0L, (n, s) -> n + s.end - s.start)")
    return found.select(
        "doc_id",
        "found.n_words",
        n_hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("found.items"), ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens placed in as few sequences of 2048 as possible."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_path())


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove in each language, at every step of every order."""
    audit = filteraudit.audit_text_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return audit.withColumnsRenamed({"good_removed": "good_lost", "toxic_removed": "toxic_lost"})


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and near-duplicate group of every document, by the similarity of its word pairs."""
    return minhash.near_duplicates(_table(spark, folder, "documents"))
