"""The corpus operators applied to a folder of tables.

Each job takes the session and a folder that holds the tables as Parquet
(``documents``, ``labels``, ``embeddings``), runs one operator over all rows
with its production parameters, and returns the full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm import (centroid_clusters, exact_dedup, language_id, packing, prefix_bpe, quality_ranking,
                          repeated_passages, secret_scan, simhash_dedup, source_divergence, source_mixing,
                          vector_search)
from starlens.llm.support import store

#: Weights that repeat over the sources in alphabetical order.
SOURCE_WEIGHTS = (3, 1, 2)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def held_out(folds: int, fold: int):
    """True for documents of one fold, told by a checksum of the id; models never learn from them."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have equal texts, and the one of each group that stays."""
    return exact_dedup.exact_duplicates(documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes of each document."""
    return source_mixing.mix_sources(documents(spark, folder), SOURCE_WEIGHTS)


def train_languages(docs: DataFrame) -> language_id.LanguageModel:
    """A language model from the labelled documents outside the held-out fold."""
    return language_id.train_language_model(docs.where(~held_out(4, 2)))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, also of those held out of training."""
    docs = documents(spark, folder)
    found = language_id.identify_language(docs, train_languages(docs), ["doc_id"])
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score", "ambiguous")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from labels outside the held-out fold."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(5, 0))
    scored = quality_ranking.score_quality(docs, quality_ranking.train_quality_model(docs, labels))
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), "score", "predicted")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents, placed in training sequences of 2048 tokens."""
    return packing.pack_documents(documents(spark, folder), rank_file())


def rank_file() -> str:
    """The vocabulary that texts are encoded with, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by fingerprints of three-word shingles that differ in two bits at most."""
    return simhash_dedup.near_duplicates(documents(spark, folder), words_per_shingle=3, distance=2)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return vector_search.nearest_vectors(vectors, F.col("vec_id") % 20 == 0, neighbours=20)


def _found_by(place: int):
    return lambda span: span["place"] == place


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets of each kind every document holds, and where."""
    rules = secret_scan.RULES
    found = secret_scan.find_secrets(documents(spark, folder), rules)
    kind = F.array(*[F.lit(rule.kind) for rule in rules])
    written = F.transform("spans", lambda s: F.concat_ws(
        ":", F.get(kind, s["place"]), s["start"].cast("string"), s["end"].cast("string")))
    counts = [F.size(F.filter("spans", _found_by(k))).cast("long").alias(f"n_{rule.kind}")
              for k, rule in enumerate(rules)]
    return found.select("doc_id", *counts, F.array_join(written, ",").alias("spans")).select(
        "doc_id", *[f"n_{rule.kind}" for rule in rules], F.sha2("spans", 256).alias("base_sha256"), "spans")


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in passages of 400 bytes that occur again, and what is left."""
    found = repeated_passages.repeated_passages(documents(spark, folder), length=400)
    return found.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that mark each source."""
    return source_divergence.source_divergence(documents(spark, folder))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, with the spread of each cluster and a digest of its centroid."""
    found, centroids = centroid_clusters.cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    found = store(found)
    written = [(k, ",".join(map(str, centroid))) for k, centroid in enumerate(centroids.tolist())]
    spread = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = spread.agg(F.coalesce(F.sum("cluster_inertia"), F.lit(0)).alias("total")).scalar()
    # One row for each cluster, a number that the caller sets.
    clusters = spread.join(spark.createDataFrame(written, "cluster int, centroid string"), "cluster").select(
        "cluster", "cluster_inertia", total.alias("inertia"), F.sha2("centroid", 256).alias("centroid_sha256"))
    return found.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the token ids of every document and of the text that they decode to."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return prefix_bpe.encode_and_decode(documents(spark, folder), vocabulary).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
