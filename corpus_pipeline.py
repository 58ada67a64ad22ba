"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before kept. ``run`` writes every
stage's rows to the shared folder and reads them again, so a lost executor
never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlens.llm import exact_dedup, jobs, language_id, packing, simhash_dedup, source_mixing
from starlens.llm.support import store


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return language_id.documents_in_known_languages(docs, jobs.train_languages(docs))


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with equal texts."""
    return exact_dedup.without_exact_duplicates(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash_dedup.without_near_duplicates(docs, words_per_shingle=3, distance=2)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target shares."""
    return source_mixing.mixed_documents(docs, jobs.SOURCE_WEIGHTS)


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' tokens in sequences of 2048."""
    return packing.pack_documents(docs, jobs.rank_file())


STAGES = [
    ("language", known_languages),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_contents),
    ("source mix", mixed_sources),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder; the pieces of the packed sequences."""
    rows = jobs.documents(spark, folder)
    for _, stage in STAGES:
        rows = store(stage(spark, rows, folder))
    return rows
