"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. All but the last
return documents with their columns; the last returns where each document's
tokens lie in the sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm import decontamination, jaccard_join, language_id, packing, personal_data
from staffline.operators.ranking import checkpoint_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no language: those without text, or without a
    letter in it. All others stay, whatever their language and however well its
    profile fits. If no document with letters names its language, all of them
    make up one profile."""
    profiles = language_id.learn_profiles(docs)
    if not profiles.languages:
        profiles = language_id.learn_profiles(docs.withColumn("lang", F.lit("unnamed")))
    found = language_id.with_language(docs, profiles)
    return found.where(F.col("lang_pred") != language_id.UNDETERMINED).select("row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: equal in at least 0.8 of
    their five-word n-grams."""
    return jaccard_join.without_near_copies(docs, size=5, percent=80)


def no_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def no_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data and secrets in the texts."""
    clean = personal_data.without_personal_data(docs)
    return clean.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.length("text").cast("long")))


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents left into sequences."""
    return packing.packed(docs)


STAGES = [
    ("language", known_language),
    ("near copies", one_of_each),
    ("benchmark", no_benchmark_text),
    ("personal data", no_personal_data),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over ``documents``. What each stage keeps is written to a
    new folder under the session's checkpoint folder and read from there."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return STAGES[-1][1](spark, docs, sf_dir)
