"""The training corpus, from raw documents to a mix of sources.

``STAGES`` run in order, each on all that the one before it kept. Every stage's
result is stored before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import decontamination, mixing, quality, secrets, similarity_join
from shelfwise.llm.tables import Stages, table


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents whose lines look like noise, lists or endless repetition."""
    labels = table(spark, folder, "labels")
    return quality.keep_good(docs, labels.where(~quality.held_out(F.col("doc_id"))))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the first document of every group of near duplicates."""
    return similarity_join.keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a passage of a test item."""
    return decontamination.decontaminate(docs, table(spark, folder, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Masks passwords, keys and tokens."""
    return secrets.redact(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes blocks of words from each source up to its target, repeated where a source is too small."""
    return mixing.mixed_texts(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("secret scan", without_secrets),
    ("source mixing", mixed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The mixed corpus of a folder of tables (``documents``, ``labels``, ``benchmark``)."""
    docs, stored = table(spark, folder, "documents"), Stages(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES[:-1]):
        docs = stored.store(stage(spark, docs, folder), f"stage-{i}")
    return STAGES[-1][1](spark, docs, folder)
