"""Turn raw documents into a training mix: language, near-duplicates, benchmark text, secrets, source weights.

Each stage takes (spark, docs, folder) and returns documents. ``run`` writes every stage's result to the shared
scratch folder and reads it again, so a lost executor never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.llm import contamination, languages, mixing, near_duplicates, secret_scan
from airtime.llm.common import stored
from airtime.llm.queries import table

def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in none of the learned languages; fill in a missing language."""
    return languages.keep_known_languages(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs).select(*docs.columns)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item; shorter items, such as 'yes', prove nothing."""
    return contamination.remove_benchmark_text(docs, table(spark, folder, "benchmark"), short_items=False).select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return _measured(secret_scan.redact_secrets(docs)).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source up to its target, repeating documents of small sources; adds ``epoch``."""
    return _measured(mixing.mix_sources(docs))


def _measured(docs: DataFrame) -> DataFrame:
    """Keep the column of text lengths true to changed texts."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


STAGES = [
    ("language", known_language),
    ("near-duplicates", without_near_duplicates),
    ("benchmark text", without_benchmark_text),
    ("secrets", without_secrets),
    ("source mix", mixed_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix of the documents in ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "pipeline-" + name.replace(" ", "-"))
    return docs
