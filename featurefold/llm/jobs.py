"""The corpus jobs: each runs one operator over a whole table of ``data_dir``.

``data_dir`` holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featurefold.llm import (bpe, contamination, divergence, langid, lines, mixing, neighbours, quality,
                             simhash, substrings, toxicity)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE token counts and digests of every document."""
    return bpe.token_digest(_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without repeated 400-byte passages."""
    return substrings.repeated_passage_report(_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score of every document, learnt from the labelled ones."""
    return toxicity.toxicity_report(_table(spark, data_dir, "documents"),
                                    _table(spark, data_dir, "labels"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and the verdict of every document."""
    return quality.quality_report(_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the weighted mix of sources takes."""
    return mixing.mixture_report(_table(spark, data_dir, "documents"))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.simhash_report(_table(spark, data_dir, "documents"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without lines similar to earlier ones."""
    return lines.repeated_line_report(_table(spark, data_dir, "documents"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    return langid.language_report(_table(spark, data_dir, "documents"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding vector."""
    return neighbours.embedding_groups(_table(spark, data_dir, "embeddings"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document comes from benchmark items, and from which."""
    return contamination.contamination_report(_table(spark, data_dir, "documents"),
                                              _table(spark, data_dir, "benchmark"))


def source_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are apart, and the words each one prefers."""
    return divergence.source_divergence(_table(spark, data_dir, "documents"))
