"""The corpus pipeline: from raw documents to token digests of a clean mix.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents:

1. quality rules: drops failed lines and rejected documents;
2. line dedup: drops lines similar to earlier ones;
3. near duplicates: keeps one document of each SimHash group;
4. mixing: repeats or leaves out documents to reach the sources' weights;
5. tokens: encodes every text and decodes it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurefold.llm import bpe, lines, mixing, quality, simhash
from featurefold.session import run_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _with_text(docs: DataFrame, text: str) -> DataFrame:
    """The columns of the documents table, with ``text`` as the text."""
    return docs.withColumn("text", F.col(text)).withColumn(
        "n_chars", F.length("text").cast("long")).select(COLUMNS)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass, without their failed lines."""
    return _with_text(quality.clean_documents(docs).where("kept"), "clean_text")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without repeated lines; one that held nothing else is gone."""
    left = lines.drop_repeated_lines(docs)
    return _with_text(left.where("n_removed = 0 OR text RLIKE '[^ \\t-\\r]'"), "text")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group: that of the smallest id, or of equal ids the smallest text."""
    grouped = simhash.simhash_groups(docs)
    first = grouped.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    rest = [c for c in COLUMNS if c != "doc_id"]
    return (first.groupBy("group_fp", "doc_id").agg(F.min(F.struct(rest)).alias("least"))
            .select("doc_id", "least.*"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document as often as the mix takes its words, in whole documents."""
    sized = docs.withColumn("size", mixing.count_words(F.col("text")))
    mixed = mixing.mix_sources(sized)
    times = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0)
    return (mixed.withColumn("times", times.cast("int")).where("times > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("times")))).select(COLUMNS))


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token counts and digests of every text."""
    return bpe.token_digest(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("source mixing", mix_to_weights),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; each result is stored in the shared folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = run_path(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
