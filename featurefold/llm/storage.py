"""Intermediate tables of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from featurefold.session import run_path

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, **options: int) -> DataFrame:
    """``df`` written as compressed Parquet in the shared folder and read again.

    Like a checkpoint it outlives lost executors, but takes less room. The
    shuffle files behind it are deleted as soon as the table is written.
    ``options`` are those of the Parquet writer.
    """
    spark = df.sparkSession
    path = run_path(spark, "tables")
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.options(compression="zstd", **options).parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
