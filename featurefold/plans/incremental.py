"""The incremental per-user aggregates job over the purchase log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featurefold.session import run_path
from featurefold.sources.tables import table_path
from featurefold.streaming.incremental import read_state, start_user_stream, user_aggregates


def customer_features_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log, upsert per-user state, and return the final aggregates.

    State and stream progress live in a new folder under the shared folder;
    rerunning ``start_user_stream`` with the same folders resumes from the
    saved progress.
    """
    base = run_path(spark, "customer_features_incremental")
    query = start_user_stream(spark, table_path(data_dir, "purchase_lines"), f"{base}/state",
                              f"{base}/progress")
    query.awaitTermination()
    return user_aggregates(read_state(spark, f"{base}/state"))
