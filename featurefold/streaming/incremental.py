"""Per-user purchase aggregates maintained incrementally from a stream of log files.

The log is read with Structured Streaming in file order, so lines that arrive
late simply land in a later micro-batch. Each micro-batch is reduced to one row
per user: counts and sums add, first and last dates take the minimum and maximum,
and visit dates are kept as a set (bounded by the calendar) so distinct visit days
stay exact.

Batch ``v`` writes one table, ``v=<v>.<first>``, that holds the users of batches
``first`` to ``v``. Most tables hold their own batch only. Every MERGED batches one
merges those before it, every MERGED ** 2 batches one merges these again, and so
on, so a user's row is rewritten a few times only, however many batches follow. The
state is what the latest tables that cover all batches add up to. A batch replayed
after a failure rewrites the same table from the same input, so nothing is lost or
counted twice across restarts.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurefold.functions.dates import parse_yyyymmdd, to_yyyymmdd
from featurefold.sources.tables import ddl

KEY = "user_id"
STATE_SCHEMA = ("user_id string, purchase_count bigint, total_spent double, "
                "refund_txn_count bigint, visit_dates array<date>, first_date date, "
                "last_date date")
MERGED = 16


class StateTable(NamedTuple):
    """A written table and the batches that it covers."""

    last: int
    first: int
    path: str


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def committed_tables(spark: SparkSession, state_dir: str) -> list[StateTable]:
    """The state tables whose write finished (they hold a _SUCCESS marker), oldest first."""
    fs, root = _fs(spark, state_dir)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(
                spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            # A name without a first batch stands for everything up to its own.
            last, _, first = name[2:].partition(".")
            out.append(StateTable(int(last), int(first or 0), f"{state_dir}/{name}"))
    return sorted(out)


def covering_tables(tables: list[StateTable], before: int | None = None, start: int = 0
                    ) -> list[StateTable]:
    """The latest tables that together cover batches from ``start`` on (up to ``before``) once."""
    out: list[StateTable] = []
    for table in reversed(tables):
        if (before is None or table.last < before) and table.first >= start:
            out.append(table)
            before = table.first
    return out


def read_tables(spark: SparkSession, tables: list[StateTable]) -> DataFrame:
    return spark.read.schema(STATE_SCHEMA).parquet(*[table.path for table in tables])


def read_state(spark: SparkSession, state_dir: str, before: int | None = None) -> DataFrame:
    """The state after the latest committed batch (below ``before`` when given), or an empty table."""
    tables = covering_tables(committed_tables(spark, state_dir), before)
    if not tables:
        return spark.createDataFrame([], STATE_SCHEMA)
    return merge_states(read_tables(spark, tables))


def batch_state(lines: DataFrame) -> DataFrame:
    """One state row per user for a batch of identified lines."""
    return lines.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("purchase_count"),
        F.sum("total_price").alias("total_spent"),
        F.count_if(F.col("total_price") < 0).alias("refund_txn_count"),
        F.collect_set("date").alias("visit_dates"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"))


def merge_states(rows: DataFrame) -> DataFrame:
    """One row per user from the rows of several state tables."""
    return rows.groupBy(KEY).agg(
        F.sum("purchase_count").alias("purchase_count"),
        F.sum("total_spent").alias("total_spent"),
        F.sum("refund_txn_count").alias("refund_txn_count"),
        F.array_distinct(F.flatten(F.collect_list("visit_dates"))).alias("visit_dates"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"))


def merged_batches(batch_id: int) -> int:
    """How many batches the table of ``batch_id`` covers: the highest power of MERGED that fits."""
    covered = 1
    while (batch_id + 1) % (covered * MERGED) == 0:
        covered *= MERGED
    return covered


def upsert_batch(state_dir: str):
    """A foreachBatch function that writes a batch's users, merged with earlier ones when due."""
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = batch.where(F.col(KEY).isNotNull()).withColumn("date", parse_yyyymmdd("date"))
        users, first = batch_state(lines), batch_id
        if (covered := merged_batches(batch_id)) > 1:
            earlier = covering_tables(committed_tables(spark, state_dir), batch_id,
                                      batch_id + 1 - covered)
            if earlier:
                users = merge_states(users.unionByName(read_tables(spark, earlier)))
                first = earlier[-1].first
        users.write.mode("overwrite").parquet(f"{state_dir}/v={batch_id}.{first}")
    return run


def start_user_stream(spark: SparkSession, source: str, state_dir: str, checkpoint_dir: str,
                      files_per_batch: int = 1):
    """Process every log file available under ``source`` and stop (resumable).

    ``source`` is a folder of Parquet parts, read in file order, or a single
    Parquet file.
    """
    reader = (spark.readStream.schema(ddl("purchase_lines"))
                   .option("maxFilesPerTrigger", files_per_batch))
    fs, path = _fs(spark, source)
    if fs.exists(path) and not fs.getFileStatus(path).isDirectory():
        # A table stored as one file: watch its folder for that file name only.
        reader = reader.option("pathGlobFilter", path.getName())
        source = path.getParent().toString()
    stream = reader.parquet(source)
    return (stream.writeStream.foreachBatch(upsert_batch(state_dir))
                  .option("checkpointLocation", checkpoint_dir)
                  .trigger(availableNow=True).start())


def user_aggregates(state: DataFrame) -> DataFrame:
    """The state table in report form: visit days counted, dates as YYYYMMDD."""
    return state.select(KEY, "purchase_count", "total_spent", "refund_txn_count",
                        F.size("visit_dates").cast("bigint").alias("visit_days"),
                        to_yyyymmdd("first_date").alias("first_purchase_date"),
                        to_yyyymmdd("last_date").alias("last_purchase_date"))


def batch_user_aggregates(log: DataFrame) -> DataFrame:
    """The same report computed in one batch pass over a whole log."""
    lines = log.where(F.col(KEY).isNotNull()).withColumn("date", parse_yyyymmdd("date"))
    return user_aggregates(batch_state(lines))
