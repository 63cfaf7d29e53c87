"""Validation splits: time holdout, rolling origin, stratified and recency-bucket folds.

Fold membership is a column on the rows (``fold``, ``role``), never a copy of
the data per fold. Fold tables are literal arrays exploded per row, so no join
against a fold table is needed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurefold.operators.ranking import global_row_number, ranked_with_sizes

# The four half-month backtest periods of the sales panel: (fold, first day, last day).
SALES_BACKTEST_PERIODS = [
    (1, "2021-06-16", "2021-06-30"),
    (2, "2021-07-01", "2021-07-15"),
    (3, "2021-07-16", "2021-07-31"),
    (4, "2021-08-01", "2021-08-15"),
]


def time_holdout(df: DataFrame, date_col: str = "date", days: int = 30,
                 out: str = "role") -> DataFrame:
    """'valid' for rows on or after (latest date - ``days``), else 'train'."""
    cutoff = df.agg(F.date_sub(F.max(date_col), days).alias("_from"))
    return (df.crossJoin(F.broadcast(cutoff))
              .withColumn(out, F.when(F.col(date_col) >= F.col("_from"), "valid")
                          .otherwise("train"))
              .drop("_from"))


def rolling_origin_folds(df: DataFrame, date_col: str = "date",
                         periods: Sequence[tuple[int, str, str]] = SALES_BACKTEST_PERIODS
                         ) -> DataFrame:
    """One row per input row and fold it belongs to, with role 'train' or 'valid'.

    Fold f trains on dates before its first day and validates on its inclusive
    range; later rows are not in the fold.
    """
    folds = F.array(*[F.struct(F.lit(f).alias("fold"),
                               F.lit(dt.date.fromisoformat(s)).alias("start"),
                               F.lit(dt.date.fromisoformat(e)).alias("end"))
                      for f, s, e in periods])
    d = F.col(date_col)
    member = F.filter(folds, lambda p: d <= p["end"])
    return (df.withColumn("_p", F.explode(member))
              .withColumn("fold", F.col("_p.fold").cast("int"))
              .withColumn("role", F.when(d < F.col("_p.start"), "train").otherwise("valid"))
              .drop("_p"))


def stratified_folds(df: DataFrame, id_col: str, label_col: str, k: int = 5, seed: int = 42,
                     out: str = "fold") -> DataFrame:
    """Shuffled folds 0..k-1 that keep the label ratio.

    Within each label, rows are ordered by a seeded hash of the id (ties by
    the id) and dealt round-robin, so fold sizes per label differ by at most
    one and the assignment depends only on the seed and the id.
    """
    keyed = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(id_col).cast("string")))
    ranked = global_row_number(keyed, ["_h", id_col], [label_col], "_r")
    return ranked.withColumn(out, ((F.col("_r") - 1) % k).cast("int")).drop("_h", "_r")


def time_buckets(df: DataFrame, date_col: str, id_col: str, n_bins: int = 5,
                 rank_col: str = "rank", out: str = "time_bucket") -> DataFrame:
    """Cut rows into ``n_bins`` cohorts by the rank of ``date_col`` (ties by id).

    With r the 1-based rank and n the row count, the bucket is
    max(0, ceil((r - 1) q / (n - 1)) - 1); a single row gets bucket 0.
    """
    ranked, sizes = ranked_with_sizes(df, [date_col, id_col], (), rank_col)
    r, n = F.col(rank_col), F.col("n")
    ceil_part = F.floor(((r - 1) * n_bins + (n - 2)) / (n - 1))
    bucket = F.when(n <= 1, 0).otherwise(F.greatest(F.lit(0), ceil_part - 1))
    return (ranked.crossJoin(F.broadcast(sizes))
                  .withColumn(out, bucket.cast("int"))
                  .drop("n"))


def expanding_bucket_folds(df: DataFrame, bucket_col: str, label_col: str,
                           folds: Sequence[int] = (1, 2, 3, 4), out: str = "fold",
                           role: str = "role") -> DataFrame:
    """Fold b trains on buckets below b and validates on bucket b.

    A fold exists only when some row lies below b and bucket b holds both
    labels. The per-bucket label counts are a table of at most (buckets x 2)
    rows, joined by broadcast.
    """
    stats = df.groupBy(bucket_col).agg(
        F.count_if(F.col(label_col) == 1).alias("_pos"),
        F.count_if(F.col(label_col) == 0).alias("_neg"),
        F.count(F.lit(1)).alias("_rows"))
    fold_tab = (stats.select(F.explode(F.array(*[F.lit(b) for b in folds])).alias(out))
                     .distinct())
    below = (fold_tab.join(stats, F.col(bucket_col) < F.col(out), "inner")
                     .groupBy(out).agg(F.sum("_rows").alias("_below")))
    at = (fold_tab.join(stats, F.col(bucket_col) == F.col(out), "inner")
                  .where((F.col("_pos") > 0) & (F.col("_neg") > 0)).select(out))
    valid_folds = at.join(below.where(F.col("_below") > 0), out, "inner").select(out)
    b = F.col(bucket_col)
    return (df.join(F.broadcast(valid_folds), b <= F.col(out), "inner")
              .withColumn(role, F.when(b < F.col(out), "train").otherwise("valid"))
              .withColumn(out, F.col(out).cast("int")))
