"""Scoring metrics over scored tables, overall or per group.

Every metric is a grouped aggregation over (label, prediction) columns, so it
runs with partial aggregation and returns one row per group. ROC AUC uses
tie-aware ranks from the distributed ranking operator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurefold.functions.columns import clip_lower
from featurefold.operators.ranking import rank_spans


def _grouped(df: DataFrame, by: Sequence[str]):
    return df.groupBy(*by) if by else df.groupBy()


def rmsle_expr(label: str, pred: str) -> Column:
    """sqrt(mean((ln(1 + p) - ln(1 + y))^2)), with negative predictions raised to 0."""
    err = F.log1p(clip_lower(F.col(pred), 0.0)) - F.log1p(F.col(label))
    return F.sqrt(F.avg(err * err))


def rmse_expr(label: str, pred: str) -> Column:
    err = F.col(pred) - F.col(label)
    return F.sqrt(F.avg(err * err))


def log_loss_expr(label: str, prob: str, eps: float = 1e-15) -> Column:
    """-mean(y ln p + (1 - y) ln(1 - p)) with p clipped to [eps, 1 - eps]."""
    p = F.least(F.greatest(F.col(prob).cast("double"), F.lit(eps)), F.lit(1 - eps))
    y = F.col(label).cast("double")
    return -F.avg(y * F.log(p) + (1 - y) * F.log(1 - p))


def accuracy_expr(label: str, pred: str) -> Column:
    return F.avg((F.col(label) == F.col(pred)).cast("double"))


def rmsle(df: DataFrame, label: str, pred: str, by: Sequence[str] = ()) -> DataFrame:
    """RMSLE per group; negative labels are rejected as errors."""
    checked = df.withColumn(
        "_y", F.when(F.col(label) >= 0, F.col(label))
               .otherwise(F.raise_error(F.lit("rmsle needs non-negative labels"))))
    return _grouped(checked, by).agg(F.count(F.lit(1)).alias("rows"),
                                     rmsle_expr("_y", pred).alias("rmsle"))


def regression_losses(df: DataFrame, label: str, pred: str, by: Sequence[str] = ()) -> DataFrame:
    return _grouped(df, by).agg(F.count(F.lit(1)).alias("rows"),
                                rmse_expr(label, pred).alias("rmse"),
                                rmsle_expr(label, pred).alias("rmsle"))


def fold_summary(scores: DataFrame, fold_col: str, score_col: str) -> DataFrame:
    """Mean, population std and last-fold value of per-fold scores."""
    return scores.agg(F.avg(score_col).alias("mean"),
                      F.stddev_pop(score_col).alias("std_pop"),
                      F.max_by(score_col, fold_col).alias("last"))


def roc_auc(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Exact ROC AUC per group with ties given half credit.

    AUC = (sum of positive midranks - P(P + 1) / 2) / (P N), which equals the
    share of (positive, negative) pairs ordered correctly, ties counting one
    half. NULL when a group lacks either class.
    """
    scored = df.select(*by, F.col(label).cast("int").alias("_y"),
                       F.col(score).cast("double").alias("_s")) \
               .where(F.col("_s").isNotNull() & F.col("_y").isNotNull())
    pos = F.col("_y") == 1
    counts = scored.groupBy(*by, "_s").agg(
        F.count_if(pos).alias("_pos"), F.count_if(~pos).alias("_neg"), F.count("*").alias("_w"))
    spans, _ = rank_spans(counts, "_s", "_w", by)
    agg = _grouped(spans, by).agg(
        F.coalesce(F.sum("_pos"), F.lit(0)).alias("n_pos"),
        F.coalesce(F.sum("_neg"), F.lit(0)).alias("n_neg"),
        F.sum(F.col("_pos") * (F.col("_first") + F.col("_last")) / 2.0).alias("_rsum"))
    p, n = F.col("n_pos").cast("double"), F.col("n_neg").cast("double")
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 (F.col("_rsum") - p * (p + 1) / 2) / (p * n))
    return agg.withColumn("auc", auc).drop("_rsum")


def prediction_summary(df: DataFrame, pred: str) -> DataFrame:
    """Rows, mean, extremes and the shares of zero and of positive predictions."""
    p = F.col(pred)
    return df.agg(F.count(F.lit(1)).alias("rows"), F.avg(p).alias("mean"),
                  F.min(p).alias("min"), F.max(p).alias("max"),
                  F.avg((p == 0).cast("double")).alias("zero_share"),
                  F.avg((p > 0).cast("double")).alias("positive_share"))
