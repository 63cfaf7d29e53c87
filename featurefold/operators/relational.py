"""Tagging, stacking, splitting and projection of whole tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def tag_dataset(df: DataFrame, tag: str, null_cols: Mapping[str, str] | None = None,
                tag_col: str = "dataset") -> DataFrame:
    """Add a literal origin tag and typed NULL columns (such as a missing target)."""
    cols = {tag_col: F.lit(tag)}
    for name, dtype in (null_cols or {}).items():
        cols[name] = F.lit(None).cast(dtype)
    return df.withColumns(cols)


def stack_datasets(*frames: DataFrame) -> DataFrame:
    """UNION ALL by column name; columns missing from a frame become NULL."""
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


def split_by_cutoff(df: DataFrame, date_col: str, train: DataFrame,
                    out: str = "part") -> DataFrame:
    """Label rows 'train' up to the latest date of ``train`` and 'test' after it.

    The cut-off is a one-row aggregate joined by broadcast, so it stays a
    single lazy plan.
    """
    cutoff = train.agg(F.max(date_col).alias("_cutoff"))
    return (df.crossJoin(F.broadcast(cutoff))
              .withColumn(out, F.when(F.col(date_col) <= F.col("_cutoff"), "train")
                          .otherwise("test"))
              .drop("_cutoff"))
