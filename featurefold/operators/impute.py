"""Imputation with statistics learned from a fit population.

Statistics are computed on ``fit`` (the training rows by default) and applied
to any frame. Medians are exact and interpolated; they come from the
distributed ranking operator, so no group's values are gathered into one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurefold.operators.joins import sized_broadcast
from featurefold.operators.ranking import exact_quantiles


def fill_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULLs of each named column by its constant."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def column_medians(fit: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row holding the exact median of each column over ``fit`` (NULL if no values).

    The columns are stacked into (name, value) pairs and ranked once, grouped
    by name, so all medians come from a single distributed sort.
    """
    long = fit.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("_c"), F.col(c).cast("double").alias("_v")) for c in cols
    ])).alias("_e")).select("_e._c", "_e._v")
    med = exact_quantiles(long, "_v", [0.5], by=["_c"], names=["_m"])
    return med.groupBy().pivot("_c", list(cols)).agg(F.first("_m")).select(
        *[F.col(f"`{c}`").alias(f"_med_{c}") for c in cols])


def fill_median(df: DataFrame, cols: Sequence[str], fit: DataFrame | None = None) -> DataFrame:
    """Fill NULLs with the exact interpolated median of each column over ``fit``."""
    if not cols:
        return df
    medians = column_medians(fit if fit is not None else df, cols)
    out = df.crossJoin(F.broadcast(medians))
    return out.withColumns({
        c: F.coalesce(F.col(c).cast("double"), F.col(f"_med_{c}")) for c in cols
    }).drop(*[f"_med_{c}" for c in cols])


def fill_group_median(df: DataFrame, col: str, levels: Sequence[Sequence[str]],
                      fit: DataFrame | None = None, out: str | None = None,
                      source: str | None = None,
                      level_names: Sequence[str] | None = None) -> DataFrame:
    """Fill NULLs from the first level whose group median exists.

    Each level is a list of grouping columns; an empty list is the global
    median. Every level's median is computed on the original ``fit`` values,
    and a NULL group key never matches. ``source`` names a column that records
    which level filled the value ('value' when it was present), using
    ``level_names``.
    """
    fit = fit if fit is not None else df
    out = out or col
    result = df
    fills = []
    for i, keys in enumerate(levels):
        name = f"_gm{i}"
        med = exact_quantiles(fit, col, [0.5], by=list(keys), names=[name]).drop("n")
        if keys:
            for k in keys:
                med = med.where(F.col(k).isNotNull())
            result = result.join(sized_broadcast(med), list(keys), "left")
        else:
            result = result.crossJoin(F.broadcast(med))
        fills.append(name)
    result = result.withColumn(out, F.coalesce(F.col(col), *[F.col(f) for f in fills]))
    if source:
        names = list(level_names or [str(i) for i in range(len(levels))])
        label = F.when(F.col(col).isNotNull(), F.lit("value"))
        for f, name in zip(fills, names):
            label = label.when(F.col(f).isNotNull(), F.lit(name))
        result = result.withColumn(source, label)
    return result.drop(*fills)


def fill_mode(df: DataFrame, col: str, fit: DataFrame | None = None,
              out: str | None = None) -> DataFrame:
    """Fill NULLs with the most frequent non-NULL value of ``fit``; ties go to the smallest."""
    fit = fit if fit is not None else df
    mode = fit.agg(F.mode(col, deterministic=True).alias("_mode"))
    return (df.crossJoin(F.broadcast(mode))
              .withColumn(out or col, F.coalesce(F.col(col), F.col("_mode"))).drop("_mode"))
