"""Profiling and exploration reports as DataFrames.

Each report is a grouped aggregation of the input, computed in as few passes
as possible (one ``agg`` holds all per-column counts of a table). Quantiles are
exact, from the distributed ranking operator. Where a report needs a grid or
resamples, the input is first reduced to one row per group or per distinct
value, so the expansion is bounded by the grid and not by the rows.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurefold.functions.columns import safe_ratio
from featurefold.operators.joins import sized_broadcast
from featurefold.operators.ranking import exact_quantiles


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def pearson(x: Column, y: Column) -> Column:
    """Sample Pearson r over rows where both are non-NULL; NULL if constant or n < 2."""
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x.cast("double")), F.when(both, y.cast("double"))
    return F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys))


def table_overview(df: DataFrame, name: str) -> DataFrame:
    """Row count, type and non-NULL count of every column, from one aggregation."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count(_q(c)).alias(f"_nn{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit(f.name).alias("column"),
                        F.lit(f.dataType.typeName().lower()).alias("data_type"),
                        F.col(f"_nn{i}").alias("non_null"))
               for i, f in enumerate(df.schema.fields)]
    return (wide.select(F.col("_rows").alias("rows"), F.explode(F.array(*entries)).alias("e"))
                .select(F.lit(name).alias("table_name"), "e.column", "e.data_type",
                        F.col("rows").cast("bigint"), F.col("e.non_null").cast("bigint")
                        .alias("non_null")))


def null_counts(df: DataFrame, name: str) -> DataFrame:
    """NULL count and percentage for every column of one table."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(_q(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column"), F.col(f"_n{i}").alias("nulls"))
               for i, c in enumerate(df.columns)]
    return (wide.select("_rows", F.explode(F.array(*entries)).alias("e"))
                .select(F.lit(name).alias("table_name"), "e.column",
                        F.col("e.nulls").cast("bigint").alias("nulls"),
                        (F.col("e.nulls") * 100.0 / F.col("_rows")).alias("pct")))


def missing_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Columns with NULLs, largest percentage first."""
    report = _union([null_counts(df, name) for name, df in tables.items()])
    return report.where(F.col("nulls") > 0).orderBy(F.desc("pct"), "table_name", "column")


def missing_patterns(df: DataFrame, cols: Sequence[str],
                     names: Sequence[str] | None = None) -> DataFrame:
    """Row counts per combination of NULL flags."""
    names = names or [f"{c.lower()}_null" for c in cols]
    return (df.groupBy(*[_q(c).isNull().alias(n) for c, n in zip(cols, names)])
              .agg(F.count(F.lit(1)).alias("n")))


def cardinality(df: DataFrame, name: str, cols: Sequence[str] | None = None,
                approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct non-NULL values per column, exact or by HyperLogLog++ sketch."""
    cols = list(cols or df.columns)
    if approx:
        aggs = [F.approx_count_distinct(_q(c), rsd).alias(f"_d{i}") for i, c in enumerate(cols)]
    else:
        aggs = [F.count_distinct(_q(c)).alias(f"_d{i}") for i, c in enumerate(cols)]
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column"), F.col(f"_d{i}").cast("bigint").alias("d"))
               for i, c in enumerate(cols)]
    return (wide.select(F.explode(F.array(*entries)).alias("e"))
                .select(F.lit(name).alias("table_name"), "e.column",
                        F.col("e.d").alias("distinct_values")))


def date_coverage(df: DataFrame, date_col: str, by: Sequence[str] = ()) -> DataFrame:
    """First and last date, distinct days and span in days, overall or per group."""
    d = F.col(date_col)
    g = df.groupBy(*by) if by else df.groupBy()
    return g.agg(F.min(d).alias("first"), F.max(d).alias("last"),
                 F.count_distinct(d).alias("days")) \
            .withColumn("span_days", F.datediff("last", "first"))


def value_counts(df: DataFrame, col: str | Column, name: str) -> DataFrame:
    """Frequency and share of each value; NULL is its own value."""
    c = _q(col) if isinstance(col, str) else col
    counts = df.groupBy(c.cast("string").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    total = df.agg(F.count(F.lit(1)).alias("_rows"))
    return counts.crossJoin(F.broadcast(total)).select(
        F.lit(name).alias("column"), "value", "n", (F.col("n") / F.col("_rows")).alias("share"))


def class_balance(df: DataFrame, label: str, name: str) -> DataFrame:
    y = F.col(label)
    return df.agg(F.count(F.lit(1)).alias("total"), F.count_if(y == 1).alias("positives"),
                  F.count_if(y == 0).alias("negatives")) \
             .select(F.lit(name).alias("label"), "total", "positives", "negatives",
                     safe_ratio("positives", "total").alias("rate"))


def distinct_by_segment(df: DataFrame, segments: Sequence[str], key: str) -> DataFrame:
    """Distinct keys per segment value; a key counts in every segment it appears in.

    The log is first reduced to distinct (attribute, value, key) triples, so the
    count is a plain count after a map-side deduplication.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(s).alias("attribute"),
                                         _q(s).cast("string").alias("value"))
                                for s in segments]))
    triples = df.select(key, pairs.alias("p")).select("p.attribute", "p.value", key).distinct()
    return triples.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("users"))


def summarize_groups(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Mean, exact median and extremes of per-group totals."""
    totals = df.groupBy(key).agg(F.sum(value).alias("_t"))
    stats = totals.agg(F.count(F.lit(1)).alias("groups"), F.avg("_t").alias("mean"),
                       F.min("_t").alias("min"), F.max("_t").alias("max"))
    med = exact_quantiles(totals, "_t", [0.5], names=["median"]).select("median")
    return stats.crossJoin(med).select(F.lit(name).alias("summary"), "groups", "mean",
                                       "median", "min", "max")


def describe_numeric(df: DataFrame, col: str, by: str | None, measure: str) -> DataFrame:
    """Count, mean, std, min, quartiles, max and sum, per group and for all rows.

    The row with group NULL covers all rows. Each value is fed to both levels
    by one ``explode``, so the statistics of all levels share one pass. Level
    and group form a non-NULL key (a NULL group value is kept as its own
    group), because the quantile operator joins on equal keys.
    A group that holds only NULL values has count 0 and NULL statistics.
    """
    group = F.col(by).cast("string") if by else F.lit(None).cast("string")
    base = df.select(F.col(col).cast("double").alias("_v"), group.alias("_g"))
    levels = [F.struct(F.lit(0).alias("lvl"), F.lit("").alias("grp"))]
    if by:
        levels.append(F.struct(F.when(F.col("_g").isNull(), 2).otherwise(1).alias("lvl"),
                               F.coalesce(F.col("_g"), F.lit("")).alias("grp")))
    keyed = base.select("_v", F.explode(F.array(*levels)).alias("_k")) \
                .select("_v", F.col("_k.lvl").alias("_lvl"), F.col("_k.grp").alias("_grp"))
    stats = keyed.groupBy("_lvl", "_grp").agg(
        F.count("_v").alias("count"), F.avg("_v").alias("mean"),
        F.stddev_samp("_v").alias("std"), F.min("_v").alias("min"),
        F.max("_v").alias("max"), F.sum("_v").alias("sum"))
    qs = exact_quantiles(keyed, "_v", [0.25, 0.5, 0.75], ["_lvl", "_grp"],
                         ["q25", "median", "q75"]).drop("n")
    return (stats.join(qs, ["_lvl", "_grp"], "left")
                 .select(F.lit(measure).alias("measure"),
                         F.when(F.col("_lvl") == 1, F.col("_grp")).alias("group_value"),
                         F.col("count").cast("bigint"), "mean", "std", "min", "q25", "median",
                         "q75", "max", "sum"))


def target_rate(df: DataFrame, by: Sequence[Column | str], target: str, name: str) -> DataFrame:
    """Sum, count and mean of ``target`` per value of ``by`` (joined by '|')."""
    cols = [_q(c) if isinstance(c, str) else c for c in by]
    value = cols[0].cast("string") if len(cols) == 1 else \
        F.concat_ws("|", *[c.cast("string") for c in cols])
    return (df.groupBy(value.alias("value"))
              .agg(F.sum(target).cast("bigint").alias("survived"),
                   F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("grouping"), "value", "survived", "rows",
                      (F.col("survived") / F.col("rows")).alias("rate")))


def crosstab(df: DataFrame, row: str, col: str, values: Sequence, name: str) -> DataFrame:
    """Two-way counts with every listed column value present, 0 for an empty cell."""
    counts = (df.groupBy(_q(row).cast("string").alias("value"))
                .agg(*[F.count_if(_q(col) == v).alias(f"n{v}") for v in values]))
    return counts.select(F.lit(name).alias("dimension"), "value",
                         *[F.col(f"n{v}").cast("bigint") for v in values])


def resample(df: DataFrame, date_col: str, value: str, grain: str) -> DataFrame:
    """Sum, mean and row count per day or per month; empty periods are absent."""
    d = F.col(date_col)
    period = d if grain == "day" else F.trunc(d, "month")
    return (df.groupBy(period.alias("period"))
              .agg(F.count(F.lit(1)).alias("rows"), F.sum(value).alias("total"),
                   F.avg(value).alias("mean"))
              .select(F.lit(grain).alias("grain"), "period", "rows", "total", "mean"))


def seasonal_profile(daily: DataFrame, date_col: str, value: str) -> DataFrame:
    """Mean of a daily series by weekday (0 Monday) and by month of year."""
    d = F.col(date_col)
    wk = daily.groupBy(F.weekday(d).alias("value")).agg(F.avg(value).alias("mean")) \
              .select(F.lit("weekday").alias("part"), F.col("value").cast("int"), "mean")
    mo = daily.groupBy(F.month(d).alias("value")).agg(F.avg(value).alias("mean")) \
              .select(F.lit("month").alias("part"), F.col("value").cast("int"), "mean")
    return wk.unionByName(mo)


def uplift(df: DataFrame, flag: Column, value: str, name: str) -> DataFrame:
    """Mean with and without the flag, and (with / without - 1) x 100."""
    v = F.col(value)
    out = df.agg(F.avg(F.when(flag, v)).alias("mean_with"),
                 F.avg(F.when(~flag, v)).alias("mean_without"))
    pct = F.when(F.col("mean_without") != 0,
                 (F.try_divide(F.col("mean_with"), F.col("mean_without")) - 1) * 100)
    return out.select(F.lit(name).alias("flag"), "mean_with", "mean_without",
                      pct.alias("uplift_pct"))


def zero_rate(df: DataFrame, value: str, by: str | None = None) -> DataFrame:
    """Zero count and percentage, and the mean of positive values, overall or per group."""
    v = F.col(value)
    g = df.groupBy(by) if by else df.groupBy()
    return g.agg(F.count(F.lit(1)).alias("rows"), F.count_if(v == 0).alias("zeros"),
                 F.avg(F.when(v > 0, v)).alias("positive_mean")) \
            .withColumn("zero_pct", safe_ratio(F.col("zeros") * 100.0, "rows"))


def top_bottom_groups(df: DataFrame, by: str, measure: str, k: int, descending: bool,
                      name: str) -> DataFrame:
    """The k groups with the largest (or smallest) totals, ranked from 1.

    Ties break on the smaller group key. The top-k is taken per partition and
    merged, so no global sort of the groups is needed.
    """
    totals = df.groupBy(by).agg(F.sum(measure).alias("total"))
    order = [F.desc("total") if descending else F.asc("total"), F.asc(by)]
    top = totals.orderBy(*order).limit(k)
    w = Window.partitionBy().orderBy(*order)
    return top.select(F.lit(name).alias("list"), F.row_number().over(w).cast("int").alias("rank"),
                      F.col(by).cast("string").alias("name"), "total")


def equal_width_bin(v: Column, lo: Column, hi: Column, bins: int) -> Column:
    """1-based equal-width bin of ``v`` over [lo, hi]; the maximum falls in the last bin."""
    raw = F.floor((v - lo) * bins / (hi - lo)) + 1
    return F.when(hi == lo, 1).otherwise(F.least(raw, F.lit(bins))).cast("int")


def histogram(df: DataFrame, col: str, bins: int, by: Sequence[str] = ()) -> DataFrame:
    """Equal-width bins over each group's own range, with bin bounds and counts."""
    v = F.col(col).cast("double")
    vals = df.select(*by, v.alias("_v")).where(F.col("_v").isNotNull())
    rng = vals.groupBy(*by).agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    joined = vals.join(F.broadcast(rng), list(by), "inner") if by else \
        vals.crossJoin(F.broadcast(rng))
    binned = joined.withColumn("bin", equal_width_bin(F.col("_v"), F.col("_lo"),
                                                      F.col("_hi"), bins))
    width = (F.col("_hi") - F.col("_lo")) / bins
    return (binned.groupBy(*by, "bin", "_lo", "_hi").agg(F.count(F.lit(1)).alias("n"))
                  .select(*by, "bin",
                          (F.col("_lo") + (F.col("bin") - 1) * width).alias("lo"),
                          F.when(F.col("bin") == bins, F.col("_hi"))
                           .otherwise(F.col("_lo") + F.col("bin") * width).alias("hi"),
                          "n"))


def joint_histogram(df: DataFrame, x: str, y: str, bins: int) -> DataFrame:
    """Counts per non-empty cell of a bins x bins equal-width grid."""
    rng = df.agg(F.min(x).alias("_xl"), F.max(x).alias("_xh"),
                 F.min(y).alias("_yl"), F.max(y).alias("_yh"))
    j = df.crossJoin(F.broadcast(rng))
    return (j.select(equal_width_bin(F.col(x).cast("double"), F.col("_xl"), F.col("_xh"), bins)
                     .alias("x_bin"),
                     equal_width_bin(F.col(y).cast("double"), F.col("_yl"), F.col("_yh"), bins)
                     .alias("y_bin"))
              .groupBy("x_bin", "y_bin").agg(F.count(F.lit(1)).alias("n")))


def box_stats(df: DataFrame, col: str, by: Sequence[str]) -> DataFrame:
    """Quartiles, whiskers within 1.5 IQR of the box, and the count of values beyond."""
    vals = df.select(*by, F.col(col).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    qs = exact_quantiles(vals, "_v", [0.25, 0.5, 0.75], by, ["q1", "median", "q3"]).drop("n")
    qs = qs.withColumn("iqr", F.col("q3") - F.col("q1"))
    v = F.col("_v")
    low_fence = F.col("q1") - 1.5 * F.col("iqr")
    high_fence = F.col("q3") + 1.5 * F.col("iqr")
    j = vals.join(sized_broadcast(qs), list(by), "inner")
    return j.groupBy(*by, "q1", "median", "q3").agg(
        F.min(F.when(v >= low_fence, v)).alias("lower"),
        F.max(F.when(v <= high_fence, v)).alias("upper"),
        F.count_if((v < low_fence) | (v > high_fence)).alias("outliers"))


def density(df: DataFrame, col: str, by: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density on an even grid per group, with Scott's bandwidth.

    The values are first reduced to (group, value, count); each distinct value
    then adds its weighted kernel to the fixed grid, so the work grows with the
    number of distinct values times the grid size.
    """
    v = F.col(col).cast("double")
    vals = df.select(F.col(by).alias("_g"), v.alias("_v")).where(F.col("_v").isNotNull())
    stats = (vals.groupBy("_g").agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp("_v").alias("_s"),
                                    F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
                 .where((F.col("_n") >= 2) & (F.col("_s") > 0))
                 .withColumn("_h", F.col("_s") * F.pow(F.col("_n"), -0.2)))
    step = ((F.col("_hi") + 3 * F.col("_h")) - (F.col("_lo") - 3 * F.col("_h"))) / (points - 1)
    stats = stats.withColumn(
        "_grid", F.transform(F.sequence(F.lit(0), F.lit(points - 1)),
                             lambda i: (F.col("_lo") - 3 * F.col("_h")) + i * step))
    distinct = vals.groupBy("_g", "_v").agg(F.count(F.lit(1)).alias("_c"))
    j = distinct.join(F.broadcast(stats), "_g", "inner")
    kern = F.transform("_grid", lambda x: F.col("_c") * F.exp(
        -F.pow((x - F.col("_v")) / F.col("_h"), 2) / 2))
    contrib = j.select("_g", "_n", "_h", "_grid", F.posexplode(kern).alias("point", "_k"))
    norm = F.col("_n") * F.col("_h") * math.sqrt(2 * math.pi)
    return (contrib.groupBy("_g", "point", "_n", "_h", "_grid")
                   .agg(F.sum("_k").alias("_sum"))
                   .select(F.col("_g").alias(by), F.col("point").cast("int"),
                           F.element_at("_grid", F.col("point") + 1).alias("x"),
                           (F.col("_sum") / norm).alias("density")))


def rate_interval(df: DataFrame, by: str, value: str, name: str, replicates: int = 1000,
                  seed: int = 42, level: float = 0.95) -> DataFrame:
    """Group rate of a 0/1 value with a bootstrap percentile interval.

    Resampling n rows of 0/1 values with replacement makes the resampled rate
    exactly Binomial(n, m) / n, so the replicates are drawn from the group's
    counts alone (one small task per group) instead of re-reading the rows.
    """
    counts = (df.groupBy(F.col(by).cast("string").alias("value"))
                .agg(F.count(F.lit(1)).alias("n"),
                     F.sum(F.col(value).cast("long")).alias("k")))
    alpha = (1 - level) / 2

    def draw(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for value_, n, k in zip(pdf["value"], pdf["n"], pdf["k"]):
            rng = np.random.default_rng([seed, zlib.crc32(str(value_).encode("utf-8"))])
            m = k / n
            rates = rng.binomial(int(n), m, size=replicates) / n
            rows.append((value_, int(n), float(m), float(np.quantile(rates, alpha)),
                         float(np.quantile(rates, 1 - alpha))))
        return pd.DataFrame(rows, columns=["value", "n", "mean", "lo", "hi"])

    out = counts.groupBy("value").applyInPandas(
        draw, "value string, n long, mean double, lo double, hi double")
    return out.select(F.lit(name).alias("grouping"), "value", "n", "mean",
                      F.least("lo", "mean").alias("lo"), F.greatest("hi", "mean").alias("hi"))


def correlation_matrix(df: DataFrame, cols: Sequence[str], target: str) -> DataFrame:
    """Pairwise-complete Pearson r for every ordered pair, ranked against the target."""
    aggs = []
    for i, x in enumerate(cols):
        for j, y in enumerate(cols):
            both = _q(x).isNotNull() & _q(y).isNotNull()
            aggs.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"),
                                 F.count_if(both).alias("n"),
                                 pearson(_q(x), _q(y)).alias("r")))
    pairs = df.agg(F.array(*aggs).alias("p")).select(F.explode("p").alias("p")).select("p.*")
    w = Window.partitionBy(F.col("y") == target, F.col("x") != target) \
              .orderBy(F.abs("r").desc_nulls_last(), "x")
    ranked = F.when((F.col("y") == target) & (F.col("x") != target),
                    F.row_number().over(w)).cast("int")
    return pairs.select("x", "y", F.col("n").cast("bigint"), "r", ranked.alias("rank_vs_target"))
