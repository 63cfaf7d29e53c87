"""Profiling and exploration reports over the raw tables.

Reports are DataFrames computed by grouped aggregations: table shapes, NULL
counts, distinct counts, value frequencies, label balance, numeric summaries,
and the numbers behind the passenger charts (rates, cross tabs, histograms,
box plots, densities, intervals and correlations).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurefold.functions.columns import bin_fixed
from featurefold.operators import profiling as P
from featurefold.plans.passenger import AGE_EDGES, passengers
from featurefold.sources.tables import RAW_TABLES, load, load_raw


def _union(frames):
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return _union([P.table_overview(load_raw(spark, data_dir, t), t) for t in RAW_TABLES])


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.missing_report({t: load_raw(spark, data_dir, t) for t in RAW_TABLES})


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    log = load(spark, data_dir, "purchase_lines")
    train = load(spark, data_dir, "passenger_train")
    panel = load(spark, data_dir, "store_family_days")
    return _union([
        P.describe_numeric(log, "total_price", None, "total_price"),
        P.describe_numeric(log, "amount", None, "amount"),
        P.describe_numeric(train, "Age", "Pclass", "Age"),
        P.describe_numeric(train, "Fare", "Pclass", "Fare"),
        P.describe_numeric(panel, "sales", "family", "sales"),
    ])


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return _union([P.cardinality(load_raw(spark, data_dir, t), t)
                   for t in ("purchase_lines", "store_family_days")])


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimates (1% relative standard deviation) per log column."""
    est = P.cardinality(load_raw(spark, data_dir, "purchase_lines"), "purchase_lines",
                        approx=True, rsd=0.01)
    return est.select("column", F.col("distinct_values").alias("estimate"))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    log = load(spark, data_dir, "purchase_lines")
    train = load(spark, data_dir, "passenger_train")
    holidays = load(spark, data_dir, "holiday_events")
    parts = [P.value_counts(log, c, c)
             for c in ("age_category", "sex", "user_stage", "item_category_cd_1")]
    parts += [P.value_counts(train, c, c) for c in ("Embarked", "Pclass", "Sex")]
    parts += [P.value_counts(holidays, c, c) for c in ("type", "locale")]
    return _union(parts)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.class_balance(load(spark, data_dir, "user_targets"), "churn", "churn").unionByName(
        P.class_balance(load(spark, data_dir, "passenger_train"), "Survived", "survived"))


def users_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    log = load(spark, data_dir, "purchase_lines").where(F.col("user_id").isNotNull())
    return P.distinct_by_segment(log, ["age_category", "sex", "user_stage"], "user_id")


def group_total_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    log = load(spark, data_dir, "purchase_lines").where(F.col("user_id").isNotNull())
    panel = load(spark, data_dir, "store_family_days")
    return P.summarize_groups(log, "user_id", "total_price", "user_spend").unionByName(
        P.summarize_groups(panel, "date", "sales", "daily_sales"))


def log_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` log lines in (date, user, product, price, quantity) order, NULLs last.

    A sort followed by a limit is planned as a per-partition top-n merged on
    one task, which moves at most n rows per partition.
    """
    keys = ["date", "user_id", "jan_cd", "total_price", "amount"]
    log = load(spark, data_dir, "purchase_lines").select(*keys)
    return log.orderBy(*[F.col(k).asc_nulls_last() for k in keys]).limit(n)


# ---------------------------------------------------------------------------
# Passenger chart numbers


def passenger_target_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    train = load(spark, data_dir, "passenger_train")
    return _union([
        P.target_rate(train, ["Pclass"], "Survived", "pclass"),
        P.target_rate(train, ["Sex"], "Survived", "sex"),
        P.target_rate(train, ["Pclass", "Sex"], "Survived", "pclass_sex"),
        P.target_rate(train, [bin_fixed("Age", AGE_EDGES)], "Survived", "age_group"),
    ])


def passenger_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    train = load(spark, data_dir, "passenger_train")
    return P.crosstab(train, "Pclass", "Survived", [0, 1], "pclass").unionByName(
        P.crosstab(train, "Sex", "Survived", [0, 1], "sex"))


def passenger_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    train = load(spark, data_dir, "passenger_train").withColumnRenamed("Survived", "survived")
    parts = []
    for measure, col, bins in (("age", "Age", 30), ("fare", "Fare", 50)):
        h = P.histogram(train, col, bins, ["survived"])
        parts.append(h.select(F.lit(measure).alias("measure"), "survived",
                              F.col("bin").cast("int"), "lo", "hi",
                              F.col("n").cast("bigint")))
    return _union(parts)


def passenger_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    df = passengers(spark, data_dir).withColumnRenamed("Pclass", "pclass")
    parts = []
    for measure, col in (("age", "Age"), ("fare", "Fare")):
        b = P.box_stats(df, col, ["pclass"])
        parts.append(b.select(F.lit(measure).alias("measure"), "pclass", "q1", "median", "q3",
                              "lower", "upper", F.col("outliers").cast("bigint")))
    return _union(parts)


def passenger_age_density(spark: SparkSession, data_dir: str) -> DataFrame:
    train = load(spark, data_dir, "passenger_train").withColumnRenamed("Survived", "survived")
    return P.density(train, "Age", "survived", 100)


def passenger_mean_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    train = load(spark, data_dir, "passenger_train")
    return P.rate_interval(train, "Pclass", "Survived", "pclass").unionByName(
        P.rate_interval(train, "Sex", "Survived", "sex"))


def passenger_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    train = load(spark, data_dir, "passenger_train")
    return P.correlation_matrix(train, ["Survived", "Pclass", "Age", "SibSp", "Parch", "Fare"],
                                "Survived")


def passenger_missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.missing_patterns(passengers(spark, data_dir), ["Age", "Fare", "Cabin", "Embarked"])
