"""The three feature marts as named tables, for jobs that should not build them again."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurefold.plans.customer import customer_feature_mart
from featurefold.plans.panel import panel_feature_mart
from featurefold.plans.passenger import entity_feature_mart
from featurefold.sources.files import publish_table

#: Per mart: its job, its key and its target.
MARTS = {
    "panel": (panel_feature_mart, "id", "sales"),
    "customer": (customer_feature_mart, "user_id", "target"),
    "passenger": (entity_feature_mart, "PassengerId", "survived"),
}
DATASETS = ("train", "test")


def table_name(mart: str, dataset: str) -> str:
    """The name that a mart's table can be read by, such as ``customer_mart_train``."""
    return f"{mart}_mart_{dataset}"


def published_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each mart once, publish its two tables and describe them as read by name.

    Later jobs read them with ``spark.table(table_name(mart, dataset))``.
    """
    rows = []
    for mart, (build, key, target) in MARTS.items():
        built = build(spark, data_dir)
        for dataset in DATASETS:
            name = table_name(mart, dataset)
            publish_table(built.where(F.col("dataset") == dataset), name)
            table = spark.table(name)
            features = [c for c in table.columns if c not in (key, "dataset", target)]
            rows.append(table.agg(
                F.lit(mart).alias("mart"), F.lit(dataset).alias("dataset"),
                F.count("*").alias("rows"), F.lit(len(features)).alias("features"),
                F.avg(target).alias("target_mean")))
    return reduce(DataFrame.unionByName, rows)
