"""Typed loading of the raw input tables.

Each raw table has a declared schema. Loading selects the declared columns and
casts each one to its declared type, so later steps see stable types whatever
the file's physical encoding was. Column pruning and filters still reach the
Parquet scan, because the casts are plain projections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared column types of the raw tables, in file column order.
SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "store_family_days": [
        ("id", "bigint"), ("date", "date"), ("store_nbr", "bigint"), ("family", "string"),
        ("sales", "double"), ("onpromotion", "int")],
    "forecast_requests": [
        ("id", "bigint"), ("date", "date"), ("store_nbr", "bigint"), ("family", "string"),
        ("onpromotion", "int")],
    "shops": [
        ("store_nbr", "bigint"), ("city", "string"), ("state", "string"), ("type", "string"),
        ("cluster", "bigint")],
    "store_traffic": [("date", "date"), ("store_nbr", "bigint"), ("transactions", "int")],
    "oil_prices": [("date", "date"), ("dcoilwtico", "double")],
    "holiday_events": [
        ("date", "date"), ("type", "string"), ("locale", "string"), ("locale_name", "string"),
        ("description", "string"), ("transferred", "boolean")],
    "purchase_lines": [
        ("date", "bigint"), ("user_id", "string"), ("jan_cd", "string"),
        ("item_category_cd_1", "string"), ("item_category_cd_2", "string"),
        ("item_category_cd_3", "string"), ("item_category_name", "string"),
        ("total_price", "double"), ("amount", "double"), ("age_category", "string"),
        ("sex", "string"), ("user_stage", "string"), ("membership_start_ym", "bigint"),
        ("user_flag_ec", "int"), ("user_flag_1", "int"), ("user_flag_2", "int"),
        ("user_flag_3", "int"), ("user_flag_4", "int"), ("user_flag_5", "int"),
        ("user_flag_6", "int")],
    "user_targets": [("user_id", "string"), ("churn", "int")],
    "submission_users": [("user_id", "string")],
    "passenger_train": [
        ("PassengerId", "bigint"), ("Survived", "int"), ("Pclass", "int"), ("Name", "string"),
        ("Sex", "string"), ("Age", "double"), ("SibSp", "int"), ("Parch", "int"),
        ("Ticket", "string"), ("Fare", "double"), ("Cabin", "string"), ("Embarked", "string")],
    "passenger_test": [
        ("PassengerId", "bigint"), ("Pclass", "int"), ("Name", "string"), ("Sex", "string"),
        ("Age", "double"), ("SibSp", "int"), ("Parch", "int"), ("Ticket", "string"),
        ("Fare", "double"), ("Cabin", "string"), ("Embarked", "string")],
}

RAW_TABLES = tuple(SCHEMAS)


def ddl(name: str) -> str:
    """The declared schema of a raw table as a DDL string."""
    return ", ".join(f"`{c}` {t}" for c, t in SCHEMAS[name])


def cast_rename(df: DataFrame, spec: list[tuple[str, str]] | list[tuple[str, str, str]]) -> DataFrame:
    """Select, cast and optionally rename columns.

    ``spec`` holds ``(column, type)`` or ``(column, type, new_name)`` entries.
    """
    cols = []
    for entry in spec:
        source, dtype = entry[0], entry[1]
        target = entry[2] if len(entry) > 2 else source
        cols.append(F.col(f"`{source}`").cast(dtype).alias(target))
    return df.select(*cols)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw table exactly as stored."""
    return spark.read.parquet(table_path(data_dir, name))


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw table with its declared columns cast to their declared types."""
    return cast_rename(load_raw(spark, data_dir, name), SCHEMAS[name])
