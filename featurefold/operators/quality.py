"""Declarative data-quality tests.

Each test yields one row ``(table_name, check, column, failures, severity,
status)``. Not-null and accepted-value tests for a table run in one
aggregation pass; each uniqueness test is one grouped count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurefold.functions.dates import parse_yyyymmdd

RESULT_COLUMNS = ["table_name", "check", "column", "failures", "severity", "status"]


@dataclass
class TableChecks:
    """The tests declared for one table."""

    not_null: Sequence[str] = ()
    unique: Sequence[str] = ()
    # column -> (accepted values, severity)
    accepted: Mapping[str, tuple[Sequence, str]] = field(default_factory=dict)
    duplicate_rows: bool = False
    valid_yyyymmdd: Sequence[str] = ()


def _status(failures: Column, severity: Column) -> Column:
    return (F.when(failures == 0, "pass")
             .when(severity == "warn", "warn")
             .otherwise("fail"))


def _row(table: str, check: str, column: str | None, failures: Column, severity: str) -> Column:
    return F.struct(F.lit(table).alias("table_name"), F.lit(check).alias("check"),
                    F.lit(column).cast("string").alias("column"),
                    failures.cast("bigint").alias("failures"),
                    F.lit(severity).alias("severity"))


def check_table(df: DataFrame, table: str, spec: TableChecks) -> DataFrame:
    """Run every declared test of one table; one output row per test."""
    single_pass: list[Column] = []
    for c in spec.not_null:
        single_pass.append(_row(table, "not_null", c,
                                F.count_if(F.col(f"`{c}`").isNull()), "error"))
    for c, (values, severity) in spec.accepted.items():
        col = F.col(f"`{c}`").cast("string")
        outside = F.when(col.isNotNull() & ~col.isin(*[str(v) for v in values]), col)
        single_pass.append(_row(table, "accepted_values", c,
                                F.count_distinct(outside), severity))
    for c in spec.valid_yyyymmdd:
        col = F.col(f"`{c}`")
        single_pass.append(_row(table, "valid_date", c,
                                F.count_if(col.isNotNull() & parse_yyyymmdd(col).isNull()),
                                "error"))
    parts: list[DataFrame] = []
    if single_pass:
        parts.append(df.agg(F.array(*single_pass).alias("r"))
                       .select(F.explode("r").alias("r")).select("r.*"))
    for c in spec.unique:
        col = F.col(f"`{c}`")
        repeated = (df.where(col.isNotNull()).groupBy(col).count()
                      .agg(F.count_if(F.col("count") > 1).alias("f")))
        parts.append(repeated.select(_row(table, "unique", c, F.col("f"), "error").alias("r"))
                             .select("r.*"))
    if spec.duplicate_rows:
        groups = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).count()
        extra = groups.agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("f"))
        parts.append(extra.select(_row(table, "duplicate_rows", None, F.col("f"), "error")
                                  .alias("r")).select("r.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", _status(F.col("failures"), F.col("severity"))) \
              .select(*RESULT_COLUMNS)


def run_checks(tables: Mapping[str, tuple[DataFrame, TableChecks]]) -> DataFrame:
    """All tests of several tables as one report."""
    frames = [check_table(df, name, spec) for name, (df, spec) in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
