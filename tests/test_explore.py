"""Exploration reports against their reference SQL, plus the estimated reports' bounds."""

from __future__ import annotations

import math

import pytest

from featurefold.operators import profiling
from featurefold.plans import explore
from featurefold.plans import explore_sql as ref

CASES = [
    (explore.table_overview, ref.TABLE_OVERVIEW_SQL),
    (explore.missing_report, ref.MISSING_REPORT_SQL),
    (explore.describe_numeric, ref.DESCRIBE_NUMERIC_SQL),
    (explore.column_cardinality, ref.COLUMN_CARDINALITY_SQL),
    (explore.value_counts, ref.VALUE_COUNTS_SQL),
    (explore.class_balance, ref.CLASS_BALANCE_SQL),
    (explore.users_by_segment, ref.USERS_BY_SEGMENT_SQL),
    (explore.group_total_summary, ref.GROUP_TOTAL_SUMMARY_SQL),
    (explore.log_preview, ref.LOG_PREVIEW_SQL),
    (explore.passenger_target_rate, ref.TARGET_RATE_SQL),
    (explore.passenger_crosstab, ref.CROSSTAB_SQL),
    (explore.passenger_histogram, ref.HISTOGRAM_SQL),
    (explore.passenger_box_stats, ref.BOX_STATS_SQL),
    (explore.passenger_age_density, ref.AGE_DENSITY_SQL),
    (explore.passenger_correlation_matrix, ref.CORRELATION_MATRIX_SQL),
    (explore.passenger_missing_patterns, ref.MISSING_PATTERNS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(compare, job, sql):
    compare(job, sql)


def test_missing_report_order(spark, sf_dir):
    rows = explore.missing_report(spark, sf_dir).collect()
    keys = [(-r["pct"], r["table_name"], r["column"]) for r in rows]
    assert keys == sorted(keys)


def test_approx_cardinality_within_five_percent(spark, sf_dir):
    est = {r["column"]: r["estimate"] for r in explore.approx_cardinality(spark, sf_dir).collect()}
    exact = {r["column"]: r["distinct_values"]
             for r in explore.column_cardinality(spark, sf_dir).collect()
             if r["table_name"] == "purchase_lines"}
    assert est.keys() == exact.keys()
    for c, n in exact.items():
        assert abs(est[c] - n) <= 0.05 * n + 1e-9, (c, est[c], n)


def test_mean_interval_bounds(spark, sf_dir, duck):
    got = explore.passenger_mean_interval(spark, sf_dir).toPandas()
    exact = duck.execute("""
        SELECT 'pclass' AS grouping, CAST(Pclass AS VARCHAR) AS value, count(*) AS n,
               avg(Survived) AS m FROM passenger_train GROUP BY 2
        UNION ALL SELECT 'sex', Sex, count(*), avg(Survived) FROM passenger_train GROUP BY 2
    """).df()
    merged = got.merge(exact, on=["grouping", "value"])
    assert len(merged) == len(exact) == len(got)
    for _, r in merged.iterrows():
        assert r["n_x"] == r["n_y"] and math.isclose(r["mean"], r["m"])
        half = 1.96 * math.sqrt(r["m"] * (1 - r["m"]) / r["n_x"])
        allowed = 0.02 + 0.25 * half
        assert abs(r["lo"] - (r["m"] - half)) <= allowed + half * 0.1
        assert abs(r["hi"] - (r["m"] + half)) <= allowed + half * 0.1
        assert r["lo"] <= r["mean"] <= r["hi"]
    again = explore.passenger_mean_interval(spark, sf_dir).toPandas()
    assert again.sort_values(["grouping", "value"]).reset_index(drop=True).equals(
        got.sort_values(["grouping", "value"]).reset_index(drop=True))


def test_describe_keeps_groups_without_values(spark):
    rows = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", None)], "g string, v double")
    got = {r["group_value"]: r for r in profiling.describe_numeric(rows, "v", "g", "v").collect()}
    assert got["b"]["count"] == 0 and got["b"]["median"] is None and got["b"]["sum"] is None
    assert got["a"]["median"] == 2.0 and got[None]["count"] == 2
