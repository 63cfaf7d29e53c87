"""Sales-panel jobs against their reference SQL, plus order and invariant checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from featurefold.plans import panel
from featurefold.plans import panel_sql as ref

CASES = [
    (panel.panel_lag_features, ref.LAG_FEATURES_SQL),
    (panel.panel_rolling_stats, ref.ROLLING_STATS_SQL),
    (panel.panel_time_holdout, ref.TIME_HOLDOUT_SQL),
    (panel.panel_rolling_origin_folds, ref.ROLLING_ORIGIN_FOLDS_SQL),
    (panel.panel_split_by_cutoff, ref.SPLIT_BY_CUTOFF_SQL),
    (panel.oil_forward_fill, ref.OIL_FORWARD_FILL_SQL),
    (panel.holiday_flag, ref.HOLIDAY_FLAG_SQL),
    (panel.holiday_event_types, ref.HOLIDAY_EVENT_TYPES_SQL),
    (panel.traffic_join_default, ref.TRAFFIC_JOIN_DEFAULT_SQL),
    (panel.store_enrichment, ref.STORE_ENRICHMENT_SQL),
    (panel.family_encode_sorted, ref.FAMILY_ENCODE_SORTED_SQL),
    (panel.calendar_features, ref.CALENDAR_FEATURES_SQL),
    (panel.panel_staging_checks, ref.STAGING_CHECKS_SQL),
    (panel.sales_traffic_correlation, ref.SALES_TRAFFIC_CORRELATION_SQL),
    (panel.store_daily_joint_histogram, ref.JOINT_HISTOGRAM_SQL),
    (panel.sales_resample, ref.SALES_RESAMPLE_SQL),
    (panel.sales_seasonal_profile, ref.SEASONAL_PROFILE_SQL),
    (panel.promotion_holiday_uplift, ref.UPLIFT_SQL),
    (panel.sales_zero_rate, ref.ZERO_RATE_SQL),
    (panel.top_bottom_stores, ref.TOP_BOTTOM_STORES_SQL),
    (panel.panel_date_coverage, ref.DATE_COVERAGE_SQL),
    (panel.lag7_backtest_rmsle, ref.LAG7_BACKTEST_RMSLE_SQL),
    (panel.regression_losses_report, ref.REGRESSION_LOSSES_SQL),
    (panel.baseline_delta, ref.BASELINE_DELTA_SQL),
    (panel.prediction_summary_report, ref.PREDICTION_SUMMARY_SQL),
    (panel.panel_baseline_features, ref.BASELINE_FEATURES_SQL),
    (panel.panel_feature_mart, ref.FEATURE_MART_SQL),
    (panel.panel_export_csv, ref.EXPORT_CSV_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(compare, job, sql):
    compare(job, sql)


def test_mart_keeps_row_count(spark, sf_dir):
    mart = panel.panel_feature_mart(spark, sf_dir)
    train = spark.read.parquet(f"{sf_dir}/store_family_days.parquet")
    test = spark.read.parquet(f"{sf_dir}/forecast_requests.parquet")
    assert mart.count() == train.count() + test.count()
    assert mart.select("id").distinct().count() == mart.count()


def test_future_targets_leave_earlier_features_alone(spark, sf_dir):
    """Changing sales after a date must not change any feature before it."""
    train = spark.read.parquet(f"{sf_dir}/store_family_days.parquet")
    cut = "2021-01-01"
    bumped = train.withColumn("sales", F.when(F.col("date") >= cut, F.col("sales") * 7 + 3)
                              .otherwise(F.col("sales")))
    test = spark.read.parquet(f"{sf_dir}/forecast_requests.parquet")
    a = panel.build_panel_baseline(train, test).where(F.col("sales").isNotNull())
    b = panel.build_panel_baseline(bumped, test)
    feats = [c for c in a.columns if c not in ("sales",)]
    early = train.where(F.col("date") < cut).select("id")
    diff = (a.select(*feats).join(early, "id", "left_semi")
             .exceptAll(b.select(*feats).join(early, "id", "left_semi")))
    assert diff.count() == 0
