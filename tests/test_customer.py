"""Purchase-log jobs against their reference SQL, plus fold properties."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from featurefold.operators.joins import attach_labels
from featurefold.plans import customer
from featurefold.plans import customer_sql as ref

CASES = [
    (customer.customer_reference_date, ref.REFERENCE_DATE_SQL),
    (customer.customer_spend_stats, ref.SPEND_STATS_SQL),
    (customer.customer_diversity_counts, ref.DIVERSITY_COUNTS_SQL),
    (customer.customer_recency_span, ref.RECENCY_SPAN_SQL),
    (customer.customer_latest_profile, ref.LATEST_PROFILE_SQL),
    (customer.customer_first_profile, ref.FIRST_PROFILE_SQL),
    (customer.customer_refund_features, ref.REFUND_FEATURES_SQL),
    (customer.customer_trailing_activity, ref.TRAILING_ACTIVITY_SQL),
    (customer.customer_trailing_diversity, ref.TRAILING_DIVERSITY_SQL),
    (customer.customer_visit_rates, ref.VISIT_RATES_SQL),
    (customer.customer_label_join, ref.LABEL_JOIN_SQL),
    (customer.customer_time_buckets, ref.TIME_BUCKETS_SQL),
    (customer.customer_bucket_folds, ref.BUCKET_FOLDS_SQL),
    (customer.user_key_overlap, ref.KEY_OVERLAP_SQL),
    (customer.log_quality_checks, ref.LOG_QUALITY_CHECKS_SQL),
    (customer.customer_base_features, ref.BASE_FEATURES_SQL),
    (customer.customer_feature_mart, ref.FEATURE_MART_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(compare, job, sql):
    compare(job, sql)


def test_labels_join_features_that_are_computed_once(spark):
    features = spark.range(7).groupBy(F.col("id").alias("user_id")).agg(F.count("*").alias("n"))
    labels = spark.createDataFrame([(1, 0), (2, 1), (9, 1)], "user_id bigint, churn bigint")
    scored = spark.createDataFrame([(2,), (3,), (3,), (None,)], "user_id bigint")
    rows = attach_labels(features, labels, scored, "user_id", "churn")
    assert rows.columns == ["user_id", "n", "target", "dataset"]
    assert sorted(rows.collect(), key=str) == [
        (1, 1, 0, "train"), (2, 1, 1, "train"), (2, 1, None, "test"), (3, 1, None, "test")]
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("Range (0, 7") == 1


def test_stratified_folds_keep_label_ratio(spark, sf_dir):
    folds = customer.customer_stratified_folds(spark, sf_dir)
    sizes = folds.groupBy("target", "fold").count().toPandas()
    for _, grp in sizes.groupby("target"):
        assert grp["count"].max() - grp["count"].min() <= 1
        assert len(grp) == 5
    labels = spark.read.parquet(f"{sf_dir}/user_targets.parquet")
    assert folds.count() == labels.count()


def test_stratified_folds_ignore_partitioning(spark, sf_dir):
    a = customer.customer_stratified_folds(spark, sf_dir)
    labels = spark.read.parquet(f"{sf_dir}/user_targets.parquet").repartition(7)
    from featurefold.operators.splits import stratified_folds
    b = stratified_folds(labels.select("user_id", F.col("churn").alias("target")),
                         "user_id", "target", 5, 42)
    assert a.exceptAll(b.select(*a.columns)).count() == 0


def test_first_profile_takes_the_first_stored_line_of_a_day(spark, sf_dir, tmp_path):
    # Made-up: one labelled user's lines of one day, the later ones with smaller product codes.
    log = spark.read.parquet(f"{sf_dir}/purchase_lines.parquet")
    user = spark.read.parquet(f"{sf_dir}/user_targets.parquet").first()["user_id"]
    line = log.where("user_id IS NOT NULL").limit(1).drop("user_id", "jan_cd", "sex")
    lines = line.crossJoin(spark.createDataFrame(
        [(user, "9", "first"), (user, "1", "second"), (user, None, "third")],
        "user_id string, jan_cd string, sex string").coalesce(1))
    lines.select(log.columns).coalesce(1).sortWithinPartitions("sex").write.parquet(
        f"{tmp_path}/purchase_lines.parquet")
    for name in ("user_targets", "submission_users"):
        spark.read.parquet(f"{sf_dir}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    made = customer.build_customer_base(spark, str(tmp_path), profile="first")
    assert [r["sex"] for r in made.where("user_id IS NOT NULL").collect()] == ["first"]
