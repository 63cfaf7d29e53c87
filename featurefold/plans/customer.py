"""Jobs over the customer purchase log: per-user features, labels, folds and checks.

The log has one row per receipt line with the customer's attributes repeated
on every line. Dates arrive as YYYYMMDD integers and are parsed to calendar
days on load, so windows and spans count real days. All per-user features of
a job come from one grouped aggregation over the identified lines (those with
a user id); repeated lines count each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurefold.functions.dates import parse_yyyymmdd
from featurefold.operators import entity as E
from featurefold.operators.impute import fill_constant, fill_median
from featurefold.operators.joins import attach_labels
from featurefold.operators.quality import TableChecks, run_checks
from featurefold.operators.splits import expanding_bucket_folds, stratified_folds, time_buckets
from featurefold.session import cut_lineage, run_path
from featurefold.sources.files import write_table
from featurefold.sources.tables import SCHEMAS, cast_rename, load, load_raw

KEY = "user_id"
CATEGORICAL = ("age_category", "sex", "user_stage")


#: Where a line stands in the stored log.
INPUT_ORDER = ("file_path", "row_index")


def purchase_log(spark: SparkSession, data_dir: str, input_order: bool = False) -> DataFrame:
    """The typed log with ``date`` parsed from YYYYMMDD to a DATE.

    ``input_order`` adds the file and the row number of each line.
    """
    if input_order:
        raw = load_raw(spark, data_dir, "purchase_lines").select(
            "*", *[f"_metadata.{c}" for c in INPUT_ORDER])
        log = cast_rename(raw, [*SCHEMAS["purchase_lines"], ("file_path", "string"),
                                ("row_index", "bigint")])
    else:
        log = load(spark, data_dir, "purchase_lines")
    return log.withColumn("date", parse_yyyymmdd("date"))


def identified_lines(log: DataFrame) -> DataFrame:
    return log.where(F.col(KEY).isNotNull())


def as_of_frame(lines: DataFrame) -> DataFrame:
    return E.reference_date(lines, "date")


def lines_with_as_of(lines: DataFrame) -> DataFrame:
    return E.with_as_of(lines, as_of_frame(lines))


# ---------------------------------------------------------------------------
# Feature blocks


def customer_reference_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_of_frame(identified_lines(purchase_log(spark, data_dir)))


def customer_spend_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = identified_lines(purchase_log(spark, data_dir))
    return E.aggregate_entities(lines, KEY, [E.spend_aggs()])


def customer_diversity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = identified_lines(purchase_log(spark, data_dir))
    return E.aggregate_entities(lines, KEY, [E.diversity_aggs()])


def customer_recency_span(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = lines_with_as_of(identified_lines(purchase_log(spark, data_dir)))
    agg = E.aggregate_entities(lines, KEY, [E.recency_aggs()])
    return agg.select(KEY, F.col("_first").alias("first_date"), F.col("_last").alias("last_date"),
                      F.datediff("_as_of", "_last").alias("recency"),
                      F.datediff("_last", "_first").alias("span"))


def customer_latest_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = identified_lines(purchase_log(spark, data_dir))
    return E.aggregate_entities(lines, KEY, [E.latest_profile_aggs()])


def customer_first_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = identified_lines(purchase_log(spark, data_dir))
    agg = E.expand_first_profile(E.aggregate_entities(lines, KEY, [E.first_profile_aggs()]))
    return agg.select(KEY, "age_category", "sex", "user_stage", "membership_start_ym",
                      "user_flag_ec", "user_flag_1", "user_flag_6")


def customer_refund_features(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = identified_lines(purchase_log(spark, data_dir))
    agg = E.aggregate_entities(lines, KEY, [E.spend_aggs(), E.refund_aggs()])
    return agg.withColumns(E.refund_ratio_columns()).select(
        KEY, "refund_txn_count", "refund_total_spent", "refund_txn_ratio", "refund_amount_ratio")


def customer_trailing_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = lines_with_as_of(identified_lines(purchase_log(spark, data_dir)))
    agg = E.aggregate_entities(lines, KEY, [E.spend_aggs(), E.trailing_aggs()])
    return agg.withColumns(E.share_columns()).select(
        KEY, "txns_30d", "txns_60d", "txns_90d", "spent_30d", "spent_60d", "spent_90d",
        "txn_share_30d", "txn_share_90d", "spent_share_30d", "spent_share_90d")


def customer_trailing_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = lines_with_as_of(identified_lines(purchase_log(spark, data_dir)))
    agg = E.aggregate_entities(lines, KEY, [
        {"unique_cat1": E.distinct_size(F.col("item_category_cd_1"))},
        E.trailing_diversity_aggs()])
    return agg.withColumns(E.diversity_change_columns()).select(
        KEY, "unique_cat1_30d", "unique_cat1_90d",
        F.col("cat1_diversity_change_30_90").alias("change"),
        F.col("cat1_recent_ratio").alias("recent_ratio"))


def customer_visit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = lines_with_as_of(identified_lines(purchase_log(spark, data_dir)))
    agg = E.aggregate_entities(lines, KEY, [
        E.spend_aggs(), {"visit_days": E.distinct_size(F.col("date"))}, E.recency_aggs()])
    agg = agg.withColumns(E.recency_columns())
    excl = E.visit_rate_columns(inclusive=False)
    incl = E.visit_rate_columns(inclusive=True)
    return agg.select(KEY, excl["avg_spent_per_visit"].alias("avg_spent_per_visit"),
                      excl["avg_purchases_per_visit"].alias("avg_purchases_per_visit"),
                      excl["visit_frequency"].alias("frequency_exclusive"),
                      incl["visit_frequency"].alias("frequency_inclusive"))


# ---------------------------------------------------------------------------
# Feature tables

MART_COLUMNS = [
    "user_id", "dataset", "target", "purchase_count", "total_spent", "avg_spent", "max_spent",
    "min_spent", "std_spent", "total_items", "avg_items", "visit_days", "first_purchase_date",
    "last_purchase_date", "recency", "unique_cat1", "unique_cat2", "unique_cat3",
    "unique_products", "refund_txn_count", "refund_total_spent", "txns_30d", "txns_60d",
    "txns_90d", "spent_30d", "spent_60d", "spent_90d", "unique_cat1_30d", "unique_cat1_90d",
    "avg_spent_per_visit", "avg_purchases_per_visit", "purchase_span", "visit_frequency",
    "refund_txn_ratio", "refund_amount_ratio", "txn_share_30d", "txn_share_90d",
    "spent_share_30d", "spent_share_90d", "cat1_diversity_change_30_90", "cat1_recent_ratio",
    *E.PROFILE_COLUMNS]

# Profile attributes that are numbers; they are median-filled as doubles.
NUMERIC_PROFILE = [c for c in E.PROFILE_COLUMNS if c not in CATEGORICAL]


def user_features(lines: DataFrame) -> DataFrame:
    """The 49 per-user features (aggregates, latest profile, derived ratios), unfilled."""
    agg = E.aggregate_entities(lines_with_as_of(lines), KEY, [
        E.spend_aggs(), E.diversity_aggs(), E.recency_aggs(), E.refund_aggs(),
        E.trailing_aggs(), E.trailing_diversity_aggs(), E.latest_profile_aggs()])
    agg = agg.withColumns(E.recency_columns(as_yyyymmdd=True, as_bigint=True))
    agg = agg.withColumns({**E.visit_rate_columns(inclusive=True),
                           **E.refund_ratio_columns(), **E.share_columns(),
                           **E.diversity_change_columns()})
    return agg.drop("_first", "_last", "_as_of")


def labelled(features: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    labels = load(spark, data_dir, "user_targets")
    score_ids = load(spark, data_dir, "submission_users")
    return attach_labels(features, labels, score_ids, KEY, "churn")


def build_customer_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled 49-feature table: 'Unknown' for missing categories, training medians for numbers."""
    lines = identified_lines(purchase_log(spark, data_dir))
    rows = labelled(user_features(lines), spark, data_dir)
    rows = rows.withColumns({c: F.col(c).cast("double") for c in NUMERIC_PROFILE})
    rows = fill_constant(rows, {c: "Unknown" for c in CATEGORICAL})
    # The medians rank every numeric column of the training users, and the fill
    # rereads all users: store the per-user table once instead of aggregating
    # the whole log for each pass.
    rows = cut_lineage(rows)
    numeric = [f.name for f in rows.schema.fields
               if f.dataType.simpleString() == "double" and f.name in MART_COLUMNS]
    filled = fill_median(rows, numeric, fit=rows.where(F.col("dataset") == "train"))
    return filled.select(*MART_COLUMNS)


def write_feature_tables(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write train and test tables (one folder per dataset value) and read them back."""
    base = run_path(spark, job)
    write_table(df, base, partition_by=["dataset"])
    return spark.read.parquet(base).select(*df.columns)


def customer_feature_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_feature_tables(spark, build_customer_mart(spark, data_dir),
                                "customer_feature_mart")


def build_customer_base(spark: SparkSession, data_dir: str, profile: str = "latest",
                        drop_null_user: bool = True, refunds: bool = True,
                        windows: bool = True) -> DataFrame:
    """The baseline table: 31 features, 35 with refunds, 43 with 30/90-day activity too.

    ``profile`` takes each attribute from the latest non-NULL value ('latest')
    or from the user's earliest line by date, then input order ('first'). Visit frequency divides by the
    span, 0 for a zero span. Numbers are not imputed.
    """
    log = purchase_log(spark, data_dir, input_order=profile == "first")
    as_of = E.reference_date(log, "date")
    lines = identified_lines(log) if drop_null_user else log
    blocks = [E.spend_aggs(), E.diversity_aggs(), E.recency_aggs()]
    if profile == "latest":
        blocks.append(E.latest_profile_aggs())
    elif profile == "first":
        blocks.append(E.first_profile_aggs(tie_break=INPUT_ORDER))
    else:
        raise ValueError(f"profile must be 'latest' or 'first', not {profile!r}")
    if refunds:
        blocks.append(E.refund_aggs())
    if windows:
        blocks.append(E.trailing_aggs(windows=(30, 90)))
    agg = E.aggregate_entities(E.with_as_of(lines, as_of), KEY, blocks)
    if profile == "first":
        agg = E.expand_first_profile(agg)
    agg = agg.withColumns(E.recency_columns(as_yyyymmdd=True, as_bigint=True))
    agg = agg.withColumns(E.visit_rate_columns(inclusive=False))
    if refunds:
        agg = agg.withColumns(E.refund_ratio_columns())
    if windows:
        agg = agg.withColumns(E.share_columns())
    agg = agg.drop("_first", "_last", "_as_of")
    rows = labelled(agg, spark, data_dir)
    return fill_constant(rows, {c: "Unknown" for c in CATEGORICAL})


def customer_base_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_customer_base(spark, data_dir).select(
        KEY, "dataset", "target", "purchase_count", "total_spent", "visit_days", "recency",
        "visit_frequency", "refund_txn_count", "txns_30d", "spent_90d", "user_stage")


# ---------------------------------------------------------------------------
# Labels and folds


def customer_label_join(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = identified_lines(purchase_log(spark, data_dir))
    counts = lines.groupBy(KEY).agg(F.count(F.lit(1)).alias("purchase_count"))
    return labelled(counts, spark, data_dir).select(KEY, "dataset", "target", "purchase_count")


def labelled_last_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = identified_lines(purchase_log(spark, data_dir))
    last = lines.groupBy(KEY).agg(F.max("date").alias("last_purchase_date"))
    labels = load(spark, data_dir, "user_targets").select(KEY, F.col("churn").alias("target"))
    return last.join(labels, KEY, "inner")


def customer_time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    users = labelled_last_dates(spark, data_dir)
    return time_buckets(users, "last_purchase_date", KEY, 5).select(
        KEY, "last_purchase_date", "rank", "time_bucket")


def customer_bucket_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    users = time_buckets(labelled_last_dates(spark, data_dir), "last_purchase_date", KEY, 5)
    return expanding_bucket_folds(users, "time_bucket", "target").select(KEY, "fold", "role")


def customer_stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = load(spark, data_dir, "user_targets").select(KEY, F.col("churn").alias("target"))
    return stratified_folds(labels, KEY, "target", 5, 42).select(KEY, "target", "fold")


def user_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes of the three user sets and of their pairwise intersections.

    One tagged union grouped by user id gives membership flags per id; a NULL
    id is one member of a set but never shared.
    """
    ids = (load(spark, data_dir, "purchase_lines").select(KEY, F.lit("log").alias("src"))
           .unionByName(load(spark, data_dir, "user_targets")
                        .select(KEY, F.lit("train").alias("src")))
           .unionByName(load(spark, data_dir, "submission_users")
                        .select(KEY, F.lit("test").alias("src"))))
    member = ids.groupBy(KEY).agg(*[F.max((F.col("src") == s).cast("int")).alias(s)
                                    for s in ("log", "train", "test")])
    known = F.col(KEY).isNotNull()
    sizes = member.agg(
        F.count_if(F.col("log") == 1).alias("log"),
        F.count_if(F.col("train") == 1).alias("train"),
        F.count_if(F.col("test") == 1).alias("test"),
        F.count_if(known & (F.col("log") == 1) & (F.col("train") == 1)).alias("log&train"),
        F.count_if(known & (F.col("log") == 1) & (F.col("test") == 1)).alias("log&test"),
        F.count_if(known & (F.col("train") == 1) & (F.col("test") == 1)).alias("train&test"))
    names = ["log", "train", "test", "log&train", "log&test", "train&test"]
    return sizes.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("name"), F.col(f"`{n}`").cast("bigint").alias("size"))
        for n in names])).alias("r")).select("r.*")


def log_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared tests of the purchase log and the label files."""
    stages = ["bronze", "silver", "gold", "platinum"]
    return run_checks({
        "purchase_lines": (load(spark, data_dir, "purchase_lines"), TableChecks(
            not_null=["user_id", "date", "total_price", "amount"],
            accepted={"user_stage": (stages, "warn")},
            duplicate_rows=True, valid_yyyymmdd=["date"])),
        "user_targets": (load(spark, data_dir, "user_targets"), TableChecks(
            not_null=["user_id", "churn"], unique=["user_id"],
            accepted={"churn": ([0, 1], "error")})),
        "submission_users": (load(spark, data_dir, "submission_users"),
                             TableChecks(unique=["user_id"])),
    })
