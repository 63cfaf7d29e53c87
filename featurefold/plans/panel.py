"""Jobs over the daily store x product-family sales panel.

The panel is the training table ``store_family_days`` stacked with the
``forecast_requests`` rows (sales NULL). Row windows run over each series
(store_nbr, family) ordered by date, one shuffle on the series key for all of
them. Side tables (stores, the oil series, the holiday calendar, store
traffic) are reduced to one row per join key before they are joined, so every
enrichment keeps the panel's row count.

Each public job takes ``(spark, data_dir)``, where ``data_dir`` holds the raw
tables as ``<name>.parquet``, and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurefold.functions.dates import calendar_flags, date_parts, day_name, days_in_month, weekday
from featurefold.operators.encode import apply_codes, first_seen_codes, sorted_codes
from featurefold.operators.joins import (enrich_dimension, fill_series_calendar,
                                         flag_membership, join_event_types,
                                         join_filled_series, join_with_default)
from featurefold.operators.metrics import fold_summary, regression_losses, rmsle
from featurefold.operators.profiling import (date_coverage, joint_histogram, pearson,
                                             resample, seasonal_profile, top_bottom_groups,
                                             uplift, zero_rate)
from featurefold.operators.quality import TableChecks, run_checks
from featurefold.operators.ranking import exact_quantiles
from featurefold.operators.relational import split_by_cutoff, stack_datasets, tag_dataset
from featurefold.operators.splits import rolling_origin_folds, time_holdout
from featurefold.operators.timeseries import (lag_columns, rolling_mean_columns,
                                              rolling_std_columns)
from featurefold.session import run_path
from featurefold.sources.files import CSV_OPTIONS, export_csv, read_csv_typed, write_table
from featurefold.sources.tables import load

SERIES = ["store_nbr", "family"]


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [load(spark, data_dir, n) for n in names]


def stacked_panel(train: DataFrame, test: DataFrame) -> DataFrame:
    """Training rows tagged 'train' and forecast rows tagged 'test' with NULL sales."""
    return stack_datasets(tag_dataset(train, "train"),
                          tag_dataset(test, "test", {"sales": "double"}))


def national_holiday(holidays: DataFrame):
    return F.col("locale") == "National"


# ---------------------------------------------------------------------------
# Feature marts


def build_panel_mart(train: DataFrame, test: DataFrame, shops: DataFrame, oil: DataFrame,
                     holidays: DataFrame, traffic: DataFrame) -> DataFrame:
    """The 26-feature store-family-day mart over training and forecast rows.

    Store, product and promotion columns; calendar parts and flags (weekday
    0 is Sunday); the forward-filled oil price, the National holiday flag and
    the store's transactions (each 0 when absent); and lag, trailing-mean and
    trailing-std features over the stacked series, 0 when undefined.
    """
    stacked = stacked_panel(train, test)
    family_codes = sorted_codes(stacked, "family", "family_encoded")
    type_codes = sorted_codes(shops, "type", "store_type_encoded")
    stores = (apply_codes(shops, type_codes, "type")
              .select("store_nbr", F.col("cluster").cast("int").alias("cluster"),
                      "store_type_encoded"))
    df = apply_codes(stacked, family_codes, "family")
    df = enrich_dimension(df, stores, "store_nbr")
    df = df.withColumns({**date_parts("date", "sunday"), **calendar_flags("date")})
    df = join_filled_series(df, oil, "date", "dcoilwtico", "oil_price", default=0.0)
    df = flag_membership(df, holidays, "date", national_holiday(holidays), "is_holiday")
    df = join_with_default(df, traffic, ["date", "store_nbr"], {"transactions": 0})
    windows = {
        **lag_columns(SERIES, "date", "sales", (7, 14, 21, 28)),
        **rolling_mean_columns(SERIES, "date", "sales", (7, 14, 28)),
        **rolling_std_columns(SERIES, "date", "sales", (28,)),
    }
    df = df.withColumns({k: F.coalesce(v, F.lit(0.0)) for k, v in windows.items()})
    return df.select(
        "id", "dataset", "sales", "store_nbr", F.col("family_encoded").cast("int"),
        "cluster", F.col("store_type_encoded").cast("int"), "onpromotion", "year", "month",
        "day_of_month", "day_of_week", "week_of_year", "quarter", "is_weekend",
        "is_month_start", "is_month_end", "is_payday", F.col("oil_price").cast("double"),
        F.col("is_holiday").cast("int"), F.col("transactions").cast("int"),
        *windows.keys())


def write_mart(spark: SparkSession, mart: DataFrame, job: str) -> DataFrame:
    """Write a mart as train and test tables (one Parquet folder per dataset) and reload it.

    A single write partitioned by the dataset tag produces both tables in one
    pass over the plan.
    """
    base = run_path(spark, job)
    write_table(mart, base, partition_by=["dataset"])
    back = spark.read.parquet(base)
    return back.select(*mart.columns)


def panel_feature_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel mart, write its train and test tables and return them."""
    tables = _tables(spark, data_dir, "store_family_days", "forecast_requests", "shops",
                     "oil_prices", "holiday_events", "store_traffic")
    return write_mart(spark, build_panel_mart(*tables), "panel_feature_mart")


def build_panel_baseline(train: DataFrame, test: DataFrame, keep_date: bool = False,
                         sales_known_before: dt.date | None = None) -> DataFrame:
    """The ten baseline forecasting features over training and forecast rows.

    Family codes follow first appearance in training rows sorted by store,
    family and date; weekday 0 is Monday; lags 7 and 14 count rows over the
    stacked series and are 0 when undefined. Rows after the latest training
    date are 'test'. With ``sales_known_before`` a lag that falls on that date or
    later is 0 too, as a forecast made on that day would have it.
    """
    stacked = stack_datasets(train, test.withColumn("sales", F.lit(None).cast("double")))
    parted = split_by_cutoff(stacked, "date", train, "dataset")
    codes = first_seen_codes(train, "family", ["store_nbr", "family", "date"], "family_code")
    df = apply_codes(parted, codes, "family")
    known = F.lit(True) if sales_known_before is None else F.col("date") < sales_known_before
    df = df.withColumn("_known", F.when(known, F.col("sales")))
    lags = lag_columns(SERIES, "date", "_known", (7, 14), "sales_lag_{n}")
    df = df.withColumns({
        **date_parts("date", "monday"),
        **{k: F.coalesce(v, F.lit(0.0)) for k, v in lags.items()},
    })
    return df.select("id", *(["date"] if keep_date else []), "dataset", "sales", "store_nbr",
                     F.col("family_code").cast("int"), "onpromotion", "year", "month",
                     "day_of_week", "day_of_month", "week_of_year", "sales_lag_7",
                     "sales_lag_14")


def panel_baseline_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_panel_baseline(*_tables(spark, data_dir, "store_family_days",
                                         "forecast_requests"))


# ---------------------------------------------------------------------------
# Staging checks


def panel_checks() -> dict[str, TableChecks]:
    """The declared tests of the raw panel tables."""
    return {
        "store_family_days": TableChecks(
            not_null=["id", "date", "store_nbr", "family", "sales", "onpromotion"],
            unique=["id"]),
        "forecast_requests": TableChecks(
            not_null=["id", "date", "store_nbr", "family", "onpromotion"], unique=["id"]),
        "shops": TableChecks(
            not_null=["store_nbr", "city", "state", "type", "cluster"], unique=["store_nbr"],
            accepted={"type": (["A", "B", "C", "D", "E"], "error")}),
        "oil_prices": TableChecks(not_null=["date"], unique=["date"]),
        "holiday_events": TableChecks(
            not_null=["date", "type", "locale", "locale_name", "transferred"],
            accepted={"locale": (["National", "Regional", "Local"], "error")}),
        "store_traffic": TableChecks(not_null=["date", "store_nbr", "transactions"]),
    }


def panel_staging_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed load of each raw panel table and every declared test's result."""
    specs = panel_checks()
    return run_checks({name: (load(spark, data_dir, name), spec) for name, spec in specs.items()})


# ---------------------------------------------------------------------------
# Splits


def panel_rolling_origin_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    (train,) = _tables(spark, data_dir, "store_family_days")
    return rolling_origin_folds(train.select("id", "date"), "date").select("id", "fold", "role")


def panel_time_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    (train,) = _tables(spark, data_dir, "store_family_days")
    return time_holdout(train.select("id", "date"), "date", 30).select("id", "role")


def panel_split_by_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _tables(spark, data_dir, "store_family_days", "forecast_requests")
    stacked = stack_datasets(train.select("id", "date"), test.select("id", "date"))
    return split_by_cutoff(stacked, "date", train, "part").select("id", "date", "part")


# ---------------------------------------------------------------------------
# Windows and enrichment


def panel_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _tables(spark, data_dir, "store_family_days", "forecast_requests")
    stacked = stacked_panel(train, test)
    return stacked.select("id", *[c.alias(k) for k, c in lag_columns(
        SERIES, "date", "sales", (7, 14, 21, 28), "lag_{n}").items()])


def panel_rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    (train,) = _tables(spark, data_dir, "store_family_days")
    cols = {**rolling_mean_columns(SERIES, "date", "sales", (7, 14, 28), "mean_{n}"),
            **rolling_std_columns(SERIES, "date", "sales", (28,), "std_{n}")}
    return train.select("id", *[c.alias(k) for k, c in cols.items()])


def oil_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    oil, train, test = _tables(spark, data_dir, "oil_prices", "store_family_days",
                               "forecast_requests")
    dates = train.select("date").unionByName(test.select("date"))
    return fill_series_calendar(oil, "date", "dcoilwtico", dates, "oil_price")


def holiday_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    train, holidays = _tables(spark, data_dir, "store_family_days", "holiday_events")
    out = flag_membership(train.select("id", "date"), holidays, "date",
                          national_holiday(holidays), "is_holiday")
    return out.select("id", F.col("is_holiday").cast("int"))


def store_day_sales(train: DataFrame) -> DataFrame:
    return train.groupBy("date", "store_nbr").agg(F.sum("sales").alias("sales"))


def holiday_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    train, holidays = _tables(spark, data_dir, "store_family_days", "holiday_events")
    out = join_event_types(store_day_sales(train), holidays, "date", "type")
    return out.select("date", "store_nbr", "sales", "event_type",
                      F.col("has_event").cast("int"))


def traffic_join_default(spark: SparkSession, data_dir: str) -> DataFrame:
    train, traffic = _tables(spark, data_dir, "store_family_days", "store_traffic")
    out = join_with_default(train.select("id", "date", "store_nbr"), traffic,
                            ["date", "store_nbr"], {"transactions": 0})
    return out.select("id", F.col("transactions").cast("int"))


def store_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    train, shops = _tables(spark, data_dir, "store_family_days", "shops")
    out = enrich_dimension(train.select("id", "store_nbr"), shops, "store_nbr",
                           {"city": "city", "state": "state", "type": "store_type",
                            "cluster": "cluster"})
    return out.select("id", "city", "state", "store_type", "cluster")


def family_encode_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test, shops = _tables(spark, data_dir, "store_family_days", "forecast_requests",
                                 "shops")
    family_codes = sorted_codes(train, "family", "family_code")
    type_codes = sorted_codes(shops, "type", "store_type_code")
    store_codes = apply_codes(shops.select("store_nbr", "type"), type_codes, "type") \
        .select("store_nbr", "store_type_code")
    rows = stack_datasets(train.select("id", "store_nbr", "family"),
                          test.select("id", "store_nbr", "family"))
    out = enrich_dimension(apply_codes(rows, family_codes, "family"), store_codes, "store_nbr")
    return out.select("id", F.col("family_code").cast("int"),
                      F.col("store_type_code").cast("int"))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _tables(spark, data_dir, "store_family_days", "forecast_requests")
    d = F.col("date")
    dates = train.select("date").unionByName(test.select("date")).distinct()
    flags = calendar_flags(d)
    return dates.select(
        "date", F.year(d).alias("year"), F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"), weekday(d, "sunday").cast("int").alias("weekday_sun0"),
        weekday(d, "monday").cast("int").alias("weekday_mon0"),
        F.weekofyear(d).alias("iso_week"), F.quarter(d).alias("quarter"),
        day_name(d).alias("day_name"), *[flags[k].alias(k) for k in flags],
        days_in_month(d).alias("days_in_month"))


# ---------------------------------------------------------------------------
# Exploration reports


def store_day_pairs(train: DataFrame, traffic: DataFrame) -> DataFrame:
    """Store-day sales against the store-day sum of distinct traffic rows."""
    day_traffic = (traffic.distinct().groupBy("date", "store_nbr")
                          .agg(F.sum("transactions").alias("transactions")))
    return store_day_sales(train).join(day_traffic, ["date", "store_nbr"], "inner")


def sales_traffic_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    train, traffic, oil = _tables(spark, data_dir, "store_family_days", "store_traffic",
                                  "oil_prices")
    pairs = store_day_pairs(train, traffic)
    tx = pairs.agg(F.count(F.lit(1)).alias("n"),
                   pearson(F.col("sales"), F.col("transactions")).alias("r")) \
              .select(F.lit("transactions").alias("pair"), "n", "r")
    daily = train.groupBy("date").agg(F.sum("sales").alias("sales"))
    with_oil = daily.join(oil, "date", "inner").where(F.col("dcoilwtico").isNotNull())
    oil_r = with_oil.agg(F.count(F.lit(1)).alias("n"),
                         pearson(F.col("sales"), F.col("dcoilwtico")).alias("r")) \
                    .select(F.lit("oil").alias("pair"), "n", "r")
    return tx.unionByName(oil_r).select("pair", F.col("n").cast("bigint"), "r")


def store_daily_joint_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    train, traffic = _tables(spark, data_dir, "store_family_days", "store_traffic")
    return joint_histogram(store_day_pairs(train, traffic), "sales", "transactions", 20)


def sales_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    (train,) = _tables(spark, data_dir, "store_family_days")
    return resample(train, "date", "sales", "day").unionByName(
        resample(train, "date", "sales", "month"))


def sales_seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    (train,) = _tables(spark, data_dir, "store_family_days")
    daily = train.groupBy("date").agg(F.sum("sales").alias("sales"))
    return seasonal_profile(daily, "date", "sales")


def promotion_holiday_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    train, holidays = _tables(spark, data_dir, "store_family_days", "holiday_events")
    promo = uplift(train, F.col("onpromotion") > 0, "sales", "promotion")
    flagged = flag_membership(train.select("date", "sales"), holidays, "date",
                              national_holiday(holidays), "is_holiday")
    hol = uplift(flagged, F.col("is_holiday") == 1, "sales", "holiday")
    return promo.unionByName(hol)


def sales_zero_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    (train,) = _tables(spark, data_dir, "store_family_days")
    cols = ["family", "rows", "zeros", "zero_pct", "positive_mean"]
    overall = zero_rate(train, "sales").withColumn("family", F.lit(None).cast("string"))
    return overall.select(*cols).unionByName(zero_rate(train, "sales", "family").select(*cols))


def top_bottom_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    (train,) = _tables(spark, data_dir, "store_family_days")
    return (top_bottom_groups(train, "store_nbr", "sales", 10, True, "top_stores")
            .unionByName(top_bottom_groups(train, "store_nbr", "sales", 10, False,
                                           "bottom_stores"))
            .unionByName(top_bottom_groups(train, "family", "sales", 10, True,
                                           "top_families")))


def panel_date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    train, traffic, oil = _tables(spark, data_dir, "store_family_days", "store_traffic",
                                  "oil_prices")
    cols = ["table_name", "store_nbr", "first", "last", "days", "span_days"]

    def whole(df: DataFrame, name: str) -> DataFrame:
        return date_coverage(df, "date").withColumns({
            "table_name": F.lit(name), "store_nbr": F.lit(None).cast("bigint")}).select(*cols)

    per_store = date_coverage(traffic, "date", ["store_nbr"]) \
        .withColumn("table_name", F.lit("store_traffic")).select(*cols)
    out = whole(train, "store_family_days").unionByName(whole(traffic, "store_traffic")) \
        .unionByName(whole(oil, "oil_prices")).unionByName(per_store)
    return out.withColumn("days", F.col("days").cast("bigint")) \
              .withColumn("span_days", F.col("span_days").cast("int"))


# ---------------------------------------------------------------------------
# Formula forecasts and their scores


def formula_forecasts(train: DataFrame) -> DataFrame:
    """Lag-7, lag-14 and previous-7-row-mean forecasts over the training series, 0 if undefined."""
    cols = {**lag_columns(SERIES, "date", "sales", (7, 14), "lag{n}"),
            **rolling_mean_columns(SERIES, "date", "sales", (7,), "mean{n}")}
    return train.withColumns({k: F.coalesce(v, F.lit(0.0)) for k, v in cols.items()})


def backtest_scores(forecasts: DataFrame, pred_cols: list[str]) -> DataFrame:
    """RMSLE of each forecast column on the validation rows of each rolling-origin fold."""
    valid = rolling_origin_folds(forecasts, "date").where(F.col("role") == "valid")
    long = valid.select("fold", "sales", F.explode(F.array(*[
        F.struct(F.lit(c).alias("name"), F.col(c).alias("p")) for c in pred_cols])).alias("f"))
    return rmsle(long.select("fold", "sales", "f.name", "f.p"), "sales", "p", ["name", "fold"])


def lag7_backtest_rmsle(spark: SparkSession, data_dir: str) -> DataFrame:
    (train,) = _tables(spark, data_dir, "store_family_days")
    scores = backtest_scores(formula_forecasts(train), ["lag7"]).drop("name")
    folds = scores.select(F.col("fold").cast("int"), F.col("rows").cast("bigint"), "rmsle",
                          F.lit(None).cast("double").alias("std_pop"),
                          F.lit(None).cast("double").alias("last"))
    summary = fold_summary(scores, "fold", "rmsle").select(
        F.lit(None).cast("int").alias("fold"), F.lit(None).cast("bigint").alias("rows"),
        F.col("mean").alias("rmsle"), "std_pop", "last")
    return folds.unionByName(summary)


def regression_losses_report(spark: SparkSession, data_dir: str) -> DataFrame:
    (train,) = _tables(spark, data_dir, "store_family_days")
    fc = formula_forecasts(train)
    cols = ["family", "rows", "rmse", "rmsle"]
    overall = regression_losses(fc, "sales", "mean7").withColumn(
        "family", F.lit(None).cast("string")).select(*cols)
    return overall.unionByName(regression_losses(fc, "sales", "mean7", ["family"]).select(*cols))


def baseline_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    (train,) = _tables(spark, data_dir, "store_family_days")
    names = {"lag7": "lag7", "lag14": "lag14", "mean7": "mean7"}
    scores = backtest_scores(formula_forecasts(train), list(names))
    summary = scores.groupBy("name").agg(F.avg("rmsle").alias("mean"),
                                         F.stddev_pop("rmsle").alias("std_pop"),
                                         F.max_by("rmsle", "fold").alias("last"))
    base = summary.where(F.col("name") == "lag7").select(
        F.col("mean").alias("_bm"), F.col("last").alias("_bl"))
    j = summary.crossJoin(F.broadcast(base))
    delta = F.col("mean") - F.col("_bm")
    return j.select("name", "mean", "std_pop", "last", delta.alias("delta_mean"),
                    F.try_divide(100 * delta, F.col("_bm")).alias("delta_pct"),
                    (F.col("last") - F.col("_bl")).alias("delta_last"),
                    F.when(delta < 0, "better").when(delta > 0, "worse").otherwise("same")
                    .alias("verdict"))


def prediction_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the lag-7 forecast (raised to 0) over the last 16 training dates."""
    (train,) = _tables(spark, data_dir, "store_family_days")
    last_dates = train.select("date").distinct().orderBy(F.desc("date")).limit(16)
    fc = formula_forecasts(train).join(F.broadcast(last_dates), "date", "left_semi") \
        .withColumn("p", F.greatest(F.col("lag7"), F.lit(0.0)))
    p = F.col("p")
    stats = fc.agg(F.count(F.lit(1)).alias("rows"), F.avg(p).alias("mean"),
                   F.min(p).alias("min"), F.max(p).alias("max"),
                   F.avg((p == 0).cast("double")).alias("zero_share"),
                   F.avg((p > 0).cast("double")).alias("positive_share"))
    med = exact_quantiles(fc, "p", [0.5], names=["median"]).select("median")
    return stats.crossJoin(med).select("rows", "mean", "median", "min", "max", "zero_share",
                                       "positive_share")


# ---------------------------------------------------------------------------
# CSV export


def panel_export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mart's training rows as an ordered header CSV and read the file back."""
    tables = _tables(spark, data_dir, "store_family_days", "forecast_requests", "shops",
                     "oil_prices", "holiday_events", "store_traffic")
    mart = build_panel_mart(*tables)
    train = mart.where(F.col("dataset") == "train").drop("dataset")
    key = train.join(tables[0].select("id", "date"), "id", "inner")
    ordered = key.orderBy("store_nbr", "family_encoded", "date").drop("date")
    path = run_path(spark, "panel_export_csv")
    export_csv(ordered, path)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in train.schema.fields)
    back = read_csv_typed(spark, path, schema)
    return back.select("id", "sales", "store_nbr", "family_encoded", "onpromotion",
                       "sales_lag_7")
