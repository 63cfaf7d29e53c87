"""Jobs over the passenger manifest: tokens, fallback imputation, bands and encodings.

Training and test passengers are stacked into one frame tagged by ``dataset``
so that features learned from both populations (age and fare medians, ticket
groups, fare bands) are computed once. Statistics fitted on training rows only
(the port mode, the basic table's medians) take the training part as ``fit``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurefold.functions.columns import (bin_fixed, extract_token, first_match, flag,
                                           household_category, household_size, map_values,
                                           prefix_or_default)
from featurefold.operators.impute import fill_group_median, fill_median, fill_mode
from featurefold.operators.joins import sized_broadcast
from featurefold.operators.quality import TableChecks, run_checks
from featurefold.operators.ranking import exact_quantiles, ntile_band
from featurefold.operators.relational import stack_datasets, tag_dataset
from featurefold.session import run_path
from featurefold.sources.files import export_csv, read_csv_inferred, read_csv_typed, write_table
from featurefold.sources.tables import SCHEMAS, cast_rename, ddl, load

ID = "PassengerId"

# A title is the run of letters between a blank and a period, as in "Smith, Mr. John".
TITLE_PATTERN = r" ([A-Za-z]+)\."
# Titles kept as they are or folded into a common class; any other title is 'Rare'.
TITLE_CLASSES = {"Mr": "Mr", "Miss": "Miss", "Mrs": "Mrs", "Master": "Master",
                 "Mlle": "Miss", "Ms": "Miss", "Mme": "Mrs"}
TITLE_CODES = {"Mr": 0, "Miss": 1, "Mrs": 2, "Master": 3, "Rare": 4}
SEX_CODES = {"male": 0, "female": 1}
PORT_CODES = {"C": 0, "Q": 1, "S": 2}
# Right-closed age band edges: <= 12 child, <= 18 teen, <= 35, <= 60, older.
AGE_EDGES = (12, 18, 35, 60)


def passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both tables, typed, stacked and tagged 'train' or 'test' (Survived NULL for test)."""
    train = load(spark, data_dir, "passenger_train")
    test = load(spark, data_dir, "passenger_test")
    return stack_datasets(tag_dataset(train, "train"),
                          tag_dataset(test, "test", {"Survived": "int"}))


def training_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col("dataset") == "train")


def with_title(df: DataFrame, unknown: str | None = "Rare") -> DataFrame:
    """``raw_title`` from the name and ``title`` folded into five classes.

    A title outside the classes becomes 'Rare'; a name without a title token
    becomes ``unknown`` ('Rare' by default, or NULL).
    """
    raw = extract_token("Name", TITLE_PATTERN)
    df = df.withColumn("raw_title", raw)
    folded = map_values("raw_title", TITLE_CLASSES, "Rare")
    if unknown != "Rare":
        folded = F.when(F.col("raw_title") == "", F.lit(unknown).cast("string")).otherwise(folded)
    return df.withColumn("title", folded)


def with_household(df: DataFrame) -> DataFrame:
    size = household_size("SibSp", "Parch")
    return df.withColumns({"family_size": size}).withColumns({
        "family_category": household_category("family_size"),
        "is_alone": flag(F.col("family_size") == 1)})


def with_age_filled(df: DataFrame, fit: DataFrame | None = None) -> DataFrame:
    """Age, else the median of the title, then of (Sex, Pclass), then of everyone."""
    return fill_group_median(df, "Age", [["title"], ["Sex", "Pclass"], []],
                             fit=fit, out="age_filled", source="age_source",
                             level_names=["title", "sex_class", "global"])


def with_fare_filled(df: DataFrame, fit: DataFrame | None = None) -> DataFrame:
    """Fare, else the median of (Pclass, Embarked), then of everyone."""
    return fill_group_median(df, "Fare", [["Pclass", "Embarked"], []], fit=fit,
                             out="fare_filled")


def with_ticket_group_size(df: DataFrame) -> DataFrame:
    """Rows sharing the passenger's exact ticket text within ``df``; a NULL ticket gives 1.

    The counts are one row per distinct ticket, reduced map-side, and joined
    back by broadcast when their size allows it.
    """
    sizes = (df.where(F.col("Ticket").isNotNull()).groupBy("Ticket")
               .agg(F.count(F.lit(1)).alias("ticket_group_size")))
    return (df.join(sized_broadcast(sizes), "Ticket", "left")
              .withColumn("ticket_group_size",
                          F.coalesce(F.col("ticket_group_size"), F.lit(1)).cast("bigint")))


def with_port_filled(df: DataFrame, fit: DataFrame) -> DataFrame:
    return fill_mode(df, "Embarked", fit=fit, out="embarked_filled")


def interaction_codes(sex: str = "Sex", pclass: str = "Pclass",
                      age: str = "age_filled") -> dict:
    s, c, a = F.col(sex), F.col(pclass), F.col(age)
    return {
        "sex_class": first_match([((s == "female") & c.isin(1, 2), 1),
                                  ((s == "female") & (c == 3), 2),
                                  ((s == "male") & (c == 1), 3)], 4).cast("int"),
        "child_class": first_match([((a <= 12) & c.isin(1, 2), 0),
                                    ((a <= 12) & (c == 3), 1)], 2).cast("int"),
    }


def quantile_band(df: DataFrame, col: str, fit: DataFrame, out: str,
                  probs=(0.25, 0.5, 0.75)) -> DataFrame:
    """Number of distinct interpolated quantile edges of ``fit`` strictly below the value."""
    names = [f"_e{i}" for i in range(len(probs))]
    edges = exact_quantiles(fit, col, list(probs), names=names).drop("n")
    edges = edges.select(F.array_distinct(F.array(*names)).alias("_edges"))
    v = F.col(col)
    band = F.size(F.filter("_edges", lambda e: e < v))
    return (df.crossJoin(F.broadcast(edges))
              .withColumn(out, F.when(v.isNotNull(), band).cast("int")).drop("_edges"))


# ---------------------------------------------------------------------------
# Feature jobs


def passenger_title(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_title(passengers(spark, data_dir)).select(ID, "raw_title", "title")


def household_size_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_household(passengers(spark, data_dir)).select(
        ID, "family_size", "family_category", "is_alone")


def age_group_median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    df = with_title(passengers(spark, data_dir))
    return with_age_filled(df).select(ID, "age_filled", "age_source")


def age_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return passengers(spark, data_dir).select(ID, bin_fixed("Age", AGE_EDGES).alias("age_group"))


def fare_bands_ntile(spark: SparkSession, data_dir: str) -> DataFrame:
    df = passengers(spark, data_dir).where(F.col("Fare").isNotNull()).select(ID, "Fare")
    banded = ntile_band(df, ["Fare", ID], 4, out="band")
    return banded.select(ID, (F.col("band") - 1).cast("int").alias("fare_band"))


def fare_bands_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    df = passengers(spark, data_dir).select(ID, "Fare")
    return quantile_band(df, "Fare", df, "fare_band").select(ID, "fare_band")


def ticket_group_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_ticket_group_size(passengers(spark, data_dir)).select(ID, "ticket_group_size")


def port_mode_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    df = passengers(spark, data_dir)
    return with_port_filled(df, training_rows(df)).select(ID, "embarked_filled")


def fare_group_median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_fare_filled(passengers(spark, data_dir)).select(ID, "fare_filled")


def passenger_interaction_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    df = with_age_filled(with_title(passengers(spark, data_dir)))
    codes = interaction_codes()
    return df.select(ID, codes["sex_class"].alias("sex_class"),
                     codes["child_class"].alias("child_class"))


ENTITY_MART_COLUMNS = [
    ID, "dataset", "survived", "pclass", "sex_encoded", "title_encoded", "age_filled",
    "age_group", "is_child", "family_size", "family_category", "is_alone", "fare_filled",
    "fare_band", "embarked_encoded", "has_cabin", "deck", "ticket_group_size"]


def build_entity_mart(df: DataFrame) -> DataFrame:
    """The passenger feature mart over the stacked passengers.

    Age and fare medians and ticket groups come from both tables; the port
    mode from the training rows. Fare bands are four equal-sized bands of the
    filled fare, ordered by fare then id.
    """
    df = with_title(df)
    df = with_household(df)
    df = with_age_filled(df)
    df = with_fare_filled(df)
    df = with_port_filled(df, training_rows(df))
    df = with_ticket_group_size(df)
    df = ntile_band(df, ["fare_filled", ID], 4, out="_band")
    return df.select(
        ID, "dataset", F.col("Survived").cast("int").alias("survived"),
        F.col("Pclass").cast("int").alias("pclass"),
        map_values("Sex", SEX_CODES).cast("int").alias("sex_encoded"),
        map_values("title", TITLE_CODES).cast("int").alias("title_encoded"),
        "age_filled", bin_fixed("age_filled", AGE_EDGES).alias("age_group"),
        flag(F.col("age_filled") <= 12).alias("is_child"),
        "family_size", "family_category", "is_alone", "fare_filled",
        (F.col("_band") - 1).cast("int").alias("fare_band"),
        map_values("embarked_filled", PORT_CODES).cast("int").alias("embarked_encoded"),
        flag(F.col("Cabin").isNotNull()).alias("has_cabin"),
        prefix_or_default("Cabin", 1, "U").alias("deck"), "ticket_group_size")


def entity_feature_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the passenger mart, write its train and test tables and return them."""
    mart = build_entity_mart(passengers(spark, data_dir))
    base = run_path(spark, "entity_feature_mart")
    write_table(mart, base, partition_by=["dataset"])
    return spark.read.parquet(base).select(*ENTITY_MART_COLUMNS)


def build_entity_basic(df: DataFrame) -> DataFrame:
    """The nine-feature table: one-level title medians and value-quantile fare bands.

    Age falls back to the training median of the passenger's title, then the
    training median; a name without a title has a NULL title. Missing fares
    take the training median, then the fare quartiles of both tables give
    the bands. Missing ports take the training mode.
    """
    df = with_title(df, unknown=None)
    train = training_rows(df)
    df = fill_group_median(df, "Age", [["title"], []], fit=train, out="age_filled")
    df = fill_median(df, ["Fare"], fit=train)
    df = quantile_band(df, "Fare", df, "fare_band")
    df = with_port_filled(df, train)
    df = with_household(df)
    return df.select(
        ID, "dataset", F.col("Pclass").cast("int").alias("pclass"),
        map_values("Sex", SEX_CODES).cast("int").alias("sex_encoded"),
        map_values("title", TITLE_CODES).cast("int").alias("title_encoded"),
        "age_filled", bin_fixed("age_filled", AGE_EDGES).alias("age_band"),
        "family_size", "is_alone", "fare_band",
        map_values("embarked_filled", PORT_CODES).cast("int").alias("embarked_encoded"))


def entity_basic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_entity_basic(passengers(spark, data_dir))


def passenger_staging_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed load of both passenger tables and every declared test's result."""
    common = ["PassengerId", "Pclass", "Name", "Sex", "SibSp", "Parch", "Ticket"]
    accepted = {"Pclass": ([1, 2, 3], "error"), "Sex": (["male", "female"], "error"),
                "Embarked": (["C", "Q", "S"], "warn")}
    return run_checks({
        "passenger_train": (load(spark, data_dir, "passenger_train"), TableChecks(
            not_null=[*common, "Survived"], unique=["PassengerId"],
            accepted={**accepted, "Survived": ([0, 1], "error")})),
        "passenger_test": (load(spark, data_dir, "passenger_test"), TableChecks(
            not_null=common, unique=["PassengerId"], accepted=accepted)),
    })


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training passengers as header CSV and read them back.

    Fields holding commas, quotes or line ends are quoted with inner quotes
    doubled, blanks are kept, and an empty field is NULL. The typed read fails
    on any malformed row. The inferred read must give the same columns and, cast
    to the declared types, the same rows (as multisets); otherwise the job
    raises. Returns the typed read.
    """
    table = load(spark, data_dir, "passenger_train")
    path = export_csv(table, f"{run_path(spark, 'csv_round_trip')}/passenger_train")
    typed = read_csv_typed(spark, path, ddl("passenger_train"))
    inferred = read_csv_inferred(spark, path)
    if inferred.columns != typed.columns:
        raise ValueError(f"inferred columns {inferred.columns} differ from {typed.columns}")
    recast = cast_rename(inferred, SCHEMAS["passenger_train"])
    diff = recast.exceptAll(typed).unionByName(typed.exceptAll(recast))
    if diff.limit(1).count():
        raise ValueError("the inferred read differs from the typed read")
    return typed
