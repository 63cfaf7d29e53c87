"""Passenger jobs against their reference SQL, plus fallback and boundary cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from featurefold.functions.columns import bin_fixed
from featurefold.plans import passenger
from featurefold.plans import passenger_sql as ref

CASES = [
    (passenger.passenger_title, ref.TITLE_SQL),
    (passenger.household_size_job, ref.HOUSEHOLD_SQL),
    (passenger.age_group_median_fill, ref.AGE_FILL_SQL),
    (passenger.age_bins, ref.AGE_BINS_SQL),
    (passenger.fare_bands_ntile, ref.FARE_NTILE_SQL),
    (passenger.fare_bands_quantile, ref.FARE_QUANTILE_SQL),
    (passenger.ticket_group_size, ref.TICKET_GROUP_SQL),
    (passenger.port_mode_fill, ref.PORT_MODE_SQL),
    (passenger.fare_group_median_fill, ref.FARE_FILL_SQL),
    (passenger.passenger_interaction_codes, ref.INTERACTION_SQL),
    (passenger.entity_feature_mart, ref.ENTITY_MART_SQL),
    (passenger.entity_basic_features, ref.ENTITY_BASIC_SQL),
    (passenger.passenger_staging_checks, ref.STAGING_CHECKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(compare, job, sql):
    compare(job, sql)


def test_age_band_edges_are_right_closed(spark):
    ages = spark.createDataFrame([(0.0,), (12.0,), (12.5,), (18.0,), (35.0,), (60.0,), (60.01,),
                                  (101.0,), (None,)], "Age double")
    got = [r[0] for r in ages.select(bin_fixed("Age", passenger.AGE_EDGES)).collect()]
    assert got == [0, 0, 1, 1, 2, 3, 4, 4, None]


def test_title_tokens(spark):
    # Names are made up for the test.
    names = spark.createDataFrame([
        ("Doe, Mr. John",), ("Roe, Mlle. Ann",), ("Poe, Dr. Ed",), ("Nobody Here",),
        ("Lee, Mme. Sue (Sue \"Su\" Lee)",), ("Kay, mr. Al",)], "Name string")
    rows = passenger.with_title(names).select("raw_title", "title").collect()
    assert [tuple(r) for r in rows] == [("Mr", "Mr"), ("Mlle", "Miss"), ("Dr", "Rare"),
                                        ("", "Rare"), ("Mme", "Mrs"), ("mr", "Rare")]


def test_group_median_falls_back(spark):
    from featurefold.operators.impute import fill_group_median
    df = spark.createDataFrame(
        [(1, "a", 1.0), (2, "a", 3.0), (3, "a", None), (4, "b", None), (5, None, None)],
        "id int, g string, v double")
    out = fill_group_median(df, "v", [["g"], []], out="f", source="src",
                            level_names=["group", "global"])
    got = {r["id"]: (r["f"], r["src"]) for r in out.collect()}
    assert got == {1: (1.0, "value"), 2: (3.0, "value"), 3: (2.0, "group"),
                   4: (2.0, "global"), 5: (2.0, "global")}
