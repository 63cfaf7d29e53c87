"""Sales backtests: what is hidden from a forecast, and comparisons of recipes."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from conftest import assert_same_rows
from featurefold.plans import  marts
from featurefold.plans.passenger import entity_feature_mart


def test_marts_are_read_by_name_and_replaced(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    first, second = (marts.published_marts(spark, folder).toPandas() for _ in range(2))
    assert_same_rows(first, second)
    assert dict(zip(first["mart"], first["features"])) == {"panel": 26, "customer": 49,
                                                           "passenger": 15}
    published = spark.table(marts.table_name("passenger", "test")).toPandas()
    built = entity_feature_mart(spark, folder).where("dataset = 'test'").toPandas()
    assert_same_rows(published, built)
