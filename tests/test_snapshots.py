"""Monthly customer snapshots against reference SQL, and what later lines may change."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck_for
from featurefold.plans import snapshots, snapshots_sql
from featurefold.plans.customer import identified_lines, purchase_log


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_matches_reference(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    actual = snapshots.customer_monthly_snapshots(spark, path).toPandas()
    expected = duck_for(path).execute(snapshots_sql.MONTHLY_SNAPSHOTS_SQL).df()
    assert len(actual) > 0
    assert_same_rows(actual, expected)


def test_later_lines_change_only_the_label(spark, data_root):
    lines = identified_lines(purchase_log(spark, os.path.join(data_root, "sf0.001")))
    as_of = dt.date(2024, 3, 1)
    changed = lines.withColumns({
        "total_price": F.when(F.col("date") >= as_of, -1.0).otherwise(F.col("total_price")),
        "item_category_cd_1": F.when(F.col("date") >= as_of, "new").otherwise(
            F.col("item_category_cd_1"))}).where((F.col("date") < as_of) | (F.day("date") % 2 == 0))
    before, after = (snapshots.monthly_snapshots(x).where(F.col("as_of") == as_of)
                     .drop("returned").toPandas() for x in (lines, changed))
    assert len(before) > 0
    assert_same_rows(before, after)


def test_month_ends_and_gaps(spark):
    # Made-up lines: the last days of January reach two month starts, then a year's gap.
    days = ["2023-01-30", "2023-01-31", "2023-03-02", "2024-04-30"]
    lines = spark.createDataFrame([("u", dt.date.fromisoformat(d), 2.0, None) for d in days],
                                  "user_id string, date date, total_price double, "
                                  "item_category_cd_1 string")
    rows = {str(r.as_of): r for r in snapshots.monthly_snapshots(lines).collect()}
    assert len(rows) == 15 and max(rows) == "2024-04-01"
    feb, march, april = (rows[f"2023-0{m}-01"] for m in (2, 3, 4))
    assert (feb.txns_30d, feb.returned, feb.recency) == (2, 1, 1)  # 2 March is day 30
    assert (march.txns_30d, march.txns_90d, march.returned) == (2, 2, 1)
    assert (april.txns_30d, april.txns_90d, april.visit_days, april.returned) == (1, 3, 3, 0)
    assert (rows["2024-04-01"].returned, rows["2024-04-01"].unique_cat1) == (1, 0)
