"""Formula-score metrics, the CSV round trip, incremental aggregates and model jobs."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck_for
from featurefold.operators.metrics import roc_auc
from featurefold.plans import passenger, passenger_sql
from featurefold.plans.incremental import customer_features_incremental
from featurefold.sources.tables import load
from featurefold.streaming import incremental
from featurefold.streaming.incremental import (batch_user_aggregates, read_state,
                                               start_user_stream, user_aggregates)


def test_csv_round_trip_on_odd_rows(spark, data_root):
    odd = os.path.join(data_root, "odd")
    actual = passenger.csv_round_trip(spark, odd).toPandas()
    expected = duck_for(odd).execute(passenger_sql.CSV_ROUND_TRIP_SQL).df()
    assert_same_rows(actual, expected)


def test_csv_round_trip_keeps_awkward_names(spark):
    # Made-up passengers whose names hold commas, doubled quotes, line ends and blanks.
    rows = [(1, 1, 1, 'Doe, Mr. "Jack, Jr" Smith', "male", None, 0, 0, "A 1", 7.25, "", "S"),
            (2, 0, 3, "  Roe, Mrs. Ann\nSecond line ", "female", 0.5, 1, 0, "2", None, None,
             None)]
    folder = tempfile.mkdtemp(prefix="/tmp/csv-case-")
    table = spark.createDataFrame(rows, ", ".join(
        f"{c} {t}" for c, t in [("PassengerId", "bigint"), ("Survived", "int"),
                                ("Pclass", "int"), ("Name", "string"), ("Sex", "string"),
                                ("Age", "double"), ("SibSp", "int"), ("Parch", "int"),
                                ("Ticket", "string"), ("Fare", "double"), ("Cabin", "string"),
                                ("Embarked", "string")]))
    table.write.parquet(f"{folder}/passenger_train.parquet")
    got = sorted(passenger.csv_round_trip(spark, folder).collect())
    assert got[0]["Name"] == 'Doe, Mr. "Jack, Jr" Smith'
    assert got[1]["Name"] == "  Roe, Mrs. Ann\nSecond line "
    assert got[1]["Fare"] is None and got[1]["Embarked"] is None
    assert got[0]["Cabin"] == "" and got[1]["Cabin"] is None


def test_roc_auc_counts_ties_as_half(spark):
    df = spark.createDataFrame([(1, 0.5), (0, 0.5), (1, 0.9), (0, 0.1), (0, None)],
                               "y int, s double")
    row = roc_auc(df, "y", "s").first()
    # Pairs: (0.5 vs 0.5) tie, (0.5 vs 0.1) win, (0.9 vs 0.5) win, (0.9 vs 0.1) win.
    assert (row["n_pos"], row["n_neg"]) == (2, 2)
    assert row["auc"] == pytest.approx(3.5 / 4)


def test_incremental_state_survives_restarts(spark, sf_dir):
    """Files arrive one at a time with a stop after each; late lines come last.

    Every restart resumes from the saved progress and processes only the new
    file; a restart with nothing new changes nothing. The final state equals
    one batch pass over the whole log.
    """
    log = load(spark, sf_dir, "purchase_lines")
    work = tempfile.mkdtemp(prefix="/tmp/stream-case-")
    source, state, progress = f"{work}/source", f"{work}/state", f"{work}/progress"
    os.makedirs(source)
    late = F.abs(F.xxhash64("date", "user_id", "jan_cd", "total_price")) % 30 == 0
    arrivals = [log.where(~late & (F.col("date") < 20240101)),
                log.where(~late & (F.col("date") >= 20240101)),
                log.where(late)]
    for k, part in enumerate(arrivals):
        staging = f"{work}/staging{k}"
        part.coalesce(1).write.parquet(staging)
        (name,) = [n for n in os.listdir(staging) if n.endswith(".parquet")]
        os.rename(f"{staging}/{name}", f"{source}/arrival-{k}.parquet")
        start_user_stream(spark, source, state, progress).awaitTermination()
    start_user_stream(spark, source, state, progress).awaitTermination()
    got = user_aggregates(read_state(spark, state)).toPandas()
    want = batch_user_aggregates(log).toPandas()
    assert_same_rows(got, want)


def test_incremental_state_is_not_rewritten_by_every_batch(spark, monkeypatch):
    """Users of a batch are written again only when tables are merged, and never lost."""
    monkeypatch.setattr(incremental, "MERGED", 3)
    state = tempfile.mkdtemp(prefix="/tmp/state-case-")
    log = spark.createDataFrame(
        [(20240101 + k, f"user{k}", 1.0 + k) for k in range(11)] + [(20240120, "user3", -2.0)],
        "date bigint, user_id string, total_price double")
    upsert = incremental.upsert_batch(state)
    for k in [*range(10), 9, 10]:  # batch 9 is replayed
        upsert(log.where(F.col("user_id") == f"user{k}"), k)
    assert_same_rows(user_aggregates(read_state(spark, state)).toPandas(),
                     batch_user_aggregates(log).toPandas())
    assert read_state(spark, state, before=5).count() == 5
    rows = [spark.read.parquet(t.path).count() for t in incremental.committed_tables(spark, state)]
    assert rows == [1, 1, 3, 1, 1, 3, 1, 1, 9, 1, 1]
