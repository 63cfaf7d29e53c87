"""Exact quantiles and AUC where most rows share one value."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from featurefold.operators import metrics, profiling, ranking


@pytest.fixture(scope="module")
def skewed(spark):
    """Made-up rows: 70 % hold the value 1.0, in two groups."""
    random = np.random.default_rng(3)
    values = np.where(random.random(5000) < 0.7, 1.0, random.integers(0, 50, 5000) / 7)
    rows = [("ab"[i % 3 == 0], float(v), int(random.random() < 0.3)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "g string, v double, y int").cache()


def test_quantiles_with_a_hot_value(skewed):
    made = ranking.exact_quantiles(skewed, "v", [0.1, 0.25, 0.5, 0.9], ["g"]).toPandas()
    local = skewed.toPandas()
    for row in made.itertuples():
        wanted = np.quantile(local.v[local.g == row.g], [0.1, 0.25, 0.5, 0.9])
        assert [row.q10, row.q25, row.q50, row.q90] == pytest.approx(list(wanted))
    whole = ranking.exact_quantiles(skewed, "v", [0.5]).head()
    assert (whole.n, whole.q50) == (5000, np.median(local.v))


def test_no_task_holds_all_rows_of_a_hot_value(skewed):
    counts = skewed.groupBy("v").agg(F.count("*").alias("w"))
    spans, _ = ranking.rank_spans(counts, "v", "w", partitions=8)
    assert spans.where("v = 1.0").count() == 1
    assert spans.agg(F.max("_last")).head()[0] == 5000


def test_auc_with_tied_scores(skewed):
    local = skewed.toPandas()
    up, down = local.v[local.y == 1].to_numpy()[:, None], local.v[local.y == 0].to_numpy()
    wanted = ((up > down) + 0.5 * (up == down)).mean()
    assert metrics.roc_auc(skewed, "y", "v").head().auc == pytest.approx(wanted)


def test_rates_of_an_empty_table(skewed):
    none = skewed.where("false")
    assert profiling.class_balance(none, "y", "y").head().rate is None
    assert profiling.zero_rate(none, "v").head().zero_pct is None
