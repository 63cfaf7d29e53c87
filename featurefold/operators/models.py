"""Model fitting, fold-wise validation and batch scoring with MLlib pipelines.

A model is a ``Pipeline`` of category indexers, a vector assembler and an
estimator, so everything learned from data (category codes, trees,
coefficients) is refit inside each fold and saved with the model. Folds are a
column on the rows; each fold is one distributed ``fit`` on its training rows
and one ``transform`` of its validation rows. The training table is
checkpointed once before the fold loop, so every fit reads stored rows
instead of recomputing the feature lineage.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (GBTClassifier, LinearSVC, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param.shared import HasInputCol, HasOutputCol, Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurefold.operators.boosting import StoppedClassifier, fit_classifier
from featurefold.session import cut_lineage


def index_name(col: str) -> str:
    return f"{col}__index"


@dataclass
class FeatureSpec:
    """Numeric and categorical feature columns and the label column."""

    numeric: Sequence[str]
    categorical: Sequence[str] = ()
    label: str = "target"

    @property
    def names(self) -> list[str]:
        """Feature names in assembled vector order."""
        return [*self.numeric, *self.categorical]


def prepare(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Numbers as doubles with any remaining NULL as 0, categories as text."""
    return df.withColumns({
        **{c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in spec.numeric},
        **{c: F.coalesce(F.col(c).cast("string"), F.lit("Unknown")) for c in spec.categorical},
    })


def model_pipeline(spec: FeatureSpec, estimator, extra: Sequence = ()) -> Pipeline:
    """Indexers for the categories, an assembler and the estimator."""
    indexers = [StringIndexer(inputCol=c, outputCol=index_name(c), handleInvalid="keep",
                              stringOrderType="alphabetAsc") for c in spec.categorical]
    assembler = VectorAssembler(
        inputCols=[*spec.numeric, *[index_name(c) for c in spec.categorical]],
        outputCol="features", handleInvalid="keep")
    if estimator.hasParam("labelCol"):
        estimator = estimator.copy().setLabelCol(spec.label)
    return Pipeline(stages=[*indexers, assembler, *extra, estimator])


def boosted_classifier(rounds: int, depth: int = 4, step: float = 0.2,
                       min_rows: int = 20, seed: int = 42, **params) -> GBTClassifier:
    """Binary boosted trees on the 'features' column."""
    return GBTClassifier(featuresCol="features", maxIter=rounds, maxDepth=depth, stepSize=step,
                         minInstancesPerNode=min_rows, maxBins=64, seed=seed, **params)


def probability_of_one(scored: DataFrame, out: str = "score") -> DataFrame:
    """The predicted probability of class 1 as a double column."""
    return scored.withColumn(out, vector_to_array("probability")[1])


@dataclass
class FoldResult:
    """The scored validation rows, and each fold's model and its number of rounds."""

    scored: DataFrame
    models: list[StoppedClassifier]
    folds: list[int]

    @property
    def mean_rounds(self) -> int:
        return max(1, sum(m.rounds for m in self.models) // max(1, len(self.models)))


def run_concurrently(fn, items: Sequence, parallelism: int = 4) -> list:
    """``[fn(x) for x in items]`` with up to ``parallelism`` Spark jobs in flight.

    Each fold's fit is a chain of small distributed jobs; submitting folds from
    several driver threads keeps the executors busy between those jobs, as
    MLlib's own cross-validator does with its ``parallelism`` setting.
    """
    from concurrent.futures import ThreadPoolExecutor
    if parallelism <= 1 or len(items) <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(items))) as pool:
        return list(pool.map(fn, items))


def fit_folds(df: DataFrame, spec: FeatureSpec, pipeline: Callable[[int], Pipeline],
              fold_col: str = "fold", role_col: str | None = None, keep: Sequence[str] = (),
              patience: int = 12, refit: bool = False, parallelism: int = 4) -> FoldResult:
    """Fit one boosted model per fold and score that fold's validation rows.

    ``pipeline(rounds)`` makes the model to fit; the fold's validation AUC
    chooses the rounds, and ``refit`` leaves out the trees beyond them. With ``role_col`` the rows carry 'train'/'valid' per fold
    (one row per entity and fold); without it each entity has one fold and
    trains on all other folds. The fold ids are a handful of values read from
    the data.
    """
    rows = cut_lineage(prepare(df, spec))
    folds = sorted(r[0] for r in rows.select(fold_col).distinct().collect())

    def fit_one(k):
        if role_col:
            part = rows.where(F.col(fold_col) == k)
            train = part.where(F.col(role_col) == "train")
            valid = part.where(F.col(role_col) == "valid")
        else:
            train = rows.where(F.col(fold_col) != k)
            valid = rows.where(F.col(fold_col) == k)
        model = fit_classifier(pipeline, train, valid, spec.label, patience, refit)
        return model, model.score(valid).select(
            *keep, F.col(spec.label).alias("label"), F.lit(k).cast("int").alias(fold_col), "score")

    models, scored = zip(*run_concurrently(fit_one, folds, parallelism))
    return FoldResult(reduce(DataFrame.unionByName, scored), list(models), folds)


def mean_importance(models: Sequence[StoppedClassifier], names: Sequence[str]) -> list[tuple]:
    """(feature, mean importance over the models) from tree models' normalised importances."""
    totals = [0.0] * len(names)
    for m in models:
        imp = m.model.stages[-1].featureImportances.toArray()
        for i in range(len(names)):
            totals[i] += float(imp[i])
    return [(n, t / len(models)) for n, t in zip(names, totals)]


class RandomFourierFeatures(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable,
                            DefaultParamsWritable):
    """Maps a vector x to sqrt(2/D) cos(W x + b), approximating an RBF kernel.

    W has entries N(0, 2 gamma) and b is uniform on [0, 2 pi), both drawn from
    ``seed``, so the map is fixed by its parameters and saves with the model
    (Rahimi and Recht, 2007). A linear classifier on the output approximates
    an RBF-kernel classifier.
    """

    gamma = Param(Params._dummy(), "gamma", "kernel width", TypeConverters.toFloat)
    dim = Param(Params._dummy(), "dim", "number of random features", TypeConverters.toInt)
    seed = Param(Params._dummy(), "seed", "random seed", TypeConverters.toInt)
    numInputs = Param(Params._dummy(), "numInputs", "input vector size", TypeConverters.toInt)

    def __init__(self, inputCol: str = "features", outputCol: str = "rff", gamma: float = 0.1,
                 dim: int = 200, seed: int = 42, numInputs: int = 1):
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol, gamma=gamma, dim=dim, seed=seed,
                  numInputs=numInputs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        from pyspark.ml.functions import array_to_vector
        from pyspark.sql.functions import pandas_udf
        d = self.getOrDefault(self.dim)
        rng = np.random.default_rng(self.getOrDefault(self.seed))
        w = rng.normal(0.0, math.sqrt(2 * self.getOrDefault(self.gamma)),
                       size=(d, self.getOrDefault(self.numInputs)))
        b = rng.uniform(0, 2 * math.pi, size=d)
        scale = math.sqrt(2.0 / d)

        @pandas_udf("array<double>")
        def project(x: pd.Series) -> pd.Series:
            # One matrix product per Arrow batch: (rows x inputs) @ (inputs x dim).
            z = np.cos(np.stack(x.to_numpy()) @ w.T + b) * scale
            return pd.Series(list(z))

        return dataset.withColumn(
            self.getOutputCol(), array_to_vector(project(vector_to_array(self.getInputCol()))))


def learners(num_features: int, seed: int = 42) -> dict[str, tuple[object, list]]:
    """The compared learners: (estimator, extra stages before it)."""
    from pyspark.ml.feature import StandardScaler
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True)
    rff = RandomFourierFeatures(inputCol="scaled", outputCol="rff", gamma=0.1, dim=100,
                                seed=seed, numInputs=num_features)
    return {
        "logistic_regression": (LogisticRegression(featuresCol="features", maxIter=1000,
                                                   regParam=0.01), []),
        "random_forest": (RandomForestClassifier(featuresCol="features", numTrees=100,
                                                 maxDepth=6, seed=seed), []),
        "boosted_trees": (boosted_classifier(rounds=20, depth=3, seed=seed), []),
        "rbf_svm": (LinearSVC(featuresCol="rff", maxIter=100, regParam=0.01), [scaler, rff]),
    }
