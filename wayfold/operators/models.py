"""Deterministic MLlib model training, with inference as plain column expressions."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from wayfold.sources.workspace import materialize

# Floating-point sums over partitions vary slightly between runs; fitted values are rounded well above that noise.
_WEIGHT_DECIMALS = 4
_CENTRE_DECIMALS = 10

_ROWS_PER_PARTITION = 200_000
_MIN_PARTITIONS = 4
_SEED = 7
_MAX_ITERATIONS = 1000


def _as_vector(features: Sequence[str]) -> Column:
    return array_to_vector(
        expr(f"CAST(array({', '.join(features)}) AS ARRAY<DOUBLE>)")
    ).alias("features")


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[str], outcome: str, reg_param: float = 0.003
) -> Column:
    """Fit a logistic regression and return the predicted probability as an expression over the feature columns.

    Features must be non-null SQL expressions. Unless the training data contains both classes, no model is fitted
    and every row gets the smoothed base rate.
    """
    training = materialize(
        examples.select(
            _as_vector(features), expr(f"CAST({outcome} AS DOUBLE) AS label")
        )
    )
    row_count, positive_count = training.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if positive_count in (0, row_count):
        return lit((positive_count + 1) / (row_count + 2))
    model = LogisticRegression(
        regParam=reg_param, tol=1e-5, maxIter=_MAX_ITERATIONS
    ).fit(training)
    _check_converged(model.summary.totalIterations)
    terms = zip([model.intercept, *model.coefficients], ["1", *features])
    log_odds = " + ".join(
        f"{weight:.{_WEIGHT_DECIMALS}f}D * ({feature})" for weight, feature in terms
    )
    return expr(f"1 / (1 + exp(-({log_odds})))")


def fit_kmeans_centres(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    k: int,
    tolerance: float,
    distance: str = "euclidean",
) -> np.ndarray:
    """Fit k-means and return at most `k` sorted cluster centres, or an empty array for empty input.

    Initialisation depends on partitioning and row order, so rows are first repartitioned and sorted by unique key.
    """
    row_count = df.count()
    if not row_count:
        return np.empty((0, len(features)))
    num_partitions = max(_MIN_PARTITIONS, row_count // _ROWS_PER_PARTITION)
    training = (
        df.select(key, _as_vector(features))
        .repartition(num_partitions, key)
        .sortWithinPartitions(key)
    )
    estimator = KMeans(
        k=k,
        seed=_SEED,
        initSteps=5,
        maxIter=_MAX_ITERATIONS,
        tol=tolerance,
        distanceMeasure=distance,
    )
    model = estimator.fit(training)
    _check_converged(model.summary.numIter)
    return np.unique(np.around(model.clusterCenters(), _CENTRE_DECIMALS), axis=0)


def _check_converged(iterations: int) -> None:
    if iterations >= _MAX_ITERATIONS:
        raise RuntimeError(
            f"the model did not converge in {_MAX_ITERATIONS} iterations"
        )
