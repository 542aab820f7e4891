"""Single-pass ridge regression: Spark aggregates covariances and the driver solves for weights."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col

from pulseloom.functions import statistics
from pulseloom.sources.documents import load_document, save_document


@dataclass(frozen=True)
class LinearModel:
    """A linear model over standardized features.

    Predicts ``intercept + sum(weight * (input - mean) / stddev)``. Constant features have weight 0.
    """

    inputs: list[str]
    means: list[float]
    deviations: list[float]
    weights: list[float]
    intercept: float
    example_count: int
    explained_variance: float | None

    @property
    def slopes(self) -> list[float]:
        """The coefficients on the original, unstandardized feature scale."""
        return [
            w / sd if sd else 0.0
            for w, sd in zip(self.weights, self.deviations, strict=True)
        ]

    def predict(self) -> Column:
        terms = zip(self.inputs, self.means, self.slopes, strict=True)
        return self.intercept + sum(
            (col(name) - mean) * slope for name, mean, slope in terms
        )

    def save(self, spark: SparkSession, path: str) -> None:
        save_document(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(**load_document(spark, path))


def fit_ridge(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    target_cols: Sequence[str],
    penalty: float,
) -> dict[str, LinearModel]:
    """Fit one model per target, minimizing mean squared error plus ``penalty * ||weights||^2``.

    The columns must not contain nulls. Returns an empty dict if ``train_df`` is empty.
    """
    columns = [*feature_cols, *target_cols]
    upper = np.triu_indices(len(columns))
    cov_exprs = [
        statistics.covariance(columns[i], columns[j])
        for i, j in zip(*upper, strict=True)
    ]
    count, means, covariances = train_df.agg(
        F.count("*"),
        array(*map(avg, columns)).alias("means"),
        array(*cov_exprs).alias("covariances"),
    ).first()
    if not count:
        return {}

    covariance = np.zeros((len(columns), len(columns)))
    covariance[upper] = covariance.T[upper] = covariances
    num_features = len(feature_cols)
    stddevs = np.sqrt(covariance.diagonal()[:num_features])
    inv_stddevs = np.divide(1, stddevs, out=np.zeros(num_features), where=stddevs > 0)
    correlation = covariance[:num_features, :num_features] * np.outer(
        inv_stddevs, inv_stddevs
    )

    def solve(target_idx: int) -> LinearModel:
        target_cov = covariance[:num_features, target_idx] * inv_stddevs
        weights = np.linalg.solve(
            correlation + penalty * np.eye(num_features), target_cov
        )
        explained = 2 * weights @ target_cov - weights @ correlation @ weights
        variance = covariance[target_idx, target_idx]
        return LinearModel(
            inputs=list(feature_cols),
            means=means[:num_features],
            deviations=stddevs.tolist(),
            weights=weights.tolist(),
            intercept=means[target_idx],
            example_count=count,
            explained_variance=float(explained / variance) if variance > 0 else None,
        )

    return {
        name: solve(idx) for idx, name in enumerate(target_cols, start=num_features)
    }
