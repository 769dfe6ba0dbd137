"""Linear forecast model, fitted by ordinary least squares with a numeric model code.

Least squares needs only the means and covariances of the features and the label. A single
aggregation computes these moments, which determine both the coefficients and the error. Moments
are mergeable, so one aggregation also covers every cross-validation fold.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, avg, col, count, covar_pop, lit, pmod, xxhash64

from tokentrail.forecast.features import FEATURES, LABEL, TrainingSet
from tokentrail.sources.scratch import create_literal_df

_VARIABLES = (*FEATURES, LABEL)


@dataclass(frozen=True)
class LinearCoefficients:
    """tokens = intercept + length_coef * prompt_length + code_coef * model_code."""

    intercept: float
    length_coef: float
    code_coef: float


@dataclass(frozen=True)
class RegressionMetrics:
    """Row count, RMSE and R-squared for a dataset. ``r2`` is None if the label is constant."""

    rows: int
    rmse: float
    r2: float | None


@dataclass(frozen=True)
class LinearForecast:
    """A fitted linear model with its model codes and training metrics."""

    line: LinearCoefficients
    codes: DataFrame
    training: RegressionMetrics

    def predict(self, features: DataFrame) -> DataFrame:
        """Add ``prediction``, which is null if any feature is null. Supports streaming."""
        prediction = (
            self.line.intercept
            + self.line.length_coef * col("prompt_length")
            + self.line.code_coef * col("model_code")
        )
        return features.withColumn("prediction", prediction)


@dataclass(frozen=True)
class Moments:
    """Row count, means and population covariance matrix of (length, code, label)."""

    rows: int
    mean: np.ndarray
    covariance: np.ndarray

    @staticmethod
    def aggregates() -> list[Column]:
        """Return the aggregate expressions whose results :meth:`of` reads."""
        covariances = [
            covar_pop(*sorted((a, b))) for a in _VARIABLES for b in _VARIABLES
        ]
        return [
            count("*").alias("rows"),
            array(*map(avg, _VARIABLES)).alias("mean"),
            array(*covariances).alias("covariance"),
        ]

    @classmethod
    def of(cls, row: Row) -> Moments:
        """Build moments from a result row of :meth:`aggregates`."""
        return cls(row.rows, np.array(row.mean), np.array(row.covariance).reshape(3, 3))

    @classmethod
    def empty(cls) -> Moments:
        """Return the moments of an empty dataset."""
        return cls(0, np.zeros(3), np.zeros((3, 3)))

    def merge(self, other: Moments) -> Moments:
        """Return the combined moments of both datasets."""
        row_count = self.rows + other.rows
        weight = other.rows / row_count
        delta = other.mean - self.mean
        within_cov = (1 - weight) * self.covariance + weight * other.covariance
        between_cov = weight * (1 - weight) * np.outer(delta, delta)
        return Moments(row_count, self.mean + weight * delta, within_cov + between_cov)

    def best_line(self, intercept: bool = True) -> LinearCoefficients:
        """Solve for least-squares coefficients, which are not unique if features are collinear."""
        second_moments = self.covariance
        if not intercept:
            second_moments = second_moments + np.outer(self.mean, self.mean)
        # Scale the features so that large lengths don't make the code look like numerical noise.
        scale = np.sqrt(np.diag(second_moments)[:2])
        scale[scale == 0] = 1
        gram_matrix = second_moments[:2, :2] / np.outer(scale, scale)
        slopes = (
            np.linalg.lstsq(gram_matrix, second_moments[:2, 2] / scale, rcond=1e-12)[0]
            / scale
        )
        intercept_value = self.mean[2] - slopes @ self.mean[:2] if intercept else 0
        return LinearCoefficients(float(intercept_value), *map(float, slopes))

    def accuracy(self, coefficients: LinearCoefficients) -> RegressionMetrics:
        """Compute regression metrics for the given coefficients on this dataset."""
        residual_weights = np.array(
            [-coefficients.length_coef, -coefficients.code_coef, 1]
        )
        bias = residual_weights @ self.mean - coefficients.intercept
        mse = (
            max(0.0, float(residual_weights @ self.covariance @ residual_weights))
            + float(bias) ** 2
        )
        label_variance = float(self.covariance[2, 2])
        r2 = 1 - mse / label_variance if label_variance > 0 else None
        return RegressionMetrics(self.rows, math.sqrt(mse), r2)


def fit_linear(training: TrainingSet, intercept: bool = True) -> LinearForecast:
    """Fit a linear model in one pass, through the origin if ``intercept`` is False."""
    stats = training.rows.agg(*Moments.aggregates()).first()
    if stats.rows == 0:
        raise ValueError("there are no labelled rows to train on")
    moments = Moments.of(stats)
    coefficients = moments.best_line(intercept)
    return LinearForecast(coefficients, training.codes, moments.accuracy(coefficients))


def cross_validate_linear(training: TrainingSet, folds: int = 5) -> DataFrame:
    """Run k-fold cross-validation and return the test metrics for each non-empty fold.

    Rows are assigned by key modulo ``folds``; non-integer keys are hashed first.
    The data is scanned once, regardless of the number of folds.
    """
    if folds < 2:
        raise ValueError(f"folds must be at least 2, not {folds}")
    is_integer_key = dict(training.rows.dtypes)[training.key] in ("int", "bigint")
    numeric_key = col(training.key) if is_integer_key else xxhash64(training.key)
    by_fold = training.rows.groupBy(pmod(numeric_key, lit(folds)).alias("fold"))
    fold_moments = {
        row.fold: Moments.of(row)
        for row in by_fold.agg(*Moments.aggregates()).collect()
    }
    results = []
    for fold, test_moments in sorted(fold_moments.items()):
        other_moments = (
            moments
            for other_fold, moments in fold_moments.items()
            if other_fold != fold
        )
        train_moments = reduce(Moments.merge, other_moments, Moments.empty())
        metrics = test_moments.accuracy(train_moments.best_line())
        results.append(
            (fold, train_moments.rows, metrics.rows, metrics.rmse, metrics.r2)
        )
    schema = "fold int, train_rows bigint, test_rows bigint, rmse double, r2 double"
    return create_literal_df(training.rows.sparkSession, results, schema)
