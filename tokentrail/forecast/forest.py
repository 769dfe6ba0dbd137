"""Random forest forecast model.

Spark builds trees level by level and scans its input once per level. With two integer features
most rows share their feature values, so they are pre-aggregated into weighted cells: a feature
pair, its row count and its mean label. Under squared error a tree makes the same splits on the
cells as on the raw rows, so every row contributes while the source table is scanned only once.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, pmod, when, xxhash64

from tokentrail.forecast.features import FEATURES, LABEL, TrainingSet
from tokentrail.functions.numbers import zero_if_null
from tokentrail.operators.arrange import repartition_deterministically
from tokentrail.sources.scratch import staged

# Bootstrap sampling draws cells, not rows. Each feature pair's rows are hashed into this many
# cells so that a frequent pair is not dropped entirely from a tree's sample.
CELLS_PER_PAIR = 32

# Per-task memory budget for histograms; several forests may be training concurrently.
_HISTOGRAM_MB = 48

_PARAMETERS = {
    "trees": "numTrees",
    "seed": "seed",
    "max_depth": "maxDepth",
    "max_bins": "maxBins",
}


@dataclass(frozen=True)
class ForestForecast:
    """A fitted random forest and the model codes it was trained with."""

    forest: RandomForestRegressionModel
    codes: DataFrame

    @property
    def settings(self) -> dict[str, int]:
        """The forest's hyperparameters, as keyword arguments for :func:`fit_forest`."""
        return {
            name: self.forest.getOrDefault(param) for name, param in _PARAMETERS.items()
        }

    def predict(self, features: DataFrame) -> DataFrame:
        """Add ``prediction``, which is null if any feature is null. Supports streaming."""
        scored = self.forest.transform(
            features.withColumn("features", _feature_vector())
        )
        has_all_features = (
            col("prompt_length").isNotNull() & col("model_code").isNotNull()
        )
        prediction = when(has_all_features, col("prediction"))
        return scored.withColumn("prediction", prediction).drop("features")


def fit_forest(
    training: TrainingSet,
    trees: int = 50,
    seed: int = 42,
    max_depth: int = 7,
    max_bins: int = 256,
) -> ForestForecast:
    """Fit a random forest regressor, treating both features as continuous.

    On held-out data, trees deeper than the default gave negligible gains, while fewer bins
    reduced accuracy.
    """
    with training_cells(training) as cells:
        forest = fit_forest_from_cells(
            cells, trees=trees, seed=seed, max_depth=max_depth, max_bins=max_bins
        )
    return ForestForecast(forest, training.codes)


@contextmanager
def training_cells(training: TrainingSet) -> Iterator[DataFrame]:
    """Yield the training rows aggregated into weighted cells, staged for reuse across fits."""
    cell_id = pmod(xxhash64(training.key), lit(CELLS_PER_PAIR)).alias("cell")
    by_cell = training.rows.groupBy(*FEATURES, cell_id)
    with staged(
        by_cell.agg(count("*").alias("weight"), avg(LABEL).alias("label"))
    ) as cells:
        cell_count = cells.count()
        if cell_count == 0:
            raise ValueError("there are no labelled rows to train on")
        # Each partition shuffles one histogram per tree node, even if it holds few cells.
        repartitioned = repartition_deterministically(
            cells, [*FEATURES, "cell"], cell_count, min_partitions=1
        )
        yield repartitioned.withColumn("features", _feature_vector())


def fit_forest_from_cells(
    cells: DataFrame, **settings: int
) -> RandomForestRegressionModel:
    """Fit a forest on :func:`training_cells` output, with :func:`fit_forest` hyperparameters."""
    spark_params = {_PARAMETERS[name]: value for name, value in settings.items()}
    # Cache node IDs to avoid sending the partial trees to the executors at every level.
    regressor = RandomForestRegressor(
        weightCol="weight",
        featureSubsetStrategy="all",
        cacheNodeIds=True,
        maxMemoryInMB=_HISTOGRAM_MB,
        **spark_params,
    )
    return regressor.fit(cells)


def _feature_vector() -> Column:
    return array_to_vector(
        array(*[zero_if_null(name).cast("double") for name in FEATURES])
    )
