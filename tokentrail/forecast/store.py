"""Training, saving and loading forecasts.

Each forecast is saved with its model code lookup table, so scoring always uses the same
encoding as training.
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession

from tokentrail.forecast.features import CODES_SCHEMA, build_training_set
from tokentrail.forecast.forest import ForestForecast, fit_forest
from tokentrail.forecast.linear import (
    RegressionMetrics,
    LinearCoefficients,
    LinearForecast,
    fit_linear,
)
from tokentrail.sources import generations

Forecast = LinearForecast | ForestForecast

TRAINERS = {"forest": fit_forest, "linear": fit_linear}


def train_model(
    events: DataFrame, path: str, kind: str = "forest", key: str = "id", **settings: int
) -> Forecast:
    """Fit a forecast on all labelled rows, save it, and return the reloaded model.

    ``settings`` are passed to the trainer. Forests accept trees, max_depth, max_bins and seed.
    """
    if kind not in TRAINERS:
        raise ValueError(f"kind must be one of {', '.join(TRAINERS)}, not {kind!r}")
    save_model(TRAINERS[kind](build_training_set(events, key), **settings), path)
    return load_model(events.sparkSession, path)


def save_model(model: Forecast, path: str) -> None:
    """Save the model to ``path``. The previous version stays current until the write completes."""
    if isinstance(model, LinearForecast):
        metadata = dict(
            kind="linear", line=asdict(model.line), training=asdict(model.training)
        )
    else:
        metadata = dict(kind="forest", settings=model.settings)
    with generations.replacing(model.codes.sparkSession, path, metadata) as output_dir:
        model.codes.write.parquet(f"{output_dir}/codes")
        if isinstance(model, ForestForecast):
            model.forest.save(f"{output_dir}/forest")


def load_model(spark: SparkSession, path: str) -> Forecast:
    """Load the model saved at ``path``, raising ``FileNotFoundError`` if there is none."""
    generation = generations.get_current_generation(spark, path)
    if generation is None:
        raise FileNotFoundError(f"no model is saved at {path}; train one first")
    codes = spark.read.schema(CODES_SCHEMA).parquet(f"{generation.folder}/codes")
    if generation.description["kind"] == "linear":
        coefficients = generation.description["line"]
        metrics = generation.description["training"]
        return LinearForecast(
            LinearCoefficients(**coefficients), codes, RegressionMetrics(**metrics)
        )
    return ForestForecast(
        RandomForestRegressionModel.load(f"{generation.folder}/forest"), codes
    )
