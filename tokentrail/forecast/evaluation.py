"""Forecast evaluation: predicted vs. actual token counts and R-squared."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lit,
    regr_r2,
    try_divide,
    var_pop,
    when,
)

from tokentrail.forecast.features import (
    FEATURES,
    LABEL,
    TrainingSet,
    featurize,
    is_test_row,
)
from tokentrail.forecast.forest import fit_forest
from tokentrail.forecast.linear import fit_linear
from tokentrail.forecast.store import Forecast
from tokentrail.functions.aggregates import linear_fit_coefficients, has_multiple_values
from tokentrail.operators.selections import filter_not_null
from tokentrail.operators.sessions import prompt_turn_usage


@dataclass(frozen=True)
class Evaluation:
    """R-squared (None if the label is constant) and the upper limit for both plot axes."""

    r2: float | None
    axis_max: float | None

    def columns(self) -> dict[str, Column]:
        """Return both metrics as literal columns."""
        return {name: lit(value).cast("double") for name, value in vars(self).items()}


def predicted_vs_actual(model: Forecast, features: DataFrame) -> DataFrame:
    """Add ``prediction`` to labelled feature rows and rename the label to ``actual``."""
    return model.predict(features).withColumnRenamed(LABEL, "actual")


def evaluate(predictions: DataFrame) -> Evaluation:
    """Compute metrics from the ``actual`` and ``prediction`` columns in one pass."""
    mse = avg((col("actual") - col("prediction")) ** 2)
    r2 = 1 - try_divide(mse, var_pop("actual"))
    return Evaluation(
        *predictions.agg(r2, F.max(greatest("actual", "prediction"))).first()
    )


def evaluate_linear_fit(training: TrainingSet) -> DataFrame:
    """Fit a linear model and return per-row predictions with in-sample metrics."""
    predictions = predicted_vs_actual(fit_linear(training), training.rows)
    return predictions.select(training.key, "actual", "prediction").withColumns(
        evaluate(predictions).columns()
    )


def evaluate_forest_holdout(
    training: TrainingSet, test_share: float = 0.2, trees: int = 100, seed: int = 42
) -> DataFrame:
    """Fit a forest on the train split and return predictions for all rows with holdout metrics."""
    is_test = is_test_row(training.key, test_share, seed)
    model = fit_forest(training.where(~is_test), trees, seed)
    predictions = predicted_vs_actual(model, training.rows).select(
        training.key, *FEATURES, "actual", is_test.alias("is_test"), "prediction"
    )
    return predictions.withColumns(evaluate(predictions.where("is_test")).columns())


def evaluate_by_feature_pair(model: Forecast, events: DataFrame) -> DataFrame:
    """Return the event count, mean tokens and prediction for each distinct feature pair."""
    grouped = featurize(filter_not_null(events, LABEL), model.codes).groupBy(*FEATURES)
    return model.predict(
        grouped.agg(count("*").alias("events"), avg(LABEL).alias("mean_tokens"))
    )


def turn_token_regression(events: DataFrame) -> DataFrame:
    """Regress tokens per turn on prompt length, returning one row of coefficients and R-squared.

    Prompts and token counts are stored in separate rows, so they are matched by turn.
    """
    r2 = regr_r2("tokens", "prompt_length")
    return filter_not_null(prompt_turn_usage(events), "prompt_length").agg(
        count("*").alias("turns"),
        *linear_fit_coefficients("tokens", "prompt_length"),
        when(
            has_multiple_values("prompt_length") & has_multiple_values("tokens"), r2
        ).alias("r2"),
    )
