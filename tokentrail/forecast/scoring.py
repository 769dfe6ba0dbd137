"""Batch and streaming scoring of requests and events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tokentrail.forecast.features import LABEL, featurize, with_prompt_length
from tokentrail.forecast.store import Forecast
from tokentrail.functions.numbers import finite_or_null, lenient_long

# Used when a request does not specify a model.
DEFAULT_MODEL_CODE = 0


def resolve_requests(requests: DataFrame, codes: DataFrame) -> DataFrame:
    """Parse each request's ``prompt_length``, resolve its ``model_code`` and add ``error``.

    An explicit ``model_code`` takes precedence, then the code for ``model``, then the default.
    Both columns are optional. ``error`` is the first failed check among ``missing_length``,
    ``bad_length`` and ``unknown_model``, or null for a valid request.
    """
    optional_cols = {"model": "string", "model_code": "bigint"}
    missing_cols = {
        n: lit(None).cast(t)
        for n, t in optional_cols.items()
        if n not in requests.columns
    }
    code_lookup = codes.withColumnRenamed("model_code", "_named_code")
    parsed_length = lenient_long("prompt_length")
    code = coalesce(
        "model_code", "_named_code", when(col("model").isNull(), DEFAULT_MODEL_CODE)
    )
    error = (
        when(col("prompt_length").isNull(), "missing_length")
        .when(parsed_length.isNull(), "bad_length")
        .when(code.isNull(), "unknown_model")
    )
    return (
        requests.withColumns(missing_cols)
        .join(code_lookup, "model", "left")
        .withColumns(
            {"prompt_length": parsed_length, "model_code": code, "error": error}
        )
        .drop("_named_code")
    )


def score_requests(model: Forecast, requests: DataFrame) -> DataFrame:
    """Add a finite ``prediction`` to each request, or an ``error`` with the rejection reason.

    Rejected requests stay in the result, with their features and prediction set to null.
    """
    scored = model.predict(resolve_requests(requests, model.codes))
    error = coalesce(
        "error", when(finite_or_null("prediction").isNull(), "non_finite_prediction")
    )
    result_cols = ("prompt_length", "model_code", "prediction")
    masked_cols = {name: when(error.isNull(), col(name)) for name in result_cols}
    return scored.withColumns(masked_cols | {"error": error})


def score_texts(
    model: Forecast, prompts: DataFrame, text_col: str = "prompt"
) -> DataFrame:
    """Apply :func:`score_requests`, deriving ``prompt_length`` from the text if it is absent."""
    return score_requests(model, with_prompt_length(prompts, text_col))


def score_events(
    model: Forecast, events: DataFrame, tolerance: float = 1.5
) -> DataFrame:
    """Add ``prediction``, ``actual`` tokens and an ``over_forecast`` flag to each event.

    An event is flagged if it used more than ``tolerance`` times the predicted tokens.
    Features are computed as in training; model names unseen in training get a null prediction.
    """
    scored = model.predict(featurize(events, model.codes)).withColumn(
        "actual", col(LABEL)
    )
    return scored.withColumn(
        "over_forecast", col("actual") > tolerance * col("prediction")
    )
