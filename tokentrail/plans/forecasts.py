"""Runs that train, evaluate and apply token forecast models."""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tokentrail.forecast import evaluation, features, linear, scoring, tuning
from tokentrail.forecast.store import Forecast, train_model
from tokentrail.plans import inputs
from tokentrail.plans.activity import PROMPT_TURN_USAGE_SQL
from tokentrail.plans.sql_parts import parse_integer_sql
from tokentrail.sources.scratch import new_scratch_path, create_literal_df


def _features_sql(table: str, key: str) -> str:
    return f"""
labelled AS (SELECT * FROM {table} WHERE total_tokens IS NOT NULL),
codes AS (
    SELECT model, row_number() OVER (ORDER BY model) - 1 AS code
    FROM labelled WHERE model IS NOT NULL GROUP BY model
),
features AS (
    SELECT {key}, model, coalesce(prompt_length, 0) AS x, coalesce(code, -1) AS c, total_tokens AS y
    FROM labelled LEFT JOIN codes USING (model)
)"""


# Solve for both coefficients with Cramer's rule; assumes the features are not collinear.
_LEAST_SQUARES = """
    var_pop(x) * var_pop(c) - covar_pop(x, c) ** 2 AS determinant,
    (covar_pop(x, y) * var_pop(c) - covar_pop(c, y) * covar_pop(x, c)) / determinant AS length_coef,
    (covar_pop(c, y) * var_pop(x) - covar_pop(x, y) * covar_pop(x, c)) / determinant AS code_coef,
    avg(y) - length_coef * avg(x) - code_coef * avg(c) AS intercept"""

_EVENT_FEATURES = _features_sql("telemetry_events", "id")
_FEED_FEATURES = _features_sql("realtime_events", "arrival_no")
FEED_LINE = f"{_FEED_FEATURES}, line AS (SELECT {_LEAST_SQUARES} FROM features)"


def prediction_sql(length: str, code: str) -> str:
    """Return SQL that applies the fit in the ``line`` CTE to a prompt length and model code."""
    return f"(SELECT intercept + length_coef * {length} + code_coef * {code} FROM line)"


def train_feed_model(spark: SparkSession, data_dir: str, kind: str) -> Forecast:
    """Train a forecast model on the live feed, save it and return the reloaded model."""
    return train_model(
        inputs.feed(spark, data_dir),
        new_scratch_path(spark, "model"),
        kind,
        "arrival_no",
    )


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training features from the event table."""
    return features.build_training_set(inputs.events(spark, data_dir)).rows


TRAINING_FEATURES_SQL = f"""
WITH {_EVENT_FEATURES}
SELECT id, x AS prompt_length, model, c AS model_code, y AS total_tokens FROM features
"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each event id to the train or test set using a deterministic 80/20 split."""
    return features.train_test_split(inputs.events(spark, data_dir))


def train_forecast_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a random forest on the event table, and evaluate it per feature pair."""
    events = inputs.events(spark, data_dir)
    return evaluation.evaluate_by_feature_pair(
        train_model(events, new_scratch_path(spark, "model")), events
    )


def train_forecast_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a linear model on the event table, and return its coefficients and metrics."""
    model = train_model(
        inputs.events(spark, data_dir), new_scratch_path(spark, "model"), "linear"
    )
    fit_summary = vars(model.line) | {"r2": model.training.r2}
    return model.codes.agg(
        lit(model.training.rows).cast("bigint").alias("training_rows"),
        count("*").alias("models"),
        *[lit(value).cast("double").alias(name) for name, value in fit_summary.items()],
    )


TRAIN_FORECAST_LINEAR_SQL = f"""
WITH {_EVENT_FEATURES},
line AS (
    SELECT count(*) AS training_rows, count(DISTINCT model) AS models, {_LEAST_SQUARES},
        (length_coef * covar_pop(x, y) + code_coef * covar_pop(c, y)) / nullif(var_pop(y), 0) AS r2
    FROM features
)
SELECT training_rows, models, intercept, length_coef, code_coef, r2 FROM line
"""


def linear_fit_through_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares linear model without an intercept on the live feed."""
    model = linear.fit_linear(
        _build_feed_training_set(spark, data_dir), intercept=False
    )
    row_count, rmse, r2 = astuple(model.training)
    return create_literal_df(
        spark,
        [(row_count, model.line.length_coef, model.line.code_coef, rmse, r2)],
        "training_rows bigint, length_coef double, code_coef double, rmse double, r2 double",
    )


LINEAR_FIT_THROUGH_ORIGIN_SQL = f"""
WITH {_FEED_FEATURES},
sums AS (
    SELECT sum(x * x) AS xx, sum(x * c) AS xc, sum(c * c) AS cc, sum(x * y) AS xy, sum(c * y) AS cy
    FROM (SELECT x::DOUBLE AS x, c::DOUBLE AS c, y FROM features)
),
line AS (
    SELECT 0 AS intercept, (xy * cc - cy * xc) / (xx * cc - xc * xc) AS length_coef,
        (cy * xx - xy * xc) / (xx * cc - xc * xc) AS code_coef
    FROM sums
)
SELECT count(*) AS training_rows,
    (SELECT length_coef FROM line) AS length_coef, (SELECT code_coef FROM line) AS code_coef,
    sqrt(avg(residual ** 2)) AS rmse, 1 - avg(residual ** 2) / nullif(var_pop(y), 0) AS r2
FROM (SELECT y, y - {prediction_sql("x", "c")} AS residual FROM features)
"""


def linear_fit_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted vs. actual tokens and R-squared for a linear model on the live feed."""
    return evaluation.evaluate_linear_fit(_build_feed_training_set(spark, data_dir))


LINEAR_FIT_EVALUATION_SQL = f"""
WITH {FEED_LINE}
SELECT *, 1 - avg((actual - prediction) ** 2) OVER () / nullif(var_pop(actual) OVER (), 0) AS r2,
    max(greatest(actual, prediction)) OVER () AS axis_max
FROM (SELECT arrival_no, y AS actual, {prediction_sql("x", "c")} AS prediction FROM features)
"""


def forest_holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted vs. actual tokens and holdout R-squared for a live-feed random forest."""
    return evaluation.evaluate_forest_holdout(_build_feed_training_set(spark, data_dir))


def cross_validate_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation of the linear model on the live feed."""
    return linear.cross_validate_linear(_build_feed_training_set(spark, data_dir))


CROSS_VALIDATE_LINEAR_SQL = f"""
WITH {_FEED_FEATURES},
folded AS (SELECT *, ((arrival_no % 5 + 5) % 5)::INTEGER AS own_fold FROM features),
lines AS (
    SELECT fold, count(*) AS train_rows, {_LEAST_SQUARES}
    FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS fold FROM folded) WHERE fold <> own_fold
    GROUP BY fold
)
SELECT fold, train_rows, count(*) AS test_rows,
    sqrt(avg((y - intercept - length_coef * x - code_coef * c) ** 2)) AS rmse,
    1 - rmse ** 2 / nullif(var_pop(y), 0) AS r2
FROM folded JOIN lines ON own_fold = fold
GROUP BY fold, train_rows
"""


def turn_token_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress tokens per turn on prompt length, using the event table."""
    return evaluation.turn_token_regression(inputs.events(spark, data_dir))


TURN_TOKEN_REGRESSION_SQL = f"""
WITH fitted AS (
    SELECT count(*) AS turns, count(DISTINCT prompt_length) > 1 AS lengths_vary,
        count(DISTINCT tokens) > 1 AS tokens_vary, regr_intercept(tokens, prompt_length) AS a,
        regr_slope(tokens, prompt_length) AS b, corr(tokens, prompt_length) AS r
    FROM ({PROMPT_TURN_USAGE_SQL}) WHERE prompt_length IS NOT NULL
)
SELECT turns, CASE WHEN lengths_vary THEN a END AS intercept,
    CASE WHEN lengths_vary THEN b END AS length_coef,
    CASE WHEN lengths_vary AND tokens_vary THEN r * r END AS r2
FROM fitted
"""


def score_requests_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all prediction requests and score them with the saved linear model."""
    return _score_requests(spark, data_dir, "linear")


SCORE_REQUESTS_LINEAR_SQL = f"""
WITH {FEED_LINE},
checked AS (
    SELECT request_id, {parse_integer_sql("prompt_length")} AS parsed,
        coalesce(model_code, code, CASE WHEN model IS NULL THEN 0 END) AS chosen,
        CASE WHEN prompt_length IS NULL THEN 'missing_length' WHEN parsed IS NULL THEN 'bad_length'
            WHEN chosen IS NULL THEN 'unknown_model' END AS error
    FROM prediction_requests LEFT JOIN codes USING (model)
)
SELECT request_id, CASE WHEN error IS NULL THEN parsed END AS prompt_length,
    CASE WHEN error IS NULL THEN chosen END AS model_code,
    {prediction_sql("parsed", "chosen")} AS prediction, error
FROM checked
"""


def choose_forest_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate six random forests, holding out every fifth live event, and save the best."""
    is_test = col("arrival_no") % 5 == 0
    training_set = _build_feed_training_set(spark, data_dir)
    return tuning.choose_forest(training_set, is_test, new_scratch_path(spark, "model"))


def score_requests_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all prediction requests and score them with the saved random forest."""
    return _score_requests(spark, data_dir, "forest")


def score_prompt_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict tokens for each user chat turn from its text length."""
    prompts = inputs.read_conversations(spark, data_dir).where(col("role") == "user")
    model = linear.fit_linear(_build_feed_training_set(spark, data_dir))
    scored = scoring.score_texts(model, prompts, "text")
    return scored.select("conv_id", "turn", "prompt_length", "prediction")


SCORE_PROMPT_TEXTS_SQL = f"""
WITH {FEED_LINE}
SELECT *, {prediction_sql("prompt_length", "0")} AS prediction
FROM (
    SELECT conv_id, turn, coalesce(length(text), 0) AS prompt_length
    FROM conversations WHERE role = 'user'
)
"""


def _build_feed_training_set(
    spark: SparkSession, data_dir: str
) -> features.TrainingSet:
    return features.build_training_set(inputs.feed(spark, data_dir), key="arrival_no")


def _score_requests(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    requests = inputs.read_prediction_requests(spark, data_dir)
    scored = scoring.score_requests(train_feed_model(spark, data_dir, kind), requests)
    return scored.select(
        "request_id", "prompt_length", "model_code", "prediction", "error"
    )
