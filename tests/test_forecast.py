import math
import random
from collections import defaultdict
from dataclasses import astuple, replace

import numpy as np
import pytest

from tests.compare import assert_same_rows, collect_rows
from tokentrail.forecast import evaluation, features, linear, scoring, store
from tokentrail.forecast.forest import fit_forest
from tokentrail.plans import forecasts, inputs

TRAINING_SCHEMA = "id string, prompt_length bigint, model string, total_tokens bigint"


def r_squared(actual, predicted):
    actual = np.asarray(actual, dtype=float)
    return 1 - ((actual - predicted) ** 2).sum() / ((actual - actual.mean()) ** 2).sum()


@pytest.fixture(scope="module")
def exact_rows(make):
    """Build rows where tokens = 7 + 3 * length + 25 * code, with some null lengths and models."""
    rng = random.Random(2)
    codes = {None: -1, "a": 0, "b": 1, "c": 2}
    pairs = [
        (rng.choice([None, *range(20, 120)]), rng.choice(list(codes)))
        for _ in range(1500)
    ]
    rows = [
        (str(n), x, m, 7 + 3 * (x or 0) + 25 * codes[m])
        for n, (x, m) in enumerate(pairs)
    ]
    return make.frame(
        TRAINING_SCHEMA, rows + [("unlabelled", 5, "never trained on", None)]
    )


@pytest.fixture(scope="module")
def line(exact_rows):
    return linear.fit_linear(features.build_training_set(exact_rows))


@pytest.mark.parametrize("most_listed", [100, 2])
def test_model_codes_follow_code_point_order_at_any_cardinality(
    make, monkeypatch, tiny_slices, most_listed
):
    monkeypatch.setattr(features, "MAX_LISTED_MODELS", most_listed)
    codes = {"b": 4, "a": 3, None: -1, "": 0, " a": 1, "B": 2, "\U0001f600": 6, "ａ": 5}
    events_df = make.frame(
        TRAINING_SCHEMA, [("id", None, model, 1) for model in codes] * 2
    )
    encoded_df = features.build_training_set(events_df).rows.select(
        "model", "model_code", "prompt_length"
    )
    assert_same_rows(encoded_df, [(*pair, 0) for pair in codes.items()] * 2)


def test_training_set_applies_limit_and_derives_prompt_length(make):
    rows = [("b", "é\U0001f600 ", "m", 1), ("a", None, "m", 1), ("c", "x", "a", 1)]
    events_df = make.frame(
        "id string, prompt string, model string, total_tokens bigint", rows
    )
    limited_df = features.build_training_set(events_df, limit=2).rows
    assert_same_rows(
        limited_df.select("id", "prompt_length", "model_code"),
        [("a", 0, 0), ("b", 3, 0)],
    )


def test_linear_model_recovers_exact_coefficients(line):
    assert astuple(line.line) == pytest.approx((7, 3, 25))
    assert (line.training.rows, line.training.r2) == (1500, pytest.approx(1))


@pytest.mark.parametrize("intercept", [True, False])
@pytest.mark.parametrize(
    "rows",
    [
        [(1, "a", 5), (2, "a", 9), (4, "a", 10)],
        [(0, "a", 1), (10, "b", 4), (20, "c", 5), (20, "c", 9)],
        [(2**40, "a", 3), (1, "b", 50), (2, "c", 90), (3, "a", 8)],
        [(3, "a", 4)],
    ],
    ids=["one model", "dependent features", "huge length", "one row"],
)
def test_ill_conditioned_fits_match_numpy_lstsq(make, rows, intercept):
    training_set = features.build_training_set(
        make.frame(TRAINING_SCHEMA, [("id", *row) for row in rows])
    )
    fitted = linear.fit_linear(training_set, intercept)
    design_matrix = np.array(
        [(intercept, x, "abc".index(model)) for x, model, _ in rows], dtype=float
    )
    scaled_matrix = design_matrix / np.maximum(np.abs(design_matrix).max(axis=0), 1)
    labels = np.array([y for *_, y in rows], dtype=float)
    expected = scaled_matrix @ np.linalg.lstsq(scaled_matrix, labels)[0]
    assert design_matrix @ astuple(fitted.line) == pytest.approx(expected, abs=1e-6)
    assert (fitted.training.r2 is None) == (len(rows) == 1)


@pytest.mark.parametrize("kind", list(store.TRAINERS))
def test_training_without_labelled_rows_raises(make, tmp_path, kind):
    with pytest.raises(ValueError, match="no labelled rows"):
        store.train_model(
            make.frame(TRAINING_SCHEMA, [("a", 1, "m", None)]), str(tmp_path), kind
        )


def test_requests_are_validated_and_resolved(make, line):
    cases = {
        (" +10 ", "b", None): (10, 1, 62.0, None),
        ("10", "unknown", 40): (10, 40, 1037.0, None),
        ("-1", None, None): (-1, 0, 4.0, None),
        (None, "unknown", None): (None, None, None, "missing_length"),
        ("1.5", "unknown", None): (None, None, None, "bad_length"),
        (str(2**63), "a", None): (None, None, None, "bad_length"),
        ("10", "B", None): (None, None, None, "unknown_model"),
        ("10", "never trained on", None): (None, None, None, "unknown_model"),
    }
    schema = "n int, prompt_length string, model string, model_code bigint"
    requests_df = make.frame(schema, [(n, *request) for n, request in enumerate(cases)])
    assert_same_rows(
        scoring.score_requests(line, requests_df).select(
            "n", *features.FEATURES, "prediction", "error"
        ),
        [(n, *result) for n, result in enumerate(cases.values())],
    )


def test_rejects_overflowing_prediction(make, line):
    overflow_model = replace(line, line=linear.LinearCoefficients(0, 1e308, 0))
    scored_df = scoring.score_requests(
        overflow_model, make.frame("prompt_length int", [(10,)])
    )
    assert collect_rows(scored_df, "prediction", "error") == [
        (None, "non_finite_prediction")
    ]


def test_explicit_prompt_length_takes_precedence_over_text(make, line):
    prompts_df = make.frame("prompt string, prompt_length int", [("abc", 100)])
    assert scoring.score_texts(line, prompts_df).first().prediction == pytest.approx(
        307
    )
    text_only_df = prompts_df.select("prompt")
    assert scoring.score_texts(line, text_only_df).first().prediction == pytest.approx(
        16
    )


def test_save_overwrites_model_and_preserves_predictions(
    spark, exact_rows, line, tmp_path
):
    path = str(tmp_path / "model")
    with pytest.raises(FileNotFoundError):
        store.load_model(spark, path)

    for model in (line, fit_forest(features.build_training_set(exact_rows), trees=5)):
        store.save_model(model, path)
        reloaded_scores_df = scoring.score_events(
            store.load_model(spark, path), exact_rows
        )
        assert_same_rows(
            reloaded_scores_df, collect_rows(scoring.score_events(model, exact_rows))
        )
        assert collect_rows(reloaded_scores_df.where("prediction IS NULL"), "id") == [
            ("unlabelled",)
        ]


def test_seeded_forest_is_independent_of_partitioning(exact_rows, setting):
    def fit_and_predict(events_df):
        training_set = features.build_training_set(events_df)
        return collect_rows(
            fit_forest(training_set, trees=3).predict(training_set.rows)
        )

    expected = fit_and_predict(exact_rows)
    setting("spark.sql.shuffle.partitions", 3)
    assert_same_rows(fit_and_predict(exact_rows.repartition(5)), expected)


def test_split_counts_duplicates_and_handles_test_share_bounds(make):
    events_df = make.frame("id string", [("",), ("é",), *[("copied",)] * 50])
    for test_share, split_name in ((0, "train"), (1, "test")):
        split_df = features.train_test_split(events_df, test_share)
        assert_same_rows(
            split_df,
            [("", 1, split_name), ("é", 1, split_name), ("copied", 50, split_name)],
        )
    with pytest.raises(ValueError, match="test_share"):
        features.train_test_split(events_df, 20)


def test_forest_learns_known_function_despite_skewed_features(make, exact_rows):
    hot_key_df = make.frame(
        TRAINING_SCHEMA, [(f"hot {n}", None, None, -18) for n in range(750)]
    )
    training_set = features.build_training_set(exact_rows.union(hot_key_df))
    results = evaluation.evaluate_forest_holdout(training_set, trees=10).toPandas()
    holdout = results[results.is_test]
    assert len(results) == 2250
    assert r_squared(holdout.actual, holdout.prediction) > 0.99
    assert list(results[results.actual == -18].prediction.unique()) == pytest.approx(
        [-18]
    )


def test_cross_validation_assigns_string_keys_to_folds_by_hash(exact_rows):
    folds = linear.cross_validate_linear(
        features.build_training_set(exact_rows), folds=3
    ).collect()
    assert [fold.fold for fold in folds] == [0, 1, 2]
    assert all(fold.train_rows + fold.test_rows == 1500 for fold in folds)
    assert [fold.r2 for fold in folds] == pytest.approx([1, 1, 1])


def test_split_is_proportional_deterministic_and_groups_duplicates(spark, small_dir):
    events_df = inputs.events(spark, small_dir)
    split_rows = forecasts.train_test_split(spark, small_dir).collect()
    assert_same_rows(
        [row[:2] for row in split_rows], collect_rows(events_df.groupBy("id").count())
    )
    test_share = sum(row.split == "test" for row in split_rows) / len(split_rows)
    assert abs(test_share - 0.2) <= 2 / math.sqrt(len(split_rows))
    assert_same_rows(features.train_test_split(events_df.repartition(5)), split_rows)
    assert set(features.train_test_split(events_df, seed=1).collect()) != set(
        split_rows
    )


def test_forest_holdout_r2_is_comparable_to_linear_baseline(spark, small_dir):
    results = forecasts.forest_holdout_evaluation(spark, small_dir).toPandas()
    train = results[~results.is_test]
    test = results[results.is_test]
    assert abs(len(test) / len(results) - 0.2) <= 2 / math.sqrt(len(results))
    assert list(results.r2.unique()) == pytest.approx(
        [r_squared(test.actual, test.prediction)]
    )
    assert list(results.axis_max.unique()) == [
        max(test.actual.max(), test.prediction.max())
    ]

    def build_design_matrix(split):
        return np.column_stack(
            [np.ones(len(split)), split.prompt_length, split.model_code]
        )

    coefficients = np.linalg.lstsq(build_design_matrix(train), train.actual)[0]
    assert (
        results.r2[0]
        >= r_squared(test.actual, build_design_matrix(test) @ coefficients) - 0.1
    )


def test_forest_r2_on_stored_events_is_comparable_to_per_model_mean_baseline(
    spark, small_dir
):
    predictions = forecasts.train_forecast_forest(spark, small_dir).toPandas()
    rows = features.build_training_set(inputs.events(spark, small_dir)).rows.toPandas()
    rows = rows.merge(
        predictions, how="left", on=list(features.FEATURES), validate="many_to_one"
    )
    labels = rows.total_tokens
    labels_by_features = rows.groupby(list(features.FEATURES)).total_tokens

    assert (labels_by_features.transform("size") == rows.events).all()
    assert np.allclose(labels_by_features.transform("mean"), rows.mean_tokens)
    assert rows.prediction.between(labels.min(), labels.max()).all()
    per_model_means = labels.groupby(rows.model_code).transform("mean")
    assert r_squared(labels, rows.prediction) >= 0.7 * r_squared(
        labels, per_model_means
    )


def test_forest_predictions_correlate_with_training_means(spark, small_dir):
    labels = defaultdict(list)
    for row in features.build_training_set(
        inputs.feed(spark, small_dir), "arrival_no"
    ).rows.collect():
        labels[row.prompt_length, row.model_code].append(row.total_tokens)
    forest_rows = forecasts.score_requests_forest(spark, small_dir).collect()

    validated_df = forecasts.score_requests_linear(spark, small_dir).drop("prediction")
    assert_same_rows(validated_df, [(*row[:3], row.error) for row in forest_rows])
    assert all(
        (row.prediction is None) == (row.error is not None) for row in forest_rows
    )
    prediction_mean_pairs = [
        (row.prediction, np.mean(labels[row[1:3]]))
        for row in forest_rows
        if row[1:3] in labels
    ]
    assert np.corrcoef(*zip(*prediction_mean_pairs))[0, 1] >= 0.7


def test_r_squared_is_undefined_for_constant_labels(make):
    predictions_df = make.frame(
        "actual bigint, prediction double", [(2, 1.0), (2, 3.5)]
    )
    assert evaluation.evaluate(predictions_df) == evaluation.Evaluation(None, 3.5)
