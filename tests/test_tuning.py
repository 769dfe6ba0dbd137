import math

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.compare import collect_rows
from tokentrail.forecast.features import build_training_set
from tokentrail.forecast.store import load_model
from tokentrail.forecast.tuning import choose_forest


def tune(make, path, label_fn, held_out="arrival_no % 5 = 0"):
    rows = [
        {"prompt_length": n % 8, "model": "m", "total_tokens": label_fn(n)}
        for n in range(400)
    ]
    training_set = build_training_set(make.feed(*rows), "arrival_no")
    report = choose_forest(
        training_set, expr(held_out), str(path), (3, 2), (1, 4), seed=7
    )
    return training_set.rows.where(held_out), report


def test_saves_forest_with_lowest_rmse(spark, make, tmp_path):
    held_out, report = tune(make, tmp_path, lambda n: 10 * (n % 8 - 3) ** 2 + n % 3)
    (best,) = report.where("chosen").collect()
    assert best.rmse == min(row.rmse for row in report.collect())
    assert (best.max_depth, best.train_rows, best.test_rows) == (4, 320, 80)

    model = load_model(spark, str(tmp_path))
    assert model.settings == {
        "trees": best.trees,
        "max_depth": 4,
        "max_bins": 256,
        "seed": 7,
    }
    actual, predicted = np.array(
        collect_rows(model.predict(held_out), "total_tokens", "prediction")
    ).T
    mse = np.mean((actual - predicted) ** 2)
    assert best.rmse == pytest.approx(math.sqrt(mse))
    assert best.r2 == pytest.approx(1 - mse / actual.var())
    assert best.r2 > best.linear_r2


def test_excludes_held_out_rows_from_training_and_picks_smallest_forest_on_tie(
    make, tmp_path
):
    _, report = tune(make, tmp_path, lambda n: 1 if n % 5 else 101)
    assert set(collect_rows(report, "rmse", "r2", "linear_r2")) == {(100, None, None)}
    assert collect_rows(report.where("chosen"), "trees", "max_depth") == [(2, 1)]


def test_metrics_are_null_without_held_out_rows(make, tmp_path):
    _, report = tune(make, tmp_path, lambda n: n, held_out="arrival_no < 0")
    assert set(collect_rows(report, "test_rows", "rmse", "r2")) == {(0, None, None)}
    assert collect_rows(report.where("chosen"), "trees", "max_depth") == [(2, 1)]
