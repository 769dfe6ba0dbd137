"""Grid search over a forest's tree count and depth, scored by holdout error.

The number of table scans is independent of the grid size: all candidates are trained on the same
training cells and evaluated on one aggregated row per held-out feature pair.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, var_pop, when

from tokentrail.forecast.features import FEATURES, LABEL, TrainingSet
from tokentrail.forecast.forest import (
    ForestForecast,
    fit_forest_from_cells,
    training_cells,
)
from tokentrail.forecast.linear import fit_linear
from tokentrail.forecast.store import Forecast, save_model
from tokentrail.functions.aggregates import has_multiple_values
from tokentrail.sources.scratch import create_literal_df, staged

# Round RMSE to this precision so that floating-point summation order cannot break a tie.
_SIGNIFICANT_DIGITS = 11

_REPORT_SCHEMA = (
    "trees int, max_depth int, train_rows bigint, test_rows bigint, "
    "rmse double, r2 double, linear_r2 double, chosen boolean"
)


def choose_forest(
    training: TrainingSet,
    is_test: Column,
    path: str,
    trees: Sequence[int] = (50, 100),
    max_depth: Sequence[int] = (5, 10, 20),
    max_bins: int = 256,
    seed: int = 42,
    parallel_fits: int = 6,
) -> DataFrame:
    """Run the grid search, save the best forest to ``path``, and return metrics per candidate.

    Rows where ``is_test`` is true are excluded from every fit and used to compute ``rmse``,
    ``r2`` and the linear baseline's ``linear_r2``. The lowest RMSE is marked ``chosen``, with
    ties broken by fewer trees, then lower depth. R-squared is null if the test label is constant.
    If the test set is empty, the metrics are null and all candidates tie.
    """
    param_grid = sorted(set(product(trees, max_depth)))
    if not param_grid:
        raise ValueError("give at least one number of trees and one depth")
    is_test = is_test.eqNullSafe(True)
    train_set = training.where(~is_test)
    test_df = training.rows.where(is_test)
    baseline = fit_linear(train_set)
    variance_expr = when(has_multiple_values(LABEL), var_pop(LABEL))
    test_count, variance = test_df.agg(count("*"), variance_expr).first()

    with training_cells(train_set) as cells, staged(
        _aggregate_by_feature_pair(test_df)
    ) as pair_stats:

        def fit_and_evaluate(
            num_trees: int, depth: int
        ) -> tuple[ForestForecast, float | None]:
            forest = fit_forest_from_cells(
                cells, trees=num_trees, max_depth=depth, max_bins=max_bins, seed=seed
            )
            model = ForestForecast(forest, training.codes)
            return model, _rmse(model, pair_stats)

        with ThreadPoolExecutor(parallel_fits) as pool:
            models, rmses = zip(*pool.map(fit_and_evaluate, *zip(*param_grid)))
        linear_r2 = _r2(_rmse(baseline, pair_stats), variance)

    best_index = rmses.index(min(rmses)) if test_count else 0
    save_model(models[best_index], path)
    report = [
        (
            *params,
            baseline.training.rows,
            test_count,
            rmse,
            _r2(rmse, variance),
            linear_r2,
            i == best_index,
        )
        for i, (params, rmse) in enumerate(zip(param_grid, rmses))
    ]
    return create_literal_df(training.rows.sparkSession, report, _REPORT_SCHEMA)


def _aggregate_by_feature_pair(df: DataFrame) -> DataFrame:
    return df.groupBy(*FEATURES).agg(
        count("*").alias("rows"),
        avg(LABEL).alias("mean"),
        var_pop(LABEL).alias("variance"),
    )


def _rmse(model: Forecast, pair_stats: DataFrame) -> float | None:
    """Compute RMSE from each feature pair's row count, label mean and label variance.

    These statistics are sufficient because all rows of a pair share one prediction.
    """
    squared_error = col("rows") * (
        col("variance") + (col("mean") - col("prediction")) ** 2
    )
    (mse,) = model.predict(pair_stats).agg(F.sum(squared_error) / F.sum("rows")).first()
    return None if mse is None else float(f"{math.sqrt(mse):.{_SIGNIFICANT_DIGITS}g}")


def _r2(rmse: float | None, variance: float | None) -> float | None:
    return 1 - rmse**2 / variance if variance else None
