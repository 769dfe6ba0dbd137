"""Aggregate expressions shared by several reports. All support map-side partial aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import regr_intercept, regr_slope, struct, when

from tokentrail.functions.columns import ColumnOrName, to_column
from tokentrail.functions.numbers import zero_if_null


def sum_or_zero(value: ColumnOrName) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return zero_if_null(F.sum(to_column(value)))


def most_frequent(value: ColumnOrName, count: ColumnOrName) -> Column:
    """Return the non-null mode from (value, count) rows, breaking ties by the smallest value."""
    value = to_column(value)
    sort_key = struct(-to_column(count), value.alias("value"))
    return F.min(when(value.isNotNull(), sort_key))["value"]


def has_multiple_values(value: ColumnOrName) -> Column:
    """Return whether there are at least two distinct non-null values."""
    return F.min(to_column(value)) < F.max(to_column(value))


def linear_fit_coefficients(label_col: str, length_col: str) -> list[Column]:
    """Return the least-squares ``intercept`` and ``length_coef``; null unless the lengths vary."""
    return [
        when(
            has_multiple_values(length_col), regr_intercept(label_col, length_col)
        ).alias("intercept"),
        when(has_multiple_values(length_col), regr_slope(label_col, length_col)).alias(
            "length_coef"
        ),
    ]
