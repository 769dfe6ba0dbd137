"""Joins between rows and their group-level aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each row to its group's summary row using null-safe equality on ``keys``.

    Spark broadcasts the summary if it is small enough. Otherwise, adaptive query execution (AQE)
    splits skewed partitions across tasks. That requires both sides to be shuffled for the join,
    which does not happen when a plain equi-join reuses the partitioning of the summary's
    aggregation. The null-safe comparison partitions differently, so skew handling still applies.
    """
    aliases = {key: f"_summary_{key}" for key in keys}
    join_condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(summary.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )
