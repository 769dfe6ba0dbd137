"""Deterministic partitioning that makes seeded algorithms reproducible."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

ROWS_PER_PARTITION = 250_000
MIN_PARTITIONS = 4


def repartition_deterministically(
    df: DataFrame,
    keys: Sequence[str],
    row_count: int,
    min_partitions: int = MIN_PARTITIONS,
) -> DataFrame:
    """Repartition and sort so that partitioning and row order depend only on the unique ``keys``.

    Spark ML estimators draw random numbers by row position, so a seed reproduces a model across
    runs and clusters only if the partitioning and row order are identical.
    """
    num_partitions = max(min_partitions, math.ceil(row_count / ROWS_PER_PARTITION))
    return df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
