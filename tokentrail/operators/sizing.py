"""Estimate how many partitions are needed to sort full event rows in memory.

With its map columns, an event takes about 2 KB in a sort, many times its size in a file or shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

# Spark config key: the target number of full event rows per sort task.
SORT_ROWS_SETTING = "spark.tokentrail.sortRows"
DEFAULT_SORT_ROWS = 50_000

# With more partitions Spark also sorts on the map side, which would only move the spill there.
_MAX_PARTITIONS = 200


def estimate_sort_partitions(events: DataFrame) -> int | None:
    """Count the events and return a sort partition count, or None if the session's is enough."""
    conf = events.sparkSession.conf
    rows_per_task = int(conf.get(SORT_ROWS_SETTING, str(DEFAULT_SORT_ROWS)))
    num_partitions = min(math.ceil(events.count() / rows_per_task), _MAX_PARTITIONS)
    return (
        num_partitions
        if num_partitions > int(conf.get("spark.sql.shuffle.partitions"))
        else None
    )
