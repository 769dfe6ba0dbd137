"""Running aggregates, lag values and row numbers that scale to skewed groups.

A window sends each group to one task, so a very large session, or a global ordering, would be
sorted on a single core. An :class:`Ordering` avoids that:

1. Sample the sort keys to find large groups and the boundaries that split them into slices.
2. Evaluate the window per slice.
3. Aggregate each slice of a large group to one summary row, and use those rows to carry state
   over from the preceding or following slices.

Sampling only affects load balancing; results are exact for any choice of boundaries. When no
group is large there are no boundaries, and a plain window is used.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    reverse,
    row_number,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType

from tokentrail.operators.joins import join_summary
from tokentrail.sources.scratch import materialize

# MAX_SLICES bounds the data that is collected (the sample) or broadcast (one row per slice).
MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 16
MIN_SAMPLES = 1000

# Slices are hash-partitioned, so using several per shuffle partition balances the load.
SLICES_PER_PARTITION = 3

# Spark config key: the row count below which a slice is not worth splitting further.
MIN_SLICE_ROWS_SETTING = "spark.tokentrail.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 1000

_SLICE_COLUMN = "_slice"
_IN_SPLIT_GROUP_COLUMN = "_in_cut_group"
_TIE_BREAK_COLUMN = "_tie_break"
_KEY_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate of ``value`` over a window frame, with a function to merge partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    scope: Literal["so_far", "from_here", "group"]


def running_sum(value: Column) -> WindowAggregate:
    """Build a sum from the start of the group through the current row."""
    return WindowAggregate(value, F.sum, lambda a, b: coalesce(a + b, a, b), "so_far")


def running_max(value: Column) -> WindowAggregate:
    """Build a maximum from the start of the group through the current row."""
    return WindowAggregate(value, F.max, greatest, "so_far")


def reverse_running_min(value: Column) -> WindowAggregate:
    """Build a minimum from the current row through the end of the group."""
    return WindowAggregate(value, F.min, least, "from_here")


def group_sum(value: Column) -> WindowAggregate:
    """Build a sum over all rows in the group."""
    return WindowAggregate(value, F.sum, coalesce, "group")


@dataclass(frozen=True)
class Ordering:
    """A window partitioned by ``within`` and sorted on ``by``, ascending with nulls first.

    If ``partitions`` is set, :meth:`running` repartitions the groups into that many partitions.
    """

    within: tuple[str, ...]
    by: tuple[str, ...]
    cuts: Column | None = None
    cut_count: int = 0
    heavy_ties: bool = False
    partitions: int | None = None

    @classmethod
    def of(cls, df: DataFrame, within: Sequence[str], by: Sequence[str]) -> Ordering:
        """Choose the slice boundaries. This scans the key columns twice, without a shuffle.

        The ordering can be applied to any DataFrame with these columns, so build it before
        steps that are expensive to recompute, such as deduplication.
        """
        within, by = tuple(within), tuple(by)
        keys = df.select(*within, *by)
        row_count = keys.count()
        slice_count = _get_slice_count(keys, row_count)
        if slice_count < 2:
            return cls(within, by)
        sample = _sample_sorted_keys(
            keys, max(MIN_SAMPLES, slice_count * SAMPLES_PER_SLICE), row_count
        )
        step = max(1, math.ceil(len(sample) / slice_count))
        groups = [
            json.dumps([key.get(name) for name in within])
            for key in map(json.loads, sample)
        ]
        group_sizes = Counter(groups)
        bounds = [
            sample[i]
            for i in range(step, len(sample), step)
            if group_sizes[groups[i]] > step
        ]
        if not bounds:
            return cls(within, by)
        bounds_col = from_json(
            lit(f"[{','.join(bounds)}]"), ArrayType(keys.schema), _KEY_JSON_OPTIONS
        )
        return cls(
            within, by, bounds_col, len(bounds), max(Counter(sample).values()) > step
        )

    def distinct(self, df: DataFrame) -> DataFrame:
        """Deduplicate rows, assuming that rows with the same keys match in every column.

        If no group is large, no set of duplicates is large either. Duplicates are then dropped
        as adjacent rows in the sort that a window needs anyway, which saves a shuffle.
        """
        if self.cuts is not None:
            return df.distinct()
        key = struct(*self.by)
        window = Window.partitionBy(*self.within).orderBy(*self.by)
        is_duplicate = key.eqNullSafe(lag(key).over(window))
        return (
            df.withColumn("_is_copy", is_duplicate)
            .where("NOT _is_copy")
            .drop("_is_copy")
        )

    def running(self, df: DataFrame, **folds: WindowAggregate) -> DataFrame:
        """Add one column for each window aggregate in ``folds``."""
        if self.cuts is None:
            return self._deal(df, self.within).withColumns(
                self._fold_within(self.within, folds)
            )
        sliced = self._with_slice(df)
        slice_key = (*self.within, _SLICE_COLUMN)
        summaries = (
            sliced.where(_IN_SPLIT_GROUP_COLUMN)
            .groupBy(*slice_key)
            .agg(*[agg.aggregate(agg.value).alias(name) for name, agg in folds.items()])
        )
        carry_cols = {
            f"_carried_{name}": agg.aggregate(col(name)).over(
                _build_window_spec(self.within, [_SLICE_COLUMN], agg.scope, last_row=-1)
            )
            for name, agg in folds.items()
        }
        carry_over = summaries.withColumns(carry_cols).select(*slice_key, *carry_cols)
        if not self.within:
            # Assigning slices round-robin balances the tasks, which hash partitioning would not.
            sliced = sliced.repartitionById(
                min(self.cut_count + 1, _get_shuffle_partitions(df)), _SLICE_COLUMN
            )
        partials = self._deal(sliced, slice_key).withColumns(
            self._fold_within(slice_key, folds)
        )
        merged_cols = {
            name: agg.combine(col(f"_carried_{name}"), col(name))
            for name, agg in folds.items()
        }
        joined = join_summary(partials, broadcast(carry_over), slice_key, "left")
        return joined.withColumns(merged_cols).drop(
            _SLICE_COLUMN, _IN_SPLIT_GROUP_COLUMN, *carry_cols
        )

    def previous(self, df: DataFrame, column: str, names: Sequence[str]) -> DataFrame:
        """Add ``column`` lagged by one row, two rows and so on, as the columns in ``names``."""
        offsets = dict(zip(names, range(1, len(names) + 1), strict=True))
        if self.cuts is None:
            window = Window.partitionBy(*self.within).orderBy(*self.by)
            return df.withColumns(
                {
                    name: lag(column, offset).over(window)
                    for name, offset in offsets.items()
                }
            )

        slice_key = (*self.within, _SLICE_COLUMN)
        window = Window.partitionBy(*slice_key).orderBy(*self.by)
        lags = {
            name: lag(column, offset).over(window) for name, offset in offsets.items()
        }
        lags["_row"] = row_number().over(window)
        sliced = self._with_slice(df)
        newest_first = F.slice(array(column, *names[:-1]), 1, col("_row"))
        tails = (
            sliced.where(_IN_SPLIT_GROUP_COLUMN)
            .withColumns(
                lags | {"_is_last": lead(col(_SLICE_COLUMN)).over(window).isNull()}
            )
            .where("_is_last")
            .select(*slice_key, reverse(newest_first).alias("_tail"))
        )
        lookback_window = (
            Window.partitionBy(*self.within)
            .orderBy(_SLICE_COLUMN)
            .rowsBetween(-len(names), -1)
        )
        carry_over = tails.withColumn(
            "_tail", flatten(collect_list("_tail").over(lookback_window))
        )
        filled_lags = {
            name: when(col("_row") > offset, col(name)).otherwise(
                try_element_at("_tail", col("_row") - 1 - offset)
            )
            for name, offset in offsets.items()
        }
        joined = join_summary(
            sliced.withColumns(lags), broadcast(carry_over), slice_key, "left"
        )
        return joined.withColumns(filled_lags).drop(
            _SLICE_COLUMN, _IN_SPLIT_GROUP_COLUMN, "_row", "_tail"
        )

    def _deal(self, df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        return (
            df.repartition(self.partitions, *partition_cols)
            if self.partitions and self.within
            else df
        )

    def _fold_within(
        self, partition_cols: Sequence[str], folds: dict[str, WindowAggregate]
    ) -> dict[str, Column]:
        return {
            name: agg.aggregate(agg.value).over(
                _build_window_spec(partition_cols, self.by, agg.scope, last_row=0)
            )
            for name, agg in folds.items()
        }

    def _with_slice(self, df: DataFrame) -> DataFrame:
        """Add each row's slice index, and flag whether either slice boundary is in its group.

        The index is the number of boundaries at or below the row's key, found by binary search.
        The boundaries can take up megabytes, so they are bound to a lambda variable and appear
        only once in the query plan.
        """
        steps = lit(
            [2**power for power in reversed(range(self.cut_count.bit_length()))]
        )

        def find_slice(bounds: Column) -> Column:
            def advance_index(index: Column, step: Column) -> Column:
                can_advance = get(bounds, index + step - 1) <= col("_key")
                return when(can_advance, index + step).otherwise(index)

            def build_slice_struct(index: Column) -> Column:
                is_split = self._in_group(get(bounds, index - 1)) | self._in_group(
                    get(bounds, index)
                )
                return struct(
                    index.alias(_SLICE_COLUMN), is_split.alias(_IN_SPLIT_GROUP_COLUMN)
                )

            return F.aggregate(steps, lit(0), advance_index, build_slice_struct)

        keyed = df.withColumn("_key", struct(*self.within, *self.by))
        return keyed.select("*", inline(transform(array(self.cuts), find_slice))).drop(
            "_key"
        )

    def _in_group(self, boundary: Column) -> Column:
        if not self.within:
            return lit(True)
        group_key = struct(*[boundary[name].alias(name) for name in self.within])
        return boundary.isNotNull() & (group_key == struct(*self.within))


def with_row_number(
    df: DataFrame,
    within: Sequence[str],
    by: Sequence[str],
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add consecutive 1-based row numbers per group. Rows tied on ``by`` get adjacent numbers.

    ``partitions`` is the number of sort partitions; it defaults to the Spark session's setting.
    """
    ordering = Ordering.of(df, within, by)
    if ordering.heavy_ties:
        # Materialize the nondeterministic tie-breaker so that a retried task sees the same values.
        df = materialize(
            df.withColumn(_TIE_BREAK_COLUMN, monotonically_increasing_id())
        )
        ordering = Ordering.of(df, within, [*by, _TIE_BREAK_COLUMN])
    ordering = replace(ordering, partitions=partitions)
    return ordering.running(df, **{name: running_sum(lit(1))}).drop(_TIE_BREAK_COLUMN)


def _build_window_spec(
    partition_cols: Sequence[str], by: Sequence[str], scope: str, last_row: int
) -> WindowSpec:
    # Spark evaluates a growing frame incrementally but rescans a shrinking one, so the
    # "from_here" scope is expressed as "so_far" in descending order.
    direction = desc if scope == "from_here" else asc
    window = Window.partitionBy(*partition_cols).orderBy(*map(direction, by))
    frame_end = Window.unboundedFollowing if scope == "group" else last_row
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _get_slice_count(keys: DataFrame, row_count: int) -> int:
    min_rows = int(
        keys.sparkSession.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))
    )
    return min(
        row_count // min_rows,
        _get_shuffle_partitions(keys) * SLICES_PER_PARTITION,
        MAX_SLICES,
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _sample_sorted_keys(keys: DataFrame, size: int, row_count: int) -> list[str]:
    """Sample about ``size`` keys (at most twice that) as JSON strings in Spark's sort order."""
    sample = (
        keys.sample(min(1.0, size / row_count), seed=0)
        .orderBy(*keys.columns)
        .limit(2 * size)
    )
    return [
        row[0]
        for row in sample.select(to_json(struct("*"), _KEY_JSON_OPTIONS)).collect()
    ]
