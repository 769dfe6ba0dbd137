import itertools
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from tests.compare import assert_same_rows
from tokentrail.operators import ordered
from tokentrail.operators.ordered import Ordering

SCHEMA = "team string, step int, amount bigint"


def brute_force(rows):
    """Yield each row with the expected values of the columns that :func:`scan` adds."""
    sorted_rows = sorted(rows, key=lambda row: (repr(row[0]), row[1]))
    for _, group in itertools.groupby(sorted_rows, key=lambda row: row[0]):
        group = list(group)
        amounts = [row[2] for row in group]
        for index, row in enumerate(group):
            prefix = amounts[: index + 1]
            suffix = amounts[index:]
            windows = [(sum, prefix), (max, prefix), (min, suffix), (sum, amounts)]
            non_null_windows = [
                (agg_fn, [a for a in values if a is not None])
                for agg_fn, values in windows
            ]
            lag_values = [
                amounts[index - offset] if index >= offset else None
                for offset in (1, 2)
            ]
            yield (
                *row,
                *[
                    agg_fn(values) if values else None
                    for agg_fn, values in non_null_windows
                ],
                *lag_values,
            )


def scan(ordering, df):
    amount = col("amount")
    aggregated_df = ordering.running(
        df,
        total=ordered.running_sum(amount),
        most=ordered.running_max(amount),
        least=ordered.reverse_running_min(amount),
        whole=ordered.group_sum(amount),
    )
    return ordering.previous(aggregated_df, "amount", ["last", "before_last"])


def make_skewed_rows(count):
    rng = random.Random(count)
    teams = ["hot"] * 40 + [None] * 30 + [f"team {n}" for n in range(30)]
    steps = rng.sample(range(-count, count), count)
    return [
        (rng.choice(teams), step, rng.choice([None, *range(-5, 50)])) for step in steps
    ]


@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["a", "é", "", None]), st.none() | st.integers(-9, 9)
        ),
        min_size=8,
    )
)
def test_small_slices_match_brute_force(make, tiny_slices, pairs):
    rows = [(team, step, amount) for step, (team, amount) in enumerate(pairs)]
    df = make.frame(SCHEMA, rows)
    assert_same_rows(scan(Ordering.of(df, ["team"], ["step"]), df), brute_force(rows))


def test_skewed_groups_are_split_and_match_brute_force(make, tiny_slices):
    rows = make_skewed_rows(600)
    df = make.frame(SCHEMA, rows)
    ordering = Ordering.of(df, ["team"], ["step"])
    assert ordering.cut_count > 10
    assert_same_rows(scan(ordering, df), brute_force(rows))


def test_reused_boundaries_with_empty_slices_match_brute_force(make, tiny_slices):
    ordering = Ordering.of(
        make.frame(SCHEMA, make_skewed_rows(600)), ["team"], ["step"]
    )
    subset_rows = make_skewed_rows(600)[:25]
    assert_same_rows(
        scan(ordering, make.frame(SCHEMA, subset_rows)), brute_force(subset_rows)
    )


def test_small_groups_are_not_split(make, tiny_slices):
    rows = [(f"team {step % 100}", step, step) for step in range(300)]
    df = make.frame(SCHEMA, rows)
    ordering = Ordering.of(df, ["team"], ["step"])
    assert ordering.cut_count == 0
    assert_same_rows(scan(ordering, df), brute_force(rows))


@pytest.mark.parametrize("size", [0, 1, 900])
def test_row_numbers_are_contiguous_with_many_duplicate_keys(spark, tiny_slices, size):
    key = when(col("id") % 3 == 0, 450).otherwise(col("id"))
    numbered_df = ordered.with_row_number(
        spark.range(size).select(key.alias("key")), [], ["key"], "place"
    )
    expected_keys = sorted(450 if n % 3 == 0 else n for n in range(size))
    assert_same_rows(numbered_df, zip(expected_keys, itertools.count(1)))


def test_slice_boundaries_appear_once_per_scan_in_plan(spark, tiny_slices, setting):
    setting("spark.sql.shuffle.partitions", 500)
    numbered_df = ordered.with_row_number(spark.range(5000), [], ["id"], "place")
    plan = numbered_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("[2500]") == plan.count("Range (") == 2
