"""Approximate reports. Each reads the events once and shuffles only fixed-size sketches."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from tokentrail import schemas
from tokentrail.functions.aggregates import sum_or_zero
from tokentrail.functions.columns import stack_columns
from tokentrail.functions.text import canonical_name
from tokentrail.functions.times import day_of, start_of_month, start_of_week
from tokentrail.operators.selections import filter_not_null, is_event_type

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
_HLL_LOG_REGISTERS = 14

# The relative rank error of a percentile within its group is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


def daily_activity_sketches(events: DataFrame) -> DataFrame:
    """Return each day's exact event count and mergeable HLL sketches of its users and sessions."""

    def build_sketch(name: str) -> Column:
        # HLL sketches skip empty strings, which are valid values here, so hash the values first.
        hashed = when(col(name).isNotNull(), xxhash64(name))
        return hll_sketch_agg(hashed, _HLL_LOG_REGISTERS)

    by_day = filter_not_null(events, "ts").groupBy(day_of("ts").alias("day"))
    return by_day.agg(
        count("*").alias("events"),
        build_sketch("user_email").alias("users"),
        build_sketch("session_id").alias("sessions"),
    )


def active_users_between(
    sketches: DataFrame, start_date: dt.date, end_date: dt.date
) -> DataFrame:
    """Return one row with total events and estimated users and sessions in an inclusive range."""
    return sketches.where(col("day").between(start_date, end_date)).agg(
        *_merged_sketch_estimates()
    )


def active_users_by_period(sketches: DataFrame) -> DataFrame:
    """Count events and estimate users and sessions at ``day``, ``month`` and ``all`` grains."""
    periods = {"day": col("day"), "month": start_of_month("day")}
    stacked = sketches.select(
        "*", stack_columns(periods).alias("grain", "period_start")
    )
    overall = sketches.agg(
        lit("all"), lit(None).cast("date"), *_merged_sketch_estimates()
    )
    return (
        stacked.groupBy("grain", "period_start")
        .agg(*_merged_sketch_estimates())
        .union(overall)
    )


def latency_percentiles(events: DataFrame) -> DataFrame:
    """Compute approximate p50, p90 and p99 durations per week and model or tool."""
    timed_events = filter_not_null(events, "ts", "duration_ms").where(
        is_event_type(schemas.REQUEST_EVENT, schemas.TOOL_RESULT_EVENT)
    )
    subject = when(is_event_type(schemas.REQUEST_EVENT), col("model")).otherwise(
        col("tool_name")
    )
    quantiles = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
    durations = percentile_approx(
        "duration_ms", list(quantiles.values()), _PERCENTILE_ACCURACY
    )
    grouped = timed_events.groupBy(
        start_of_week("ts").alias("week"),
        "event_name",
        canonical_name(subject).alias("subject"),
    )
    return grouped.agg(
        count("*").alias("events"),
        *[durations[index].alias(name) for index, name in enumerate(quantiles)],
    )


def heavy_users(
    events: DataFrame, share: float = 0.015, error: float = 0.002
) -> DataFrame:
    """Find weekly heavy hitters: users estimated to send at least ``share`` of identified events.

    Counts come from a frequent-items sketch and are off by at most ``error`` times the week's
    event count. All users above ``share + error`` are returned, and none below ``share - error``.
    """
    if not 0 < error < share < 1:
        raise ValueError("error and share must satisfy 0 < error < share < 1")
    max_users = math.ceil(1 / (share - error))
    # The sketch's error is at most 3.5 divided by the number of items it tracks.
    max_tracked = max(math.ceil(3.5 / error), max_users)
    top_k = call_function(
        "approx_top_k", col("user_email"), lit(max_users), lit(max_tracked)
    )
    weekly = (
        filter_not_null(events, "user_email", "ts")
        .groupBy(start_of_week("ts").alias("week"))
        .agg(top_k.alias("top"), count("*").alias("week_events"))
    )
    candidates = weekly.select(
        "week", inline("top").alias("user_email", "events"), "week_events"
    )
    return candidates.where(col("events") >= share * col("week_events"))


def _merged_sketch_estimates() -> list[Column]:
    return [
        sum_or_zero("events").alias("events"),
        hll_sketch_estimate(hll_union_agg("users")).alias("users"),
        hll_sketch_estimate(hll_union_agg("sessions")).alias("sessions"),
    ]
