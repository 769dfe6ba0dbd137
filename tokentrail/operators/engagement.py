"""Engagement reports: active users, retention and client version adoption.

Each report first reduces events to one row per user and day or week. After that a user has at
most one row per calendar period, regardless of their event volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    lead,
    least,
    lit,
    sequence,
    stack,
    struct,
    when,
)

from tokentrail.functions.aggregates import sum_or_zero
from tokentrail.functions.times import day_of, start_of_week
from tokentrail.operators.selections import filter_not_null


def rolling_active_users(
    events: DataFrame, spans: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count exact distinct users over trailing windows of ``spans`` days.

    Returns a row for every date from the first event to the last. Each active day starts an
    interval that ends when the span elapses or the user is active again. A user's intervals never
    overlap, so the user count is a running sum of start and end deltas, and the cost does not
    grow with the window length.
    """
    user_days = (
        _filter_dated_user_events(events)
        .select("user_email", day_of("ts").alias("day"))
        .distinct()
    )
    next_active_day = lead("day").over(Window.partitionBy("user_email").orderBy("day"))
    gap = least(datediff(next_active_day, "day"), lit(max(spans)))
    intervals = user_days.select("day", gap.alias("gap")).groupBy("day", "gap").count()
    end = date_add("day", least("gap", "span"))
    deltas = intervals.withColumn("span", explode(lit(list(spans)))).select(
        "span", stack(lit(2), "day", "count", end, -col("count")).alias("day", "change")
    )
    output_names = {span: f"users_{span}d" for span in spans}
    daily_deltas = deltas.groupBy("day").agg(
        bool_or(col("change") > 0).alias("visited"),
        *[
            sum_or_zero(when(col("span") == span, col("change"))).alias(name)
            for span, name in output_names.items()
        ],
    )

    # An unpartitioned window is safe here: there is at most one row per calendar date.
    by_day = Window.orderBy("day")
    all_days = by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    last_active_day = F.max(when(col("visited"), col("day"))).over(all_days)
    running_counts = daily_deltas.select(
        "day",
        least(date_sub(lead("day").over(by_day), 1), last_active_day).alias("until"),
        *[F.sum(name).over(by_day).alias(name) for name in output_names.values()],
    )
    offsets = explode(sequence(lit(0), datediff("until", "day")))
    return (
        running_counts.where(col("day") <= col("until"))
        .withColumn("offset", offsets)
        .select(date_add("day", "offset").alias("day"), *output_names.values())
    )


def weekly_retention(events: DataFrame) -> DataFrame:
    """Compute retention by week offset, with users grouped into cohorts by first active week."""
    user_weeks = (
        _filter_dated_user_events(events)
        .select("user_email", start_of_week("ts").alias("week"))
        .distinct()
    )
    first_week = F.min("week").over(Window.partitionBy("user_email"))
    offset = (datediff("week", "cohort_week") / 7).cast("int")
    cohorts = (
        user_weeks.withColumn("cohort_week", first_week)
        .groupBy("cohort_week", offset.alias("week_offset"))
        .agg(count("*").alias("active_users"))
    )
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return cohorts.withColumn("cohort_users", cohort_size).withColumn(
        "retention", col("active_users") / col("cohort_users")
    )


def client_version_adoption(events: DataFrame) -> DataFrame:
    """Count users per week by their latest client version and operating system in that week."""
    client = struct(
        "ts", "id", "service_version", col("resource_os_type").alias("os_type")
    )
    versions = (
        filter_not_null(_filter_dated_user_events(events), "service_version")
        .groupBy(start_of_week("ts").alias("week"), "user_email")
        .agg(F.max(client).alias("latest"))
        .select("week", "latest.service_version", "latest.os_type")
        .groupBy("week", "service_version", "os_type")
        .agg(count("*").alias("users"))
    )
    weekly_users = F.sum("users").over(Window.partitionBy("week"))
    return versions.withColumn("share", col("users") / weekly_users)


def _filter_dated_user_events(events: DataFrame) -> DataFrame:
    return filter_not_null(events, "user_email", "ts")
