"""Sessionize the live feed, which has no session ids, by gaps in each user's activity.

A late row can merge two sessions that were already emitted, and Spark's session windows support
that only by re-emitting every session after each micro-batch. Instead, the stream maintains an
aggregate that needs no retractions: each user's activity in tumbling windows (periods) as long
as the gap. All events in a period belong to one session, so sessions are built by merging
adjacent periods.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lag, window

from tokentrail.functions.times import time_diff, from_epoch_ms
from tokentrail.operators.selections import filter_not_null
from tokentrail.sources.keyed import KeyedTable
from tokentrail.streaming.aggregates import usage_totals, window_start, with_event_time
from tokentrail.streaming.job import StreamJob, maintain


def user_sessions(
    feed: DataFrame,
    path: str,
    checkpoint: str,
    gap_minutes: int = 30,
    max_lateness: str | None = None,
) -> StreamJob:
    """Maintain each user's sessions, including open ones.

    An inactivity gap longer than ``gap_minutes`` starts a new session. If ``max_lateness`` is set,
    periods older than the watermark are evicted from state, and their late rows may be dropped.
    """
    if gap_minutes < 1:
        raise ValueError(f"gap_minutes must be at least 1, not {gap_minutes}")
    table = KeyedTable(path, ("user_id", "period"))
    job = maintain(activity_periods(feed, gap_minutes, max_lateness), table, checkpoint)
    return replace(
        job, result=lambda: merge_periods_into_sessions(job.result(), gap_minutes)
    )


def activity_periods(
    feed: DataFrame, gap_minutes: int, max_lateness: str | None
) -> DataFrame:
    """Aggregate first and last event time, event count and tokens per user and ``period``."""
    event_ts = from_epoch_ms("ts")
    return (
        with_event_time(filter_not_null(feed, "user_id"), max_lateness)
        .groupBy("user_id", window("event_time", f"{gap_minutes} minutes"))
        .agg(
            F.min(event_ts).alias("start_ts"),
            F.max(event_ts).alias("end_ts"),
            *usage_totals(),
        )
        .withColumn("period", window_start())
        .drop("window")
    )


def merge_periods_into_sessions(periods: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge adjacent activity periods into sessions.

    Each user has at most one row per period, so the time range bounds the window partition size.
    """
    user_window = Window.partitionBy("user_id").orderBy("period")
    idle_ms = time_diff("MILLISECOND", lag("end_ts").over(user_window), "start_ts")
    return (
        periods.withColumn("starts_session", idle_ms > gap_minutes * 60_000)
        .withColumn("session_no", count_if("starts_session").over(user_window))
        .groupBy("user_id", "session_no")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("events").alias("events"),
            F.sum("tokens").alias("tokens"),
        )
        .drop("session_no")
    )
