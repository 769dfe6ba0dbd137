"""Streaming aggregations over the flattened event feed.

Rows are partially aggregated before the shuffle, so a hot user or model key shuffles one row per
task. Each micro-batch writes only the rows it changed. Without a watermark, state grows with the
number of keys; it is stored in RocksDB unless the session configures another state store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    struct,
    timestamp_millis,
    unix_micros,
    when,
    window,
)

from tokentrail.functions.aggregates import linear_fit_coefficients, sum_or_zero
from tokentrail.functions.text import canonical_name
from tokentrail.functions.times import (
    day_of,
    from_epoch_ms,
    from_epoch_us,
    valid_epoch_ms,
)
from tokentrail.operators.directory import select_standard_columns
from tokentrail.operators.selections import filter_not_null
from tokentrail.operators.workforce import count_directory_entries
from tokentrail.sources.keyed import KeyedTable
from tokentrail.streaming.job import StreamJob, maintain


def hourly_usage(
    feed: DataFrame, path: str, checkpoint: str, max_lateness: str | None = None
) -> StreamJob:
    """Aggregate event counts and token totals by hour and model.

    ``max_lateness`` sets a watermark delay, such as ``"3 days"``. State for older windows is
    evicted and their late rows may be dropped. By default, all late data is included.
    """
    hourly_df = (
        with_event_time(feed, max_lateness)
        .groupBy(window("event_time", "1 hour"), canonical_name("model").alias("model"))
        .agg(*usage_totals())
        .select(window_start().alias("hour_start"), "model", "events", "tokens")
    )
    return maintain(hourly_df, KeyedTable(path, ("hour_start", "model")), checkpoint)


def rate_limit_alerts(
    feed: DataFrame,
    path: str,
    checkpoint: str,
    limit: int = 10,
    minutes: int = 5,
    max_lateness: str | None = None,
) -> StreamJob:
    """Flag users with more than ``limit`` events in a ``minutes``-long window sliding every minute.

    Counts only increase, so alerts can be updated but are never retracted. See
    :func:`hourly_usage` for ``max_lateness``.
    """
    if limit < 0 or minutes < 1:
        raise ValueError("limit must be at least 0 and minutes at least 1")
    alerts_df = (
        with_event_time(filter_not_null(feed, "user_id"), max_lateness)
        .groupBy("user_id", window("event_time", f"{minutes} minutes", "1 minute"))
        .agg(*usage_totals())
        .where(col("events") > limit)
        .select("user_id", window_start().alias("window_start"), "events", "tokens")
    )
    return maintain(
        alerts_df, KeyedTable(path, ("user_id", "window_start")), checkpoint
    )


def user_totals(feed: DataFrame, path: str, checkpoint: str) -> StreamJob:
    """Track each user's usage totals, first and last event times, and most recent model."""
    event_time = from_epoch_ms("ts")
    latest_event = F.max(
        when(event_time.isNotNull(), struct("ts", "arrival_no", "model"))
    )
    user_totals_df = (
        filter_not_null(feed, "user_id")
        .groupBy("user_id")
        .agg(
            *usage_totals(),
            F.min(event_time).alias("first_ts"),
            F.max(event_time).alias("last_ts"),
            latest_event["model"].alias("last_model"),
        )
    )
    return maintain(user_totals_df, KeyedTable(path, ("user_id",)), checkpoint)


def tokens_by_level(
    feed: DataFrame, employees: DataFrame, path: str, checkpoint: str
) -> StreamJob:
    """Aggregate events and tokens by day and seniority level, once per matching employee row.

    Each micro-batch is pre-aggregated by user and day before the join to avoid skew. Joining the
    raw stream to a large employee table would shuffle all of a heavy user's rows to one task.
    """
    table = KeyedTable(path, ("day", "level"))
    levels_df = count_directory_entries(
        select_standard_columns(employees), "email", "level"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_usage_df = batch_df.groupBy(
            col("user_id").alias("user_email"), day_of(from_epoch_ms("ts")).alias("day")
        ).agg(*usage_totals())
        weighted_sums = [
            F.sum(col(name) * col("listings")).alias(name)
            for name in ("events", "tokens")
        ]
        table.add(
            daily_usage_df.join(levels_df, "user_email")
            .groupBy(*table.keys)
            .agg(*weighted_sums),
            batch_id,
        )

    return maintain(feed, table, checkpoint, process_batch)


def online_regression(feed: DataFrame, path: str, checkpoint: str) -> StreamJob:
    """Incrementally fit a least-squares regression of tokens on prompt length for each model.

    The state holds running moments per model, so the result equals a batch fit on all rows so far.
    """
    coefficients_df = (
        filter_not_null(feed, "prompt_length", "total_tokens")
        .groupBy(canonical_name("model").alias("model"))
        .agg(
            count("*").alias("training_rows"),
            *linear_fit_coefficients("total_tokens", "prompt_length"),
        )
    )
    return maintain(coefficients_df, KeyedTable(path, ("model",)), checkpoint)


def usage_totals() -> list[Column]:
    """Return the aggregate expressions for ``events`` and ``tokens``."""
    return [count("*").alias("events"), sum_or_zero("total_tokens").alias("tokens")]


def with_event_time(feed: DataFrame, max_lateness: str | None) -> DataFrame:
    """Add ``event_time``, drop rows without one, and watermark it if ``max_lateness`` is set."""
    # Watermarks require TIMESTAMP, not TIMESTAMP_NTZ; windows on it ignore the session time zone.
    timestamped_df = feed.withColumn(
        "event_time", timestamp_millis(valid_epoch_ms("ts"))
    )
    timestamped_df = filter_not_null(timestamped_df, "event_time")
    return (
        timestamped_df
        if max_lateness is None
        else timestamped_df.withWatermark("event_time", max_lateness)
    )


def window_start() -> Column:
    """Return the start of the grouping ``window`` as a timezone-naive UTC timestamp."""
    return from_epoch_us(unix_micros("window.start"))
