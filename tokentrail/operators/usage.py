"""Summary metrics, rankings and previews of the event table. Duplicate rows are counted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    row_number,
    try_divide,
    try_sum,
    when,
)

from tokentrail import schemas
from tokentrail.functions.aggregates import sum_or_zero
from tokentrail.functions.numbers import finite_or_null, zero_if_null
from tokentrail.operators.selections import (
    filter_not_null,
    filter_identified_events,
    with_model_norm,
)
from tokentrail.sources.tables import list_files_by_date

# Maximum ``limit`` accepted by each query.
MAX_RECENT_EVENTS = 5000
MAX_TOP_USERS = 1000
MAX_PREVIEW_ROWS = 10_000


def order_result(df: DataFrame, *keys: str) -> DataFrame:
    """Sort by the given columns, nulls last. Prefix a name with ``-`` to sort descending."""
    return df.orderBy(*_parse_sort_keys(keys))


def rank_top_n(df: DataFrame, *keys: str, limit: int) -> DataFrame:
    """Return the top rows in :func:`order_result` order, with a 1-based rank in ``place``.

    Each task keeps only its local top ``limit`` rows, which avoids a global sort of the input.
    """
    rank = row_number().over(Window.orderBy(*_parse_sort_keys(keys)))
    return order_result(df, *keys).limit(limit).select(rank.alias("place"), "*")


def usage_metrics(events: DataFrame) -> DataFrame:
    """Return the event count, exact distinct user count and token total (0, 0, null if empty)."""
    return events.agg(
        count("*").alias("events"),
        count_distinct("user_email").alias("users"),
        F.sum("total_tokens").alias("total_tokens"),
    )


def overview(events: DataFrame, employees: DataFrame) -> DataFrame:
    """Return one row with both tables' row counts and output and total tokens, defaulting to 0."""
    combined = events.select(
        lit(1).alias("events"), "output_tokens", "total_tokens"
    ).unionByName(employees.select(lit(1).alias("employees")), allowMissingColumns=True)
    metric_cols = ("events", "employees", "output_tokens", "total_tokens")
    return combined.agg(*[sum_or_zero(name).alias(name) for name in metric_cols])


def event_type_counts(events: DataFrame) -> DataFrame:
    """Count rows per message body, most frequent first."""
    return order_result(events.groupBy("body").count(), "-count", "body")


def total_cost(events: DataFrame) -> DataFrame:
    """Return the count and total cost of model requests across all product prefixes.

    Costs are summed as decimals and rounded to cents, so the result does not depend on summation
    order. Null and non-finite costs count as 0. At 10^22 and above, where a double cannot
    represent cents, the calculation falls back to summing doubles.
    """
    cost = zero_if_null(finite_or_null("cost_usd"))
    decimal_cost = cost.try_cast("decimal(38, 16)")
    rounded_total = when(
        count(decimal_cost) == count("*"),
        F.round(try_sum(decimal_cost), 2).cast("double"),
    )
    return events.where(col("body").endswith(f".{schemas.REQUEST_EVENT}")).agg(
        count("*").alias("requests"),
        coalesce(rounded_total, sum_or_zero(cost)).alias("cost_usd"),
    )


def model_usage(events: DataFrame) -> DataFrame:
    """Count rows per model, most used first, after normalizing spellings and alternative keys."""
    by_model = with_model_norm(events).groupBy(col("model_norm").alias("model"))
    return order_result(by_model.agg(count("*").alias("usage")), "-usage", "model")


def avg_tokens_per_session(events: DataFrame) -> DataFrame:
    """Return the session count, token total and mean per session (0, null, null if no sessions)."""
    totals = filter_not_null(events, "session_id").agg(
        count_distinct("session_id").alias("sessions"),
        F.sum("total_tokens").alias("tokens"),
    )
    return totals.withColumn("avg_tokens", try_divide("tokens", "sessions"))


def user_usage(events: DataFrame) -> DataFrame:
    """Return the event count and token total for each identified user."""
    by_user = filter_identified_events(events).groupBy("user_email")
    return by_user.agg(
        count("*").alias("events"), sum_or_zero("total_tokens").alias("tokens")
    )


def top_users_by_tokens(events: DataFrame, limit: int = 50) -> DataFrame:
    """Return the top users by total tokens, breaking ties by ascending email."""
    _validate_limit(limit, MAX_TOP_USERS)
    return rank_top_n(user_usage(events), "-tokens", "user_email", limit=limit)


def top_users_by_events(events: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top users by event count, breaking ties by ascending email."""
    _validate_limit(limit, MAX_TOP_USERS)
    event_counts = (
        filter_identified_events(events)
        .groupBy("user_email")
        .agg(count("*").alias("events"))
    )
    return rank_top_n(event_counts, "-events", "user_email", limit=limit)


def recent_events(events: DataFrame, limit: int = 100) -> DataFrame:
    """Return the most recent events, breaking ties by ascending id.

    If the table is partitioned by date, only the latest partitions needed are read.
    """
    _validate_limit(limit, MAX_RECENT_EVENTS)
    recent_df = _prune_to_recent_partitions(events, limit).select(
        "id", "ts", "user_email", "event_name", "total_tokens"
    )
    return rank_top_n(recent_df, "-ts", "id", limit=limit)


def preview_events(
    events: DataFrame, limit: int = 100, repeatable: bool = False
) -> DataFrame:
    """Return up to ``limit`` arbitrary rows. ``repeatable`` sorts by id, requiring a full scan."""
    _validate_limit(limit, MAX_PREVIEW_ROWS)
    return (events.orderBy("id") if repeatable else events).limit(limit)


def _prune_to_recent_partitions(events: DataFrame, min_rows: int) -> DataFrame:
    """Try the latest 1, 2, 4... partitions until they hold ``min_rows``; else return all events."""
    dates = sorted(filter(None, list_files_by_date(events, "event_date")), reverse=True)
    for exponent in range(len(dates).bit_length()):
        recent_df = events.where(col("event_date") >= dates[2**exponent - 1])
        if recent_df.limit(min_rows).count() == min_rows:
            return recent_df
    return events


def _parse_sort_keys(keys: tuple[str, ...]) -> list[Column]:
    return [
        desc(key[1:]) if key.startswith("-") else asc_nulls_last(key) for key in keys
    ]


def _validate_limit(limit: int, max_limit: int) -> None:
    if (
        isinstance(limit, bool)
        or not isinstance(limit, int)
        or not 1 <= limit <= max_limit
    ):
        raise ValueError(
            f"limit must be a whole number from 1 to {max_limit}, not {limit!r}"
        )
