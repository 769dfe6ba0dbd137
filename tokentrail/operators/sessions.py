"""Aggregates for coding sessions and their turns, computed from deduplicated events.

Within a session, events are ordered by ``ts`` and then ``id``. A turn is a prompt and all events
that follow it before the next prompt. Sessions can be any length because window operations use
:class:`~tokentrail.operators.ordered.Ordering`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from tokentrail import schemas
from tokentrail.functions.aggregates import most_frequent, sum_or_zero
from tokentrail.functions.columns import ColumnOrName
from tokentrail.functions.numbers import finite_or_null
from tokentrail.operators.ordered import Ordering, running_sum
from tokentrail.operators.selections import (
    filter_not_null,
    is_event_type,
    deduplicate_events,
)


def prepare_session_events(
    events: DataFrame, *columns: ColumnOrName
) -> tuple[DataFrame, Ordering]:
    """Return deduplicated events with a session and timestamp, and their per-session ordering."""
    valid_events = filter_not_null(events, "session_id", "ts")
    ordering = Ordering.of(valid_events, within=["session_id"], by=["ts", "id"])
    return (
        ordering.distinct(valid_events.select("session_id", "ts", "id", *columns)),
        ordering,
    )


def session_summary(events: DataFrame) -> DataFrame:
    """Return each session's most frequent user, time range, event counts, tokens and cost."""
    event_types = {
        "prompts": schemas.PROMPT_EVENT,
        "requests": schemas.REQUEST_EVENT,
        "errors": schemas.ERROR_EVENT,
        "tool_calls": schemas.TOOL_DECISION_EVENT,
    }
    deduplicated = deduplicate_events(
        filter_not_null(events, "session_id"),
        "session_id",
        "user_email",
        "ts",
        "event_name",
        "total_tokens",
        finite_or_null("cost_usd").alias("cost_usd"),
    )
    per_user = deduplicated.groupBy("session_id", "user_email").agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        count("*").alias("events"),
        *[
            count_if(is_event_type(event_type)).alias(name)
            for name, event_type in event_types.items()
        ],
        F.sum("total_tokens").alias("tokens"),
        sum_or_zero("cost_usd").alias("cost_usd"),
    )
    return per_user.groupBy("session_id").agg(
        most_frequent("user_email", "events").alias("user_email"),
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        *[
            F.sum(name).alias(name)
            for name in ("events", *event_types, "tokens", "cost_usd")
        ],
    )


def prompt_turn_usage(events: DataFrame) -> DataFrame:
    """Aggregate the requests, tool calls, tokens and cost attributed to each turn's prompt."""
    deduplicated, ordering = prepare_session_events(
        events,
        "event_name",
        "prompt_length",
        "total_tokens",
        finite_or_null("cost_usd").alias("cost_usd"),
    )
    is_prompt = is_event_type(schemas.PROMPT_EVENT)
    numbered = ordering.running(deduplicated, turn_no=running_sum(when(is_prompt, 1)))
    turns = (
        filter_not_null(numbered, "turn_no")
        .groupBy("session_id", "turn_no")
        .agg(
            F.max(when(is_prompt, col("id"))).alias("prompt_id"),
            F.min("ts").alias("ts"),
            F.max(when(is_prompt, col("prompt_length"))).alias("prompt_length"),
            count_if(is_event_type(schemas.REQUEST_EVENT)).alias("requests"),
            count_if(is_event_type(schemas.TOOL_DECISION_EVENT)).alias("tool_calls"),
            F.sum("total_tokens").alias("tokens"),
            sum_or_zero("cost_usd").alias("cost_usd"),
        )
    )
    return turns.select(
        "prompt_id",
        "session_id",
        col("turn_no").cast("int"),
        "ts",
        "prompt_length",
        "requests",
        "tool_calls",
        "tokens",
        "cost_usd",
    )
