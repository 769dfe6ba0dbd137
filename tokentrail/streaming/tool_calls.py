"""Detect accepted tool calls with no matching result in the event stream.

A result matches a call with the same session and tool if its event time is within the timeout
after the call, regardless of arrival order. Joining calls to results would produce every pair in
a busy session. Instead, events are bucketed into tumbling windows (periods) as long as the
timeout, and each period tracks two timestamps: its last result and the next period's first result.
A call is answered exactly when the former is not before it or the latter is within the timeout.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    inline,
    lit,
    size,
    struct,
    timestamp_add,
    when,
)

from tokentrail import schemas
from tokentrail.functions.times import floor_time
from tokentrail.operators.selections import filter_not_null, is_event_type
from tokentrail.sources.keyed import KeyedTable
from tokentrail.streaming.job import StreamJob, maintain

_PERIOD_KEY = ("period", "session_id", "tool_name")
_CALL_COLUMNS = ("id", "session_id", "tool_name", "ts")


def unanswered_tool_calls(
    events: DataFrame, path: str, checkpoint: str, wait_seconds: int = 60
) -> StreamJob:
    """Maintain a table of accepted calls that have no matching result yet.

    The state has one entry per session, tool and period. Each task pre-aggregates its own rows,
    and a micro-batch reads and writes only the affected entries.
    """
    if wait_seconds < 1:
        raise ValueError(f"wait_seconds must be at least 1, not {wait_seconds}")
    periods = (
        _assign_periods(_select_calls_and_results(events), wait_seconds)
        .groupBy(*_PERIOD_KEY)
        .agg(
            collect_set(when(col("is_call"), struct("id", "ts"))).alias("calls"),
            F.max("last_result").alias("last_result"),
            F.min("next_result").alias("next_result"),
        )
    )

    def is_unanswered(call: Column) -> Column:
        deadline = timestamp_add("SECOND", lit(wait_seconds), call["ts"])
        is_answered = (col("last_result") >= call["ts"]) | (
            col("next_result") <= deadline
        )
        return ~is_answered.eqNullSafe(True)

    open_calls = F.filter("calls", is_unanswered).alias("open_calls")
    updates = periods.where(size("calls") > 0).select(*_PERIOD_KEY, open_calls)
    job = maintain(updates, KeyedTable(path, _PERIOD_KEY), checkpoint)

    def read_unanswered_calls() -> DataFrame:
        return job.result().select("*", inline("open_calls")).select(*_CALL_COLUMNS)

    return replace(job, result=read_unanswered_calls)


def _select_calls_and_results(events: DataFrame) -> DataFrame:
    is_call = is_event_type(schemas.TOOL_DECISION_EVENT) & (col("decision") == "accept")
    tool_events = filter_not_null(events, "session_id", "tool_name", "ts").where(
        is_call | is_event_type(schemas.TOOL_RESULT_EVENT)
    )
    return tool_events.select(*_CALL_COLUMNS, is_call.alias("is_call"))


def _assign_periods(tool_events: DataFrame, wait_seconds: int) -> DataFrame:
    """Assign each row to its event-time period, and copy each result to the previous period."""
    period_offsets = when(col("is_call"), lit([0])).otherwise(lit([0, 1]))
    offset, ts = col("back"), col("ts")
    period = floor_time(
        timestamp_add("SECOND", -offset * wait_seconds, ts), wait_seconds
    )
    columns = {
        "period": period,
        "last_result": when((offset == 0) & ~col("is_call"), ts),
        "next_result": when(offset == 1, ts),
    }
    return tool_events.withColumn("back", explode(period_offsets)).withColumns(columns)
