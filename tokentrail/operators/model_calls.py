"""Reliability, latency and cost reports for model requests. Events are deduplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    min_by,
    stack,
    struct,
    try_add,
    try_divide,
    try_multiply,
    when,
)

from tokentrail import schemas
from tokentrail.functions.aggregates import most_frequent, sum_or_zero
from tokentrail.functions.numbers import finite_or_null
from tokentrail.functions.text import canonical_name
from tokentrail.functions.times import day_of, time_diff, to_epoch_us, from_epoch_us
from tokentrail.operators.ordered import (
    Ordering,
    group_sum,
    reverse_running_min,
    running_sum,
)
from tokentrail.operators.selections import (
    filter_not_null,
    is_event_type,
    deduplicate_events,
)
from tokentrail.operators.sessions import prepare_session_events
from tokentrail.sources.scratch import materialize, staged

RATE_LIMITED_STATUS = "429"


def api_error_rates(events: DataFrame) -> DataFrame:
    """Report requests, errors, rate-limit errors and the top error status per day and model."""
    is_error = is_event_type(schemas.ERROR_EVENT)
    calls = deduplicate_events(
        filter_not_null(events, "ts").where(
            is_event_type(schemas.REQUEST_EVENT, schemas.ERROR_EVENT)
        ),
        day_of("ts").alias("day"),
        canonical_name("model").alias("model"),
        is_error.alias("failed"),
        when(is_error, _status_code()).alias("status"),
    )
    status_counts = calls.groupBy("day", "model", "status").agg(
        count_if(~col("failed")).alias("requests"), count_if("failed").alias("errors")
    )
    rate_limited = when(col("status") == RATE_LIMITED_STATUS, col("errors"))
    return status_counts.groupBy("day", "model").agg(
        F.sum("requests").alias("requests"),
        F.sum("errors").alias("errors"),
        sum_or_zero(rate_limited).alias("rate_limited"),
        try_divide(F.sum("errors"), F.sum("requests")).alias("error_rate"),
        most_frequent("status", "errors").alias("top_status"),
    )


def error_retry_delay(events: DataFrame) -> DataFrame:
    """Return each error's next request in the session, the delay, and whether the model changed."""
    calls, ordering = prepare_session_events(
        events.where(is_event_type(schemas.REQUEST_EVENT, schemas.ERROR_EVENT)),
        is_event_type(schemas.ERROR_EVENT).alias("failed"),
        canonical_name("model").alias("model"),
        _status_code().alias("status_code"),
    )
    request = when(~col("failed"), struct("ts", "id", "model"))
    return (
        ordering.running(calls, retry=reverse_running_min(request))
        .where("failed")
        .select(
            col("id").alias("error_id"),
            "session_id",
            "status_code",
            col("retry.id").alias("retry_id"),
            time_diff("MILLISECOND", "ts", col("retry.ts")).alias("delay_ms"),
            (col("model") != col("retry.model")).alias("model_changed"),
        )
    )


def model_efficiency(events: DataFrame) -> DataFrame:
    """Compute cost per token, cache-read share of input and exact latency percentiles per model.

    Percentiles come from cumulative counts over each model's distinct durations, so no task has
    to hold all of a model's durations in memory.
    """
    input_columns = ("input_tokens", "cache_creation_tokens", "cache_read_tokens")
    metric_columns = ("total_tokens", "cost_usd", *input_columns)
    requests = events.where(is_event_type(schemas.REQUEST_EVENT)).withColumns(
        {"model": canonical_name("model"), "cost_usd": finite_or_null("cost_usd")}
        | {name: col(name).cast("double") for name in input_columns}
    )
    durations = materialize(
        deduplicate_events(requests, "model", "duration_ms", *metric_columns)
        .groupBy("model", "duration_ms")
        .agg(
            count("*").alias("requests"),
            count("duration_ms").alias("timed"),
            *[sum_or_zero(name).alias(name) for name in metric_columns],
        )
    )
    ranked = Ordering.of(durations, within=["model"], by=["duration_ms"]).running(
        durations, rank=running_sum(col("timed")), ranks=group_sum(col("timed"))
    )

    def percentile(percent: int) -> Column:
        meets_percentile = 100 * col("rank") >= percent * col("ranks")
        return F.min(when(meets_percentile, col("duration_ms"))).alias(f"p{percent}_ms")

    tokens = F.sum("total_tokens")
    cost = F.sum("cost_usd")
    return ranked.groupBy("model").agg(
        F.sum("requests").alias("requests"),
        tokens.alias("tokens"),
        cost.alias("cost_usd"),
        try_divide(1000 * cost, tokens).alias("cost_per_1k_tokens"),
        try_divide(F.sum("cache_read_tokens"), sum(map(F.sum, input_columns))).alias(
            "cache_read_share"
        ),
        percentile(50),
        percentile(95),
    )


def peak_concurrent_requests(events: DataFrame) -> DataFrame:
    """Return each day's peak concurrency, measured at request starts, and when it first occurred.

    A request is in flight during the half-open interval ``[ts, ts + duration_ms)``. Concurrency
    is a running sum of start and end deltas, which avoids a self-join.
    """
    requests = filter_not_null(events, "ts").where(
        is_event_type(schemas.REQUEST_EVENT) & (col("duration_ms") > 0)
    )
    deltas = (
        _build_concurrency_deltas(deduplicate_events(requests, "ts", "duration_ms"))
        .groupBy("instant")
        .agg(
            F.sum("change").alias("change"), count_if(col("change") > 0).alias("starts")
        )
    )
    with staged(deltas) as staged_deltas:
        return materialize(_aggregate_daily_peaks(staged_deltas))


def _aggregate_daily_peaks(deltas: DataFrame) -> DataFrame:
    ordering = Ordering.of(deltas, within=[], by=["instant"])
    starts = (
        ordering.running(deltas, in_flight=running_sum(col("change")))
        .where(col("starts") > 0)
        .withColumn("ts", from_epoch_us("instant"))
    )
    return starts.groupBy(day_of("ts").alias("day")).agg(
        F.sum("starts").alias("requests"),
        F.max("in_flight").alias("peak"),
        min_by("ts", struct(-col("in_flight"), "ts")).alias("peak_ts"),
    )


def _status_code() -> Column:
    return col("raw_attributes")["status_code"]


def _build_concurrency_deltas(requests: DataFrame) -> DataFrame:
    """Emit +1 at each request's start and -1 at its end, in epoch microseconds.

    If the end time overflows 64 bits, the -1 is dropped and the request stays in flight.
    """
    start = to_epoch_us("ts")
    end = try_add(start, try_multiply("duration_ms", lit(1000)))
    deltas = stack(lit(2), start, lit(1), end, lit(-1)).alias("instant", "change")
    return filter_not_null(requests.select(deltas), "instant")
