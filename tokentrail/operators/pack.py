"""Order stored events chronologically and serialize them back into log envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_list,
    day,
    element_at,
    from_json,
    inline,
    lit,
    month,
    size,
    sort_array,
    struct,
    to_json,
    year,
)

from tokentrail.functions.times import from_iso_ms, hour_start, to_iso_ms
from tokentrail.operators.ordered import with_row_number
from tokentrail.operators.sizing import estimate_sort_partitions

_ENVELOPE_SUMMARY_SCHEMA = (
    "batchNo bigint, firstTime string, year bigint, month bigint, day bigint, "
    "logEvents array<struct<id: string>>"
)


def with_chronological_position(events: DataFrame) -> DataFrame:
    """Add ``position``, a global 1-based row number ordered by ``ts`` (nulls last), then ``id``."""
    keyed = events.withColumn("_undated", col("ts").isNull())
    return with_row_number(keyed, [], ["_undated", "ts", "id"], "position").drop(
        "_undated"
    )


def to_log_batches(events: DataFrame, batch_size: int = 10) -> DataFrame:
    """Batch events into envelopes, one JSON ``line`` each, that round-trip to the same events.

    Each calendar hour is batched separately, ordered by ``ts`` and ``id``, so only an hour's
    last batch can be partial. An envelope takes its date and source metadata from its first
    event, and also records that event's timestamp and its own batch number within the hour.
    """
    if batch_size < 1:
        raise ValueError(f"batch_size must be at least 1, not {batch_size}")
    message = struct(
        "body",
        col("raw_attributes").alias("attributes"),
        col("raw_resource").alias("resource"),
    )
    source_metadata = struct(
        "ts",
        col("record_owner").alias("owner"),
        col("record_loggroup").alias("logGroup"),
        col("record_logstream").alias("logStream"),
        col("record_subscriptionfilters").alias("subscriptionFilters"),
    )
    hourly = events.select(
        hour_start("ts").alias("hour"),
        "ts",
        "id",
        "timestamp",
        message.alias("message"),
        source_metadata.alias("origin"),
    )
    numbered = with_row_number(
        hourly, ["hour"], ["ts", "id"], "position", estimate_sort_partitions(events)
    )
    event = struct("id", "timestamp", to_json("message").alias("message"))
    batch_entry = struct("position", event.alias("event"), "origin")
    batch_no = call_function("div", col("position") - 1, lit(batch_size))
    batches = numbered.groupBy("hour", batch_no.alias("batchNo")).agg(
        sort_array(collect_list(batch_entry)).alias("members")
    )
    envelope_fields = batches.select(
        "batchNo",
        col("members")[0]["origin"].alias("first"),
        col("members.event").alias("logEvents"),
    )
    envelope = struct(
        "first.owner",
        "first.logGroup",
        "first.logStream",
        "first.subscriptionFilters",
        year("first.ts").alias("year"),
        month("first.ts").alias("month"),
        day("first.ts").alias("day"),
        "batchNo",
        to_iso_ms(col("first.ts")).alias("firstTime"),
        "logEvents",
    )
    return envelope_fields.select(to_json(envelope).alias("line"))


def build_log_batch_manifest(lines: DataFrame) -> DataFrame:
    """Build a manifest of :func:`to_log_batches` output, with one row per envelope."""
    summaries = lines.select(inline(array(from_json("line", _ENVELOPE_SUMMARY_SCHEMA))))
    return summaries.select(
        hour_start(from_iso_ms("firstTime")).alias("hour_start"),
        col("batchNo").alias("batch_no"),
        size("logEvents").cast("bigint").alias("events"),
        element_at("logEvents.id", 1).alias("first_id"),
        element_at("logEvents.id", -1).alias("last_id"),
        col("firstTime").alias("first_time"),
        "year",
        "month",
        "day",
    )
