"""Data quality reports on completeness and timeliness."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    day,
    lit,
    month,
    posexplode,
    size,
    trim,
    when,
    year,
)

from tokentrail.functions.columns import quoted
from tokentrail.functions.times import from_iso_ms, iso_to_epoch_ms, valid_epoch_ms
from tokentrail.operators.ordered import Ordering, running_max
from tokentrail.operators.selections import deduplicate_events

# Inclusive upper bound of each lateness bucket, in milliseconds.
LATENESS_BUCKETS = {
    "on_time": 0,
    "minute": 60_000,
    "hour": 3_600_000,
    "day": 86_400_000,
}


def event_quality_report(events: DataFrame) -> DataFrame:
    """Count duplicates, missing fields and envelope date mismatches per client version."""
    envelope_date = [col("record_year"), col("record_month"), col("record_day")]
    event_date = [year("ts"), month("ts"), day("ts")]
    # Null, and therefore not counted, if any part of either date is null.
    mismatched_parts = sum(
        (a != b).cast("int") for a, b in zip(envelope_date, event_date, strict=True)
    )
    checks = {
        "no_user": col("user_email").isNull() | (trim("user_email") == ""),
        "no_session": col("session_id").isNull(),
        "no_ts": col("ts").isNull(),
        "no_attributes": size("raw_attributes") == 0,
        "wrong_envelope_date": mismatched_parts > 0,
    }
    return events.groupBy("service_version").agg(
        count("*").alias("events"),
        (count("*") - count_distinct("id")).alias("repeated"),
        *[count_if(condition).alias(name) for name, condition in checks.items()],
    )


def recover_event_times(events: DataFrame) -> DataFrame:
    """For each undated event: the time in its ``event.timestamp`` attribute, if that is valid."""
    missing_ts = deduplicate_events(
        events.where(col("ts").isNull()),
        "timestamp",
        col("raw_attributes")["event.timestamp"].alias("iso_text"),
    )
    return missing_ts.withColumns(
        {
            "recovered_ms": iso_to_epoch_ms("iso_text"),
            "recovered_ts": from_iso_ms("iso_text"),
        }
    )


def arrival_lateness(feed: DataFrame) -> DataFrame:
    """Bucket live events by how far they lag behind the maximum event time seen on arrival.

    This is the watermark delay that would be needed to avoid dropping them.
    """
    arrivals = feed.select("arrival_no", valid_epoch_ms("ts").alias("event_ms"))
    ordering = Ordering.of(arrivals, within=[], by=["arrival_no"])
    arrivals = ordering.running(arrivals, newest_ms=running_max(col("event_ms")))
    lateness = col("newest_ms") - col("event_ms")
    bucket = when(lateness.isNull(), "no_time")
    for name, upper_bound in LATENESS_BUCKETS.items():
        bucket = bucket.when(lateness <= upper_bound, name)
    return arrivals.groupBy(bucket.otherwise("later").alias("bucket")).agg(
        count("*").alias("events"), F.max(lateness).alias("max_lateness_ms")
    )


def table_catalog(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per column of each table, with its data type, row count and null count."""
    return reduce(
        DataFrame.union, (_profile_table(name, table) for name, table in tables.items())
    )


def _profile_table(name: str, table: DataFrame) -> DataFrame:
    count_exprs = ", ".join(f"count({quoted(column)})" for column in table.columns)
    counts = table.selectExpr(
        "count(*) AS row_count", f"array({count_exprs}) AS filled"
    )
    index = col("index")
    return counts.select(
        "row_count", posexplode("filled").alias("index", "filled")
    ).select(
        lit(name).alias("table_name"),
        lit(table.columns)[index].alias("column_name"),
        (index + 1).alias("position"),
        lit([data_type for _, data_type in table.dtypes])[index].alias("data_type"),
        "row_count",
        (col("row_count") - col("filled")).alias("null_count"),
    )
