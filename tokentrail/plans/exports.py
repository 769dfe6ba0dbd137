"""Runs that export events and employees to downstream systems, as ordered rows or files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, from_json, inline, size

from tokentrail.jobs.event_table import lookup_events, write_events
from tokentrail.operators import pack
from tokentrail.operators.directory import select_standard_columns
from tokentrail.operators.selections import filter_identified_events
from tokentrail.operators.usage import order_result
from tokentrail.plans import inputs
from tokentrail.sources.exports import (
    export_csv,
    export_json,
    export_lines,
    read_csv_export,
)
from tokentrail.sources.lines import read_lines
from tokentrail.sources.scratch import new_scratch_path
from tokentrail.sources.tables import read_table

# JSON repeats every key in every event, so uncompressed output is many times the table's size.
_COMPRESSION = "gzip"


def export_log_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all events as gzipped log files that can be re-ingested, and return their manifest."""
    lines = pack.to_log_batches(inputs.events(spark, data_dir))
    output_dir = export_lines(
        lines, new_scratch_path(spark, "log-export"), _COMPRESSION
    )
    return pack.build_log_batch_manifest(read_lines(spark, output_dir))


EXPORT_LOG_BATCHES_SQL = """
WITH numbered AS (
    SELECT id, ts, date_trunc('hour', ts) AS hour_start,
        row_number() OVER (PARTITION BY hour_start ORDER BY ts, id) - 1 AS place
    FROM telemetry_events
)
SELECT hour_start, place // 10 AS batch_no, count(*) AS events,
    arg_min(id, place) AS first_id, arg_max(id, place) AS last_id,
    strftime(min(ts), '%Y-%m-%dT%H:%M:%S.%gZ') AS first_time,
    year(min(ts)) AS year, month(min(ts)) AS month, day(min(ts)) AS day
FROM numbered
GROUP BY hour_start, batch_no
"""


def export_events_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all events as gzipped strict JSON and return the records with a few parsed fields."""
    events = inputs.events(spark, data_dir)
    output_dir = export_json(
        events, new_scratch_path(spark, "json-export"), _COMPRESSION
    )
    preview_schema = (
        "id string, ts string, user_email string, cost_usd double, total_tokens bigint, "
        "raw_attributes map<string, string>"
    )
    parsed_fields = inline(array(from_json("line", preview_schema)))
    records = read_lines(spark, output_dir).select("line", parsed_fields)
    return records.select(
        "id",
        col("ts").alias("ts_text"),
        "user_email",
        "cost_usd",
        "total_tokens",
        size("raw_attributes").alias("attribute_count"),
        col("line").alias("record"),
    )


def export_employees_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the employee directory as CSV with a header row, and read it back."""
    employees = select_standard_columns(inputs.employees(spark, data_dir))
    path = new_scratch_path(spark, "csv-export")
    export_csv(employees, path)
    return read_csv_export(spark, path, employees.schema)


EXPORT_EMPLOYEES_CSV_SQL = """
SELECT nullif(email, '') AS email, nullif(full_name, '') AS full_name,
    nullif(practice, '') AS practice, nullif(level, '') AS level, nullif(location, '') AS location
FROM employees
"""


def chronological_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each event a global sequence number in time order, for export and replay."""
    events = inputs.events(spark, data_dir).select("id", "ts", "event_name")
    return pack.with_chronological_position(events).select(
        "position", "id", "ts", "event_name"
    )


CHRONOLOGICAL_EVENTS_SQL = """
SELECT row_number() OVER (ORDER BY ts NULLS LAST, id) AS position, id, ts, event_name
FROM telemetry_events
"""


def user_time_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event table for lookups and return the most active user's last seven days."""
    path = new_scratch_path(spark, "events")
    write_events(inputs.events(spark, data_dir), path)
    table = read_table(spark, path).select(
        "id", "user_email", "event_date", "ts", "event_name", "total_tokens"
    )
    by_user = filter_identified_events(table).groupBy("user_email")
    activity = by_user.agg(
        count("*").alias("events"), F.max("event_date").alias("latest")
    )
    top_user = order_result(activity, "-events", "user_email").first()
    if top_user is None or top_user.latest is None:
        return table.limit(0)
    start_date = top_user.latest - dt.timedelta(days=6)
    return lookup_events(table, top_user.user_email, start_date, top_user.latest)


USER_TIME_LOOKUP_SQL = """
WITH busiest AS (
    SELECT user_email, max(ts)::DATE AS latest
    FROM telemetry_events WHERE user_email IS NOT NULL
    GROUP BY user_email ORDER BY count(*) DESC, user_email LIMIT 1
)
SELECT id, user_email, ts::DATE AS event_date, ts, event_name, total_tokens
FROM telemetry_events JOIN busiest USING (user_email)
WHERE ts::DATE BETWEEN latest - 6 AND latest
"""
