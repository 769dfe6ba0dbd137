"""Plans for table profiling and data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tokentrail.operators import quality, widen
from tokentrail.plans import inputs
from tokentrail.plans.sql_parts import event_time_sql
from tokentrail.sources.warehouse import Warehouse


def table_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns of the event and employee tables, with their row and null counts."""
    return quality.table_catalog(Warehouse(spark, data_dir).main_tables())


def bag_key_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every attribute and resource key with its first-seen and last-seen timestamps."""
    return widen.bag_key_catalog(inputs.events(spark, data_dir))


BAG_KEY_CATALOG_SQL = """
WITH entries AS (
    SELECT 'attr' AS bag, ts, unnest(map_entries(raw_attributes)) AS entry FROM telemetry_events
    UNION ALL SELECT 'res', ts, unnest(map_entries(raw_resource)) FROM telemetry_events
),
found AS (
    SELECT bag, entry.key AS bag_key, bag || '_' || replace(entry.key, '.', '_') AS column_name,
        count(*) AS events, count(entry.value) AS filled, min(ts) AS first_ts, max(ts) AS last_ts
    FROM entries GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY lower(column_name)) > 1 AS collides FROM found
"""


def event_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count event data quality issues per client version."""
    return quality.event_quality_report(inputs.events(spark, data_dir))


EVENT_QUALITY_REPORT_SQL = """
SELECT service_version, count(*) AS events, count(*) - count(DISTINCT id) AS repeated,
    count(*) FILTER (coalesce(trim(user_email, ' '), '') = '') AS no_user,
    count(*) FILTER (session_id IS NULL) AS no_session,
    count(*) FILTER (ts IS NULL) AS no_ts,
    count(*) FILTER (cardinality(raw_attributes) = 0) AS no_attributes,
    count(*) FILTER (
        record_year IS NOT NULL AND record_month IS NOT NULL AND record_day IS NOT NULL
        AND (record_year <> year(ts) OR record_month <> month(ts) OR record_day <> day(ts))
    ) AS wrong_envelope_date
FROM telemetry_events GROUP BY service_version
"""


def recover_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover missing event timestamps from the event.timestamp attribute."""
    return quality.recover_event_times(inputs.events(spark, data_dir))


RECOVER_EVENT_TIMES_SQL = """
WITH undated AS (
    SELECT DISTINCT id, "timestamp", raw_attributes['event.timestamp'] AS iso_text,
        try_strptime(iso_text, '%Y-%m-%dT%H:%M:%S.%gZ') AS parsed,
        CASE WHEN strftime(parsed, '%Y-%m-%dT%H:%M:%S.%gZ') = iso_text THEN parsed END
            AS recovered_ts
    FROM telemetry_events WHERE ts IS NULL
)
SELECT id, "timestamp", iso_text, epoch_ms(recovered_ts) AS recovered_ms, recovered_ts FROM undated
"""


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket the real-time feed's events by arrival lateness."""
    return quality.arrival_lateness(inputs.feed(spark, data_dir))


ARRIVAL_LATENESS_SQL = f"""
WITH arrivals AS (
    SELECT max(event_ms) OVER (ORDER BY arrival_no) - event_ms AS lateness
    FROM (SELECT arrival_no, epoch_ms({event_time_sql("ts")}) AS event_ms FROM realtime_events)
)
SELECT CASE WHEN lateness IS NULL THEN 'no_time' WHEN lateness = 0 THEN 'on_time'
        WHEN lateness <= 60000 THEN 'minute' WHEN lateness <= 3600000 THEN 'hour'
        WHEN lateness <= 86400000 THEN 'day' ELSE 'later' END AS bucket,
    count(*) AS events, max(lateness) AS max_lateness_ms
FROM arrivals GROUP BY bucket
"""
