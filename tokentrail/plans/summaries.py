"""Plans for materialized rollups and approximate reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tokentrail.jobs import ingest, summaries
from tokentrail.operators import sketches
from tokentrail.operators.flatten import usage_events
from tokentrail.operators.selections import MODEL_KEYS
from tokentrail.plans import inputs
from tokentrail.plans.sql_parts import (
    LOADED_FROM_BATCHES,
    LOADED_FROM_LINES,
    MODEL_NAME,
    merge_inserts_sql,
    total,
)


def usage_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hourly and daily usage tables, and return both."""
    warehouse = inputs.create_warehouse(spark)
    summaries.write_usage_rollups(inputs.events(spark, data_dir), warehouse)
    return summaries.read_usage_rollups(warehouse)


USAGE_ROLLUPS_SQL = f"""
SELECT grain, date_trunc(grain, ts)::TIMESTAMP AS period_start, {MODEL_NAME} AS model,
    count(*) AS events, {total("total_tokens")} AS tokens,
    {total("output_tokens")} AS output_tokens
FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM telemetry_events WHERE ts IS NOT NULL)
GROUP BY 1, 2, 3
"""


def usage_rollups_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the stored events, upsert pending batches, and return each row's change status."""
    warehouse = inputs.create_warehouse(spark)
    summaries.fold_load(inputs.events(spark, data_dir), warehouse, load_no=1)
    summaries.fold_load(
        usage_events(inputs.read_log_batches(spark, data_dir)), warehouse, load_no=2
    )
    return summaries.daily_totals(warehouse).read_with_status(spark, version=2)


USAGE_ROLLUPS_UPSERT_SQL = f"""
WITH {LOADED_FROM_BATCHES}
SELECT ts::DATE AS day, {MODEL_NAME} AS model, count(*) AS events,
    {total("total_tokens")} AS tokens,
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END
        AS status
FROM (
    SELECT ts, model, total_tokens, false AS is_new FROM telemetry_events
    UNION ALL SELECT ts, model, total_tokens, true FROM loaded
)
WHERE ts IS NOT NULL
GROUP BY 1, 2
"""


def summaries_follow_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, append and merge events, then read usage by day, hour and model from rollups only."""
    warehouse = inputs.create_warehouse(spark)
    ingest.store_events(inputs.events(spark, data_dir), warehouse)
    ingest.append_logs(inputs.stage_log_files(spark, data_dir), warehouse)
    ingest.merge_envelopes(inputs.read_log_batches(spark, data_dir), warehouse)
    return summaries.stored_usage_panels(warehouse)


_MODEL_PATHS = [f'$.attributes."{key}"' for key in MODEL_KEYS]
_NEW_EVENT = f"id, ts, total_tokens, json_extract_string(doc, {_MODEL_PATHS})"

SUMMARIES_FOLLOW_LOADS_SQL = f"""
WITH stored AS (
    SELECT id, ts, total_tokens,
        [model] || [raw_attributes[k] FOR k IN {list(MODEL_KEYS)}] AS models
    FROM telemetry_events
    UNION ALL
    (WITH {LOADED_FROM_LINES} SELECT {_NEW_EVENT} FROM loaded)
),
labelled AS (
    SELECT total_tokens, unnest(['day', 'hour', 'model']) AS panel,
        unnest([
            strftime(ts, '%Y-%m-%d'),
            strftime(ts, '%H'),
            [lower(trim(m, ' ')) FOR m IN models IF trim(m, ' ') <> ''][1]
        ]) AS label
    FROM (SELECT * FROM stored UNION ALL SELECT {_NEW_EVENT} FROM ({merge_inserts_sql("stored")}))
)
SELECT panel, label, count(*) AS events, {total("total_tokens")} AS tokens
FROM labelled
WHERE panel <> 'model' OR label IS NOT NULL
GROUP BY panel, label
"""


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches, and estimate users and sessions by day, month and overall from them."""
    events = inputs.events(spark, data_dir)
    daily_sketches = summaries.write_activity_sketches(
        events, inputs.create_warehouse(spark)
    )
    return sketches.active_users_by_period(daily_sketches)


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate weekly latency percentiles for each model and tool."""
    return sketches.latency_percentiles(inputs.events(spark, data_dir))


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: users who account for a large share of each week's events."""
    return sketches.heavy_users(inputs.events(spark, data_dir))
