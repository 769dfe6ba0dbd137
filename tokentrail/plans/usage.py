"""Plans for summary metrics, rankings, time series and ad-hoc SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tokentrail import schemas
from tokentrail.operators import timeline, usage
from tokentrail.operators.adhoc import run_select_query
from tokentrail.operators.reports import run_report
from tokentrail.plans import inputs
from tokentrail.plans.sql_parts import FINITE_COST, MODEL_NAME, total
from tokentrail.sources.warehouse import Warehouse


def usage_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count, distinct user count and total tokens."""
    return usage.usage_metrics(inputs.events(spark, data_dir))


USAGE_METRICS_SQL = """
SELECT count(*) AS events, count(DISTINCT user_email) AS users,
    sum(total_tokens)::BIGINT AS total_tokens
FROM telemetry_events
"""


def overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's summary metrics: events, employees, output tokens and total tokens."""
    return usage.overview(
        inputs.events(spark, data_dir), inputs.employees(spark, data_dir)
    )


OVERVIEW_SQL = f"""
SELECT count(*) AS events, (SELECT count(*) FROM employees) AS employees,
    {total("output_tokens")} AS output_tokens, {total("total_tokens")} AS total_tokens
FROM telemetry_events
"""


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per message body."""
    return usage.event_type_counts(inputs.events(spark, data_dir))


EVENT_TYPE_COUNTS_SQL = (
    "SELECT body, count(*) AS count FROM telemetry_events GROUP BY body"
)


def total_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total cost of all model requests."""
    return usage.total_cost(inputs.events(spark, data_dir))


TOTAL_COST_SQL = f"""
SELECT count(*) AS requests,
    round(coalesce(sum(({FINITE_COST})::DECIMAL(30, 12)), 0), 2)::DOUBLE AS cost_usd
FROM telemetry_events
WHERE ends_with(body, '.api_request')
"""


def model_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most used models by event count."""
    return run_report("model_usage", *inputs.read_events_and_employees(spark, data_dir))


MODEL_USAGE_SQL = """
SELECT name AS model, count(*) AS usage
FROM (
    SELECT lower([trim(n, ' ') FOR n IN
        [model, raw_attributes['model'], raw_attributes['model.name'], raw_attributes['model_name']]
        IF trim(n, ' ') <> ''][1]) AS name
    FROM telemetry_events
)
WHERE name IS NOT NULL
GROUP BY name
"""


def avg_tokens_per_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average number of tokens per session."""
    return usage.avg_tokens_per_session(inputs.events(spark, data_dir))


AVG_TOKENS_PER_SESSION_SQL = """
SELECT count(*) AS sessions, sum(used)::BIGINT AS tokens, avg(used) AS avg_tokens
FROM (
    SELECT sum(total_tokens) AS used FROM telemetry_events
    WHERE session_id IS NOT NULL GROUP BY session_id
)
"""


def user_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and sum tokens per user."""
    return usage.user_usage(inputs.events(spark, data_dir))


USER_USAGE_SQL = f"""
SELECT user_email, count(*) AS events, {total("total_tokens")} AS tokens
FROM telemetry_events WHERE user_email IS NOT NULL GROUP BY user_email
"""


def top_users_by_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 users by total tokens."""
    return usage.top_users_by_tokens(inputs.events(spark, data_dir))


TOP_USERS_BY_TOKENS_SQL = f"""
SELECT row_number() OVER (ORDER BY tokens DESC, user_email)::INTEGER AS place, *
FROM ({USER_USAGE_SQL}) QUALIFY place <= 50
"""


def top_users_by_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 users by event count."""
    return usage.top_users_by_events(inputs.events(spark, data_dir))


TOP_USERS_BY_EVENTS_SQL = f"""
SELECT row_number() OVER (ORDER BY events DESC, user_email)::INTEGER AS place, user_email, events
FROM ({USER_USAGE_SQL}) QUALIFY place <= 20
"""


def recent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recent events."""
    return usage.recent_events(inputs.events(spark, data_dir))


RECENT_EVENTS_SQL = """
SELECT row_number() OVER (ORDER BY ts DESC NULLS LAST, id)::INTEGER AS place,
    id, ts, user_email, event_name, total_tokens
FROM telemetry_events QUALIFY place <= 100
"""


def preview_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main columns of 100 arbitrary events."""
    columns = "id body ts event_name user_email session_id model cost_usd total_tokens".split()
    return usage.preview_events(inputs.events(spark, data_dir)).select(*columns)


def time_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time range covered by the events."""
    return timeline.time_span(inputs.events(spark, data_dir))


TIME_SPAN_SQL = """
WITH span AS (
    SELECT min(ts) AS start_ts, max(ts) AS end_ts,
        (epoch_us(end_ts) - epoch_us(start_ts)) // 1000000 AS elapsed_seconds
    FROM telemetry_events
),
parts AS (
    SELECT *, (day(end_ts) < day(start_ts))::INTEGER AS borrowed,
        date_diff('month', start_ts, end_ts) - borrowed AS whole_months,
        [whole_months // 12, whole_months % 12,
         day(end_ts) - day(start_ts) + borrowed * day(date_trunc('month', end_ts)::DATE - 1),
         elapsed_seconds // 3600 % 24, elapsed_seconds // 60 % 60, elapsed_seconds % 60] AS amounts
    FROM span
)
SELECT start_ts, end_ts, elapsed_seconds,
    CASE WHEN start_ts IS NULL THEN 'N/A' ELSE coalesce(nullif(array_to_string(
        [amounts[i] || ['y', 'mo', 'd', 'h', 'm', 's'][i] FOR i IN range(1, 7) IF amounts[i] > 0],
        ' '), ''), '0s') END AS duration
FROM parts
"""


def events_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per day."""
    return timeline.events_per_day(inputs.events(spark, data_dir))


EVENTS_PER_DAY_SQL = """
SELECT ts::DATE::TIMESTAMP AS ts_day, count(*) AS count
FROM telemetry_events WHERE ts IS NOT NULL GROUP BY ts_day
"""


def events_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per hourly window."""
    return timeline.events_per_hour(inputs.events(spark, data_dir))


EVENTS_PER_HOUR_SQL = """
SELECT date_trunc('hour', ts) AS hour_start, count(*) AS events
FROM telemetry_events WHERE ts IS NOT NULL GROUP BY hour_start
"""


def tokens_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum tokens per day."""
    return run_report(
        "tokens_per_day", *inputs.read_events_and_employees(spark, data_dir)
    )


TOKENS_PER_DAY_SQL = f"""
SELECT ts::DATE AS day, {total("total_tokens")} AS tokens, count(*) AS events
FROM telemetry_events GROUP BY day
"""


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by hour of day, sorted by hour."""
    return timeline.hourly_profile(inputs.events(spark, data_dir))


HOURLY_PROFILE_SQL = """
SELECT hour(ts)::INTEGER AS hour, count(*) AS events FROM telemetry_events GROUP BY hour
"""


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the hours of the day by descending event count."""
    return run_report("peak_hours", *inputs.read_events_and_employees(spark, data_dir))


PEAK_HOURS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY events DESC, hour NULLS LAST)::INTEGER AS place
FROM ({HOURLY_PROFILE_SQL})
"""


def token_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's top three hours by token usage."""
    return timeline.token_spikes(inputs.events(spark, data_dir))


TOKEN_SPIKES_SQL = f"""
WITH hourly AS (
    SELECT {MODEL_NAME} AS name, date_trunc('hour', ts) AS hour_start,
        {total("total_tokens")} AS tokens, count(*) AS events
    FROM telemetry_events WHERE ts IS NOT NULL AND name IS NOT NULL GROUP BY name, hour_start
)
SELECT name AS model,
    row_number() OVER (PARTITION BY name ORDER BY tokens DESC, hour_start)::INTEGER AS place,
    hour_start, tokens, events
FROM hourly QUALIFY place <= 3
"""


def quiet_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the week's three-hour windows by ascending event count, for scheduling maintenance."""
    return timeline.quiet_hours(inputs.events(spark, data_dir))


QUIET_HOURS_SQL = """
WITH covered AS (
    SELECT slot, unnest([slot, (slot + 1) % 168, (slot + 2) % 168]) AS hour_of_week
    FROM range(168) AS slots(slot)
)
SELECT (slot // 24 + 1)::INTEGER AS weekday, (slot % 24)::INTEGER AS start_hour,
    count(ts) AS events, count(DISTINCT user_email) AS users,
    row_number() OVER (ORDER BY count(ts), slot)::INTEGER AS place
FROM covered LEFT JOIN telemetry_events ON (isodow(ts) - 1) * 24 + hour(ts) = hour_of_week
GROUP BY slot
"""

_TERMINALS_BY_LOCATION = """
-- Both tables are reduced per email first, so that a busy user is not joined row by row.
SELECT location, terminal_type,
    sum(events * listings) AS events,
    count(DISTINCT email) AS users,
    sum(tokens * listings) AS tokens,
    rank() OVER (PARTITION BY location ORDER BY sum(tokens * listings) DESC) AS place
FROM (
    SELECT user_email, terminal_type, count(*) AS events, sum(total_tokens) AS tokens
    FROM telemetry_events GROUP BY user_email, terminal_type
)
JOIN (SELECT email, location, count(*) AS listings FROM employees GROUP BY email, location)
    ON user_email = email
GROUP BY location, terminal_type;
"""


def adhoc_sql_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ad-hoc query over both tables that ranks each location's terminal types by tokens."""
    return run_select_query(
        _TERMINALS_BY_LOCATION, Warehouse(spark, data_dir).main_tables()
    )


ADHOC_SQL_SELECT_SQL = f"""
SELECT location, terminal_type, count(*) AS events, count(DISTINCT email) AS users,
    {total("total_tokens")} AS tokens,
    rank() OVER (PARTITION BY location ORDER BY sum(total_tokens) DESC)::INTEGER AS place
FROM telemetry_events JOIN employees ON user_email = email
GROUP BY location, terminal_type
"""

_LARGE_EVENTS_BY_ORGANIZATION = """
SELECT organization_id, count(*) AS events, sum(total_tokens) AS tokens
FROM telemetry_events
WHERE event_name = ? AND total_tokens >= ? AND user_email <> ?
GROUP BY organization_id
"""


def adhoc_sql_with_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count large requests per organization, binding a SQL injection string as the excluded user."""
    tables = {schemas.EVENTS_TABLE: inputs.events(spark, data_dir)}
    params = [schemas.REQUEST_EVENT, 1000, "x' OR '1'='1"]
    return run_select_query(_LARGE_EVENTS_BY_ORGANIZATION, tables, params)


ADHOC_SQL_WITH_PARAMETERS_SQL = f"""
SELECT organization_id, count(*) AS events, {total("total_tokens")} AS tokens
FROM telemetry_events
WHERE event_name = 'api_request' AND total_tokens >= 1000 AND user_email <> 'x'' OR ''1''=''1'
GROUP BY organization_id
"""
