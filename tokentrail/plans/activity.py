"""Runs that analyze session activity: turns, tool calls and model requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tokentrail.operators import model_calls, sessions, tools
from tokentrail.plans import inputs
from tokentrail.plans.sql_parts import FINITE_COST, MODEL_NAME, UNIQUE_EVENTS, total

_SESSION_EVENTS = f"""{UNIQUE_EVENTS},
session_events AS (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY ts, id) AS step
    FROM unique_events WHERE session_id IS NOT NULL AND ts IS NOT NULL
)"""


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per coding session."""
    return sessions.session_summary(inputs.events(spark, data_dir))


SESSION_SUMMARY_SQL = f"""
WITH {UNIQUE_EVENTS}
SELECT session_id, first(user_email ORDER BY mentions DESC, user_email) AS user_email,
    min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS events,
    count(*) FILTER (event_name = 'user_prompt') AS prompts,
    count(*) FILTER (event_name = 'api_request') AS requests,
    count(*) FILTER (event_name = 'api_error') AS errors,
    count(*) FILTER (event_name = 'tool_decision') AS tool_calls,
    {total("total_tokens")} AS tokens, sum({FINITE_COST}) AS cost_usd
FROM (
    SELECT *, count(user_email) OVER (PARTITION BY session_id, user_email) AS mentions
    FROM unique_events WHERE session_id IS NOT NULL
)
GROUP BY session_id
"""


def prompt_turn_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests, tokens and cost attributed to each prompt."""
    return sessions.prompt_turn_usage(inputs.events(spark, data_dir))


PROMPT_TURN_USAGE_SQL = f"""
WITH {_SESSION_EVENTS},
numbered AS (
    SELECT *, count(*) FILTER (event_name = 'user_prompt')
        OVER (PARTITION BY session_id ORDER BY step)::INTEGER AS turn_no
    FROM session_events
)
SELECT first(id ORDER BY step) AS prompt_id, session_id, turn_no, first(ts ORDER BY step) AS ts,
    first(prompt_length ORDER BY step) AS prompt_length,
    count(*) FILTER (event_name = 'api_request') AS requests,
    count(*) FILTER (event_name = 'tool_decision') AS tool_calls,
    {total("total_tokens")} AS tokens, sum({FINITE_COST}) AS cost_usd
FROM numbered WHERE turn_no > 0
GROUP BY session_id, turn_no
"""


def tool_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the acceptance rate, success rate and mean duration of each tool."""
    return tools.tool_scorecard(inputs.events(spark, data_dir))


TOOL_SCORECARD_SQL = f"""
WITH {UNIQUE_EVENTS}
SELECT tool_name,
    count(*) FILTER (event_name = 'tool_decision') AS decisions,
    count(*) FILTER (event_name = 'tool_decision' AND decision = 'accept') AS accepted,
    count(*) FILTER (event_name = 'tool_decision' AND decision = 'accept'
        AND raw_attributes['source'] = 'config') AS auto_accepted,
    count(*) FILTER (event_name = 'tool_result') AS results,
    count(*) FILTER (event_name = 'tool_result'
        AND raw_attributes['success'] = 'true') AS succeeded,
    accepted / nullif(decisions, 0) AS accept_rate,
    succeeded / nullif(results, 0) AS success_rate,
    avg(duration_ms) FILTER (event_name = 'tool_result') AS mean_duration_ms
FROM unique_events
WHERE tool_name IS NOT NULL AND event_name IN ('tool_decision', 'tool_result')
GROUP BY tool_name
"""


def tool_sequence_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sequences of three consecutive tool calls."""
    return tools.tool_sequence_patterns(inputs.events(spark, data_dir))


TOOL_SEQUENCE_PATTERNS_SQL = f"""
WITH {_SESSION_EVENTS},
runs AS (
    SELECT session_id, tool_name AS tool_1, lead(tool_name) OVER calls AS tool_2,
        lead(tool_name, 2) OVER calls AS tool_3
    FROM session_events WHERE event_name = 'tool_decision' AND tool_name IS NOT NULL
    WINDOW calls AS (PARTITION BY session_id ORDER BY step)
)
SELECT tool_1, tool_2, tool_3, count(*) AS occurrences, count(DISTINCT session_id) AS sessions,
    count(*) / sum(count(*)) OVER (PARTITION BY tool_1, tool_2) AS next_share
FROM runs WHERE tool_3 IS NOT NULL
GROUP BY tool_1, tool_2, tool_3
"""


def frequent_tool_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of tools, with a minimum support of 5% of sessions."""
    return tools.frequent_tool_sets(inputs.events(spark, data_dir))


FREQUENT_TOOL_SETS_SQL = """
WITH RECURSIVE uses AS (
    SELECT DISTINCT session_id, tool_name FROM telemetry_events
    WHERE event_name = 'tool_decision' AND session_id IS NOT NULL AND tool_name IS NOT NULL
),
subsets(session_id, tools, last_tool, size) AS (
    SELECT session_id, tool_name, tool_name, 1 FROM uses
    UNION ALL
    SELECT session_id, tools || ',' || tool_name, tool_name, size + 1
    FROM subsets JOIN uses USING (session_id) WHERE tool_name > last_tool
)
SELECT tools, size, count(*) AS sessions,
    count(*) / (SELECT count(DISTINCT session_id) FROM uses) AS support
FROM subsets
GROUP BY tools, size
HAVING count(*) >= 2 AND 20 * count(*) >= (SELECT count(DISTINCT session_id) FROM uses)
"""


def api_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily error rates and rate-limit counts per model."""
    return model_calls.api_error_rates(inputs.events(spark, data_dir))


API_ERROR_RATES_SQL = f"""
WITH {UNIQUE_EVENTS},
calls AS (
    SELECT ts::DATE AS day, {MODEL_NAME} AS name, event_name = 'api_error' AS failed,
        CASE WHEN failed THEN raw_attributes['status_code'] END AS status
    FROM unique_events WHERE ts IS NOT NULL AND event_name IN ('api_request', 'api_error')
)
SELECT day, name AS model, count(*) FILTER (NOT failed) AS requests,
    count(*) FILTER (failed) AS errors, count(*) FILTER (status = '429') AS rate_limited,
    errors / nullif(requests, 0) AS error_rate,
    first(status ORDER BY mentions DESC, status) AS top_status
FROM (SELECT *, count(status) OVER (PARTITION BY day, name, status) AS mentions FROM calls)
GROUP BY day, name
"""


def error_retry_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each failed call to its retry and return the delay between them."""
    return model_calls.error_retry_delay(inputs.events(spark, data_dir))


ERROR_RETRY_DELAY_SQL = f"""
WITH {_SESSION_EVENTS},
calls AS (SELECT *, {MODEL_NAME} AS name FROM session_events)
SELECT failed.id AS error_id, failed.session_id,
    failed.raw_attributes['status_code'] AS status_code, retry.id AS retry_id,
    epoch_ms(retry.ts) - epoch_ms(failed.ts) AS delay_ms, failed.name <> retry.name AS model_changed
FROM (SELECT * FROM calls WHERE event_name = 'api_error') AS failed
ASOF LEFT JOIN (SELECT * FROM calls WHERE event_name = 'api_request') AS retry
    ON failed.session_id = retry.session_id AND failed.step < retry.step
"""


def model_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models by cost, cache usage and latency."""
    return model_calls.model_efficiency(inputs.events(spark, data_dir))


MODEL_EFFICIENCY_SQL = f"""
WITH {UNIQUE_EVENTS},
models AS (
    SELECT {MODEL_NAME} AS name, count(*) AS requests, {total("total_tokens")} AS tokens,
        sum({FINITE_COST}) AS cost, {total("cache_read_tokens")} AS cached,
        {total("input_tokens")} + {total("cache_creation_tokens")} AS uncached,
        list(duration_ms ORDER BY duration_ms) FILTER (duration_ms IS NOT NULL) AS durations
    FROM unique_events WHERE event_name = 'api_request' GROUP BY name
)
SELECT name AS model, requests, tokens, cost AS cost_usd,
    1000 * cost / nullif(tokens, 0) AS cost_per_1k_tokens,
    cached / nullif(cached + uncached, 0) AS cache_read_share,
    durations[(len(durations) * 50 + 99) // 100] AS p50_ms,
    durations[(len(durations) * 95 + 99) // 100] AS p95_ms
FROM models
"""


def peak_concurrent_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent requests per day."""
    return model_calls.peak_concurrent_requests(inputs.events(spark, data_dir))


PEAK_CONCURRENT_REQUESTS_SQL = f"""
WITH {UNIQUE_EVENTS},
flights AS (
    SELECT id, ts, epoch_ms(ts)::HUGEINT AS began, began + duration_ms AS ended FROM unique_events
    WHERE event_name = 'api_request' AND ts IS NOT NULL AND duration_ms > 0
),
starts AS (
    SELECT a.id, a.ts, count(*) AS in_flight
    FROM flights a JOIN flights b ON b.began <= a.began AND a.began < b.ended
    GROUP BY a.id, a.ts
)
SELECT ts::DATE AS day, count(*) AS requests, max(in_flight) AS peak,
    first(ts ORDER BY in_flight DESC, ts) AS peak_ts
FROM starts GROUP BY day
"""
