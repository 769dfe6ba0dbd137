"""DuckDB SQL fragments shared by the plans' queries."""

from __future__ import annotations

MODEL_NAME = "nullif(lower(trim(model, ' ')), '')"
FINITE_COST = "CASE WHEN isfinite(cost_usd) THEN cost_usd ELSE 0 END"
UNIQUE_EVENTS = "unique_events AS (SELECT DISTINCT ON (id) * FROM telemetry_events)"


def total(expr: str) -> str:
    """Build SQL that sums an integer expression as a BIGINT, defaulting to 0 instead of null."""
    return f"coalesce(sum({expr}), 0)::BIGINT"


def event_time_sql(epoch_ms: str) -> str:
    """Build SQL that converts epoch milliseconds to a timestamp, or null if out of range."""
    in_range = f"{epoch_ms} BETWEEN -9223372036854 AND 9223372036854"
    return f"epoch_ms(CASE WHEN {in_range} THEN {epoch_ms} END)"


def parse_integer_sql(expr: str) -> str:
    """Build SQL that parses an integer with optional sign and space padding; null if invalid."""
    is_integer = rf"regexp_full_match({expr}, ' *[+-]?\d+ *')"
    return f"CASE WHEN {is_integer} THEN try_cast({expr} AS BIGINT) END"


def _json_string_sql(parent_key: str, key: str) -> str:
    return f"""json_extract_string(doc, '$.{parent_key}."{key}"')"""


def _json_integer_sql(expr: str) -> str:
    return f"""CASE json_type({expr})
        WHEN 'BOOLEAN' THEN ({expr}::VARCHAR = 'true')::BIGINT
        WHEN 'DOUBLE' THEN try_cast(trunc(try_cast({expr} AS DOUBLE)) AS BIGINT)
        ELSE {parse_integer_sql(f"json_extract_string({expr}, '$')")} END"""


_INTEGER_COLUMNS = (
    "prompt_length input_tokens output_tokens cache_creation_tokens cache_read_tokens duration_ms"
).split()

_DECODED_CTES = f"""
documents AS (
    SELECT *, CASE WHEN json_valid(message) AND ltrim(message) LIKE '{{%' THEN message END AS doc
    FROM elements
),
given AS (
    SELECT *,
        CASE WHEN coalesce(json_extract(doc, '$.attributes.prompt_length')::VARCHAR, 'null')
                IN ('null', '""', 'false', '0', '0.0', '[]', '{{}}')
            THEN json_extract(doc, '$.attributes."prompt.length"')
            ELSE json_extract(doc, '$.attributes.prompt_length') END AS given_prompt_length,
        {", ".join(f"json_extract(doc, '$.attributes.{n}') AS given_{n}" for n in _INTEGER_COLUMNS[1:])},
        json_extract(doc, '$.attributes.cost_usd') AS given_cost_usd
    FROM documents
),
measured AS (
    SELECT *, {", ".join(f"{_json_integer_sql(f'given_{n}')} AS {n}" for n in _INTEGER_COLUMNS)},
        nullif(coalesce(
            try_cast(trim(json_extract_string(given_cost_usd, '$')) AS DOUBLE),
            try_cast(given_cost_usd AS DOUBLE)), 'nan'::DOUBLE) AS cost_usd
    FROM given
),
loaded AS (
    SELECT *,
        coalesce(CASE WHEN doc IS NULL THEN message ELSE json_extract_string(doc, '$.body') END,
            '{{}}') AS body,
        {_json_string_sql("attributes", "event.name")} AS event_name,
        {_json_string_sql("attributes", "user.email")} AS user_email,
        {_json_string_sql("attributes", "organization.id")} AS organization_id,
        {_json_string_sql("attributes", "session.id")} AS session_id,
        {_json_string_sql("attributes", "terminal.type")} AS terminal_type,
        {_json_string_sql("attributes", "user.account_uuid")} AS user_account_uuid,
        {_json_string_sql("attributes", "prompt")} AS prompt,
        {_json_string_sql("attributes", "model")} AS model,
        {_json_string_sql("attributes", "decision")} AS decision,
        {_json_string_sql("attributes", "tool_name")} AS tool_name,
        {_json_string_sql("resource", "host.name")} AS resource_host_name,
        {_json_string_sql("resource", "host.arch")} AS resource_host_arch,
        {_json_string_sql("resource", "os.type")} AS resource_os_type,
        {_json_string_sql("resource", "os.version")} AS resource_os_version,
        {_json_string_sql("resource", "service.name")} AS service_name,
        {_json_string_sql("resource", "service.version")} AS service_version,
        {_json_string_sql("resource", "user.practice")} AS user_practice,
        {_json_string_sql("resource", "user.profile")} AS user_profile,
        {_json_string_sql("resource", "user.serial")} AS user_serial,
        {event_time_sql('"timestamp"')} AS ts,
        coalesce(input_tokens, 0) + coalesce(output_tokens, 0) AS total_tokens
    FROM measured
)"""

# Both fragments define a "loaded" CTE: one row per log event, with the event table's columns.
LOADED_FROM_BATCHES = f"""
elements AS (
    SELECT batch_id, (generate_subscripts(logevents, 1) - 1)::INTEGER AS position,
        unnest(logevents, recursive := true),
        logstream AS record_logstream, day AS record_day
    FROM log_batches
), {_DECODED_CTES}"""

LOADED_FROM_LINES = f"""
listed AS (
    SELECT line, unnest(json_extract(line, '$.logEvents[*]')) AS element
    FROM (SELECT CASE WHEN json_valid(line) THEN line END AS line FROM log_lines)
),
elements AS (
    SELECT json_extract_string(element, '$.id') AS id,
        {parse_integer_sql("json_extract_string(element, '$.timestamp')")} AS "timestamp",
        json_extract_string(element, '$.message') AS message,
        json_extract_string(line, '$.owner') AS record_owner,
        json_extract_string(line, '$.logGroup') AS record_loggroup,
        json_extract_string(line, '$.logStream') AS record_logstream,
        {parse_integer_sql("json_extract_string(line, '$.year')")} AS record_year,
        {parse_integer_sql("json_extract_string(line, '$.month')")} AS record_month,
        {parse_integer_sql("json_extract_string(line, '$.day')")} AS record_day
    FROM listed
), {_DECODED_CTES}"""


def merge_inserts_sql(target_table: str) -> str:
    """Build SQL for the pending events a merge inserts: the first occurrence of each new ID."""
    return f"""
WITH {LOADED_FROM_BATCHES}
SELECT * FROM loaded ANTI JOIN {target_table} USING (id)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id, position) = 1"""
