"""Plans that validate, flatten and load raw logs and employee directory exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size
from pyspark.sql.types import StringType, StructField, StructType

from tokentrail import schemas
from tokentrail.jobs import event_table, ingest
from tokentrail.jobs.directory import load_employees
from tokentrail.operators import directory, flatten, measures, widen, workforce
from tokentrail.operators.selections import deduplicate_full_rows
from tokentrail.plans import inputs
from tokentrail.plans.sql_parts import LOADED_FROM_BATCHES, LOADED_FROM_LINES, total
from tokentrail.sources.align import align_to_schema
from tokentrail.sources.lines import read_lines
from tokentrail.sources.scratch import new_scratch_path, staged
from tokentrail.sources.tables import append_rows, read_table, replace_table

_NESTED_COLUMNS = ("raw_attributes", "raw_resource", "record_subscriptionfilters")
_FLAT_COLUMNS = [name for name in schemas.EVENTS.names if name not in _NESTED_COLUMNS]


def ingest_logs_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all log and directory files, and return the flat columns of the new event table."""
    warehouse = inputs.create_warehouse(spark)
    logs = inputs.stage_log_files(spark, data_dir)
    employees = inputs.stage_employee_files(spark, data_dir)
    ingest.ingest(spark, logs, employees, warehouse.folder)
    return warehouse.events().select(*_FLAT_COLUMNS, "event_date")


INGEST_LOGS_FULL_REFRESH_SQL = f"""
WITH {LOADED_FROM_LINES}
SELECT {", ".join(f'"{name}"' for name in _FLAT_COLUMNS)}, ts::DATE AS event_date FROM loaded
"""


def seniority_tokens_from_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum tokens per seniority level directly from the log files, without loading a table."""
    lines = read_lines(spark, inputs.stage_log_files(spark, data_dir))
    events = flatten.usage_events(flatten.envelopes(flatten.parse_lines(lines)))
    return workforce.tokens_by_level(events, inputs.employees(spark, data_dir))


SENIORITY_TOKENS_FROM_LOGS_SQL = f"""
WITH {LOADED_FROM_LINES}
SELECT level, {total("total_tokens")} AS tokens
FROM loaded JOIN employees ON user_email = email
GROUP BY level
"""


def dashboard_from_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log files and the directory, then compute the dashboard's panels from the tables."""
    logs = inputs.stage_log_files(spark, data_dir)
    employees = inputs.employees(spark, data_dir)
    return ingest.refresh_dashboard(
        spark, logs, employees, new_scratch_path(spark, "warehouse")
    )


DASHBOARD_FROM_LOGS_SQL = f"""
WITH {LOADED_FROM_LINES}
SELECT 'overview' AS panel, 'events' AS label, count(*) AS value FROM loaded
UNION ALL SELECT 'overview', 'employees', count(*) FROM employees
UNION ALL SELECT 'overview', 'output_tokens', {total("output_tokens")} FROM loaded
UNION ALL SELECT 'overview', 'total_tokens', {total("total_tokens")} FROM loaded
UNION ALL
SELECT 'events_per_day', ts::DATE::VARCHAR, count(*) FROM loaded WHERE ts IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'tokens_by_role', practice, {total("output_tokens")}
FROM loaded JOIN employees ON user_email = email WHERE practice IS NOT NULL GROUP BY 2
UNION ALL
(SELECT 'top_users', user_email, count(*) FROM loaded WHERE user_email IS NOT NULL
 GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 20)
"""


def validate_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw log line's status and event count, and quarantine invalid lines."""
    return ingest.validate_logs(
        inputs.read_log_lines(spark, data_dir), new_scratch_path(spark, "quarantine")
    )


VALIDATE_LOG_LINES_SQL = r"""
WITH parsed AS (SELECT *, CASE WHEN json_valid(line) THEN line END AS doc FROM log_lines)
SELECT line_id, file_name,
    CASE WHEN regexp_full_match(line, '\s*') THEN 'blank'
        WHEN doc IS NULL THEN 'not_json'
        WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
        WHEN json_type(doc, '$.logEvents') NOT IN ('NULL', 'ARRAY') THEN 'bad_events'
        ELSE 'ok' END AS status,
    CASE WHEN status = 'ok' THEN coalesce(json_array_length(doc, '$.logEvents'), 0)::INTEGER END
        AS events
FROM parsed
"""


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pending event's message type, body, and attribute and resource map sizes."""
    decoded = _read_decoded_batches(spark, data_dir)
    return flatten.extract_resource(flatten.extract_attributes(decoded)).select(
        "batch_id",
        "position",
        "id",
        "record_logstream",
        "kind",
        "body",
        size("raw_attributes").alias("attribute_count"),
        size("raw_resource").alias("resource_count"),
        "event_name",
        "resource_host_name",
    )


DECODE_MESSAGES_SQL = f"""
WITH {LOADED_FROM_BATCHES}
SELECT batch_id, position, id, record_logstream,
    CASE WHEN message IS NULL THEN 'null' WHEN doc IS NULL THEN 'text' ELSE 'json' END AS kind,
    body,
    coalesce(list_unique(json_keys(doc, '$.attributes')), 0)::INTEGER AS attribute_count,
    coalesce(list_unique(json_keys(doc, '$.resource')), 0)::INTEGER AS resource_count,
    event_name, resource_host_name
FROM loaded
"""


def extract_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pending event's numeric measures and the number that failed to parse."""
    return measures.extract_measures(_read_decoded_batches(spark, data_dir)).select(
        "batch_id", "position", *schemas.MEASURES, "total_tokens", "invalid_measures"
    )


_LOST_MEASURES = " + ".join(
    f"({name} IS NULL AND json_extract_string(given_{name}, '$') IS NOT NULL)::INTEGER"
    for name in schemas.MEASURES
)

EXTRACT_MEASURES_SQL = f"""
WITH {LOADED_FROM_BATCHES}
SELECT batch_id, position, {", ".join(schemas.MEASURES)}, total_tokens,
    {_LOST_MEASURES} AS invalid_measures
FROM loaded
"""


def append_log_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all pending log batches to a copy of the event table and return the result."""
    path = new_scratch_path(spark, "events")
    replace_table(inputs.events(spark, data_dir), path)
    event_table.append_batches(inputs.read_log_batches(spark, data_dir), path)
    return read_table(spark, path).select(
        "id",
        "ts",
        "event_name",
        "user_email",
        "total_tokens",
        "record_logstream",
        "record_day",
    )


APPEND_LOG_BATCHES_SQL = f"""
WITH {LOADED_FROM_BATCHES}
SELECT id, ts, event_name, user_email, total_tokens, record_logstream, record_day
FROM telemetry_events
UNION ALL
SELECT id, ts, event_name, user_email, total_tokens, record_logstream, record_day FROM loaded
"""


def merge_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending batches into a deduplicated copy of the event table, inserting only new IDs."""
    path = new_scratch_path(spark, "events")
    existing_events = deduplicate_full_rows(inputs.events(spark, data_dir))
    replace_table(existing_events.withColumn("origin", lit("stored")), path)
    batches = inputs.read_log_batches(spark, data_dir)
    event_table.merge_batches(batches, path, new_scratch_path(spark, "set-aside"))
    origin = coalesce("origin", lit("new")).alias("origin")
    return read_table(spark, path).select(
        "id", origin, "ts", "user_email", "total_tokens"
    )


MERGE_NEW_EVENTS_SQL = f"""
WITH {LOADED_FROM_BATCHES}
SELECT DISTINCT id, 'stored' AS origin, ts, user_email, total_tokens FROM telemetry_events
UNION ALL
SELECT id, 'new', ts, user_email, total_tokens
FROM loaded
WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM telemetry_events)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id, position) = 1
"""

_SHOWN_BAG_COLUMNS = (
    "attr_event_timestamp",
    "attr_user_email",
    "attr_prompt_length",
    "attr_input_tokens",
    "attr_model_name",
    "attr_source",
    "attr_success",
    "attr_status_code",
    "attr_tool_result_size_bytes",
    "attr_queue_depth",
    "attr_workspace_kind",
    "res_host_name",
    "res_user_email",
    "res_user_practice",
)


def widen_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event table with one column per map key, and return a subset of those columns."""
    path = new_scratch_path(spark, "wide-events")
    replace_table(widen.widen_bags(inputs.events(spark, data_dir)), path)
    return align_to_schema(
        read_table(spark, path), _build_string_schema("id", *_SHOWN_BAG_COLUMNS)
    )


def _first_entry_sql(name: str) -> str:
    prefix, _, key = name.partition("_")
    entries = f"map_entries({widen.BAGS[prefix]})"
    return f"[e.value FOR e IN {entries} IF replace(e.key, '.', '_') = '{key}'][1] AS {name}"


WIDEN_BAGS_SQL = f"""
SELECT id, {", ".join(map(_first_entry_sql, _SHOWN_BAG_COLUMNS))} FROM telemetry_events
"""


def append_with_new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append pending events with schema evolution and count non-nulls per attribute column."""

    def flatten_attributes(events: DataFrame, appended: bool) -> DataFrame:
        flagged = events.select("id", lit(appended).alias("appended"), "raw_attributes")
        return widen.widen_attributes(flagged).drop("raw_attributes")

    path = new_scratch_path(spark, "wide-events")
    existing_events = flatten_attributes(inputs.events(spark, data_dir), appended=False)
    replace_table(existing_events, path)
    with staged(
        _read_decoded_batches(spark, data_dir).select("id", "raw_attributes")
    ) as staged_events:
        new_events = flatten_attributes(staged_events, appended=True)
        append_rows(new_events, path, evolve=True)
    table = read_table(spark, path)
    return widen.schema_growth_report(
        table, col("appended"), existing_events.schema, new_events.schema
    )


APPEND_WITH_NEW_COLUMNS_SQL = f"""
WITH {LOADED_FROM_BATCHES},
bags AS (
    SELECT false AS appended, map_keys(raw_attributes) AS keys, map_values(raw_attributes) AS texts
    FROM telemetry_events
    UNION ALL
    SELECT true, json_keys(doc, '$.attributes'), json_extract_string(doc, '$.attributes.*')
    FROM loaded
),
cells AS (
    SELECT appended, name, texts[list_position(names, name)] AS value
    FROM (
        SELECT *, unnest(list_distinct(names)) AS name
        FROM (SELECT *, ['attr_' || replace(k, '.', '_') FOR k IN keys] AS names FROM bags)
    )
)
SELECT name AS column_name,
    CASE WHEN bool_and(appended) THEN 'new' WHEN bool_or(appended) THEN 'both' ELSE 'old' END
        AS origin,
    count(value) FILTER (NOT appended) AS old_filled,
    count(value) FILTER (appended) AS new_filled
FROM cells
GROUP BY name
"""

_DIRECTORY_COLUMNS = (*schemas.EMPLOYEES.names, "role")


def load_employee_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all directory exports, and return the standard columns of the new employee table."""
    warehouse = inputs.create_warehouse(spark)
    load_employees(inputs.stage_employee_files(spark, data_dir), warehouse)
    return align_to_schema(
        warehouse.employees(), _build_string_schema("file_name", *_DIRECTORY_COLUMNS)
    )


_CSV_RECORDS = r"""
split AS (
    SELECT *,
        regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",][^,]*|))*') AS closed,
        [nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
            FOR f IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
    FROM employee_lines
),
readable AS (
    SELECT file_name, min(line_id) AS header_id, arg_min(fields, line_id) AS header
    FROM split
    GROUP BY file_name
    HAVING bool_and(closed) AND max(len(fields)) <= len(header)
),
records AS (
    SELECT * FROM split JOIN readable USING (file_name)
    WHERE line_id <> header_id AND NOT regexp_full_match(line, '\s*')
)"""

LOAD_EMPLOYEE_CSV_SQL = f"""
WITH {_CSV_RECORDS}
SELECT file_name,
    {", ".join(f"fields[list_position(header, '{n}')] AS {n}" for n in _DIRECTORY_COLUMNS)}
FROM records
"""


def detect_directory_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each directory record's email and role, detecting the columns from its file header."""
    return directory.detect_directory_columns(
        inputs.read_employee_lines(spark, data_dir)
    )


DETECT_DIRECTORY_COLUMNS_SQL = f"""
WITH {_CSV_RECORDS}
SELECT line_id, file_name,
    coalesce(
        [n FOR n IN {list(directory.EMAIL_COLUMN_RULE.names)} IF list_contains(header, n)][1],
        [n FOR n IN header IF n ILIKE '%email%'][1]) AS email_column,
    coalesce(
        [n FOR n IN {list(directory.ROLE_COLUMN_RULE.names)} IF list_contains(header, n)][1],
        [n FOR n IN header IF n ILIKE '%role%' OR n ILIKE '%title%'][1]) AS role_column,
    CASE WHEN email_column IS NOT NULL THEN fields[list_position(header, email_column)] END
        AS email,
    CASE WHEN role_column IS NOT NULL THEN fields[list_position(header, role_column)] END AS role
FROM records
"""


def role_tokens_from_directory_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load directory exports with inconsistent headers, then sum output tokens per role."""
    return role_report_from_directory_files(spark, data_dir).drop("events")


ROLE_TOKENS_FROM_DIRECTORY_FILES_SQL = f"""
SELECT role, {total("output_tokens")} AS output_tokens
FROM telemetry_events JOIN ({DETECT_DIRECTORY_COLUMNS_SQL}) ON user_email = email
WHERE role IS NOT NULL
GROUP BY role
"""


def role_report_from_directory_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load directory exports with inconsistent headers, then count events and tokens per role."""
    warehouse = inputs.create_warehouse(spark)
    load_employees(inputs.stage_employee_files(spark, data_dir), warehouse)
    return workforce.usage_by_role(
        inputs.events(spark, data_dir), warehouse.employees()
    )


ROLE_REPORT_FROM_DIRECTORY_FILES_SQL = f"""
WITH listed AS ({DETECT_DIRECTORY_COLUMNS_SQL}),
counted AS (
    SELECT role, output_tokens FROM telemetry_events JOIN listed ON user_email = email
    UNION ALL
    SELECT user_practice, output_tokens FROM telemetry_events
    WHERE (SELECT bool_and(email_column IS NULL OR role_column IS NULL) FROM listed)
)
SELECT role, count(*) AS events, {total("output_tokens")} AS output_tokens
FROM counted
WHERE role IS NOT NULL
GROUP BY role
"""


def _read_decoded_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    batches = flatten.carry_envelope(inputs.read_log_batches(spark, data_dir))
    return flatten.decode_message(flatten.explode_events(batches))


def _build_string_schema(*names: str) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])
