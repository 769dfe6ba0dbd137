"""Input and event table schemas, and the source field mappings for event columns."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

EVENTS_TABLE = "telemetry_events"
EMPLOYEES_TABLE = "employees"

# Values of event_name.
PROMPT_EVENT = "user_prompt"
REQUEST_EVENT = "api_request"
ERROR_EVENT = "api_error"
TOOL_DECISION_EVENT = "tool_decision"
TOOL_RESULT_EVENT = "tool_result"

# String event columns, mapped to their source keys in the attributes map.
ATTRIBUTE_COLUMNS = {
    "event_name": "event.name",
    "user_email": "user.email",
    "organization_id": "organization.id",
    "session_id": "session.id",
    "terminal_type": "terminal.type",
    "user_account_uuid": "user.account_uuid",
    "prompt": "prompt",
    "model": "model",
    "decision": "decision",
    "tool_name": "tool_name",
}

# String event columns, mapped to their source keys in the resource map.
RESOURCE_COLUMNS = {
    "resource_host_name": "host.name",
    "resource_host_arch": "host.arch",
    "resource_os_type": "os.type",
    "resource_os_version": "os.version",
    "service_name": "service.name",
    "service_version": "service.version",
    "user_practice": "user.practice",
    "user_profile": "user.profile",
    "user_serial": "user.serial",
}

# Numeric event columns. Each has the same name as its source attribute.
INTEGER_MEASURES = (
    "prompt_length",
    "input_tokens",
    "output_tokens",
    "cache_creation_tokens",
    "cache_read_tokens",
    "duration_ms",
)
MEASURES = (*INTEGER_MEASURES, "cost_usd")

_STRING = StringType()
_LONG = LongType()
_STRING_MAP = MapType(_STRING, _STRING)


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Schema of one log line. Numbers are read as strings and cast later, so that a single
# malformed value does not invalidate the whole envelope.
ENVELOPE = _struct(
    owner=_STRING,
    logGroup=_STRING,
    logStream=_STRING,
    subscriptionFilters=ArrayType(_STRING),
    year=_STRING,
    month=_STRING,
    day=_STRING,
    logEvents=ArrayType(_struct(id=_STRING, timestamp=_STRING, message=_STRING)),
)

MESSAGE = _struct(body=_STRING, attributes=_STRING_MAP, resource=_STRING_MAP)

# The subset of message fields needed for token reports.
_USAGE_KEYS = ("user.email", "model", "input_tokens", "output_tokens")
USAGE_MESSAGE = _struct(attributes=_struct(**dict.fromkeys(_USAGE_KEYS, _STRING)))

EVENTS = _struct(
    id=_STRING,
    body=_STRING,
    timestamp=_LONG,
    event_name=_STRING,
    user_email=_STRING,
    organization_id=_STRING,
    session_id=_STRING,
    terminal_type=_STRING,
    user_account_uuid=_STRING,
    prompt=_STRING,
    prompt_length=_LONG,
    model=_STRING,
    input_tokens=_LONG,
    output_tokens=_LONG,
    cache_creation_tokens=_LONG,
    cache_read_tokens=_LONG,
    duration_ms=_LONG,
    cost_usd=DoubleType(),
    decision=_STRING,
    tool_name=_STRING,
    **dict.fromkeys(RESOURCE_COLUMNS, _STRING),
    raw_attributes=_STRING_MAP,
    raw_resource=_STRING_MAP,
    record_owner=_STRING,
    record_loggroup=_STRING,
    record_logstream=_STRING,
    record_subscriptionfilters=ArrayType(_STRING),
    record_year=_LONG,
    record_month=_LONG,
    record_day=_LONG,
    ts=TimestampNTZType(),
    total_tokens=_LONG,
)

EMPLOYEES = _struct(
    email=_STRING, full_name=_STRING, practice=_STRING, level=_STRING, location=_STRING
)

# Schema of one live feed record; ts is in epoch milliseconds.
LIVE_EVENT = _struct(
    arrival_no=_LONG,
    user_id=_STRING,
    prompt=_STRING,
    prompt_length=_LONG,
    model=_STRING,
    total_tokens=_LONG,
    ts=_LONG,
)
