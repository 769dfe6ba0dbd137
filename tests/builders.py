"""Test data builders. All people, addresses and prompts in the tests are synthetic."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tokentrail import schemas
from tokentrail.sources.scratch import create_literal_df

EPOCH = dt.datetime(1970, 1, 1)

# This time falls in the DST gap, so it does not exist in the test session's time zone.
START = dt.datetime(2024, 3, 10, 2, 30)

_BATCHES_SCHEMA = (
    "batch_id bigint, owner string, loggroup string, logstream string, "
    "subscriptionfilters array<string>, year bigint, month bigint, day bigint, "
    "logevents array<struct<id: string, timestamp: bigint, message: string>>"
)


def timestamp_at(**offset: float) -> dt.datetime:
    """Return the timestamp at the given offset from START."""
    return START + dt.timedelta(**offset)


def epoch_ms_at(**offset: float) -> int:
    """Return :func:`timestamp_at` as epoch milliseconds."""
    return (timestamp_at(**offset) - EPOCH) // dt.timedelta(milliseconds=1)


def make_log_event(
    event_id: str | None, attributes: dict | None = None, **overrides: object
) -> dict:
    """Build a log event whose JSON message contains the given attributes."""
    message = json.dumps({"body": "app.api_request", "attributes": attributes or {}})
    return {"id": event_id, "timestamp": epoch_ms_at(), "message": message} | overrides


def make_log_line(*events: object, **overrides: object) -> str:
    """Build a JSON log line containing the given events."""
    return json.dumps(
        {"owner": "o", "logStream": "s", "day": 1, "logEvents": events} | overrides
    )


def write_lines(path: Path, lines: Iterable[str]) -> str:
    """Write lines to a text file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


@dataclass(frozen=True)
class DataFrameBuilder:
    """Build DataFrames from Python values; omitted columns default to null."""

    spark: SparkSession

    def frame(self, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
        return create_literal_df(self.spark, list(rows), ddl)

    def values(self, data_type: str, values: Iterable) -> DataFrame:
        return self.frame(f"value {data_type}", [(value,) for value in values])

    def events(self, *rows: dict) -> DataFrame:
        defaults = {"raw_attributes": {}, "raw_resource": {}, "total_tokens": 0}
        records = [
            defaults | {"id": f"e{index:04d}"} | row for index, row in enumerate(rows)
        ]
        return self._records(schemas.EVENTS, records)

    def employees(self, *rows: dict) -> DataFrame:
        return self._records(schemas.EMPLOYEES, rows)

    def feed(self, *rows: dict) -> DataFrame:
        records = [{"arrival_no": index} | row for index, row in enumerate(rows)]
        return self._records(schemas.LIVE_EVENT, records)

    def batches(self, *event_lists: list[dict] | None) -> DataFrame:
        rows = [
            {"batch_id": n, "logevents": events} for n, events in enumerate(event_lists)
        ]
        return self._records(StructType.fromDDL(_BATCHES_SCHEMA), rows)

    def lines(self, **files: Sequence[str]) -> DataFrame:
        file_lines = [(name, line) for name, lines in files.items() for line in lines]
        rows = [(line_id, *line) for line_id, line in enumerate(file_lines)]
        return self.frame("line_id bigint, file_name string, line string", rows)

    def _records(self, schema: StructType, records: Sequence[dict]) -> DataFrame:
        assert all(set(record) <= set(schema.names) for record in records)
        return self.frame(
            schema.toDDL(), [[r.get(name) for name in schema.names] for r in records]
        )
