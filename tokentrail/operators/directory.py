"""Consolidation of CSV exports with different schemas into one employee directory.

The input is a table of lines (see :mod:`tokentrail.sources.lines`). A file's first line is its
header. Each file is only ever aggregated to a one-row summary, so files may be of any size.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    array_size,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    min_by,
    posexplode,
    size,
    transform,
    when,
)

from tokentrail import schemas
from tokentrail.functions.columns import SOURCE_NAME, to_column, deduplicate_names
from tokentrail.functions.csv_fields import csv_fields
from tokentrail.functions.text import is_blank
from tokentrail.operators.joins import join_summary


@dataclass(frozen=True)
class ColumnDetectionRule:
    """Detects a column: the first of ``names`` that exists, else the leftmost containing a hint.

    Ingestion applies the rule per file and stores the result in the column named by ``detected``.
    That column takes precedence because it is the only one that covers records from every file.
    """

    detected: str
    names: tuple[str, ...]
    hints: tuple[str, ...]

    def find(self, columns: Collection[str]) -> str | None:
        """Apply the rule to a table's column names."""
        exact_matches = [
            name for name in (self.detected, *self.names) if name in columns
        ]
        hint_matches = [
            name for name in columns if any(hint in name.lower() for hint in self.hints)
        ]
        return next(iter(exact_matches + hint_matches), None)

    def find_in(self, header: Column) -> Column:
        """Apply the rule to an array of column names in each row."""
        exact_matches = F.filter(
            lit(list(self.names)), lambda name: array_contains(header, name)
        )
        hint_matches = F.filter(
            header, lambda name: name.rlike(f"(?i){'|'.join(self.hints)}")
        )
        return get(concat(exact_matches, hint_matches), 0)


# Column names that directory systems use for email and role, in priority order.
EMAIL_COLUMN_RULE = ColumnDetectionRule(
    "detected_email",
    ("email", "user_email", "user.email", "user_email_address"),
    ("email",),
)
ROLE_COLUMN_RULE = ColumnDetectionRule(
    "detected_role",
    (
        "role",
        "user_role",
        "job_role",
        "position",
        "user_practice",
        "practice",
        "user.practice",
    ),
    ("role", "title"),
)

# Flags records whose source file has both an email and a role column.
BOTH_DETECTED_COLUMN = "detected_both"

# Reports compare these columns as strings, so they stay strings even if every value is numeric.
_TEXT_COLUMNS = {
    *schemas.EMPLOYEES.names,
    *EMAIL_COLUMN_RULE.names,
    *ROLE_COLUMN_RULE.names,
}

# Other columns take the first type that matches all their values. Leading zeros indicate an
# identifier, and very long digit strings would lose precision, so both stay strings.
_TYPE_PATTERNS = {
    "bigint": r"^ *[+-]?(0|[1-9]\d{0,17}) *$",
    "double": r"^ *[+-]?((0|[1-9]\d{0,14})(\.\d*)?|\.\d+)([eE][+-]?\d+)? *$",
    "boolean": r"(?i)^ *(true|false) *$",
}


def with_email_key(employees: DataFrame) -> DataFrame:
    """Add ``email_key``: the directory's email column as a string, or null if it has none."""
    return employees.withColumn(
        "email_key", _resolve_column(employees, EMAIL_COLUMN_RULE)
    )


def with_role(employees: DataFrame) -> DataFrame:
    """Set ``role`` to the directory's role column as a string, or null if it has none."""
    return employees.withColumn("role", _resolve_column(employees, ROLE_COLUMN_RULE))


def has_email_and_role_columns(employees: DataFrame) -> bool:
    """Return whether at least one source file has both an email and a role column."""
    if BOTH_DETECTED_COLUMN in employees.columns:
        return not employees.where(BOTH_DETECTED_COLUMN).isEmpty()
    return all(
        rule.find(employees.columns) for rule in (EMAIL_COLUMN_RULE, ROLE_COLUMN_RULE)
    )


def select_standard_columns(employees: DataFrame) -> DataFrame:
    """Select ``email``, ``full_name``, ``practice``, ``level`` and ``location``, null if missing.

    The email comes from each file's detected column. A missing practice falls back to the role.
    """
    existing_columns = {name.lower() for name in employees.columns}
    values = {
        name: (col(name) if name in existing_columns else lit(None)).cast("string")
        for name in schemas.EMPLOYEES.names
    }
    values["email"] = _resolve_column(employees, EMAIL_COLUMN_RULE)
    values["practice"] = coalesce(
        values["practice"], _resolve_column(employees, ROLE_COLUMN_RULE)
    )
    return employees.select([value.alias(name) for name, value in values.items()])


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into ``fields`` (null on an unclosed quote) and flag ``blank`` lines."""
    return lines.select(
        "file_name",
        "line_id",
        csv_fields("line").alias("fields"),
        is_blank("line").alias("blank"),
    )


def summarize_files(parsed_lines: DataFrame) -> DataFrame:
    """Return one row per file: ``header_id``, ``header`` and, if unreadable, its ``problem``."""
    files = parsed_lines.groupBy("file_name").agg(
        F.min("line_id").alias("header_id"),
        min_by("fields", "line_id").alias("header"),
        bool_or(col("fields").isNull()).alias("open_quote"),
        F.max(array_size("fields")).alias("widest"),
    )
    parse_error = when(col("open_quote"), "unclosed_quote").when(
        col("widest") > size("header"), "too_many_fields"
    )
    header = _disambiguate_header_names(col("header"))
    return files.select(
        "file_name", "header_id", header.alias("header"), parse_error.alias("problem")
    )


def detect_directory_columns(lines: DataFrame) -> DataFrame:
    """Return each readable record's email and role, with the names of their source columns."""
    parsed_lines = parse_csv_lines(lines)
    return (
        _filter_readable_lines(
            parsed_lines, _with_detected_column_names(summarize_files(parsed_lines))
        )
        .where("is_record")
        .select(
            "line_id",
            "file_name",
            "email_column",
            "role_column",
            _get_field(col("email_column")).alias("email"),
            _get_field(col("role_column")).alias("role"),
        )
    )


def build_directory_table(parsed_lines: DataFrame, files: DataFrame) -> DataFrame:
    """Combine all readable files into a table of ``file_name`` and a typed column per header name.

    Appends ``detected_email`` and ``detected_role`` if any file has the corresponding column. If
    both are added, ``detected_both`` flags the records whose source file has both.
    """
    lines = _filter_readable_lines(parsed_lines, _with_detected_column_names(files))
    types = _infer_column_types(lines)
    rules = {"email_column": EMAIL_COLUMN_RULE, "role_column": ROLE_COLUMN_RULE}
    reserved_names = [
        "file_name",
        BOTH_DETECTED_COLUMN,
        *(rule.detected for rule in rules.values()),
    ]
    names = deduplicate_names(types, taken=reserved_names)
    columns = [
        _get_field(lit(source))
        .cast(data_type)
        .alias(name, metadata={SOURCE_NAME: source})
        for name, (source, data_type) in zip(names, types.items(), strict=True)
    ]
    detected_columns = [
        _get_field(col(name)).alias(rule.detected)
        for name, rule in rules.items()
        if rule.find(types)
    ]
    if len(detected_columns) == len(rules):
        has_both = col("email_column").isNotNull() & col("role_column").isNotNull()
        detected_columns.append(has_both.alias(BOTH_DETECTED_COLUMN))
    return lines.where("is_record").select("file_name", *columns, *detected_columns)


def _with_detected_column_names(files: DataFrame) -> DataFrame:
    header = col("header")
    return files.withColumns(
        {
            "email_column": EMAIL_COLUMN_RULE.find_in(header),
            "role_column": ROLE_COLUMN_RULE.find_in(header),
        }
    )


def _resolve_column(employees: DataFrame, rule: ColumnDetectionRule) -> Column:
    name = rule.find(employees.columns)
    return (to_column(name) if name else lit(None)).cast("string")


def _disambiguate_header_names(header: Column) -> Column:
    """Disambiguate empty and duplicate header names by appending their position."""

    def rename(name: Column, index: Column) -> Column:
        is_first = array_position(header, name) == index + 1
        suffixed_name = concat_ws("__", coalesce(name, lit("unnamed")), index + 1)
        return when(is_first, name).otherwise(suffixed_name)

    return transform(header, rename)


def _filter_readable_lines(parsed_lines: DataFrame, files: DataFrame) -> DataFrame:
    lines = join_summary(
        parsed_lines, files.where(col("problem").isNull()), ["file_name"]
    )
    is_record = ~col("blank") & (col("line_id") != col("header_id"))
    return lines.withColumn("is_record", is_record)


def _get_field(name: Column) -> Column:
    return get("fields", array_position("header", name).cast("int") - 1)


def _infer_column_types(lines: DataFrame) -> dict[str, str]:
    """Infer a type per header name, ordered with known columns first, then by header position."""
    cells = lines.select(
        "is_record", "fields", posexplode("header").alias("index", "name")
    )
    value = when(col("is_record"), get("fields", "index"))
    type_matches = [
        when(bool_and(value.rlike(p)), name) for name, p in _TYPE_PATTERNS.items()
    ]
    inferred = (
        cells.groupBy("name")
        .agg(
            F.min("index").alias("first"),
            coalesce(*type_matches, lit("string")).alias("type"),
        )
        .collect()
    )
    inferred.sort(key=lambda row: (row.name not in _TEXT_COLUMNS, row.first, row.name))
    return {
        row.name: "string" if row.name in _TEXT_COLUMNS else row.type
        for row in inferred
    }
