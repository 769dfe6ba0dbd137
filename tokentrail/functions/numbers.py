"""Numeric conversions that return null for invalid values instead of failing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, to_json, try_add, when

from tokentrail.functions.columns import ColumnOrName, to_column

# Matches JVM-specific float literals such as "2d" and "0x1p3".
_JVM_ONLY_FLOAT = r"(?i)[\d.][df]\s*$|0x"

# Matches falsy JSON values, which are treated as missing.
_FALSY_JSON = r'^(null|false|""|\[\]|\{\}|-?0(\.0+)?)$'


def lenient_long(value: ColumnOrName) -> Column:
    """Cast a string or JSON (variant) value to bigint, or null if invalid.

    Strings must be digits, with an optional sign and surrounding spaces. JSON numbers are
    truncated toward zero and JSON booleans become 1 or 0.
    """
    return to_column(value).try_cast("bigint")


def lenient_double(value: ColumnOrName) -> Column:
    """Cast a string or JSON (variant) value to double, or null. Accepts ``inf`` and ``nan``."""
    value = to_column(value)
    return when(~value.cast("string").rlike(_JVM_ONLY_FLOAT), value.try_cast("double"))


def first_truthy(preferred: ColumnOrName, fallback: ColumnOrName) -> Column:
    """Return the preferred variant, or the fallback if it is missing, null, false, 0 or empty."""
    preferred = to_column(preferred)
    return when(~to_json(preferred).rlike(_FALSY_JSON), preferred).otherwise(
        to_column(fallback)
    )


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    value = to_column(value)
    return when(F.abs(value) < float("inf"), value)


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(to_column(value), lit(0))


def total_tokens(input_tokens: ColumnOrName, output_tokens: ColumnOrName) -> Column:
    """Add input and output tokens, treating nulls as 0 and returning 0 on 64-bit overflow."""
    return zero_if_null(
        try_add(zero_if_null(input_tokens), zero_if_null(output_tokens))
    )
