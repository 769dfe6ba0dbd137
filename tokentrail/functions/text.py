"""String helpers for normalising names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, nullif, trim

from tokentrail.functions.columns import ColumnOrName, to_column


def trim_and_lower(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces and convert to lowercase."""
    return lower(trim(to_column(text)))


def canonical_name(*candidates: ColumnOrName) -> Column:
    """Trim the candidates and return the first non-empty one in lowercase, or null if none."""
    trimmed = [nullif(trim(to_column(candidate)), lit("")) for candidate in candidates]
    return lower(coalesce(*trimmed))


def is_blank(text: ColumnOrName) -> Column:
    """Return whether the text is empty or contains only whitespace."""
    return ~to_column(text).rlike(r"(?U)\S")
