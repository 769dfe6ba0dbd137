"""Helpers for naming and selecting columns whose names come from data."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode_outer, lit, stack, transform
from pyspark.sql.types import StructField

ColumnOrName = Column | str

# Field metadata key for a column's original name, before name collisions were resolved.
SOURCE_NAME = "source_name"


def quoted(name: str) -> str:
    """Quote an identifier with backticks so that Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def to_column(value: ColumnOrName) -> Column:
    """Resolve a string as a literal top-level column name; return a Column unchanged."""
    return col(quoted(value)) if isinstance(value, str) else value


def source_name(field: StructField) -> str:
    """Return the field's original name, without any suffix from :func:`deduplicate_names`."""
    return field.metadata.get(SOURCE_NAME, field.name)


def deduplicate_names(names: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Append ``__2``, ``__3``... to names that are duplicated or already in ``taken``.

    Names are compared case-insensitively, as in Spark. The first occurrence keeps its name.
    """
    names = list(names)
    reserved = {name.lower() for name in names}
    used = {name.lower() for name in taken}
    unique_names = []
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in used or (
            suffix > 1 and candidate.lower() in reserved
        ):
            suffix += 1
            candidate = f"{name}__{suffix}"
        used.add(candidate.lower())
        unique_names.append(candidate)
    return unique_names


def stack_columns(columns: Mapping[str, Column]) -> Column:
    """Return a generator expression that unpivots the columns into (label, value) rows."""
    stack_args = [
        arg for label, value in columns.items() for arg in (lit(label), value)
    ]
    return stack(lit(len(columns)), *stack_args)


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so that it is evaluated once per row.

    Predicate pushdown inlines a projected expression into a downstream filter, evaluating it
    twice. Spark cannot push that filter below a generator.
    """
    return explode_outer(array(expr))


def bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once however often ``func`` references it."""
    return transform(array(expr), func)[0]
