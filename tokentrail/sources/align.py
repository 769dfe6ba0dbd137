"""Schema alignment and evolution by column name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from tokentrail.functions.columns import (
    SOURCE_NAME,
    quoted,
    source_name,
    deduplicate_names,
)


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order, filling missing ones with null and dropping extras.

    Columns are matched by exact source name, so names that differ only in case are never swapped.
    """
    columns_by_source = {source_name(field): quoted(field.name) for field in df.schema}
    select_exprs = [
        f"{columns_by_source.get(source_name(f), 'NULL')} AS {quoted(f.name)}"
        for f in schema
    ]
    return df.selectExpr(*select_exprs).to(schema.toNullable())


def grow_schema(schema: StructType, other: StructType) -> StructType:
    """Return ``schema`` with new columns from ``other`` appended. Existing names are preserved."""
    existing_sources = {source_name(field) for field in schema}
    new_fields = [
        field for field in other if source_name(field) not in existing_sources
    ]
    unique_names = deduplicate_names(map(source_name, new_fields), taken=schema.names)
    renamed_fields = [
        StructField(name, field.dataType, metadata={SOURCE_NAME: source_name(field)})
        for name, field in zip(unique_names, new_fields, strict=True)
    ]
    return StructType([*schema, *renamed_fields])


def union_aligned(
    first_df: DataFrame, *other_dfs: DataFrame, evolve: bool = False
) -> DataFrame:
    """Union DataFrames using the first one's schema, or the merged schema if ``evolve`` is set."""
    schema = first_df.schema
    if evolve:
        schema = reduce(grow_schema, (df.schema for df in other_dfs), schema)
    return reduce(
        DataFrame.union, (align_to_schema(df, schema) for df in (first_df, *other_dfs))
    )
