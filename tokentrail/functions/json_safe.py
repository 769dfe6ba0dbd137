"""Conversion of values of any type to a form that can be serialised as strict JSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    struct,
    transform,
    transform_keys,
    transform_values,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    FractionalType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tokentrail.functions.numbers import finite_or_null
from tokentrail.functions.times import from_epoch_us, to_iso


def to_json_safe(value: Column, data_type: DataType) -> Column:
    """Convert a value to its JSON-safe representation.

    Non-finite numbers become null, decimals become doubles, timestamps become UTC ISO strings
    and map keys become strings. Arrays, maps and structs are converted recursively; those that
    need no conversion are returned unchanged.
    """
    if not _needs_rewrite(data_type):
        return value
    match data_type:
        case DecimalType():
            return value.cast("double")
        case TimestampNTZType():
            return to_iso(value)
        case TimestampType():
            return to_iso(from_epoch_us(unix_micros(value)))
        case ArrayType(elementType=item_type):
            return transform(value, lambda item: to_json_safe(item, item_type))
        case MapType(keyType=key_type, valueType=item_type):
            safe_values = transform_values(
                value, lambda _, item: to_json_safe(item, item_type)
            )
            return transform_keys(
                safe_values, lambda key, _: _map_key_to_string(key, key_type)
            )
        case StructType(fields=fields):
            safe_fields = [
                to_json_safe(value[f.name], f.dataType).alias(f.name) for f in fields
            ]
            return when(value.isNotNull(), struct(*safe_fields))
    return finite_or_null(value)


def _map_key_to_string(key: Column, key_type: DataType) -> Column:
    # Non-finite keys would become null, which maps don't allow, so fall back to a plain cast.
    return coalesce(to_json_safe(key, key_type).cast("string"), key.cast("string"))


def _needs_rewrite(data_type: DataType) -> bool:
    match data_type:
        case ArrayType(elementType=item_type):
            return _needs_rewrite(item_type)
        case MapType(keyType=key_type, valueType=item_type):
            return not isinstance(key_type, StringType) or _needs_rewrite(item_type)
        case StructType(fields=fields):
            return any(_needs_rewrite(field.dataType) for field in fields)
    return isinstance(data_type, (FractionalType, TimestampType, TimestampNTZType))
