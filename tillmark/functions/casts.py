"""Casts that raise an error instead of returning null, regardless of the session's ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tillmark.functions import utc


def strict_cast(value: Column, type_name: str, label: str) -> Column:
    """Cast ``value`` to ``type_name``, raising on failure. ``label`` identifies the value in the error message."""
    return _raise_on_failed_cast(value.try_cast(type_name), value, type_name, label)


def convert_column(name: str, source_type: DataType, target_type: DataType) -> Column:
    """Convert a column to ``target_type``. Naive timestamps are treated as UTC, and numeric precision loss raises."""
    value = col(name)
    type_name = target_type.simpleString()
    if source_type == target_type:
        return value
    if isinstance(target_type, TimestampType) and isinstance(
        source_type, TimestampNTZType
    ):
        return utc.from_timestamp_ntz(value)
    if isinstance(target_type, TimestampType):
        return _raise_on_failed_cast(
            utc.try_parse(value.cast("string")), value, type_name, name
        )
    if isinstance(target_type, DateType) and isinstance(source_type, TimestampType):
        return utc.date_of(value)
    if isinstance(target_type, NumericType) and isinstance(
        source_type, FractionalType | StringType
    ):
        converted = value.try_cast(type_name)
        comparison_type = (
            "double" if isinstance(source_type, StringType) else source_type
        )
        is_lossless = converted.try_cast(comparison_type) == value.try_cast(
            comparison_type
        )
        return _raise_on_failed_cast(
            when(is_lossless, converted), value, type_name, name
        )
    return strict_cast(value, type_name, name)


def _raise_on_failed_cast(
    converted: Column, original: Column, type_name: str, label: str
) -> Column:
    message = concat(
        lit(f"{label} does not fit {type_name}: "), original.cast("string")
    )
    return coalesce(converted, when(original.isNotNull(), raise_error(message)))
