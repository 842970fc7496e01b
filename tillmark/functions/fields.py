"""Field parsing and format validation for CSV extracts."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampType,
)


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse a field as ``data_type``, returning null if it is malformed, invalid or out of range.

    A plain cast is too lenient: it rounds ``1.239`` and accepts ``2022`` as a date.
    """
    if isinstance(data_type, StringType):
        return text
    cast_input = (
        concat(text, lit("Z")) if isinstance(data_type, TimestampType) else text
    )
    return when(
        text.rlike(rf"\A(?:{_get_format_pattern(data_type)})\z"),
        cast_input.try_cast(data_type.simpleString()),
    )


def _get_format_pattern(data_type: DataType) -> str:
    match data_type:
        case IntegralType():
            return r"-?\d+"
        case DecimalType(scale=scale):
            return rf"-?\d+(?:\.\d{{0,{scale}}})?"
        case BooleanType():
            return r"(?i)1|0|true|false"
        case DateType():
            return r"\d{4}-\d\d-\d\d"
        case TimestampType():
            return r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}"
    raise ValueError(f"extracts have no format for {data_type.simpleString()}")
