"""Typed values as the text in which query results are shown and compared."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampType,
)

from tableferry.functions.columns import FLOAT_TYPES, NESTED_TYPES
from tableferry.functions.json_text import to_json_text
from tableferry.functions.temporal import wall_clock

_TYPE_KINDS = (
    (IntegralType, "int"),
    (FLOAT_TYPES, "float"),
    (DecimalType, "decimal"),
    (BooleanType, "bool"),
    (DateType, "date"),
)


def hex_text(payload: Column) -> Column:
    """Bytes as lower-case hex digits."""
    return F.lower(F.hex(payload))


def decimal_text(number: Column) -> Column:
    """A decimal with all its digits. Unlike ``cast``, ``try_cast`` never writes an exponent."""
    return number.try_cast("string")


def result_kind(data_type: DataType) -> str:
    """The name under which comparison profiles know a type."""
    return next(
        (kind for types, kind in _TYPE_KINDS if isinstance(data_type, types)), "text"
    )


def render(value: Column, data_type: DataType) -> Column:
    """A value as text: True or False, UTC clock time, hex for bytes and JSON for nested values."""
    if isinstance(data_type, StringType):
        return value
    if isinstance(data_type, BooleanType):
        return F.when(value, "True").when(~value, "False")
    if isinstance(data_type, TimestampType):
        return wall_clock(value).cast("string")
    if isinstance(data_type, BinaryType):
        return hex_text(value)
    if isinstance(data_type, DecimalType):
        return decimal_text(value)
    if isinstance(data_type, NESTED_TYPES):
        return to_json_text(value)
    return value.cast("string")
