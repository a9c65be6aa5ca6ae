"""Table-level cleaning operators. Each is a projection that preserves every row and needs no shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DecimalType,
    StringType,
    TimestampType,
)

from tableferry.functions import nulls, parsing, temporal, text
from tableferry.functions.booleans import BOOLEAN_POLICIES, is_truthy
from tableferry.functions.columns import (
    FLOAT_TYPES,
    NESTED_TYPES,
    column,
    columns_of_type,
    matching_labels,
    evaluate_once,
)
from tableferry.functions.json_text import is_json, to_json_text
from tableferry.functions.rendering import decimal_text, hex_text

Conversion = Callable[[Column], Column]

PARSERS: dict[str, Conversion] = {
    "bigint": parsing.parse_integer,
    "double": parsing.parse_float,
    "boolean": is_truthy,
    "date": parsing.parse_date,
    "timestamp": parsing.parse_instant,
    "timestamp_ntz": parsing.parse_wall_clock,
    "binary": parsing.parse_hex,
}

TEMPORAL_STYLES: dict[str, Conversion] = {
    "date": lambda col: parsing.parse_date(col).cast("string"),
    "datetime": lambda col: temporal.format_datetime(parsing.parse_wall_clock(col)),
    "iso": lambda col: evaluate_once(parsing.parse_instant(col), temporal.iso_text),
}


def convert_columns(
    rows: DataFrame, columns: Iterable[str], conversion: Conversion
) -> DataFrame:
    """Apply ``conversion`` to each of the given columns."""
    return rows.withColumns({name: conversion(column(name)) for name in columns})


def normalize_nulls(
    rows: DataFrame, policy: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Replace null markers with null according to ``policy``, in ``columns`` or by default all string columns."""
    selected_columns = columns_of_type(rows, StringType) if columns is None else columns
    return convert_columns(rows, selected_columns, nulls.NULL_POLICIES[policy])


def normalize_booleans(
    rows: DataFrame, columns: Sequence[str], policy: str
) -> DataFrame:
    """Convert flag columns according to a boolean policy."""
    return convert_columns(rows, columns, BOOLEAN_POLICIES[policy])


def null_special_floats(
    rows: DataFrame, numeric_string_columns: Sequence[str] = ()
) -> DataFrame:
    """Replace NaN and infinite values with null in all float columns and the given numeric string columns."""
    finite_df = convert_columns(
        rows, columns_of_type(rows, *FLOAT_TYPES), nulls.null_non_finite
    )
    return convert_columns(
        finite_df, numeric_string_columns, nulls.null_special_float_text
    )


def clean_text(
    rows: DataFrame, strip: bool = True, drop_carriage_returns: bool = True
) -> DataFrame:
    """Trim whitespace and remove carriage returns in every string column."""
    columns = columns_of_type(rows, StringType)
    if strip:
        rows = convert_columns(rows, columns, text.strip)
    if drop_carriage_returns:
        rows = convert_columns(rows, columns, text.drop_carriage_returns)
    return rows


def cast_columns(rows: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Parse string columns into ``types``. Invalid values become null, and ``failed_columns`` lists their columns."""
    aliases = {
        name: f"__parsed_{index}"
        for index, name in enumerate(rows.columns)
        if name in types
    }
    parsed_df = rows.withColumns(
        {aliases[name]: PARSERS[types[name]](column(name)) for name in types}
    )
    failures = {
        name: column(name).isNotNull() & F.isnull(alias)
        for name, alias in aliases.items()
    }
    replacements = {name: F.col(alias) for name, alias in aliases.items()}
    return parsed_df.withColumns(
        {**replacements, "failed_columns": matching_labels(failures)}
    ).drop(*aliases.values())


def format_temporal(rows: DataFrame, styles: Mapping[str, str]) -> DataFrame:
    """Reformat date and timestamp strings as ``date``, ``datetime`` or ``iso``. Malformed values become null."""
    return rows.withColumns(
        {name: TEMPORAL_STYLES[style](column(name)) for name, style in styles.items()}
    )


def strip_timezone(
    rows: DataFrame, zone: str = "UTC", utc_offsets: Mapping[str, str] | None = None
) -> DataFrame:
    """Convert timestamps to the source session's local time, without a time zone.

    ``utc_offsets`` maps a timestamp column to the column holding the session's UTC offset in minutes.
    Timestamp columns without an entry use ``zone``.
    """
    offset_columns = utc_offsets or {}
    return rows.withColumns(
        {
            name: (
                temporal.wall_clock(column(name), column(offset_columns[name]))
                if name in offset_columns
                else temporal.to_local_timestamp(column(name), zone)
            )
            for name in columns_of_type(rows, TimestampType)
        }
    )


def decimals_to_text(
    rows: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Convert ``columns``, or by default all decimal columns, to strings without losing precision."""
    return convert_columns(
        rows,
        columns_of_type(rows, DecimalType) if columns is None else columns,
        decimal_text,
    )


def nested_to_json(rows: DataFrame) -> DataFrame:
    """Serialize array, map and struct columns as JSON strings."""
    return convert_columns(rows, columns_of_type(rows, *NESTED_TYPES), to_json_text)


def validate_json(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``invalid_json``, listing the given columns whose value is neither valid JSON nor a null marker."""
    failures = {
        name: ~text.strip(column(name)).isin(*nulls.NULL_MARKERS)
        & ~is_json(column(name))
        for name in columns
    }
    return rows.withColumn("invalid_json", matching_labels(failures))


def binary_to_hex(rows: DataFrame) -> DataFrame:
    """Encode binary columns as hex strings, which ``cast_columns`` can decode back to bytes."""
    return convert_columns(rows, columns_of_type(rows, BinaryType), hex_text)


def conform_direct(
    rows: DataFrame, zone: str = "UTC", utc_offsets: Mapping[str, str] | None = None
) -> DataFrame:
    """Convert a typed table for a target without booleans, zones, wide decimals or nested values."""
    return (
        normalize_booleans(rows, columns_of_type(rows, BooleanType), "bool_to_bit")
        .transform(strip_timezone, zone, utc_offsets)
        .transform(decimals_to_text)
        .transform(nested_to_json)
    )
