"""Lossless CSV reading and writing.

The files follow RFC 4180 and PostgreSQL's null convention: an unquoted empty cell is null and
a quoted one is an empty string. All other strings are written unchanged. Binary values are encoded
as hex, nested values as JSON, and timestamps as ISO 8601 in UTC with microsecond precision.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, StringType, StructField, StructType

from tableferry.execution import write_with_count
from tableferry.functions.columns import NESTED_TYPES, column, columns_of_type
from tableferry.operators.cleaning import convert_columns
from tableferry.sources.csv_folder import RFC_4180_READ_OPTIONS

# Files with quoted line breaks are not splittable across tasks, so cap their size.
ROWS_PER_FILE = 250_000

_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}
_TIMESTAMPS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_JSON = {"ignoreNullFields": "false", "timeZone": "UTC", **_TIMESTAMPS}

# In a single-column table an empty cell would be a blank line, which is skipped on read. Nulls use
# this marker instead, and strings that look like it are escaped with an extra backslash.
_SINGLE_COLUMN_NULL_MARKER = "\\N"

_log = logging.getLogger(__name__)


def write_csv(
    rows: DataFrame,
    path: str,
    compression: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> int:
    """Write a new folder of UTF-8 CSV files, each with a header, and return the row count."""
    encoded_df = convert_columns(rows, columns_of_type(rows, BinaryType), F.hex)
    encoded_df = convert_columns(
        encoded_df,
        columns_of_type(rows, *NESTED_TYPES),
        lambda value: F.to_json(value, _JSON),
    )
    null_value = ""
    if len(rows.columns) == 1:
        null_value = _SINGLE_COLUMN_NULL_MARKER
        encoded_df = _regexp_replace_strings(encoded_df, r"\A(\\+N)\z", r"\\$1")
    options = {
        **_DIALECT,
        **_TIMESTAMPS,
        "nullValue": null_value,
        "emptyValue": '""',
        "maxRecordsPerFile": rows_per_file,
    }
    row_count = write_with_count(
        encoded_df,
        lambda df: df.write.options(**options).csv(path, compression=compression),
    )
    _log.info("wrote %d rows to %s", row_count, path)
    return row_count


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by :func:`write_csv`. Fail on a mismatched header or a malformed record."""
    encoded_types = {
        field.name: field.dataType
        for field in schema
        if isinstance(field.dataType, (BinaryType, *NESTED_TYPES))
    }
    csv_schema = StructType(
        [
            StructField(f.name, StringType() if f.name in encoded_types else f.dataType)
            for f in schema
        ]
    )
    # Spark reads an unquoted empty cell as nullValue; a sentinel that matches no data keeps '' distinct from null.
    null_value = _SINGLE_COLUMN_NULL_MARKER if len(schema) == 1 else uuid.uuid4().hex
    rows = (
        spark.read.schema(csv_schema)
        .options(**{**_DIALECT, **RFC_4180_READ_OPTIONS})
        .csv(path, nullValue=null_value, enforceSchema=False, mode="FAILFAST")
    )
    if len(schema) == 1:
        rows = _regexp_replace_strings(rows, r"\A\\(\\+N)\z", "$1")
    return rows.withColumns(
        {
            name: _decode_column(column(name), data_type)
            for name, data_type in encoded_types.items()
        }
    )


def _decode_column(text: Column, data_type: DataType) -> Column:
    return (
        F.from_json(text, data_type, _JSON)
        if isinstance(data_type, NESTED_TYPES)
        else F.unhex(text)
    )


def _regexp_replace_strings(
    rows: DataFrame, pattern: str, replacement: str
) -> DataFrame:
    string_columns = columns_of_type(rows, StringType)
    return convert_columns(
        rows, string_columns, lambda text: F.regexp_replace(text, pattern, replacement)
    )
