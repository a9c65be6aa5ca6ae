"""Helpers for referencing columns with arbitrary names and selecting columns by type."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
)

FLOAT_TYPES = (FloatType, DoubleType)
NESTED_TYPES = (ArrayType, MapType, StructType)

_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_MICROSECOND_FORMAT_OPTIONS = f"map('timestampFormat', '{_TIME_FORMAT}XXX', 'timestampNTZFormat', '{_TIME_FORMAT}')"


def quoted(name: str) -> str:
    """Quote a Spark SQL identifier that may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Return ``text`` as a Spark SQL literal, hex-encoded so that escaping rules cannot alter it."""
    return f"string(X'{text.encode().hex()}')"


def integer_array_literal(values: Sequence[int]) -> Column:
    """Build an integer array that appears in the query plan as a single literal, regardless of length."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<bigint>")


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return F.col(quoted(name))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def columns_of_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    """Return the names of the top-level columns of the given types, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def any_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true if any of the given columns is null."""
    return F.expr(" OR ".join(f"{quoted(name)} IS NULL" for name in columns))


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once no matter how often ``func`` references it.

    Spark would otherwise duplicate the generated code for ``expr`` in each branch. On a wide
    table, that makes the generated method too large for the JVM to compile.
    """
    return F.transform(F.array(expr), lambda x: func(x))[0]


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in input order."""
    labels = [
        F.when(condition, label).otherwise("")
        for label, condition in conditions.items()
    ]
    return F.array_remove(F.array(*labels or [F.lit("")]), "")


def row_hash(df: DataFrame, seed: int = 0) -> Column:
    """Return a 64-bit hash of the entire row that is sensitive to null positions."""
    hash_args = [str(seed)]
    for field in df.schema:
        name = quoted(field.name)
        value = (
            f"to_json({name}, {_MICROSECOND_FORMAT_OPTIONS})"
            if isinstance(field.dataType, NESTED_TYPES)
            else name
        )
        hash_args += [value, f"{name} IS NULL"]
    return F.expr(f"xxhash64({', '.join(hash_args)})")
