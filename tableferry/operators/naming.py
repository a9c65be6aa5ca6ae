"""Sanitize and deduplicate identifiers for targets that allow only letters, digits and underscores."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_INVALID_CHARACTER = "[^A-Za-z0-9_]"
_INVALID_START = "^(?![A-Za-z_])"
_PREFIX = "col_"


class _UniqueNameAllocator:
    """Allocates names that are unique under case-insensitive comparison."""

    def __init__(self) -> None:
        self._next_suffix: dict[str, int] = {}

    def claim(self, base: str) -> str:
        name = base
        while name.lower() in self._next_suffix:
            name = f"{base}_{self._next_suffix[base.lower()]}"
            self._next_suffix[base.lower()] += 1
        self._next_suffix[name.lower()] = 2
        return name


def sanitize_identifiers(names: Iterable[str]) -> list[str]:
    """Sanitize names in order, resolving collisions with the first available suffix (_2, _3 and so on)."""
    allocator = _UniqueNameAllocator()
    return [
        allocator.claim(
            re.sub(_INVALID_START, _PREFIX, re.sub(_INVALID_CHARACTER, "_", name))
        )
        for name in names
    ]


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Rename a DataFrame's columns using :func:`sanitize_identifiers`."""
    return df.toDF(*sanitize_identifiers(df.columns))


def sanitize_catalog(catalog: DataFrame) -> DataFrame:
    """Add ``new_name`` to a column catalog, equivalent to applying :func:`sanitize_identifiers` per table.

    Two names can collide only if they share a stem, ignoring case and numeric suffixes. Rows are
    therefore partitioned by stem rather than by table alone, and only the rare stems shared by
    multiple columns are processed in Python, in order and one batch at a time.
    """
    base = F.regexp_replace(
        F.regexp_replace("column_name", _INVALID_CHARACTER, "_"),
        _INVALID_START,
        _PREFIX,
    )
    stem = F.regexp_replace(F.lower("new_name"), r"(?:_[0-9]++)++\z", "")
    partition_cols = ["db_id", "table_name", "__stem"]
    sanitized = (
        catalog.withColumn("new_name", base)
        .withColumn("__stem", stem)
        .withColumn(
            "__contested", F.count("*").over(Window.partitionBy(*partition_cols)) > 1
        )
    )
    collisions = sanitized.filter("__contested").repartition(*partition_cols)
    resolved = collisions.sortWithinPartitions(
        *partition_cols, "ordinal_position", "column_name"
    ).mapInArrow(_resolve_name_collisions, sanitized.schema)
    return (
        sanitized.filter("NOT __contested")
        .unionByName(resolved)
        .drop("__stem", "__contested")
    )


def _resolve_name_collisions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    current_key = None
    allocator = _UniqueNameAllocator()
    for batch in batches:
        names = []
        for *key, base in zip(
            *(
                batch[name].to_pylist()
                for name in ("db_id", "table_name", "__stem", "new_name")
            )
        ):
            if key != current_key:
                current_key = key
                allocator = _UniqueNameAllocator()
            names.append(allocator.claim(base))
        field_index = batch.schema.get_field_index("new_name")
        yield batch.set_column(
            field_index, "new_name", pa.array(names, batch["new_name"].type)
        )
