"""Database metadata model: tables, keys and target table definitions."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tableferry.errors import MissingInputError

# Control tables in the target database that track the progress of a batch load.
BOOKKEEPING_TABLES = RECEIPTS_TABLE, REFUSALS_TABLE = (
    "committed_batches",
    "refused_batch_rows",
)

# PostgreSQL's auto-incrementing integer types.
_SERIAL_TYPES = ("smallserial", "serial", "bigserial", "serial2", "serial4", "serial8")
_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}
_CONSTANT = r"\(?(?:'(?P<quoted>(?:[^']|'')*)'|(?P<bare>[-+]?[0-9]*\.?[0-9]+|true|false))\)?(?:::[\w ]+)?"


@dataclass(frozen=True)
class ForeignKey:
    """Columns of a child table whose values must exist in a parent table."""

    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> ForeignKey:
        return cls(
            tuple(data["columns"]), data["parent"], tuple(data["parent_columns"])
        )


@dataclass(frozen=True)
class ColumnLimits:
    """A column's declared constraints. ``default`` applies to future inserts and is never used to fill nulls."""

    required: bool = False
    max_length: int | None = None
    default: str | None = None

    @classmethod
    def declared(
        cls, required: bool, max_length: int | None, default_sql: str | None
    ) -> ColumnLimits:
        """Build limits from catalog metadata. Non-literal defaults are source-specific SQL and are dropped."""
        literal_match = re.fullmatch(_CONSTANT, default_sql or "", re.IGNORECASE)
        default = literal_match and (
            literal_match["bare"] or literal_match["quoted"].replace("''", "'")
        )
        return cls(required, max_length, default)

    @classmethod
    def from_dicts(
        cls, data: Mapping[str, Mapping[str, Any]]
    ) -> dict[str, ColumnLimits]:
        return {name: cls(**limits) for name, limits in data.items()}


@dataclass(frozen=True)
class TableSpec:
    """Source table metadata that a DataFrame schema cannot represent.

    ``kinds`` gives the logical type of loosely typed columns: integer, number, exact_number, boolean,
    date, timestamp, json or binary. ``row_number`` names a unique, non-null integer column that defines
    the export order; for duplicate keys, the first row in that order is loaded. ``utc_offsets`` maps
    a timestamp column to the column holding its source session's UTC offset in minutes.
    ``declared_types`` holds the source's native type names, where known, and ``limits`` its column
    constraints. ``auto_increment`` names the column that the source catalog marks as auto-incrementing.
    """

    primary_key: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    kinds: Mapping[str, str] = field(default_factory=dict)
    row_number: str | None = None
    utc_offsets: Mapping[str, str] = field(default_factory=dict)
    declared_types: Mapping[str, str] = field(default_factory=dict)
    limits: Mapping[str, ColumnLimits] = field(default_factory=dict)
    auto_increment: str | None = None

    @property
    def identity_column(self) -> str | None:
        """The single-column primary key, if the source declares it auto-incrementing. Never inferred from data."""
        if len(self.primary_key) != 1:
            return None
        (name,) = self.primary_key
        is_serial = self.declared_types.get(name, "").lower() in _SERIAL_TYPES
        return name if is_serial or name == self.auto_increment else None

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> TableSpec:
        parsed_fields = {
            "primary_key": tuple(data.get("primary_key", ())),
            "foreign_keys": tuple(
                map(ForeignKey.from_dict, data.get("foreign_keys", ()))
            ),
            "limits": ColumnLimits.from_dicts(data.get("limits", {})),
        }
        return cls(**{**data, **parsed_fields})


@dataclass(frozen=True)
class Database:
    """Named tables, with a spec for those that have keys or loosely typed columns."""

    tables: Mapping[str, DataFrame]
    specs: Mapping[str, TableSpec] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.tables:
            raise MissingInputError("the database has no tables")

    @property
    def spark(self) -> SparkSession:
        return next(iter(self.tables.values())).sparkSession

    def spec(self, table: str) -> TableSpec:
        return self.specs.get(table, TableSpec())

    def only(self, names: Iterable[str] | None) -> Database:
        """Return a database with only the named tables, or all tables if ``names`` is None."""
        names = list(self.tables if names is None else names)
        if unknown := sorted(set(names) - set(self.tables)):
            raise MissingInputError(f"the source has no table {', '.join(unknown)}")
        return Database({name: self.tables[name] for name in names}, self.specs)


@dataclass(frozen=True)
class Identity:
    """An identity column that generates IDs, starting at ``next_id``, for rows inserted without one."""

    column: str
    next_id: int = 1

    def after(self, max_id: int | None) -> Identity:
        """Return an identity advanced past ``max_id``. The counter never decreases."""
        return Identity(self.column, max(self.next_id, (max_id or 0) + 1))


@dataclass(frozen=True)
class TableDefinition:
    """The definition of a table to create in a target.

    ``native_types`` holds the column types in the dialect of ``engine``; other targets derive their
    types from ``schema``. ``collation`` names the collation used to compare the table's string keys.
    """

    name: str
    schema: StructType
    primary_key: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    engine: str | None = None
    native_types: Mapping[str, str] = field(default_factory=dict)
    limits: Mapping[str, ColumnLimits] = field(default_factory=dict)
    collation: str | None = None
    identity: Identity | None = None

    @property
    def last_id(self) -> int:
        """The maximum value of the identity column's data type."""
        return (
            2
            ** (
                _INTEGER_BITS[self.schema[self.identity.column].dataType.simpleString()]
                - 1
            )
            - 1
        )

    def to_dict(self) -> dict[str, Any]:
        return {**asdict(self), "schema": self.schema.jsonValue()}

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> TableDefinition:
        return cls(
            data["name"],
            StructType.fromJson(data["schema"]),
            tuple(data["primary_key"]),
            tuple(map(ForeignKey.from_dict, data["foreign_keys"])),
            data["engine"],
            data["native_types"],
            ColumnLimits.from_dicts(data.get("limits", {})),
            data.get("collation"),
            Identity(**data["identity"]) if data.get("identity") else None,
        )
