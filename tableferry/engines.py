"""Type mappings, table constraints and DDL generation for each target engine."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    NumericType,
    StructType,
)

from tableferry.functions.booleans import TRUTHY_STRINGS
from tableferry.functions.collations import (
    EXACT,
    PADDED,
    UNICODE_CI,
    Collation,
    find_collation,
)
from tableferry.functions.columns import NESTED_TYPES
from tableferry.model import ColumnLimits, ForeignKey, TableDefinition

_DEFAULT_KEY_LENGTH = 255


def type_family(data_type: DataType) -> str:
    """Return the key used to look up a Spark type in engine and route type mappings."""
    if isinstance(data_type, NESTED_TYPES):
        return "nested"
    return "decimal" if isinstance(data_type, DecimalType) else data_type.simpleString()


@dataclass(frozen=True)
class Engine:
    """The SQL dialect and capabilities of a target database engine.

    ``types`` maps type families to native types. ``max_key_length`` is the maximum combined length, in
    characters, of a key's string columns, or None if keys may be unbounded. ``collation`` is used to compare
    keys unless a plan overrides it. ``identity_clause`` is None if auto-increment columns are unsupported.
    ``before_load`` lists the session setup statements needed to store every value unmodified.
    """

    name: str
    quote_mark: str
    types: Mapping[str, str]
    bounded_text: str = "VARCHAR({})"
    sortable_text: str = "{}"
    default_clause: str = "DEFAULT ({})"
    row_at_offset: str = "LIMIT 1 OFFSET {}"
    backslash_escapes: bool = False
    max_key_length: int | None = None
    enforces_primary_key: bool = True
    requires_primary_key: bool = False
    keeps_foreign_keys: bool = True
    plain_names_only: bool = False
    appends_only: bool = False
    has_nested_types: bool = False
    batch_size: int = 1000
    collation: Collation = EXACT
    collation_option: str = ""
    identity_clause: str | None = "GENERATED BY DEFAULT AS IDENTITY (START WITH {})"
    identity_option: str = ""
    identity_type: str | None = None
    before_load: tuple[str, ...] = ()

    def quote(self, *names: str) -> str:
        """Return a comma-separated list of quoted identifiers."""
        quote_char = self.quote_mark
        return ", ".join(
            quote_char + name.replace(quote_char, quote_char * 2) + quote_char
            for name in names
        )

    def literal(self, text: str) -> str:
        """Return ``text`` as an escaped SQL string literal."""
        return (
            "'"
            + (
                re.sub(r"['\\]", r"\\\g<0>", text)
                if self.backslash_escapes
                else text.replace("'", "''")
            )
            + "'"
        )

    def key_lengths(self, max_lengths: Mapping[str, int]) -> dict[str, int]:
        """Size a key's string columns to fit ``max_lengths``, subject to the index key length limit."""
        budget, lengths = self.max_key_length, {}
        for name in sorted(max_lengths, key=max_lengths.get):
            lengths[name] = min(
                max(max_lengths[name], 1), budget // (len(max_lengths) - len(lengths))
            )
            budget -= lengths[name]
        return {
            name: max(size, min(size + budget // len(lengths), _DEFAULT_KEY_LENGTH))
            for name, size in lengths.items()
        }

    def native_type(self, data_type: DataType, max_length: int | None = None) -> str:
        if self.has_nested_types and isinstance(data_type, ArrayType):
            return f"ARRAY<{self.native_type(data_type.elementType)}>"
        if self.has_nested_types and isinstance(data_type, StructType):
            fields = [
                f"{self.quote(field.name)} {self.native_type(field.dataType)}"
                for field in data_type
            ]
            return f"STRUCT<{', '.join(fields)}>"
        family = type_family(data_type)
        if family == "string" and max_length:
            return self.bounded_text.format(max_length)
        return self.types[family].format(type=data_type)

    def create_table(self, table: TableDefinition) -> str:
        """Build the CREATE TABLE statement. String keys of unknown length use the maximum index key length."""
        type_overrides = table.native_types if table.engine == self.name else {}
        keys = sorted(
            [table.primary_key, *(key.columns for key in table.foreign_keys)], key=len
        )
        key_length_limits = {
            name: (self.max_key_length or 0) // len(key) for key in keys for name in key
        }
        identity_col = (
            table.identity.column if table.identity and self.identity_clause else None
        )
        # If the id range is exhausted, clamp the counter to the last id, which the primary key then rejects.
        next_id = identity_col and min(table.identity.next_id, table.last_id)
        definitions = []
        for field in table.schema:
            limits = table.limits.get(field.name, ColumnLimits())
            length = limits.max_length or key_length_limits.get(field.name)
            parts = [
                self.quote(field.name),
                type_overrides.get(field.name)
                or self.native_type(field.dataType, length),
            ]
            if limits.required or field.name in table.primary_key:
                parts.append("NOT NULL")
            if field.name == identity_col:
                parts[1] = self.identity_type or parts[1]
                parts.append(self.identity_clause.format(next_id))
            elif limits.default is not None:
                parts.append(
                    self.default_clause.format(
                        self._constant(limits.default, field.dataType)
                    )
                )
            definitions.append(" ".join(parts))
        pk_clause = f"PRIMARY KEY ({self.quote(*table.primary_key)})"
        pk_declared_elsewhere = self.requires_primary_key or (
            identity_col and "PRIMARY KEY" in self.identity_clause
        )
        if (
            table.primary_key
            and self.enforces_primary_key
            and not pk_declared_elsewhere
        ):
            definitions.append(pk_clause)
        collation = (
            find_collation(table.collation) if table.collation else self.collation
        )
        options = (
            self.requires_primary_key and pk_clause,
            identity_col and self.identity_option.format(next_id),
            collation.character_set
            and self.collation_option.format(collation=collation),
        )
        statement = (
            f"CREATE TABLE {self.quote(table.name)} (\n  "
            + ",\n  ".join(definitions)
            + "\n)"
        )
        return " ".join([statement, *filter(None, options)])

    def add_foreign_key(self, table: str, key: ForeignKey) -> str:
        return (
            f"ALTER TABLE {self.quote(table)} ADD CONSTRAINT {self.quote(constraint_name(table, key))} "
            f"FOREIGN KEY ({self.quote(*key.columns)}) "
            f"REFERENCES {self.quote(key.parent)} ({self.quote(*key.parent_columns)})"
        )

    def drop_foreign_key(self, table: str, key: ForeignKey) -> str:
        return f"ALTER TABLE {self.quote(table)} DROP CONSTRAINT {self.quote(constraint_name(table, key))}"

    def schema_script(self, tables: Iterable[TableDefinition]) -> str:
        """Build the DDL script. Foreign keys are added after all tables to support circular references."""
        tables = list(tables)
        statements = [*self.before_load, *map(self.create_table, tables)]
        statements += [
            self.add_foreign_key(table.name, key)
            for table in tables
            for key in table.foreign_keys
        ]
        return "".join(f"{statement};\n\n" for statement in statements)

    def _constant(self, text: str, data_type: DataType) -> str:
        if isinstance(data_type, BooleanType):
            return "TRUE" if text.lower() in TRUTHY_STRINGS else "FALSE"
        is_number = isinstance(data_type, NumericType) and re.fullmatch(
            r"(?i)[-+]?[0-9.]+|true|false", text
        )
        return text if is_number else self.literal(text)


def constraint_name(table: str, key: ForeignKey) -> str:
    """Return a deterministic constraint name that fits every engine's identifier length limit."""
    return "fk_" + hashlib.sha256(repr((table, key)).encode()).hexdigest()[:16]


POSTGRESQL = Engine(
    "postgresql",
    quote_mark='"',
    types={
        "tinyint": "SMALLINT",
        "smallint": "SMALLINT",
        "int": "INTEGER",
        "bigint": "BIGINT",
        "float": "REAL",
        "double": "DOUBLE PRECISION",
        "decimal": "NUMERIC({type.precision},{type.scale})",
        "boolean": "BOOLEAN",
        "string": "TEXT",
        "binary": "BYTEA",
        "date": "DATE",
        "timestamp": "TIMESTAMP WITH TIME ZONE",
        "timestamp_ntz": "TIMESTAMP",
        "nested": "TEXT",
    },
)

MYSQL = Engine(
    "mysql",
    quote_mark="`",
    types={
        "tinyint": "TINYINT(1)",
        "smallint": "SMALLINT",
        "int": "INT",
        "bigint": "BIGINT",
        "float": "FLOAT",
        "double": "DOUBLE",
        "decimal": "DECIMAL({type.precision},{type.scale})",
        "boolean": "TINYINT(1)",
        "string": "LONGTEXT",
        "binary": "LONGBLOB",
        "date": "DATE",
        "timestamp": "DATETIME(6)",
        "timestamp_ntz": "DATETIME(6)",
        "nested": "LONGTEXT",
    },
    backslash_escapes=True,
    max_key_length=768,
    collation=UNICODE_CI,
    collation_option="DEFAULT CHARSET={collation.character_set} COLLATE={collation.name}",
    identity_clause="AUTO_INCREMENT",
    identity_option="AUTO_INCREMENT={}",
    # Prevent MySQL from replacing an id of 0 with an auto-generated value.
    before_load=(
        "SET SESSION sql_mode = CONCAT_WS(',', NULLIF(@@sql_mode, ''), 'NO_AUTO_VALUE_ON_ZERO')",
    ),
)

SPANNER = Engine(
    "spanner",
    quote_mark="`",
    types={
        **dict.fromkeys(("tinyint", "smallint", "int", "bigint"), "INT64"),
        **dict.fromkeys(("float", "double"), "FLOAT64"),
        "decimal": "NUMERIC",
        "boolean": "BOOL",
        "string": "STRING(MAX)",
        "binary": "BYTES(MAX)",
        "date": "DATE",
        "timestamp": "TIMESTAMP",
        "timestamp_ntz": "TIMESTAMP",
        "nested": "STRING(MAX)",
    },
    bounded_text="STRING({})",
    backslash_escapes=True,
    requires_primary_key=True,
    keeps_foreign_keys=False,
    plain_names_only=True,
    batch_size=500,
    identity_clause=None,
)

BIGQUERY = Engine(
    "bigquery",
    quote_mark="`",
    types={
        **SPANNER.types,
        "decimal": "BIGNUMERIC({type.precision},{type.scale})",
        "string": "STRING",
        "binary": "BYTES",
        "timestamp_ntz": "DATETIME",
        "nested": "JSON",
    },
    bounded_text="STRING({})",
    backslash_escapes=True,
    enforces_primary_key=False,
    keeps_foreign_keys=False,
    appends_only=True,
    has_nested_types=True,
    identity_clause=None,
)

# Derby and SQLite are embedded and need no server, which makes them useful for trial migrations.
DERBY = Engine(
    "derby",
    quote_mark='"',
    types={
        **POSTGRESQL.types,
        "string": "CLOB",
        "binary": "BLOB",
        "timestamp": "TIMESTAMP",
        "nested": "CLOB",
    },
    sortable_text="CAST({} AS VARCHAR(2000))",
    default_clause="DEFAULT {}",
    row_at_offset="OFFSET {} ROWS FETCH FIRST ROW ONLY",
    max_key_length=2000,
    collation=PADDED,
)

SQLITE = Engine(
    "sqlite",
    quote_mark='"',
    types={
        **dict.fromkeys(("tinyint", "smallint", "int", "bigint"), "BIGINT"),
        **dict.fromkeys(("float", "double"), "REAL"),
        **dict.fromkeys(("string", "decimal", "nested"), "TEXT"),
        **dict.fromkeys(("timestamp", "timestamp_ntz"), "TIMESTAMP"),
        "boolean": "BOOLEAN",
        "binary": "BLOB",
        "date": "DATE",
    },
    keeps_foreign_keys=False,
    identity_clause="PRIMARY KEY AUTOINCREMENT",
    identity_type="INTEGER",
)

ENGINES = {
    engine.name: engine
    for engine in (POSTGRESQL, MYSQL, SPANNER, BIGQUERY, DERBY, SQLITE)
}
