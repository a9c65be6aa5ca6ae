"""Migration plans: declarative source-to-target column mappings.

Plans are serialized as JSON, can be reviewed and edited by hand, and contain no credentials or code.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import Any

from tableferry.engines import ENGINES
from tableferry.functions.collations import Collation, find_collation
from tableferry.model import ColumnLimits, ForeignKey


@dataclass(frozen=True)
class ColumnPlan:
    """Conversion plan for a target column.

    The cleaning ``steps`` are applied to the ``source`` column in order, then ``reader`` parses
    the result. A parse failure rejects the row, or yields null if the column is ``lenient``.
    Rows that violate ``limits`` are also rejected. Steps and readers are registered in
    ``plans.conversions``.
    """

    source: str
    name: str
    steps: tuple[str, ...] = ()
    reader: str | None = None
    lenient: bool = False
    native_type: str | None = None
    limits: ColumnLimits = ColumnLimits()

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> ColumnPlan:
        parsed_fields = {
            "steps": tuple(data.get("steps", ())),
            "limits": ColumnLimits(**data.get("limits", {})),
        }
        return cls(**{**data, **parsed_fields})


@dataclass(frozen=True)
class TablePlan:
    """Conversion plan for a target table. Keys and ``row_number`` use target names.

    ``generated_key`` names a surrogate key column, added when the source has no key. For foreign keys
    also listed in ``lenient_keys``, orphaned references are set to null and the row is kept.
    With ``auto_increment``, the target generates primary keys for new rows, continuing from the maximum loaded ID.
    """

    source: str
    name: str
    columns: tuple[ColumnPlan, ...]
    primary_key: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    generated_key: str | None = None
    row_number: str | None = None
    lenient_keys: tuple[ForeignKey, ...] = ()
    auto_increment: bool = False

    @property
    def target_columns(self) -> list[str]:
        return [
            *filter(None, [self.generated_key]),
            *(col.name for col in self.columns),
        ]

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> TablePlan:
        parsed_fields = {
            "columns": tuple(map(ColumnPlan.from_dict, data["columns"])),
            "primary_key": tuple(data.get("primary_key", ())),
            "foreign_keys": tuple(
                map(ForeignKey.from_dict, data.get("foreign_keys", ()))
            ),
            "lenient_keys": tuple(
                map(ForeignKey.from_dict, data.get("lenient_keys", ()))
            ),
        }
        return cls(**{**data, **parsed_fields})


@dataclass(frozen=True)
class MigrationPlan:
    """Table plans for a migration to ``engine``. If set, ``collation`` overrides the engine's default."""

    engine: str
    tables: tuple[TablePlan, ...]
    collation: str | None = None

    @property
    def key_collation(self) -> Collation:
        return (
            find_collation(self.collation)
            if self.collation
            else ENGINES[self.engine].collation
        )

    def table(self, name: str) -> TablePlan:
        return {table.name: table for table in self.tables}[name]

    def to_dict(self) -> dict[str, Any]:
        return asdict(self)

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> MigrationPlan:
        return cls(
            data["engine"],
            tuple(map(TablePlan.from_dict, data["tables"])),
            data.get("collation"),
        )
