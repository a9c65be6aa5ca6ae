"""Collations that determine how a target compares string keys.

Keys that are distinct in the source may collide in the target, and an orphaned foreign key may match a
parent row there. Collations are used only for comparison and never modify stored values.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tableferry.errors import MigrationError
from tableferry.functions.columns import column, columns_of_type

# All Unicode spaces share a collation weight; accents, format characters and most control characters are ignorable.
_UNICODE_PADDING_PATTERN = (
    r"(?<!\p{Zs})\p{Zs}[\p{Zs}\p{Cf}\x{300}-\x{36F}\x00-\x08\x0E-\x1F\x7F]*+\z"
)
_SPACE_PADDING_PATTERN = r"(?<! ) ++\z"


@dataclass(frozen=True)
class Collation:
    """String comparison using the Spark collation ``rules``, after stripping the ``padding`` regex from both values."""

    name: str
    character_set: str | None = None
    rules: str | None = None
    padding: str | None = None

    def compared(self, text: Column) -> Column:
        """Return a grouping and join key with the target's equality semantics."""
        unpadded = F.regexp_replace(text, self.padding, "") if self.padding else text
        return F.collate(unpadded, self.rules) if self.rules else unpadded

    def key(self, df: DataFrame, columns: Sequence[str]) -> list[Column]:
        """Return the key columns, applying this collation to string columns only."""
        string_cols = columns_of_type(df, StringType)
        return [
            self.compared(column(name)) if name in string_cols else column(name)
            for name in columns
        ]

    def affects(self, df: DataFrame, columns: Sequence[str]) -> bool:
        """Return whether distinct values of the key can compare equal under this collation."""
        return bool(self.rules or self.padding) and not set(columns).isdisjoint(
            columns_of_type(df, StringType)
        )


EXACT = Collation("exact")
PADDED = Collation("padded", padding=_SPACE_PADDING_PATTERN)
UNICODE_CI = Collation(
    "utf8mb4_unicode_ci", "utf8mb4", "UNICODE_CI_AI", _UNICODE_PADDING_PATTERN
)

_ALL_COLLATIONS = (
    EXACT,
    PADDED,
    UNICODE_CI,
    Collation("utf8mb4_bin", "utf8mb4", padding=_SPACE_PADDING_PATTERN),
    Collation("utf8mb4_0900_ai_ci", "utf8mb4", "UNICODE_CI_AI"),
    Collation("utf8mb4_0900_as_ci", "utf8mb4", "UNICODE_CI"),
    Collation("utf8mb4_0900_bin", "utf8mb4"),
)

COLLATIONS = {collation.name: collation for collation in _ALL_COLLATIONS}


def find_collation(name: str) -> Collation:
    if name not in COLLATIONS:
        raise MigrationError(
            f"there is no collation {name}; choose one of {', '.join(COLLATIONS)}"
        )
    return COLLATIONS[name]
