"""A durable record of which tables are loaded and verified, and under which plan."""

from __future__ import annotations

import hashlib
import json
import re
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from tableferry.model import TableDefinition
from tableferry.storage import Location


def plan_digest(label: str, table: TableDefinition) -> str:
    """Return a plan ID that changes whenever the label or the table definition changes."""
    return hashlib.sha256(
        json.dumps([label, table.to_dict()], sort_keys=True).encode()
    ).hexdigest()


@dataclass(frozen=True)
class Ledger:
    """An append-only load log in which each table's latest entry is its current state. Use one ledger per target."""

    folder: Location

    def verified_rows(self, table: str, plan_id: str) -> int | None:
        """Return the table's verified row count if its latest load finished under this plan, otherwise None."""
        return self._latest(table, plan_id).get("verified_rows")

    def is_filling(self, table: str, plan_id: str) -> bool:
        """Return whether an unfinished load under this plan emptied the table, so all its rows belong to that load."""
        return self._latest(table, plan_id).get("filling", False)

    def record(
        self, table: str, plan_id: str, verified_rows: int | None, filling: bool = False
    ) -> None:
        """Append an entry. An entry without a row count marks the start of a load and invalidates earlier entries."""
        entry = {"plan_id": plan_id, "verified_rows": verified_rows, "filling": filling}
        self._entry(table, self._latest_number(table) + 1).write_json(
            {**entry, "at": datetime.now(UTC).isoformat()}
        )

    def _latest(self, table: str, plan_id: str) -> dict[str, Any]:
        entry = (
            self._entry(table, latest_number).read_json()
            if (latest_number := self._latest_number(table))
            else {}
        )
        return entry if entry.get("plan_id") == plan_id else {}

    def _latest_number(self, table: str) -> int:
        file_names = self.folder.named(table).children()
        return max(
            (
                int(match[1])
                for name in file_names
                if (match := re.fullmatch(r"(\d+)\.json", name))
            ),
            default=0,
        )

    def _entry(self, table: str, number: int) -> Location:
        return self.folder.named(table) / f"{number:06d}.json"
