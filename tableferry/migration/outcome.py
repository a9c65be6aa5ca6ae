"""Write a success or failure marker file to a run's folder for schedulers and users to check."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any

from tableferry.errors import error_text
from tableferry.storage import Location

SUCCESS_FILE = "SUCCESS"
FAILURE_FILE = "FAILED"


def record_outcome(folder: Location, succeeded: bool, **details: Any) -> None:
    marker = folder / (SUCCESS_FILE if succeeded else FAILURE_FILE)
    marker.write_json({"finished_at": datetime.now(UTC).isoformat(), **details})


@contextmanager
def recorded_run(folder: Location) -> Iterator[dict[str, Any]]:
    """Record success with the contents of the yielded dictionary, or record the error and re-raise it."""
    details: dict[str, Any] = {}
    try:
        yield details
    except Exception as error:
        record_outcome(folder, succeeded=False, error=error_text(error))
        raise
    record_outcome(folder, succeeded=True, **details)
