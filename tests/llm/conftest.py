"""Shared fixtures for the corpus operator tests."""

from __future__ import annotations

from pathlib import Path

import pytest

from tableferry.session import session_settings


@pytest.fixture(scope="session")
def corpus_dir(data_root: Path) -> Path:
    return data_root / "sf0.01"


@pytest.fixture
def as_on_a_cluster(spark):
    """Prevent small test tables from being broadcast, coalesced into one partition or sent in one Arrow batch."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    with session_settings(spark, settings):
        yield
