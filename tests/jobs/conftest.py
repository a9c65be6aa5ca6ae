"""Datasets that every job is tested against."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.jobs import awkward


@pytest.fixture(scope="session", params=["given", "awkward"])
def data_dir(
    request: pytest.FixtureRequest,
    data_root: Path,
    tmp_path_factory: pytest.TempPathFactory,
) -> Path:
    if request.param == "given":
        return data_root / "sf0.01"
    return awkward.build_edge_case_dataset(
        data_root / "sf0.001", tmp_path_factory.mktemp("awkward")
    )
