"""Tests for secret scanning. All credentials in this module are fake."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string

import pytest

from tableferry.llm import randomness
from tests.llm.corpora import documents


def reference_secret_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text or "")
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text or "")
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text or "")
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize("length", [20, 40, 200])
@pytest.mark.parametrize(
    "encoding", randomness.ENCODINGS[::2], ids=lambda encoding: encoding.name
)
def test_p_values_are_calibrated_for_random_strings(encoding, length):
    rng = random.Random(length)
    samples = [
        "".join(rng.choices(list(encoding.values), k=length)) for _ in range(2000)
    ]
    assert (
        0.02
        < sum(
            randomness.battery_p_value(sample, encoding) <= 0.05 for sample in samples
        )
        / 2000
        < 0.075
    )


def test_each_randomness_test_detects_its_target_pattern():
    assert randomness.symbol_uniformity([3] * 20 + list(range(12)), 16) < 1e-6
    assert randomness.class_uniformity([1] * 30 + [0], [10 / 16, 6 / 16]) < 1e-6
    assert randomness.class_runs([0] * 20 + [1] * 12, [10 / 16, 6 / 16]) < 1e-4
    assert randomness.serial_correlation(list(range(62)), 62) < 1e-6
