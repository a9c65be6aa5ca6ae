"""Statistical tests for whether a string was sampled uniformly from its encoding's alphabet."""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise


@dataclass(frozen=True)
class Encoding:
    """An alphabet split into character classes, such as digits and uppercase letters."""

    name: str
    classes: tuple[str, ...]

    @cached_property
    def values(self) -> dict[str, int]:
        return {symbol: value for value, symbol in enumerate("".join(self.classes))}

    @cached_property
    def class_of(self) -> dict[str, int]:
        return {
            symbol: class_id
            for class_id, symbols in enumerate(self.classes)
            for symbol in symbols
        }

    @cached_property
    def class_shares(self) -> list[float]:
        return [len(symbols) / len(self.values) for symbols in self.classes]


# Smallest alphabet first. The two base64 punctuation characters are too rare to test as their own class,
# so they are grouped with the digits.
ENCODINGS = (
    Encoding("hex", (string.digits, "abcdef")),
    Encoding("hex", (string.digits, "ABCDEF")),
    Encoding("base32", ("234567", string.ascii_uppercase)),
    Encoding("base32", ("234567", string.ascii_lowercase)),
    Encoding("base36", (string.digits, string.ascii_uppercase)),
    Encoding("base36", (string.digits, string.ascii_lowercase)),
    Encoding("base62", (string.digits, string.ascii_uppercase, string.ascii_lowercase)),
    Encoding(
        "base64", (string.digits + "+/", string.ascii_uppercase, string.ascii_lowercase)
    ),
    Encoding(
        "base64url",
        (string.digits + "-_", string.ascii_uppercase, string.ascii_lowercase),
    ),
)


def randomness_p_value(candidate: str) -> Encoding | None:
    """Return the encoding with the smallest alphabet that contains every character of ``candidate``.

    Returns None if no encoding matches or the string uses only one character class, like a word or a number.
    """
    symbols = set(candidate)
    for encoding in ENCODINGS:
        if symbols <= encoding.values.keys():
            return (
                encoding
                if len({encoding.class_of[symbol] for symbol in symbols}) > 1
                else None
            )
    return None


def battery_p_value(candidate: str, encoding: Encoding) -> float:
    """Run all randomness tests and combine their p-values with Simes' method.

    The result is the probability that a random string of the same length shows at least as much structure.
    """
    values = [encoding.values[symbol] for symbol in candidate]
    classes = [encoding.class_of[symbol] for symbol in candidate]
    p_values = [
        symbol_uniformity(values, len(encoding.values)),
        class_uniformity(classes, encoding.class_shares),
        class_runs(classes, encoding.class_shares),
        serial_correlation(values, len(encoding.values)),
    ]
    return min(len(p_values) * p / rank for rank, p in enumerate(sorted(p_values), 1))


def symbol_uniformity(values: Sequence[int], alphabet_size: int) -> float:
    """Return the p-value of Pearson's chi-squared test on symbol counts.

    Secrets are often shorter than their alphabet, which makes the standard approximation inaccurate. The
    statistic is instead compared to a chi-squared distribution matched to its exact mean, variance and skewness.
    """
    n = len(values)
    statistic = (
        alphabet_size / n * sum(count**2 for count in Counter(values).values()) - n
    )
    variance = 2 * (alphabet_size - 1) * (n - 1) / n
    third_moment = (
        4 * (alphabet_size - 1) * (n - 1) * (alphabet_size + 2 * n - 6) / n**2
    )
    dof = 8 * variance**3 / third_moment**2
    return _chi_squared_tail(
        dof + (statistic - alphabet_size + 1) * math.sqrt(2 * dof / variance), dof
    )


def class_uniformity(classes: Sequence[int], class_probs: Sequence[float]) -> float:
    """Return the p-value of a chi-squared test on character class counts, which detects short identifiers."""
    n, counts = len(classes), Counter(classes)
    statistic = sum(
        (counts[class_id] - n * prob) ** 2 / (n * prob)
        for class_id, prob in enumerate(class_probs)
    )
    return _chi_squared_tail(statistic, len(class_probs) - 1)


def class_runs(classes: Sequence[int], class_probs: Sequence[float]) -> float:
    """Return the p-value of a runs test for too few or too many class transitions between adjacent symbols."""
    num_pairs = len(classes) - 1
    p_same_pair, p_same_triple = (
        sum(prob**power for prob in class_probs) for power in (2, 3)
    )
    variance = num_pairs * p_same_pair * (1 - p_same_pair) + 2 * (num_pairs - 1) * (
        p_same_triple - p_same_pair**2
    )
    transitions = sum(prev != curr for prev, curr in pairwise(classes))
    return _two_sided_p_value(
        (transitions - num_pairs * (1 - p_same_pair)) / math.sqrt(variance)
    )


def serial_correlation(values: Sequence[int], alphabet_size: int) -> float:
    """Return the p-value of a lag-1 autocorrelation test on the symbols' alphabet indices."""
    mean = (alphabet_size - 1) / 2
    variance = (alphabet_size**2 - 1) / 12
    product_sum = sum((prev - mean) * (curr - mean) for prev, curr in pairwise(values))
    return _two_sided_p_value(product_sum / (variance * math.sqrt(len(values) - 1)))


def _two_sided_p_value(z_score: float) -> float:
    return math.erfc(abs(z_score) / math.sqrt(2))


def _chi_squared_tail(statistic: float, dof: float) -> float:
    """Return the chi-squared upper-tail probability using the Wilson-Hilferty cube-root approximation."""
    variance = 2 / (9 * dof)
    return (
        math.erfc((math.cbrt(statistic / dof) - 1 + variance) / math.sqrt(2 * variance))
        / 2
    )
