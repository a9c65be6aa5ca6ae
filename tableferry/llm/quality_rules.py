"""Quality rules with adaptive thresholds per language and source, using built-in Spark functions.

Typical word length and repetition vary between languages and sources. Each signal's quartiles are
therefore estimated per group with mergeable sketches, and a document fails only if it lies far outside
the interquartile range (IQR). Unlike a fixed percentile cutoff, an IQR threshold removes nothing from a
clean group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.columns import matching_labels, evaluate_once
from tableferry.llm.quantile_sketch import quantiles, roll_up, build_sketches
from tableferry.llm.staging import saved
from tableferry.llm.texts import WORD_PATTERN, text_or_empty
from tableferry.operators.joins import Lookup

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)

_GROUP_COLUMNS = ["lang", "source"]
_SYMBOL = "[#*$%&|<>]"


@dataclass(frozen=True)
class Signal:
    """A ratio of two :data:`COUNTS`.

    ``min_spread`` is a floor on the IQR, so thresholds do not collapse when most documents have similar values.
    """

    name: str
    numerator: str
    denominator: str
    min_spread: float
    low_is_bad: bool = False

    def value(self) -> Column:
        return F.try_divide(self.numerator, self.denominator)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", min_spread=0.5, low_is_bad=True),
    Signal("symbols", "n_symbols", "n_words", min_spread=0.05),
    Signal("repeated_lines", "n_dup_lines", "n_lines", min_spread=0.15),
    Signal("repeated_words", "n_repeat_words", "n_words", min_spread=0.15),
)


def evaluate_quality(
    docs: DataFrame,
    *,
    signals: Sequence[Signal] = SIGNALS,
    iqr_multiplier: float = 3.0,
    min_group_size: int = 50,
    relative_error: float = 0.005,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Return ``doc_id``, the :data:`COUNTS`, ``base_failed``, ``outliers`` and ``kept`` for each row of ``docs``.

    ``base_failed`` flags texts that are too short or too repetitive regardless of group. ``outliers`` lists
    the signals more than ``iqr_multiplier`` IQRs outside the quartiles for the row's ``lang`` and
    ``source``. ``kept`` is true if the row passes both checks. A group with fewer than ``min_group_size``
    texts falls back to the quartiles of its language, then to those of the corpus. The sketches cover all
    texts with at least one word, overestimate a quartile by at most ``relative_error``, and give the same
    thresholds regardless of how ``docs`` is partitioned.

    Null text has no words, a null language or source forms its own group, and a value exactly on a
    threshold passes. Duplicate rows are counted and evaluated individually. Each text is processed in full
    by a single task, however long, and empty input returns no rows.
    """
    doc_counts = saved(
        _with_counts(docs.select("doc_id", *_GROUP_COLUMNS, "text")).drop("text"),
        "text-counts",
    )
    with_quartiles = Lookup.of(
        compute_group_quartiles(doc_counts, signals, min_group_size, relative_error)
    ).join_to(doc_counts, _GROUP_COLUMNS, "left", null_safe=True)
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    results = with_quartiles.select(
        "doc_id",
        *COUNTS,
        ((F.col("n_words") < min_words) | too_repetitive).alias("base_failed"),
        matching_labels(
            {signal.name: _is_outlier(signal, iqr_multiplier) for signal in signals}
        ).alias("outliers"),
    )
    return results.withColumn("kept", ~F.col("base_failed") & (F.size("outliers") == 0))


def _with_counts(docs: DataFrame) -> DataFrame:
    """Add the :data:`COUNTS` columns, computed per row from ``text``."""
    text = text_or_empty()

    def compute_counts(words: Column, lines: Column) -> Column:
        counts = (
            F.size(words),
            F.length(F.array_join(words, "")),
            F.regexp_count(text, F.lit(_SYMBOL)),
            F.size(lines) - F.size(F.array_distinct(lines)),
            F.when(F.size(words) > 3, _words_in_repeated_trigrams(words)).otherwise(0),
            F.size(lines),
        )
        return F.array(
            F.struct(
                *[
                    value.cast("bigint").alias(name)
                    for name, value in zip(COUNTS, counts)
                ]
            )
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    counts_expr = evaluate_once(
        all_words,
        lambda words: evaluate_once(
            non_blank_lines, lambda lines: compute_counts(words, lines)
        ),
    )
    return docs.select("*", F.inline(counts_expr))


def compute_group_quartiles(
    doc_counts: DataFrame,
    signals: Sequence[Signal],
    min_group_size: int,
    relative_error: float,
) -> DataFrame:
    """Return the lower and upper ``quartiles`` to use for each signal, per ``lang`` and ``source``.

    Sketches are built once per group, then merged to get the language and corpus levels.
    """
    exploded_signals = F.posexplode(
        F.array(*[signal.value() for signal in signals])
    ).alias("signal", "value")
    signal_values = doc_counts.filter("n_words > 0").select(
        *_GROUP_COLUMNS, exploded_signals
    )
    sketches = roll_up(
        build_sketches(
            signal_values, [*_GROUP_COLUMNS, "signal"], F.col("value"), relative_error
        ),
        _GROUP_COLUMNS,
    )
    signal_quartiles = [
        F.max(F.when(F.col("signal") == index, F.col("quantiles"))).alias(signal.name)
        for index, signal in enumerate(signals)
    ]
    quartiles_by_level = saved(
        quantiles(sketches, [0.25, 0.75])
        .groupBy(*_GROUP_COLUMNS, "level")
        .agg(
            F.max("count").alias("texts"),
            F.struct(*signal_quartiles).alias("quartiles"),
        ),
        "quartiles",
    )
    reliable_quartiles = F.when(F.col("texts") >= min_group_size, F.col("quartiles"))
    language_quartiles = Lookup.of(
        quartiles_by_level.filter("level = 1").select(
            "lang", reliable_quartiles.alias("of_language")
        )
    )
    corpus_quartiles = (
        quartiles_by_level.filter("level = 2").select("quartiles").scalar()
    )
    groups = language_quartiles.join_to(
        quartiles_by_level.filter("level = 0"), ["lang"], "left", null_safe=True
    )
    return groups.select(
        *_GROUP_COLUMNS,
        F.coalesce(reliable_quartiles, "of_language", corpus_quartiles).alias(
            "quartiles"
        ),
    )


def _is_outlier(signal: Signal, iqr_multiplier: float) -> Column:
    q1, q3 = (F.col("quartiles")[signal.name][index] for index in (0, 1))
    margin = iqr_multiplier * F.greatest(q3 - q1, F.lit(signal.min_spread))
    return (signal.value() > q3 + margin) | (
        F.lit(signal.low_is_bad) & (signal.value() < q1 - margin)
    )


def _words_in_repeated_trigrams(words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Candidates are found by sorting integers that pack a trigram's hash (high bits) and position (low bits).
    Their words are then compared to rule out hash collisions.
    """

    def encode_trigram(pos: Column) -> Column:
        return F.shiftleft(
            F.xxhash64(words[pos], words[pos + 1], words[pos + 2]), 32
        ).bitwiseOR(pos.cast("bigint"))

    def decode_trigram(packed: Column) -> Column:
        pos = packed.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", words[pos], words[pos + 1], words[pos + 2]).alias(
                "triple"
            ),
            pos.alias("at"),
        )

    packed_hashes = F.transform(F.sequence(F.lit(0), F.size(words) - 3), encode_trigram)
    candidates = _find_duplicates(
        packed_hashes, lambda packed: F.shiftright(packed, 32)
    )
    duplicates = _find_duplicates(
        F.transform(candidates, decode_trigram), lambda trigram: trigram["triple"]
    )
    covered_positions = F.transform(
        duplicates, lambda trigram: F.sequence(trigram["at"], trigram["at"] + 2)
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Items must sort by their key first."""

    def filter_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            return (key(item) == key(F.get(sorted_items, index - 1))) | (
                key(item) == key(F.get(sorted_items, index + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return evaluate_once(F.sort_array(items), filter_duplicates)
