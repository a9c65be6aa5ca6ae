"""Document-level statistics for distinguishing prose from low-quality text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tableferry.llm.arrays import (
    offsets_to_row_indices,
    row_sums,
    mark_run_starts,
    struct_array,
)
from tableferry.llm.stop_words import STOP_WORDS
from tableferry.llm.texts import DictionaryEncodedWords, byte_lengths, map_text_batches

# Each of these statistics is the fraction of a text's words that contain a match for the pattern.
_WORD_PATTERNS = {
    "letter_words": r"\pL",
    "digit_words": r"[0-9]",
    "symbol_words": r"[#*$%&|<>{}=~^]",
    "sentence_ends": r"[.!?]$",
}

STATISTICS = (
    "words",
    "word_length",
    "capital_words",
    "stop_words",
    *_WORD_PATTERNS,
    "top_word",
    "repeated_words",
    "repeated_pairs",
    "repeated_lines",
    "words_per_line",
)


def text_statistics() -> Column:
    """Return the :data:`STATISTICS` of ``text`` as a struct of doubles. All are 0 for a text with no words."""
    return map_text_batches(
        _compute_statistics, ", ".join(f"{name} double" for name in STATISTICS)
    )


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    words = DictionaryEncodedWords.of(texts)
    word_counts = np.diff(words.bounds)
    row_indices = offsets_to_row_indices(words.bounds)
    codes = words.codes.astype(np.int64)

    def average_per_text(word_values: pa.Array) -> np.ndarray:
        return row_sums(
            word_values.to_numpy(zero_copy_only=False)[codes], words.bounds
        ) / np.maximum(word_counts, 1)

    bigram_starts = np.flatnonzero(row_indices[:-1] == row_indices[1:])
    bigram_codes = (
        pa.array(codes[bigram_starts] << 32 | codes[bigram_starts + 1])
        .dictionary_encode()
        .indices.to_numpy()
    )
    line_row_indices, line_codes = _dictionary_encode_lines(texts)
    repeated_word_ratio, top_word_ratio = _compute_repetition_ratios(
        row_indices, codes, len(texts)
    )
    return struct_array(
        words=word_counts.astype(np.float64),
        word_length=average_per_text(pc.utf8_length(words.distinct)),
        capital_words=average_per_text(pc.utf8_is_upper(words.distinct)),
        stop_words=average_per_text(
            pc.is_in(pc.utf8_lower(words.distinct), pa.array(STOP_WORDS))
        ),
        **{
            name: average_per_text(pc.match_substring_regex(words.distinct, pattern))
            for name, pattern in _WORD_PATTERNS.items()
        },
        top_word=top_word_ratio,
        repeated_words=repeated_word_ratio,
        repeated_pairs=_compute_repetition_ratios(
            row_indices[bigram_starts], bigram_codes, len(texts)
        )[0],
        repeated_lines=_compute_repetition_ratios(
            line_row_indices, line_codes, len(texts)
        )[0],
        words_per_line=word_counts
        / np.maximum(np.bincount(line_row_indices, minlength=len(texts)), 1),
    )


def _dictionary_encode_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and dictionary code of each non-blank line."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(line_lists.flatten())
    is_non_blank = byte_lengths(lines) > 0
    return (
        offsets_to_row_indices(line_lists.offsets.to_numpy())[is_non_blank],
        lines.dictionary_encode().indices.to_numpy()[is_non_blank],
    )


def _compute_repetition_ratios(
    row_indices: np.ndarray, codes: np.ndarray, texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's fraction of duplicate items and the relative frequency of its most common item."""
    sorted_keys = np.sort(row_indices << 32 | codes)
    run_starts = np.flatnonzero(mark_run_starts(sorted_keys))
    run_row_indices = sorted_keys[run_starts] >> 32
    run_lengths = np.diff(run_starts, append=len(sorted_keys))
    max_counts = np.zeros(texts, np.int64)
    np.maximum.at(max_counts, run_row_indices, run_lengths)
    totals = np.maximum(np.bincount(row_indices, minlength=texts), 1)
    return (
        np.bincount(run_row_indices, run_lengths - 1, texts) / totals,
        max_counts / totals,
    )
