"""Tests for quality rules with thresholds per language and source. The low-quality documents are synthetic."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from tableferry.llm import jobs, jobs_sql
from tableferry.llm.quality_rules import COUNTS, SIGNALS, evaluate_quality
from tests.helpers import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose, read_stored_rows


def reference_quality_signals(doc_id, text):
    words = [word.decode() for word in (text or "").encode().split()]
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    counts = (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        len(lines),
    )
    return doc_id, *counts, len(words) < 50 or 2 * n_repeated > len(words)


def reference_quartile(values, probability):
    """Return the largest value in the same 0.5% logarithmic bucket as the exact quartile."""
    exact = sorted(values)[math.ceil(probability * len(values)) - 1]
    buckets = {
        value: value and (math.ceil(math.log(value) / math.log1p(0.005)),)
        for value in values
    }
    return max(value for value, bucket in buckets.items() if bucket == buckets[exact])


def reference_outliers(rows):
    counts_by_doc = {
        doc_id: reference_quality_signals(doc_id, text)[1:] for doc_id, text, *_ in rows
    }
    signals_by_group = defaultdict(dict)
    for doc_id, _, lang, source in rows:
        if (counts := dict(zip(COUNTS, counts_by_doc[doc_id])))["n_words"]:
            for group in ((lang, source), (lang,), ()):
                signals_by_group[group][doc_id] = [
                    counts[signal.numerator] / counts[signal.denominator]
                    for signal in SIGNALS
                ]
    quartiles = {
        group: [
            (reference_quartile(values, 0.25), reference_quartile(values, 0.75))
            for values in zip(*signals_by_doc.values())
        ]
        for group, signals_by_doc in signals_by_group.items()
        if len(signals_by_doc) >= 50 or not group
    }
    for doc_id, _, lang, source in rows:
        group_quartiles = (
            quartiles.get((lang, source)) or quartiles.get((lang,)) or quartiles[()]
        )
        outliers = []
        for signal, value, (lower, upper) in zip(
            SIGNALS, signals_by_group[()].get(doc_id, ()), group_quartiles
        ):
            margin = 3 * max(upper - lower, signal.min_spread)
            outliers += [signal.name] * (
                value > upper + margin or (signal.low_is_bad and value < lower - margin)
            )
        yield doc_id, not counts_by_doc[doc_id][-1] and not outliers, ",".join(outliers)


def test_counts_match_reference_for_edge_case_rows(spark):
    rows = [
        (1, "a b c\n \n \na b c\na b c \n<#é>"),
        (2, "a a a"),
        (3, "a a a a"),
        (4, "ab c d a bc d"),
        *EDGE_CASE_ROWS,
    ]
    assert reference_quality_signals(*rows[0]) == (1, 10, 13, 3, 1, 9, 4, True)
    result = evaluate_quality(documents(spark, rows)).toArrow()
    assert_rows_equal(
        result.drop_columns(["outliers", "kept"]),
        [reference_quality_signals(*row) for row in rows],
    )
    assert result.filter(result["kept"])["doc_id"].to_pylist() == [2**63 - 1]


def test_outlier_thresholds_are_computed_per_group(spark, as_on_a_cluster):
    def generate_code(seed):
        return prose(seed).replace(" ", "$ ")

    rows = [(n, prose(n), "en", "news") for n in range(300)]
    rows += [(n, generate_code(n), "en", None) for n in range(300, 360)]
    rows += [(n, generate_code(n), None, "shell") for n in range(360, 410)]
    rows += [(n, prose(7), "de", "copies") for n in range(410, 500)]
    # Single-document groups fall back to language-level quartiles, then to corpus-level quartiles.
    rows += [
        (1000, generate_code(1), "en", "news"),
        (1001, generate_code(1), None, "tiny"),
        (1002, generate_code(1), "fr", "tiny"),
    ]
    rows += [(1003, prose(8), "de", "copies")]
    rejected_df = (
        evaluate_quality(documents(spark, rows))
        .filter("NOT kept")
        .select("doc_id", "base_failed", "outliers")
    )
    assert_rows_equal(
        rejected_df, [(1000, False, ["symbols"]), (1002, False, ["symbols"])]
    )


def test_handles_empty_table_and_null_text(spark):
    assert evaluate_quality(documents(spark, [])).count() == 0
    assert_rows_equal(
        evaluate_quality(documents(spark, [(1, None)])).select("outliers", "kept"),
        [([], False)],
    )


def test_job_matches_sql_and_reference_outliers(spark, corpus_dir):
    result = jobs.quality_rules(spark, str(corpus_dir)).toArrow()
    assert_matches_sql(
        result, jobs_sql.JUNK_COUNTS, corpus_dir, unstated=["kept", "outliers"]
    )
    expected = reference_outliers(
        read_stored_rows(corpus_dir, "documents", "doc_id", "text", "lang", "source")
    )
    assert_rows_equal(result.select(["doc_id", "kept", "outliers"]), list(expected))
