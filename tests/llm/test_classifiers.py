"""Tests for the toxicity and quality classifiers. All toxic and low-quality text is synthetic."""

from __future__ import annotations

import math
import re
import shutil
import zlib
from collections import Counter
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tableferry.llm import jobs
from tableferry.llm.labelled import sample_training_data
from tableferry.llm.logistic import fit_logistic, sigmoid
from tableferry.llm.rule_ensemble import (
    Condition,
    Rule,
    RuleEnsemble,
    fit_rule_ensemble,
)
from tableferry.llm.stop_words import STOP_WORDS
from tableferry.llm.text_statistics import STATISTICS, text_statistics
from tableferry.llm.toxicity import NGrams, fit_toxicity
from tests.helpers import assert_rows_equal, row_multiset, table
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose, read_stored_rows

FITTERS = [fit_toxicity, fit_rule_ensemble]


def create_labels_df(spark, rows):
    return table(spark, "doc_id bigint, label int", *rows)


def reference_ngrams(text):
    words = [
        f" {word} "
        for word in re.findall(
            r"""[^\x00-\x20.,;:!?"'()\[\]{}<>/|]+""", (text or "").lower()
        )
    ]
    ngrams = {
        word[i : i + n]
        for word in words
        for n in range(3, 8)
        for i in range(len(word) - n + 1)
    }
    return {
        reduce(lambda acc, char: (acc + ord(char)) * 0x9E3779B1 % 2**32, ngram, 0) >> 10
        for ngram in ngrams
    }


def reference_g_statistic(counts, totals):
    rows = counts, [total - count for count, total in zip(counts, totals)]
    cells = [
        (observed, sum(row) * total / sum(totals))
        for row in rows
        for observed, total in zip(row, totals)
    ]
    return 2 * sum(
        observed * math.log(observed / expected)
        for observed, expected in cells
        if observed
    )


@pytest.mark.parametrize(
    ("job", "label", "cutoff", "least"),
    [
        (jobs.toxicity, "toxic", 0.5, 0.92),
        (jobs.quality_classifier, "quality", 0.3, 0.98),
    ],
)
def test_balanced_accuracy_on_held_out_labels(
    spark, data_root, job, label, cutoff, least
):
    rows = {row.doc_id: row for row in job(spark, str(data_root / "sf0.1")).collect()}
    assert len(rows) == len(
        read_stored_rows(data_root / "sf0.1", "documents", "doc_id")
    )
    for doc_id, row in rows.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert row.predicted == (row.score >= cutoff)
    labels = read_stored_rows(data_root / "sf0.1", "labels", "doc_id", label)
    held_out = [
        (rows[doc_id].predicted, y_true)
        for doc_id, y_true in labels
        if rows[doc_id].held_out
    ]
    recalls = [
        np.mean(
            [y_pred == class_id for y_pred, y_true in held_out if y_true == class_id]
        )
        for class_id in (0, 1)
    ]
    assert np.mean(recalls) >= least


@pytest.mark.parametrize("job", [jobs.toxicity, jobs.quality_classifier])
def test_held_out_labels_have_no_effect(spark, data_root, tmp_path, job):
    shutil.copy(data_root / "sf0.001" / "documents.parquet", tmp_path)
    labels = pq.read_table(data_root / "sf0.001" / "labels.parquet").to_pylist()
    for row in labels:
        if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0:
            row.update(quality=1 - row["quality"], toxic=1 - row["toxic"])
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    assert_rows_equal(job(spark, str(tmp_path)), job(spark, str(data_root / "sf0.001")))


def test_detects_toxicity_in_unseen_variants_and_at_end_of_long_text(spark):
    rows = [
        (n, prose(n) + (f" grumfuzz{('', 'er', 'ing')[n % 3]}" if n % 5 == 0 else ""))
        for n in range(300)
    ]
    labels = create_labels_df(
        spark,
        [(n, int(n % 5 == 0)) for n in range(300)] + [(900, 0), (906, None), (None, 1)],
    )
    model = fit_toxicity(documents(spark, rows + EDGE_CASE_ROWS), labels)
    unseen = [
        (1000, prose(1000) + " GRUMFUZZES!"),
        (1001, prose(1001, 30_000) + " grumfuzz"),
        (1002, prose(1002)),
    ]
    scores = model.score(documents(spark, unseen + EDGE_CASE_ROWS)).collect()
    assert row_multiset(
        [(doc_id, score >= 0.5) for doc_id, score in scores]
    ) == row_multiset(
        [
            (1000, True),
            (1001, True),
            (1002, False),
            *[(doc_id, False) for doc_id, _ in EDGE_CASE_ROWS],
        ]
    )


def test_ngrams_do_not_cross_word_or_document_boundaries():
    texts = ["", "a", "Ab ab, ÉÉ日本語", " ", "abcdefghij abc", "z"]
    features, offsets = NGrams().of(pa.array(texts))
    assert [ngrams.tolist() for ngrams in np.split(features, offsets[1:-1])] == [
        sorted(reference_ngrams(t)) for t in texts
    ]


def test_toxicity_features_weights_and_scores_match_reference(spark):
    toxic_words = " ".join(f"{zlib.crc32(bytes([n])):x}" for n in range(250))
    rows = [(n, prose(n, 30) + f" {toxic_words}" * (n % 4 == 0)) for n in range(60)]
    labels = {n: int(n % 4 == 0 or n == 1) for n in range(60)}
    model = fit_toxicity(
        documents(spark, rows), create_labels_df(spark, labels.items())
    )
    doc_ngrams = {doc_id: reference_ngrams(text) for doc_id, text in rows}
    toxic, clean = (
        Counter(
            ngram for n in doc_ngrams if labels[n] == label for ngram in doc_ngrams[n]
        )
        for label in (1, 0)
    )
    selected_ngrams = sorted(
        ngram
        for ngram in toxic | clean
        if reference_g_statistic((toxic[ngram], clean[ngram]), (16, 44)) >= 12
    )
    assert model.features.tolist() == selected_ngrams and len(selected_ngrams) > 5000

    weights = dict(zip(selected_ngrams, model.weights.tolist()))
    scores = {
        n: sigmoid(
            model.intercept + sum(weights.get(ngram, 0) for ngram in doc_ngrams[n])
        )
        for n in doc_ngrams
    }
    assert dict(model.score(documents(spark, rows)).collect()) == pytest.approx(scores)
    for ngram, weight in weights.items():
        log_ratio = math.log((toxic[ngram] + 1) / 18 / ((clean[ngram] + 1) / 46))
        gradient = (
            log_ratio
            * sum(scores[n] - labels[n] for n in doc_ngrams if ngram in doc_ngrams[n])
            + 2.0 * weight / log_ratio
        )
        assert abs(gradient) < 1e-3


def test_distributed_training_matches_driver_training(spark):
    docs = documents(
        spark, [(n, "plain words" + " grumfuzz" * (n % 3 == 0)) for n in range(45)]
    ).repartition(3)
    labels = create_labels_df(spark, [(n, int(n % 3 == 0)) for n in range(45)])
    local = fit_toxicity(docs, labels)
    distributed = fit_toxicity(docs, labels, max_collected=0)
    assert len(local.weights) > 10
    assert [distributed.intercept, *distributed.weights] == pytest.approx(
        [local.intercept, *local.weights]
    )


def test_small_rule_ensemble_filters_low_quality_text(spark):
    def make_text(n):
        return [
            prose(n).upper(),
            prose(n).replace(" ", "### "),
            "buy now " * (20 + n % 50),
            prose(n),
        ][min(n % 8, 3)]

    labels = create_labels_df(
        spark, [(n, int(n % 8 >= 3)) for n in range(400)] + [(900, None), (None, 0)]
    )
    model = fit_rule_ensemble(
        documents(spark, [(n, make_text(n)) for n in range(400)] + EDGE_CASE_ROWS),
        labels,
    )
    assert 0 < len(model.weights) <= 10
    unseen = documents(spark, [(n, make_text(n)) for n in range(1000, 1040)])
    assert_rows_equal(model.keep(unseen, 0.3), unseen.filter("doc_id % 8 >= 3"))
    assert [
        0 <= row.score <= 1
        for row in model.score(documents(spark, EDGE_CASE_ROWS)).collect()
    ] == [True] * len(EDGE_CASE_ROWS)


def reference_statistics(text):
    words = [word.decode() for word in text.encode().split()]
    lines = list(filter(None, (line.strip() for line in text.encode().split(b"\n"))))

    def mean_per_word(func):
        return sum(map(func, words)) / max(len(words), 1)

    def duplicate_ratio(items):
        return (len(items) - len(set(items))) / max(len(items), 1)

    return {
        "words": len(words),
        "word_length": mean_per_word(len),
        "capital_words": mean_per_word(str.isupper),
        "stop_words": mean_per_word(lambda word: word.lower() in STOP_WORDS),
        "letter_words": mean_per_word(lambda word: any(map(str.isalpha, word))),
        "digit_words": mean_per_word(
            lambda word: any(char in "0123456789" for char in word)
        ),
        "symbol_words": mean_per_word(
            lambda word: any(char in "#*$%&|<>{}=~^" for char in word)
        ),
        "sentence_ends": mean_per_word(lambda word: word[-1] in ".!?"),
        "top_word": max(Counter(words).values(), default=0) / max(len(words), 1),
        "repeated_words": duplicate_ratio(words),
        "repeated_pairs": duplicate_ratio(list(pairwise(words))),
        "repeated_lines": duplicate_ratio(lines),
        "words_per_line": len(words) / max(len(lines), 1),
    }


def test_quality_scores_match_reference(spark, corpus_dir):
    model = jobs.fit_quality_model(spark, str(corpus_dir))
    expected = {}
    for doc_id, text in read_stored_rows(corpus_dir, "documents", "doc_id", "text"):
        stats, margin = reference_statistics(text), model.intercept
        for rule, weight in model.weights.items():
            margin += weight * all(
                (stats[cond.statistic] > cond.threshold) == cond.above
                for cond in rule.conditions
            )
        expected[doc_id] = 1 / (1 + math.exp(-margin))
    assert len(set(expected.values())) > 2
    assert dict(
        jobs.quality_classifier(spark, str(corpus_dir))["doc_id", "score"].collect()
    ) == pytest.approx(expected)


def test_compiled_rules_match_their_string_representation(spark):
    short_uppercase_rule = Rule(
        (Condition("capital_words", True, 0.5), Condition("words", False, 2.0))
    )
    model = RuleEnsemble(1.0, {short_uppercase_rule: -3.0})
    assert str(model) == "+1.00\n-3.00 if capital_words > 0.5 AND words <= 2"
    docs = documents(spark, [(1, "AB CD"), (2, "AB cd"), (3, "AB CD EF"), (4, None)])
    assert_rows_equal(
        model.score(docs),
        [(1, sigmoid(-2.0)), (2, sigmoid(1.0)), (3, sigmoid(1.0)), (4, sigmoid(1.0))],
    )


def test_statistics_for_short_and_null_text(spark):
    docs = documents(spark, [(1, " the CAT\nthe CAT\n\n#1 the.\n"), (2, None)]).orderBy(
        "doc_id"
    )
    text_stats, null_stats = (
        row[0].asDict() for row in docs.select(text_statistics()).collect()
    )
    numerators = {
        "word_length": 18,
        "capital_words": 2,
        "stop_words": 2,
        "letter_words": 5,
        "digit_words": 1,
    }
    numerators |= {
        "symbol_words": 1,
        "sentence_ends": 1,
        "top_word": 2,
        "repeated_words": 2,
        "repeated_lines": 2,
    }
    other_stats = {"words": 6, "repeated_pairs": 1 / 5, "words_per_line": 2}
    assert text_stats == pytest.approx(
        {name: count / 6 for name, count in numerators.items()} | other_stats
    )
    assert null_stats == dict.fromkeys(STATISTICS, 0.0)


@pytest.mark.parametrize("fit", FITTERS)
def test_empty_or_single_class_training_data_falls_back_to_prior(spark, fit):
    docs = documents(spark, [(1, "a b"), (2, None)])
    empty_df = documents(spark, [])
    assert_rows_equal(
        fit(empty_df, create_labels_df(spark, [(1, 1)])).score(docs),
        [(1, 0.5), (2, 0.5)],
    )
    single_class_model = fit(docs, create_labels_df(spark, [(1, 1), (2, 1)]))
    assert single_class_model.score(docs).filter("score > 0.8").count() == 2
    assert single_class_model.score(empty_df).count() == 0


def test_sample_is_bounded_and_independent_of_partitioning(spark, as_on_a_cluster):
    docs = spark.range(3000).selectExpr(
        "greatest(id, 1000) AS doc_id", "string(id) AS text"
    )
    labels = spark.range(9000).selectExpr("id % 4500 AS doc_id", "id % 3 AS label")
    sample = sample_training_data(docs, labels, 50, seed=0).collect()
    assert len(sample) == len({row.doc_id for row in sample}) == 50
    assert {row.label for row in sample} == {0, 1}
    assert_rows_equal(
        sample_training_data(docs.repartition(3), labels.repartition(5), 50, seed=0),
        sample,
    )


@pytest.mark.parametrize(("l1", "l2"), [(8.0, 0.0), (0.0, 3.0)])
def test_solver_meets_optimality_conditions(l1, l2):
    rng = np.random.default_rng(0)
    matrix = (rng.random((600, 30)) < 0.4).astype(float)
    labels = (rng.random(600) < sigmoid(3 * matrix[:, 0] - 2 * matrix[:, 1])).astype(
        float
    )
    intercept, weights = fit_logistic(matrix.dot, matrix.T.dot, labels, l1=l1, l2=l2)
    gradient = (
        matrix.T @ (sigmoid(intercept + matrix @ weights) - labels) + l2 * weights
    )
    assert np.abs(gradient + l1 * np.sign(weights))[weights != 0].max() < 0.01
    assert (np.abs(gradient[weights == 0]) <= l1 + 0.01).all()
    assert np.count_nonzero(weights) < 10 if l1 else weights.all()
