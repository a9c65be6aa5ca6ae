"""Tests for the language model: exact unigram scores, normalized probabilities and gains on held-out text."""

from __future__ import annotations

import math
import pickle
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from tableferry.llm import jobs
from tableferry.llm.averaging import apply_averaged_updates, compute_updates
from tableferry.llm.lm_scoring import fit_language_model
from tableferry.llm.maxent import (
    BACK_OFFS,
    FEATURES,
    FIXED_POINT_SCALE,
    Examples,
    MaxEnt,
)
from tableferry.llm.word_tree import WordTree
from tests.helpers import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    prose,
    tokenize_on_whitespace,
    read_stored_rows,
)


def reference_unigram_scores(train_rows, rows):
    counts = Counter(
        token
        for _, text in train_rows
        for token in [*tokenize_on_whitespace(text), None]
    )
    total = counts.total() + len(counts) + 1
    for doc_id, text in rows:
        freqs = [counts[token] for token in [*tokenize_on_whitespace(text), None]]
        yield doc_id, len(freqs), sum(map(bool, freqs)), math.fsum(
            math.log10((count + 1) / total) for count in freqs
        )


def assert_unigram_scores(actual, expected):
    actual = sorted(
        ((row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in actual),
        key=str,
    )
    assert actual == [
        (*row[:3], pytest.approx(row[3], rel=1e-10, abs=1e-10))
        for row in sorted(expected, key=str)
    ]


def reference_score(model, text):
    """Compute the hierarchical softmax score with Python scalars. All words must be in the vocabulary."""
    maxent = model.maxent.value
    tree = model.tree.value
    vocab = {row.token.encode(): (row.leaf, row.slot) for row in model.counts.collect()}
    tokens = [vocab[word] for word in [*tokenize_on_whitespace(text), b""]]
    rows_per_feature = len(maxent.weights) // 6
    total = 0.0

    def hash_context(position, distances, field):
        value = 0
        for distance in distances:
            value = (
                (
                    value
                    + (position >= distance and tokens[position - distance][field] + 1)
                )
                * 0x9E3779B1
                % 2**32
            )
            value ^= value >> 15
        return value

    for position, (leaf, slot) in enumerate(tokens):
        contexts = [
            hash_context(position, distances, field)
            for field, templates in enumerate((FEATURES, BACK_OFFS))
            for distances in templates
        ]
        path, (group, member) = tree.paths(np.array([leaf])), divmod(slot, 16)
        decisions = [
            (0, maxent.priors[0], group),
            (group + 1, maxent.priors[group + 1], member),
        ]
        decisions += zip(
            path.hashes[path.nodes].tolist(), path.priors[path.nodes], path.branches
        )
        for key, priors, outcome in decisions:
            rows = [
                (context + key * 0x85EBCA6B) * 0x9E3779B1 % 2**32 * rows_per_feature
                >> 32
                for context in contexts
            ]
            logits = map(
                sum,
                zip(
                    *(
                        maxent.weights[n * rows_per_feature + row].tolist()
                        for n, row in enumerate(rows)
                    )
                ),
            )
            unnormalized = [
                prior * math.exp(logit / FIXED_POINT_SCALE)
                for prior, logit in zip(priors.tolist(), logits)
            ]
            total += math.log10(unnormalized[outcome] / sum(unnormalized))
    return total


def test_trained_scores_match_reference_with_long_document_in_corpus(spark):
    rows = [(n, prose(n)) for n in range(3)] + EDGE_CASE_ROWS
    unseen = (77, "words that are held out")
    docs = documents(spark, [*rows, unseen])
    model = fit_language_model(docs, docs.doc_id == 77, listed_tokens=500)
    actual = model.score_corpus().collect()
    assert_unigram_scores(actual, reference_unigram_scores(rows, [*rows, unseen]))
    assert_rows_equal(model.score(docs), actual)
    for doc_id, text in rows[:9]:
        assert [row.score for row in actual if row.doc_id == doc_id] == pytest.approx(
            [reference_score(model, text)]
        )


def test_counts_are_exact_when_few_tokens_are_broadcast(spark, as_on_a_cluster):
    train_rows = [(n, prose(n)) for n in range(60)] + EDGE_CASE_ROWS[:-1]
    rows = [*train_rows, EDGE_CASE_ROWS[-1], (70, "never seen " * 50 + "x" * 500)]
    model = fit_language_model(documents(spark, train_rows), listed_tokens=40)
    assert 0 < len(model.vocabulary.value.tokens) <= 40
    actual = model.score(documents(spark, rows)).collect()
    assert_unigram_scores(actual, reference_unigram_scores(train_rows, rows))
    assert all(-math.inf < row.score < 0 for row in actual)


def test_untrained_model_matches_unigram_model(spark):
    docs = documents(spark, [(n, prose(n)) for n in range(20)])
    model = fit_language_model(docs, syncs=0, listed_tokens=100)
    # The models differ only in the pseudocounts they reserve for unseen words.
    shift = math.log10(
        (model.train_tokens + model.distinct_tokens + 1) / model.slot_masses.sum()
    )
    assert (
        model.slot_masses.sum()
        == model.train_tokens
        + model.distinct_tokens
        + model.vocabulary.value.shared_slots
    )
    for row in model.score(docs).collect():
        assert row.score == pytest.approx(
            row.base_score + shift * row.n_tokens, rel=1e-5
        )


def test_learns_skip_gram_dependencies_across_tasks(spark):
    def make_text(seed, matching):
        rng = random.Random(seed)
        triples = [
            (rng.randrange(6), rng.randrange(6), rng.randrange(6)) for _ in range(200)
        ]
        return " ".join(
            f"open{first} gap{gap} close{first if matching else other}"
            for first, gap, other in triples
        )

    docs = documents(spark, [(n, make_text(n, True)) for n in range(400)]).repartition(
        4
    )
    model = fit_language_model(docs, tokens_per_copy=31_000)
    unseen = documents(spark, [(1, make_text(-1, True)), (2, make_text(-1, False))])
    matched, randomized = model.score(unseen).sort("doc_id").collect()
    assert (
        matched.score / matched.n_tokens
        > -0.65
        > -1.2
        > matched.base_score / matched.n_tokens
    )
    assert matched.score > randomized.score + 100


def test_learns_rare_word_pairs_with_shared_suffix_outside_broadcast_vocabulary(spark):
    def make_pairs(pair_ids, shift=0):
        return " ".join(f"ask{n:03}ing reply{n ^ shift:03}ing" for n in pair_ids)

    train_rows = [
        (n, make_pairs(random.Random(n).sample(range(800), 800))) for n in range(40)
    ]
    model = fit_language_model(
        documents(spark, train_rows).coalesce(1), listed_tokens=10
    )
    unseen = documents(
        spark,
        [(1, make_pairs(range(600, 800))), (2, make_pairs(range(600, 800), shift=1))],
    )
    matched, swapped = model.score(unseen).sort("doc_id").collect()
    assert matched.base_score == pytest.approx(swapped.base_score)
    assert matched.score > swapped.score + 100


def test_words_are_distinct_outcomes_and_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    tree = WordTree.of(
        *np.array(
            [(0, 900, 1), (5, 70, 3), (5, 1, 400), (5, 0, 1), (9, 2, 2), (15, 0, 1)]
        ).T,
        width=4,
    )
    leaves = np.arange(408)
    model = MaxEnt.untrained(tree.slot_masses(), width=4, hash_bits=8, features=6)
    all_words = Examples.of_leaves(leaves, np.array([0, 408]), tree)
    masses = tree.counts(leaves) + 1
    assert np.exp(model.log_probabilities(all_words)) == pytest.approx(
        masses / masses.sum(), rel=1e-4
    )
    examples = Examples.of_leaves(
        rng.choice(leaves, 20_000), np.array([0, 20_000]), tree
    )
    model.learn(examples, rng)
    for position in (0, 1, 7777):
        in_context = replace(all_words, contexts=examples.contexts[:, [position] * 408])
        log_probs = model.log_probabilities(in_context)
        assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5)

    # Training on a word once raises its log probability more than that of any other word.
    for leaf in leaves:
        model = MaxEnt.untrained(tree.slot_masses(), width=4, hash_bits=12, features=6)
        model.learn(
            example := Examples.of_leaves(leaves[[leaf]], np.array([0, 1]), tree), rng
        )
        gains = model.log_probabilities(
            replace(all_words, contexts=example.contexts[:, [0] * 408])
        ) - np.log(masses)
        assert (np.delete(gains, leaf) < gains[leaf]).all()


@pytest.mark.parametrize(("expected_copies", "fan_in"), [(7, 2), (7, 1024), (3, 2)])
def test_tree_aggregation_returns_visit_weighted_mean_of_replicas(
    spark, as_on_a_cluster, expected_copies, fan_in
):
    rng = np.random.default_rng(0)
    initial = MaxEnt.untrained(np.ones(16), width=4, hash_bits=10)
    # Include counts whose sums overflow 32 bits, and rows that some or all replicas never update.
    visits = rng.integers(0, 2**32, (7, 4096)) * (rng.random((7, 4096)) < 0.4)
    deltas = (
        rng.integers(-FIXED_POINT_SCALE, FIXED_POINT_SCALE, (7, 4096, 4))
        * (visits > 0)[..., None]
    )
    replicas = [
        replace(initial, weights=delta, visits=counts)
        for delta, counts in zip(deltas, visits, strict=True)
    ]
    batches = [
        batch
        for i, replica in enumerate(replicas)
        for batch in compute_updates(initial, replica, i)
    ]
    averaged = apply_averaged_updates(
        initial,
        spark.createDataFrame(pa.Table.from_batches(batches)),
        expected_copies,
        fan_in,
    )
    expected = (visits[..., None] * deltas).sum(axis=0) / np.maximum(
        visits.sum(axis=0), 1
    )[:, None]
    assert np.allclose(
        averaged.weights / FIXED_POINT_SCALE, expected / FIXED_POINT_SCALE, atol=2e-3
    )
    assert sum(
        len(batch["moves"][0].as_py()) for batch in batches
    ) == 8 * np.count_nonzero(visits)
    assert np.array_equal(averaged.visits, visits.max(axis=0))


def test_probabilities_sum_to_one_in_any_context():
    rng = np.random.default_rng(0)
    model = MaxEnt.untrained(
        rng.integers(0, 50, 16).astype(float), width=4, hash_bits=8
    )
    slots = rng.integers(0, 16, 20_000)
    examples = Examples.of(slots + 1, slots, np.array([0, 5000, 20_000]))
    model.learn(examples, rng)
    assert model.weights.any()
    for position in (0, 1, 5000, 7777):
        all_slots = Examples(examples.contexts[:, [position] * 16], np.arange(16))
        assert np.exp(model.log_probabilities(all_slots)).sum() == pytest.approx(
            1, abs=1e-5
        )
    assert np.array_equal(examples.contexts[:, 0], examples.contexts[:, 5000])


def test_training_step_follows_gradient_after_serialization():
    # Slot 6 is index 2 in class 1. Each of the four features has one weight row for each of the two decisions.
    positive = 0.15 * 0.75 * FIXED_POINT_SCALE
    negative = -0.15 * 0.25 * FIXED_POINT_SCALE
    expected = [[negative, positive, negative, negative]] * 4 + [
        [negative, negative, positive, negative]
    ] * 4
    steps = []
    serialized = cloudpickle.dumps(MaxEnt.untrained(np.ones(16), width=4, hash_bits=8))
    for seed in range(400):
        model = pickle.loads(serialized)
        model.learn(
            Examples.of(np.array([1]), np.array([6]), np.array([0, 1])),
            np.random.default_rng(seed),
        )
        steps.append(sorted(model.weights[model.visits > 0].tolist(), key=np.argmax))
        assert model.visits.sum() == 8
        assert not model.weights[model.visits == 0].any()
    assert np.abs(np.subtract(steps, expected)).max() < 1
    assert np.allclose(np.mean(steps, axis=0), expected, atol=0.1)


def test_model_trained_on_empty_corpus_returns_finite_scores(spark):
    model = fit_language_model(documents(spark, []))
    rows = [(1, "a b"), (2, None)]
    actual = model.score(documents(spark, rows)).collect()
    assert_unigram_scores(actual, reference_unigram_scores([], rows))
    assert all(math.isfinite(row.score) for row in actual)
    assert model.score(documents(spark, [])).count() == 0


def test_job_outperforms_unigram_model_on_held_out_documents(spark, corpus_dir):
    rows = read_stored_rows(corpus_dir, "documents", "doc_id", "text")
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 7 != 2]
    actual = jobs.lm_scoring(spark, str(corpus_dir)).collect()
    assert_unigram_scores(actual, reference_unigram_scores(train_rows, rows))
    assert {row.doc_id for row in actual if not row.held_out} == {
        doc_id for doc_id, _ in train_rows
    }
    assert {row.train_tokens for row in actual} == {
        sum(row.n_tokens for row in actual if not row.held_out)
    }
    held_out = [row for row in actual if row.held_out]
    assert sum(row.score - row.base_score for row in held_out) > 0.15 * sum(
        row.n_tokens for row in held_out
    )
