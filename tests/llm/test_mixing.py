"""Tests for mixing sources to target weights."""

from __future__ import annotations

from collections import defaultdict

import pytest

from tableferry.llm import jobs
from tableferry.llm.mixing import cycled_weights, named_weights, plan_mix, water_fill
from tests.helpers import assert_rows_equal, row_multiset, table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    prose,
    tokenize_on_whitespace,
    read_stored_rows,
)


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights, targets = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }, {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        if not (
            capped := [
                source
                for source, weight in weights.items()
                if scale * weight > 3 * sizes[source]
            ]
        ):
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        targets |= {source: 3.0 * sizes[source] for source in capped}
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def assert_reaches_targets(rows_by_source):
    targets = reference_targets(
        {
            source: sum(row.size for row in rows)
            for source, rows in rows_by_source.items()
        }
    )
    for source, rows in rows_by_source.items():
        assert {row.source_size for row in rows} == {sum(row.size for row in rows)}
        assert all(row.target == pytest.approx(targets[source]) for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - targets[source])
            <= max(row.size for row in rows) / 2 + 1e-6
        )
        assert all(
            row.taken == row.copies * row.size and 0 <= row.copies <= 3 for row in rows
        )
        assert max(row.copies for row in rows) - min(row.copies for row in rows) <= 1


@pytest.mark.parametrize(
    ("sources", "share", "targets"),
    [
        # Redistributing the first source's excess pushes the second source over its own cap.
        ([(10, 1.0), (120, 1.0), (870, 1.0)], 1.0, [30.0, 360.0, 610.0]),
        ([(10, 1.0), (20, 5.0)], 10.0, [30.0, 60.0]),
        ([(10, 0.0), (20, None), (0, 4.0), (30, 1.0)], 1.0, [0.0, 0.0, 0.0, 60.0]),
    ],
)
def test_water_filling(spark, sources, share, targets):
    targets_df = water_fill(
        table(spark, "source_size bigint, weight double", *sources), share, 3
    )
    assert_rows_equal(
        targets_df,
        [(*source, target) for source, target in zip(sources, targets, strict=True)],
    )


def test_handles_edge_case_rows_and_skewed_sources(spark, as_on_a_cluster):
    sources = ["hot"] * 12 + ["Zebra", "ｚ", "😀", "😀", "", None]
    rows = [
        (n, prose(n, 5 + n % 40), "en", sources[n % len(sources)]) for n in range(600)
    ]
    rows += [
        (700, None, "en", "wordless"),
        (701, "tiny source", "en", "a"),
        *EDGE_CASE_ROWS,
    ]
    docs_df = documents(spark, rows)
    mix = plan_mix(docs_df, cycled_weights([5, 2, 1]))
    report = mix.report().collect()
    rows_by_source = defaultdict(list)
    assert row_multiset([(row.doc_id, row.size) for row in report]) == row_multiset(
        [(row[0], len(tokenize_on_whitespace(row[1]))) for row in rows]
    )
    for row in report:
        rows_by_source[row.source].append(row)
    assert_reaches_targets(rows_by_source)

    repartitioned_result = (
        plan_mix(docs_df.repartition(3), cycled_weights([5, 2, 1]))
        .apply(docs_df)
        .toArrow()
    )
    assert set(row_multiset(repartitioned_result)) <= set(row_multiset(docs_df))
    assert_rows_equal(
        repartitioned_result.select(["doc_id"]),
        [(row.doc_id,) for row in report for _ in range(row.copies)],
    )


def test_named_weights_hold_across_different_seeded_samples(spark):
    docs_df = documents(
        spark, [(n, "two words", "en", "abc"[n % 3]) for n in range(90)]
    )
    mixes = [
        plan_mix(docs_df, named_weights({"a": 5, "b": 1}), seed=seed)
        .apply(docs_df)
        .toArrow()
        for seed in (1, 2)
    ]
    assert row_multiset(mixes[0]) != row_multiset(mixes[1])
    assert all(
        row_multiset(mix.select(["source"])) == {("a",): 75, ("b",): 15}
        for mix in mixes
    )


def test_empty_table_yields_empty_mix(spark):
    assert jobs.plan_source_mix(documents(spark, [])).report().count() == 0


def test_job_reaches_source_targets(spark, corpus_dir):
    source_by_doc_id = dict(
        read_stored_rows(corpus_dir, "documents", "doc_id", "source")
    )
    rows_by_source = defaultdict(list)
    for row in jobs.source_mixing(spark, str(corpus_dir)).collect():
        rows_by_source[source_by_doc_id.pop(row.doc_id)].append(row)
    assert not source_by_doc_id
    assert_reaches_targets(rows_by_source)
