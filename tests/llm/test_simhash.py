"""Tests for SimHash near-duplicate groups against a brute-force pairwise comparison."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from tableferry.llm import jobs
from tableferry.llm.bit_slices import find_close_pairs
from tableferry.llm.clusters import LINKS_SCHEMA, find_connected_components
from tableferry.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from tests.helpers import assert_rows_equal, row_multiset, table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    prose,
    tokenize_on_whitespace,
    read_stored_rows,
)


def reference_fingerprint(text):
    words = tokenize_on_whitespace(text)
    shingles = (
        [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def reference_groups(fingerprints, radius=3):
    """Return the smallest index in each fingerprint's connected component."""
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= radius
    labels = np.arange(len(values))
    while not np.array_equal(
        next_labels := np.where(adjacency, labels, len(values)).min(axis=1), labels
    ):
        labels = next_labels
    return labels.tolist()


def reference_components(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = reference_groups(fingerprints)
    min_id_by_group = {}
    for doc_id, group in sorted(
        (row[0], group) for row, group in zip(rows, groups) if row[0] is not None
    ):
        min_id_by_group.setdefault(group, doc_id)
    return [
        (row[0], value, min_id_by_group.get(group))
        for row, value, group in zip(rows, fingerprints, groups)
    ]


def generate_clustered_fingerprints(seed, count):
    """Generate distinct signed fingerprints, most within a small Hamming distance of an earlier one."""
    rng, values = random.Random(seed), [0, 2**64 - 1]
    while len(values) < count:
        value = rng.choice(values) if rng.random() < 0.9 else rng.getrandbits(64)
        values.append(
            value ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    return np.array(list(dict.fromkeys(values)), np.uint64).view(np.int64)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 12])
def test_find_close_pairs_matches_brute_force(radius):
    values = np.append(generate_clustered_fingerprints(radius, 400), [5, 5])
    bucket_starts = np.repeat([0, 1, 70, 128], [1, 69, 58, len(values) - 128])
    actual = [
        pair
        for left, right in find_close_pairs(values, bucket_starts, radius)
        for pair in zip(left, right, strict=True)
    ]
    distances = np.bitwise_count((values[:, None] ^ values).view(np.uint64))
    assert sorted(actual) == [
        (i, j)
        for i, j in np.argwhere(distances <= radius).tolist()
        if bucket_starts[i] <= j < i
    ]


def test_splitting_oversized_buckets_preserves_components(spark, as_on_a_cluster):
    values = sorted(generate_clustered_fingerprints(1, 900).tolist())
    links_df = link_fingerprints(
        table(spark, "fingerprint bigint", *zip(values)), 3, max_bucket_size=32
    )
    expected = [
        (values[index], values[group])
        for index, group in enumerate(reference_groups(values))
        if group != index
    ]
    assert_rows_equal(find_connected_components(links_df), expected)


def test_connected_components_of_long_chain_and_large_star_graphs(
    spark, as_on_a_cluster
):
    chain = random.Random(0).sample(range(300), 300)
    links_df = table(
        spark,
        LINKS_SCHEMA,
        *zip(chain, chain[1:]),
        *[(5000, leaf) for leaf in range(1000, 4000)],
    )
    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 1000) for node in [*range(1001, 4000), 5000]
    ]
    assert_rows_equal(find_connected_components(links_df), expected)


def test_groups_and_deduplicates_edge_case_rows(spark):
    rows = [(n, f"{prose(n % 4, 2000)} {prose(n, n)}") for n in range(40, 0, -1)]
    rows += [
        (50, "TWO\twords"),
        (None, "ONE"),
        *[(n, "a mass of copies") for n in range(100, 400)],
        *EDGE_CASE_ROWS,
    ]
    docs_df = documents(spark, rows)
    expected = reference_components(rows)
    actual = [
        (doc_id, value % 2**64, component)
        for doc_id, value, component in find_near_duplicate_groups(docs_df).collect()
    ]
    assert row_multiset(actual) == row_multiset(expected)
    assert (
        len({component for _, _, component in expected})
        < len({value for _, value, _ in expected}) - 10
    )

    deduplicated = drop_near_duplicates(docs_df).toArrow()
    assert set(row_multiset(deduplicated)) <= set(row_multiset(docs_df))
    groups = reference_groups([value for _, value, _ in expected])
    assert_rows_equal(
        deduplicated.select(["doc_id"]),
        [(expected[group][2],) for group in set(groups)],
    )


def test_empty_table_yields_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0


def test_job_matches_brute_force_pairwise_comparison(spark, corpus_dir):
    expected = reference_components(
        read_stored_rows(corpus_dir, "documents", "doc_id", "text")
    )
    result_df = jobs.simhash_dedup(spark, str(corpus_dir))
    assert_rows_equal(
        result_df,
        [(doc_id, f"{value:016x}", component) for doc_id, value, component in expected],
    )
