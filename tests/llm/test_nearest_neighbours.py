"""Tests comparing the nearest-neighbour graph index with brute-force search."""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pytest

from tableferry.llm import jobs
from tableferry.llm.nearest_neighbours import build_index
from tableferry.llm.pruned_graph import (
    GraphParams,
    build_graph,
    get_insertion_order,
    robust_prune,
    search_graph,
)
from tests.llm.corpora import EDGE_CASE_VECTORS, create_embeddings_df, read_stored_rows


def reference_top_k(rows, queries, k):
    def get_valid_vectors(records):
        finite_rows = [
            row
            for row in records
            if row[1] and all(x is not None and math.isfinite(x) for x in row[1])
        ]
        return dict(
            sorted(
                (vec_id, vector)
                for vec_id, vector in finite_rows
                if vec_id is not None and any(vector)
            )
        )

    def dot_product(left, right):
        return reduce(lambda acc, pair: acc + pair[0] * pair[1], zip(left, right), 0.0)

    vectors, results = get_valid_vectors(rows), []
    for query_id, query in get_valid_vectors(queries).items():
        ranked = sorted(
            (-dot_product(query, vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results


def reference_prune(points, node, candidates, params):
    def distance(left, right):
        return math.dist(points[left], points[right])

    neighbours = []
    ranked = sorted(
        set(candidates) - {node}, key=lambda candidate: distance(node, candidate)
    )
    for factor in (1, params.relaxation):
        for candidate in ranked:
            if candidate not in neighbours and all(
                factor * distance(n, candidate) > distance(node, candidate)
                for n in neighbours
            ):
                neighbours.append(candidate)
    return (neighbours + [node] * params.degree)[: params.degree]


def generate_vectors(kind, count=3000):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(count, 48))
    if kind == "unequal lengths":
        return vectors * rng.lognormal(0, 1, (count, 1))
    if kind == "one giant":
        vectors[7] *= 1e9
    if kind == "a crowd of near copies":
        vectors[: count // 3] = vectors[0] + 1e-3 * rng.normal(size=(count // 3, 48))
    return vectors


@pytest.mark.parametrize("relaxation", [1.0, 1.2, 2.0])
def test_robust_prune_matches_reference(relaxation):
    rng = np.random.default_rng(0)
    params = GraphParams(degree=12, relaxation=relaxation)
    points = rng.normal(size=(200, 4))
    nodes = np.arange(40)
    candidates = np.array([rng.permutation(200)[:60] for _ in nodes])
    candidates[::2, 20:] = nodes[::2, None]
    expected = [
        reference_prune(points, node, row.tolist(), params)
        for node, row in zip(nodes, candidates, strict=True)
    ]
    assert robust_prune(points, nodes, candidates, params).tolist() == expected


@pytest.mark.parametrize(
    "kind", ["plain", "unequal lengths", "one giant", "a crowd of near copies"]
)
def test_narrow_beam_search_has_high_recall(kind):
    vectors = generate_vectors(kind)
    vectors = vectors[get_insertion_order(vectors)]
    queries = vectors[::20]
    edges = build_graph(vectors, GraphParams())
    expected = np.argsort(-queries @ vectors.T)[:, :20]
    actual = search_graph(vectors, edges, queries, beam=128)
    assert (
        np.mean(
            [
                np.isin(top_k, beam).mean()
                for top_k, beam in zip(expected, actual, strict=True)
            ]
        )
        > 0.95
    )


@pytest.mark.parametrize("count", [1, 2, 33, 400])
def test_all_nodes_are_reachable_in_sparse_graph(count):
    vectors = generate_vectors("a crowd of near copies", count)
    edges = build_graph(vectors, GraphParams(degree=2, build_beam=4))
    assert sorted(search_graph(vectors, edges, vectors[:1], beam=count + 1)[0]) == list(
        range(-1, count)
    )


@pytest.mark.parametrize("k", [3, 500])
def test_small_shards_return_exact_results_for_edge_case_rows(
    spark, as_on_a_cluster, k
):
    rng = np.random.default_rng(2)
    rows = [(n, rng.integers(-2, 3, 3).astype(float).tolist()) for n in range(150)]
    rows += [(n, [0.5, 0.25, 2.0]) for n in range(200, 300)] + EDGE_CASE_VECTORS
    queries = rows[::7] + EDGE_CASE_VECTORS + [(5000, [1.0, 0.0, 0.0, 0.0, 0.0, 7.0])]
    index = build_index(create_embeddings_df(spark, rows), shard_rows=60)
    result_df = index.search(create_embeddings_df(spark, queries), k, block_rows=25)
    assert sorted(map(tuple, result_df.collect())) == reference_top_k(rows, queries, k)
    assert index.shards == 5


def test_recall_is_measured_against_brute_force_search(spark):
    rows = list(enumerate(generate_vectors("plain", 1500).astype(np.float32).tolist()))
    index = build_index(create_embeddings_df(spark, rows), GraphParams(6, 8))
    queries_df = create_embeddings_df(spark, rows[::50])
    actual = {
        (row.query_id, row.vec_id)
        for row in index.search(queries_df, 10, beam=12).collect()
    }
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in reference_top_k(rows, rows[::50], 10)
    }
    assert index.recall(queries_df, 10, beam=12) == pytest.approx(
        len(actual & expected) / len(expected)
    )
    assert 0.1 < len(actual & expected) / len(expected) < 0.9


def test_returns_no_neighbours_without_queries_or_other_vectors(spark):
    empty_df = create_embeddings_df(spark, [])
    single_row_df = create_embeddings_df(spark, [(1, [1.0])])
    assert build_index(empty_df).search(single_row_df, 5).count() == 0
    assert build_index(single_row_df).search(empty_df, 5).count() == 0
    assert build_index(single_row_df).recall(single_row_df, 5) == 1


def test_job_has_high_recall_and_exact_scores(spark, data_root):
    rows = read_stored_rows(data_root / "sf0.1", "embeddings", "vec_id", "embedding")
    expected = reference_top_k(rows, [row for row in rows if row[0] % 20 == 0], 20)
    result_df = jobs.nearest_neighbours(spark, str(data_root / "sf0.1"))
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    matches = {(row.query_id, row.vec_id, row.score) for row in result_df.collect()}
    assert len(matches) == len(expected)
    assert len(
        matches & {(query_id, vec_id, score) for query_id, _, vec_id, score in expected}
    ) > 0.98 * len(expected)
