"""Tests for whitening against a reference covariance computed directly with Python's exact integers."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tableferry.llm import jobs
from tableferry.llm.whitening import QuantizationGrid, fit_whitening, identity_error
from tests.llm.corpora import EDGE_CASE_VECTORS, create_embeddings_df, read_stored_rows

GRID = QuantizationGrid(1024, 100_000)


def reference_covariance(rows):
    """Return the valid rows' IDs, their quantized vectors centered as ``n * x - sum(x)``, and the covariance."""
    valid_rows = [
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    dim = max(len(vector) for _, vector in valid_rows)
    padded = [vector + [0.0] * (dim - len(vector)) for _, vector in valid_rows]
    quantized = np.array(
        [[math.floor(1024 * x) + 100_000 for x in vector] for vector in padded], object
    )
    centered = len(valid_rows) * quantized - quantized.sum(axis=0)
    return (
        [vec_id for vec_id, _ in valid_rows],
        centered,
        (centered.T @ centered / len(valid_rows) ** 3).astype(float),
    )


def generate_correlated_vectors(count, shift=0.0, spread=1.0):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(count, 5)) @ rng.normal(size=(5, 5)) * spread + shift
    return list(enumerate(vectors.astype(np.float32).tolist()))


@pytest.mark.parametrize(
    "rows",
    [
        generate_correlated_vectors(300) + EDGE_CASE_VECTORS,
        generate_correlated_vectors(200, shift=-3e5),
        generate_correlated_vectors(50, spread=1e9),
        generate_correlated_vectors(9, 1e30, 1e30),
    ],
    ids=[
        "odd rows",
        "a mean far above the spread",
        "squares beyond 64 bits",
        "entries beyond 64 bits",
    ],
)
def test_covariance_is_exact_and_output_is_whitened(spark, as_on_a_cluster, rows):
    ids, centered, covariance = reference_covariance(rows)
    embeddings_df = create_embeddings_df(spark, rows).repartition(5)
    model = fit_whitening(embeddings_df, 4, GRID)
    assert model.count == len(ids)
    assert np.array_equal(model.covariance, covariance)
    assert model.variances == pytest.approx(np.linalg.eigvalsh(covariance)[::-1][:4])
    assert covariance @ model.axes.T / model.variances == pytest.approx(
        model.axes.T, abs=1e-9
    )

    result_df = model.apply(embeddings_df.coalesce(1))
    deviations = [
        total if total < 10**38 else None for total in (centered**2).sum(axis=1)
    ]
    whitened = (
        (centered / len(ids)).astype(float) @ model.axes.T / np.sqrt(model.variances)
    )
    expected = sorted(zip(map(str, ids), whitened.tolist(), deviations, strict=True))
    actual = sorted(
        (str(row.vec_id), row.whitened, row.deviation) for row in result_df.collect()
    )
    assert actual == [
        (vec_id, pytest.approx(values, abs=1e-9), total)
        for vec_id, values, total in expected
    ]
    assert identity_error(result_df, 4) < 1e-9


def test_identity_error_detects_distribution_shift(spark):
    model = fit_whitening(
        create_embeddings_df(spark, generate_correlated_vectors(200)), 3
    )
    assert identity_error(
        model.apply(
            create_embeddings_df(spark, generate_correlated_vectors(200, spread=2))
        ),
        3,
    ) == pytest.approx(3, rel=0.01)


@pytest.mark.parametrize(
    ("rows", "components"),
    [
        ([], 0),
        ([(1, None), (2, [])], 0),
        ([(1, [1.0, 2.0]), (2, [1.0, 2.0])], 0),
        ([(n, [1.0 * n, 2.0 * n, 5.0]) for n in range(9)], 1),
        ([(1, [1.0, 0.0]), (2, [-1.0, 0.0]), (3, [0.0, 1.0]), (4, [0.0, -1.0])], 2),
    ],
    ids=["no rows", "no entries", "equal vectors", "a line", "equal variances"],
)
def test_zero_variance_components_are_dropped(spark, tmp_path, rows, components):
    create_embeddings_df(spark, rows).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    actual = jobs.embedding_whitening(spark, str(tmp_path)).collect()
    assert len(actual) == components * len(rows)
    assert all(
        row.explained == pytest.approx(1 / components) and row.identity_error < 1e-9
        for row in actual
    )


def test_whitening_job_returns_eight_components_per_vector(spark, corpus_dir):
    ids, centered, covariance = reference_covariance(
        sorted(read_stored_rows(corpus_dir, "embeddings", "vec_id", "embedding"))
    )
    variances, axes = (
        values[..., ::-1][..., :8] for values in np.linalg.eigh(covariance)
    )
    result_df = jobs.embedding_whitening(spark, str(corpus_dir)).sort(
        "vec_id", "component"
    )
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    columns = {
        name: values.to_numpy().reshape(-1, 8)
        for name, values in result_df.toPandas().items()
    }
    assert columns["vec_id"].T.tolist() == [ids] * 8
    assert (columns["component"] == np.arange(1, 9)).all() and (
        columns["n"] == len(ids)
    ).all()
    assert columns["deviation"].T.tolist() == [(centered**2).sum(axis=1).tolist()] * 8
    expected = (centered / len(ids)).astype(float) @ axes / np.sqrt(variances)
    assert np.allclose(
        columns["whitened"],
        expected * np.sign(expected[0] * columns["whitened"][0]),
        atol=1e-9,
    )
    assert np.allclose(columns["explained"], variances / np.trace(covariance))
    assert (columns["identity_error"] < 1e-9).all()
