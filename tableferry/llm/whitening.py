"""PCA whitening of embeddings using an exact covariance, so the result is independent of partitioning.

Values are quantized to integers. The only second moments that tasks aggregate are sums of squares: of each
centred dimension, and of the sum of each pair of dimensions. The polarisation identity,
``2 cov(a, b) = var(a + b) - var(a) - var(b)``, then gives every cross-covariance. That subtraction would suffer
catastrophic cancellation in floating point but is exact in integers. The driver collects one total per pair.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableferry.llm.arrays import list_array
from tableferry.llm.staging import broadcast
from tableferry.llm.vectors import as_matrix, is_finite_vector

_ENTRIES_PER_BLOCK = 2**17
_DIGIT_BITS = 62
_MAX_DEVIATION = 10**38
_WHITENED_SCHEMA = "deviation decimal(38,0), whitened array<double>"


@dataclass(frozen=True)
class QuantizationGrid:
    """Quantizes a value ``c`` to the integer ``floor(scale * c) + offset``."""

    scale: int = 1024
    offset: int = 0

    def integers(self, vectors: pa.Array, width: int) -> np.ndarray:
        scaled = np.floor(np.nan_to_num(self.scale * as_matrix(vectors, width)))
        if np.abs(scaled).max(initial=0) + abs(self.offset) < 2**_DIGIT_BITS:
            return scaled.astype(np.int64) + self.offset
        return np.frompyfunc(int, 1, 1)(scaled) + self.offset


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted on ``count`` vectors with exact per-dimension ``sums``.

    ``variances[i]`` is the variance along the principal axis ``axes[i]``.
    """

    grid: QuantizationGrid
    count: int
    sums: np.ndarray
    covariance: np.ndarray
    variances: np.ndarray
    axes: np.ndarray

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return (self.variances / np.trace(self.covariance)).tolist()

    def apply(self, vectors: DataFrame) -> DataFrame:
        """Return ``vec_id``, ``deviation`` and ``whitened`` for each row that :func:`fit_whitening` would use.

        ``deviation`` is the squared distance from the mean multiplied by ``count`` squared. It is an exact
        integer, or null if it exceeds 38 digits. Dimensions not seen during fitting are ignored.
        """
        model = broadcast(vectors.sparkSession, self)
        valid_df = vectors.filter(is_finite_vector()).select("vec_id", "embedding")
        schema = StructType(
            [valid_df.schema["vec_id"], *StructType.fromDDL(_WHITENED_SCHEMA)]
        )
        return valid_df.mapInArrow(
            lambda batches: _whiten_batches(batches, model.value), schema
        )


def fit_whitening(
    vectors: DataFrame, n_components: int, grid: QuantizationGrid = QuantizationGrid()
) -> WhiteningModel:
    """Fit the top ``n_components`` principal components of ``embedding`` in two passes, by descending variance.

    Null vectors and vectors with a null or non-finite value are skipped. Duplicate rows are all counted, ids are
    ignored, and shorter vectors are zero-padded. Zero-variance directions cannot be whitened and are dropped, so
    empty input or all-identical vectors yield no components. Each axis is oriented so that its largest-magnitude
    entry is positive. When variances are equal, the choice of orthogonal axes is arbitrary.
    """
    valid_df = vectors.filter(is_finite_vector()).select("embedding")
    count, width = valid_df.agg(
        F.count("*"), F.zeroifnull(F.max(F.size("embedding")))
    ).first()
    if not width:
        return WhiteningModel(
            grid,
            count,
            np.zeros(0, object),
            np.zeros((0, 0)),
            np.zeros(0),
            np.zeros((0, 0)),
        )
    sums = _compute_exact_totals(
        valid_df,
        grid,
        width,
        lambda block: _upcast_to_avoid_overflow(block, 1).sum(axis=0),
    )
    centre, remainders = _decompose_mean(sums, count)
    square_sums = _compute_exact_totals(
        valid_df, grid, width, lambda block: _sum_squares(_centre_block(block, centre))
    )
    covariance = _covariance_from_squares(square_sums, remainders, count)

    variances, axes = np.linalg.eigh(covariance)
    top_indices = np.flatnonzero(
        variances > variances[-1] * width * np.finfo(float).eps
    )[::-1][:n_components]
    axes = axes.T[top_indices]
    signs = np.sign(
        np.take_along_axis(axes, np.abs(axes).argmax(axis=1, keepdims=True), axis=1)
    )
    return WhiteningModel(
        grid, count, sums, covariance, variances[top_indices], axes * signs
    )


def identity_error(df: DataFrame, n_components: int) -> float:
    """Return the maximum absolute difference between the covariance of ``whitened`` and the identity matrix."""
    whitened = F.col("whitened")
    pairs = combinations_with_replacement(range(n_components), 2)
    errors = [
        F.abs(F.covar_pop(whitened[i], whitened[j]) - int(i == j)) for i, j in pairs
    ]
    return (df.agg(F.array_max(F.array(*errors))).first()[0] or 0.0) if errors else 0.0


def _decompose_mean(sums: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Split the mean into ``centre + remainders / count``. An integer centre keeps the squares small for any count."""
    centre = (sums + count // 2) // max(count, 1)
    return centre, sums - count * centre


def _centre_block(block: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return block - (
        centre.astype(np.int64)
        if np.abs(centre).max(initial=0) < 2**_DIGIT_BITS
        else centre
    )


def _upcast_to_avoid_overflow(block: np.ndarray, power: int) -> np.ndarray:
    """Cast to int64, or to Python ints if a row or column sum of ``(a + b) ** power`` terms could overflow."""
    upper_bound = (2 * int(np.abs(block).max(initial=0))) ** power * max(block.shape)
    return block.astype(np.int64 if upper_bound < 2**63 else object, copy=False)


def _sum_squares(centred: np.ndarray) -> np.ndarray:
    """Return the sum of squares of each dimension, followed by that of each pairwise sum in upper-triangular order."""
    dimensions = np.ascontiguousarray(_upcast_to_avoid_overflow(centred, 2).T)
    totals = [np.einsum("ij,ij->i", dimensions, dimensions)]
    for i in range(len(dimensions) - 1):
        pair_sums = dimensions[i] + dimensions[i + 1 :]
        totals.append(np.einsum("ij,ij->i", pair_sums, pair_sums))
    return np.concatenate(totals)


def _covariance_from_squares(
    square_sums: np.ndarray, remainders: np.ndarray, count: int
) -> np.ndarray:
    """Compute the covariance matrix from sums of squares.

    Variances stay scaled by ``count`` squared so that each covariance is rounded only once, in the final division.
    """
    width = len(remainders)
    i, j = np.triu_indices(width, 1)
    variances = count * square_sums[:width] - remainders**2
    pair_variances = count * square_sums[width:] - (remainders[i] + remainders[j]) ** 2
    covariance = np.diag((variances / count**2).astype(float))
    covariance[i, j] = covariance[j, i] = (
        pair_variances - variances[i] - variances[j]
    ) / (2 * count**2)
    return covariance


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    rows_per_block = max(1, _ENTRIES_PER_BLOCK // max(width, 1))
    return (
        batch[start : start + rows_per_block]
        for batch in batches
        for start in range(0, len(batch), rows_per_block)
    )


def _compute_exact_totals(
    df: DataFrame,
    grid: QuantizationGrid,
    width: int,
    agg_fn: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Sum ``agg_fn`` over all blocks of vectors.

    Arbitrary-precision partial sums are split into base ``2**_DIGIT_BITS`` digits so that Spark can aggregate them.
    """

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partials = (
            agg_fn(grid.integers(block["embedding"], width)).astype(object)
            for block in _iter_blocks(batches, width)
        )
        if (totals := next(partials, None)) is not None:
            totals = sum(partials, totals)
            for digit in range(
                max(1, math.ceil(np.abs(totals).max().bit_length() / _DIGIT_BITS))
            ):
                values = np.sign(totals) * (
                    (np.abs(totals) >> digit * _DIGIT_BITS) % 2**_DIGIT_BITS
                )
                indices = np.arange(len(totals))
                yield pa.record_batch(
                    [indices, np.full_like(indices, digit), values.astype(np.int64)],
                    column_names,
                )

    column_names = ["place", "digit", "value"]
    digits_df = df.mapInArrow(
        aggregate_partition, ", ".join(f"{name} bigint" for name in column_names)
    )
    digit_sums = (
        digits_df.groupBy("place", "digit")
        .agg(F.sum(F.col("value").cast("decimal(28,0)")))
        .toArrow()
    )
    totals = np.zeros(digit_sums["place"].to_numpy().max() + 1, object)
    for batch in digit_sums.to_batches():
        for index, digit, value in zip(
            *(column.to_pylist() for column in batch.columns), strict=True
        ):
            totals[index] += int(value) << digit * _DIGIT_BITS
    return totals


def _whiten_batches(
    batches: Iterable[pa.RecordBatch], model: WhiteningModel
) -> Iterator[pa.RecordBatch]:
    count, width = model.count, len(model.sums)
    centre, remainders = _decompose_mean(model.sums, count)
    residual_mean = (remainders / max(count, 1)).astype(float)
    projection = model.axes.T / np.sqrt(model.variances)
    for block in _iter_blocks(batches, width):
        centred = _centre_block(model.grid.integers(block["embedding"], width), centre)
        deviations = _sum_squared_deviations(
            _upcast_to_avoid_overflow(centred, 2), remainders, count
        )
        whitened = (centred.astype(float) - residual_mean) @ projection
        yield pa.record_batch(
            {
                "vec_id": block["vec_id"],
                "deviation": pa.array(
                    np.where(deviations < _MAX_DEVIATION, deviations, None),
                    pa.decimal128(38),
                ),
                "whitened": list_array(
                    whitened.ravel(), np.arange(len(block) + 1) * whitened.shape[1]
                ),
            }
        )


def _sum_squared_deviations(
    centred: np.ndarray, remainders: np.ndarray, count: int
) -> np.ndarray:
    """Sum ``(count * centred - remainders) ** 2`` per row, expanding the square to limit big-integer arithmetic."""
    fits_int64 = int(np.abs(centred).max(initial=0)) * count * centred.shape[1] < 2**63
    square_sums = np.einsum("ij,ij->i", centred, centred).astype(object)
    dot_products = (
        centred @ remainders.astype(np.int64 if fits_int64 else object)
    ).astype(object)
    return count**2 * square_sums - 2 * count * dot_products + sum(remainders**2)
