"""Validation and NumPy conversion for vector tables with an integer ``vec_id`` and an ``embedding`` column."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite_vector() -> Column:
    """Return a predicate that ``embedding`` is non-null and contains only finite values. Never evaluates to null."""
    # Spark orders NaN above infinity.
    return F.forall(
        "embedding", lambda x: F.abs(x.cast("double")) < math.inf
    ).eqNullSafe(True)


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Convert vectors to float64 matrix rows, zero-padded or truncated to ``width`` (default: the maximum length)."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width or 0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(
        zero_copy_only=False
    )
    return matrix[:, :width]
