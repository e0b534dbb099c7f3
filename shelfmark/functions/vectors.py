"""Embedding validation, vector arithmetic, and Arrow/NumPy conversion inside tasks."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    coalesce,
    lit,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from shelfmark.schemas import EMBEDDING_SIZE

# Maximum number of vectors a task converts to a matrix at once, regardless of Spark's input batch size.
VECTORS_PER_BATCH = 512


def get_invalid_vector_reason(vector: Column, size: int = EMBEDDING_SIZE) -> Column:
    """Return why an embedding is invalid for search (missing, wrong_size, not_finite, zero), or null if valid."""
    min_value = array_min(vector)
    max_value = array_max(vector)
    # array_contains returns false only if the array contains neither the value nor a null.
    has_nan_or_null = coalesce(
        array_contains(vector, lit(math.nan).cast("float")), lit(True)
    )
    return (
        when(vector.isNull(), "missing")
        .when(F.size(vector) != size, "wrong_size")
        .when(
            has_nan_or_null | (min_value == -math.inf) | (max_value == math.inf),
            "not_finite",
        )
        .when((max_value == 0) & (min_value == 0), "zero")
    )


def is_valid_vector(vector: Column) -> Column:
    """Check whether an embedding is valid for search."""
    return get_invalid_vector_reason(vector).isNull()


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product of two equal-length vectors in double precision; null if either is null."""
    products = zip_with(left, right, lambda x, y: x.cast("double") * y)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def norm_and_unit_vector(vector: Column) -> Column:
    """Return a struct with a valid vector's L2 ``norm`` and its ``unit_vector``."""

    def normalize(sum_of_squares: Column) -> Column:
        norm = sqrt(sum_of_squares)
        unit_vector = transform(vector, lambda value: (value / norm).cast("float"))
        return struct(norm.alias("norm"), unit_vector.alias("unit_vector"))

    return aggregate(
        vector.cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x, normalize
    )


def iter_vector_batches(
    values: pa.Array | pa.ChunkedArray,
) -> Iterator[pa.Array | pa.ChunkedArray]:
    """Yield consecutive zero-copy slices of up to `VECTORS_PER_BATCH` values."""
    return (
        values.slice(offset, VECTORS_PER_BATCH)
        for offset in range(0, len(values), VECTORS_PER_BATCH)
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length vectors to a float64 matrix with one row per vector."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert matrix rows to an Arrow list array, preserving the dtype."""
    num_rows, dim = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * dim, pa.array(matrix.ravel())
    )


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", matrix, matrix)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.sqrt(squared_norms(matrix))[:, None]
    return matrix / np.where(norms > 0, norms, 1)
