"""Utilities for embedding vectors in Spark rows and Arrow batches. The Arrow readers also accept quantized vectors."""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    exists,
    forall,
    sort_array,
    struct,
)

QUANTIZATION_LEVELS = 127


def is_finite_nonzero(vector: Column) -> Column:
    """Check that cosine similarity is defined for the vector: all components are finite and at least one is nonzero."""
    is_finite = forall(
        vector, lambda value: (F.abs(value) < float("inf")).eqNullSafe(True)
    )
    return (is_finite & exists(vector, lambda value: value != 0)).eqNullSafe(True)


def quantize(vector_col: str) -> Column:
    """Quantize a vector's direction to int8 bytes, scaled so that the largest magnitude is `QUANTIZATION_LEVELS`."""

    @arrow_udf("binary")
    def quantize_batch(vectors: pa.Array) -> pa.Array:
        encoded = np.empty(len(vectors), dtype=object)
        for indices, unit_vectors in group_by_dimension(vectors):
            quantized = np.rint(
                QUANTIZATION_LEVELS
                * unit_vectors
                / np.abs(unit_vectors).max(axis=1, keepdims=True)
            ).astype(np.int8)
            encoded[indices] = np.array(
                [row.tobytes() for row in quantized], dtype=object
            )
        return pa.array(encoded, pa.binary())

    return quantize_batch(vector_col)


def quantization_error_bound(unit_vectors: np.ndarray) -> float:
    """Bound the angular error of these quantized unit vectors, given at most half a level of error per component."""
    return math.asin(
        min(
            math.sqrt(unit_vectors.shape[1])
            / 2
            * np.abs(unit_vectors).max()
            / QUANTIZATION_LEVELS,
            1.0,
        )
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row in double precision, rescaling first to avoid overflow and underflow."""
    scaled = matrix.astype(np.float64) / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.sqrt(np.einsum("ij,ij->i", scaled, scaled))[:, None]


def group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and yield each group's indices and matrix of unit vectors."""
    vectors = _to_int8_lists(vectors)
    dimensions = vectors.value_lengths().to_numpy()
    for dimension in np.unique(dimensions):
        indices = np.flatnonzero(dimensions == dimension)
        yield indices, normalize_rows(
            vectors.take(indices).flatten().to_numpy().reshape(-1, dimension)
        )


def collect_members(*columns: str) -> Column:
    """Collect a group's `columns` and `vector` into a sorted array of structs. The group size must be bounded."""
    return sort_array(collect_list(struct(*columns, "vector")))


def unpack_members(groups: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the columns and unit vectors of each `collect_members` group. A group's vectors must share a dimension."""
    *columns, vectors = groups.flatten().flatten()
    vectors = _to_int8_lists(vectors)
    columns, values = [
        column.to_numpy() for column in columns
    ], vectors.flatten().to_numpy()
    offsets = np.concatenate([[0], np.cumsum(vectors.value_lengths().to_numpy())])
    for start, end in pairwise(
        [0, *np.cumsum(groups.value_lengths().to_numpy()).tolist()]
    ):
        unit_vectors = normalize_rows(
            values[offsets[start] : offsets[end]].reshape(end - start, -1)
        )
        yield *(column[start:end] for column in columns), unit_vectors


def _to_int8_lists(vectors: pa.Array) -> pa.Array:
    if pa.types.is_list(vectors.type):
        return vectors
    encoded = vectors.cast(pa.binary())
    _, offsets, data = encoded.buffers()
    values = pa.array(np.frombuffer(data, np.int8))
    return pa.Array.from_buffers(
        pa.list_(pa.int8()), len(encoded), [None, offsets], 0, encoded.offset, [values]
    )
