"""Vectors as whole numbers, so that sums, distances and products are exact and their ties are real."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether a vector and all of its components are there and finite."""
    fits = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fits, F.lit(False))


def whole_numbers(vector: Column, scale: int) -> Column:
    """Every component times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def matrix(vectors: pa.Array) -> np.ndarray:
    """A list column of whole numbers with one row per vector; all must have the same length."""
    lengths = np.unique(vectors.value_lengths().to_numpy(zero_copy_only=False))
    if len(lengths) > 1:
        raise ValueError(f"vectors differ in length: {lengths[:5].tolist()}")
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1 if len(lengths) and lengths[0] else 0)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two matrices of 64-bit whole numbers."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 1 << 24:  # a float holds every partial sum
        return (a.astype(np.float32) @ b.T.astype(np.float32)).astype(np.int64)
    if largest < 1 << 53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of two matrices of whole numbers, as long as they fit 64 bits."""
    return (a * a).sum(axis=1)[:, None] - 2 * products(a, b) + (b * b).sum(axis=1)
