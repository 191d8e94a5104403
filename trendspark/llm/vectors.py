"""Vectors of an ``embedding`` column as whole numbers inside Arrow batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

LARGEST = 1 << 24  # greater components are held at this, so that sums of products stay exact


def usable(vector: str = "embedding") -> Column:
    """Whether a vector has components, all of them finite numbers."""
    return (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def whole_numbers(vectors: pa.ListArray, scale: int) -> np.ndarray:
    """One row per vector: every component times ``scale``, rounded down."""
    size = len(vectors[0]) if len(vectors) else 0
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (np.diff(vectors.offsets.to_numpy()) != size).any():
        raise ValueError("vectors differ in their number of components")
    return np.clip(np.floor(values * scale), -LARGEST, LARGEST).astype(np.int64).reshape(len(vectors), size)
