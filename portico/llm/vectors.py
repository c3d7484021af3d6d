"""Embedding columns as integer matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Scaled entries beyond this size count as this size, so that sums of products stay exact.
LARGEST = 1 << 40


def is_complete(vector: str) -> Column:
    """True for a vector without null or non-finite entries; false for a null one."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return F.coalesce(finite, F.lit(False))


def scaled_integers(vectors: pa.Array, scale: int) -> np.ndarray:
    """floor(scale * entry) of every vector, one a row; short vectors end in zeros."""
    entries = np.asarray(vectors.flatten(), float)
    sizes = np.diff(np.asarray(vectors.offsets))
    width = int(sizes.max(initial=0))
    whole = np.clip(np.floor(entries * scale), -LARGEST, LARGEST).astype(np.int64)
    if (sizes == width).all():
        return whole.reshape(len(vectors), width)
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = whole
    return out


def exact_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a @ b for integers: as floats where no sum can be rounded, else as whole numbers of any size."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(a.shape[-1], 1)
    if largest < 2**53:
        return (a.astype(float) @ b.astype(float)).astype(np.int64)
    return a.astype(object) @ b.astype(object)
