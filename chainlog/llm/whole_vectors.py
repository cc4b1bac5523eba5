"""Vectors of whole numbers: made from floating-point ones in Spark, compared exactly in NumPy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Inner products and squared distances of up to 64 components of this size fit a 64-bit integer.
MOST = 1 << 27


def whole_components(vector: str, scale: int) -> Column:
    """floor(scale * x) of each component as an array of ints; null for an unusable vector.

    Unusable are a null vector, one with a null, infinite or undefined component, and
    one with a component beyond ``MOST`` after scaling, whose products no long can hold.
    """
    scaled = F.transform(vector, lambda x: F.lit(float(scale)) * x.cast("double"))
    usable = F.forall(scaled, lambda x: F.coalesce(F.abs(x) < MOST, F.lit(False)))
    return F.when(usable, F.transform(scaled, lambda x: F.floor(x).cast("int")))


def matrix(vectors: pa.Array) -> np.ndarray:
    """A list column of equally long vectors as an int64 matrix."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return values.reshape(len(vectors), -1) if len(vectors) else values.reshape(0, 0)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact inner product of each row of ``a`` with each of ``b``; in floating point where that is exact."""
    most = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * a.shape[1]
    if most < 1 << 53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def squares(a: np.ndarray) -> np.ndarray:
    """The exact squared length of each row."""
    return np.einsum("ij,ij->i", a, a)
