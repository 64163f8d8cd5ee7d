"""Embedding columns as exact integer vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Components are limited to this size, so that products of whole vectors fit 64 bits.
LARGEST = (1 << 26) - 1


def is_finite_vector(vector: str) -> Column:
    """Whether the vector isn't null and has no null or non-finite component."""
    finite = lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    return F.coalesce(F.forall(vector, finite), F.lit(False))


def integer_vector(vector: str, scale: int) -> Column:
    """The components as floor(scale * x), those beyond LARGEST as LARGEST."""
    whole = lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))),
                                         F.lit(float(-LARGEST)))).cast("int")
    return F.transform(vector, whole)


def stacked(column: pa.Array, width: int) -> np.ndarray:
    """The vectors of a list column as rows of 64-bit integers."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)
