"""Reading and testing vector columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def complete(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))
    return vector.isNotNull() & F.forall(vector, lambda c: finite(c.cast("double")))


def in_steps(vector: Column, steps: int, shift: int = 0) -> Column:
    """Each entry as an integer: ``steps`` times itself, rounded down, plus
    ``shift``."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * steps) + F.lit(shift).cast("long"))


def matrix(column: pa.Array, kind: type = np.int64) -> np.ndarray:
    """One row for each vector; shorter vectors are followed by zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False)
    width = int(lengths.max(initial=0))
    if (lengths == width).all():
        return values.reshape(len(lengths), width)
    rows = np.zeros((len(lengths), width), kind)
    rows[np.arange(width) < lengths[:, None]] = values
    return rows
