"""Shaping catalogue rows for flat files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType


def flatten_arrays(df: DataFrame, sep: str = ", ") -> DataFrame:
    """Every array column joined into text with ``sep``, null elements
    skipped; an empty or null array gives ''.  Other columns are unchanged."""
    return df.select(
        *[
            F.concat_ws(sep, F.col(f.name)).alias(f.name) if isinstance(f.dataType, ArrayType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def preview_rows(df: DataFrame, n: int = 100, key: str = "id") -> DataFrame:
    """The ``n`` rows with the smallest ``key``, arrays flattened.

    The limit runs as a per-task top-k, so only ``n`` rows per task move.
    """
    return flatten_arrays(df.orderBy(F.col(key).asc()).limit(n))
