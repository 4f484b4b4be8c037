"""Numbering all rows of a table in order, without sorting them in one task.

Rows are laid out in ranges over all tasks and numbered within each.  What
stands before a range is known from the sizes of the ranges alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROW_BITS = 33  # monotonically_increasing_id: the task above, the row in it below


def in_ranges(df: DataFrame, *order: str) -> DataFrame:
    """``df`` sorted by ``order`` over all tasks, which must tell rows apart.
    Write the result once before ``numbered`` reads it: a second run may
    choose other ranges."""
    return df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())


def numbered(ranges: DataFrame, name: str = "position") -> DataFrame:
    """The stored rows of ``in_ranges`` with their place in the whole order,
    from 1 and without gaps."""
    rows = ranges.withColumn("_range", F.shiftright("_at", ROW_BITS))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("_range").agg(F.count("*").alias("_rows"))
              .select("_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start")))
    place = F.col("_start") + F.col("_at").bitwiseAND(F.lit((1 << ROW_BITS) - 1)) + 1
    return rows.join(starts, "_range").select(place.alias(name), *[c for c in ranges.columns if c != "_at"])
