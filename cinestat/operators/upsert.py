"""Keeping a stored catalogue current as newer versions of films arrive.

A *version* is one film record (landed, or delivered by the feed), cleaned
row by row and flagged ``valid`` when it has a title and is exactly
'Released'.  The stored *catalogue state* holds the newest version of every
id, valid or not: a newest version that fails validation removes the film
from the catalogue, and keeping it stops an older version that arrives later
from bringing the film back.  The catalogue is the valid rows of the state.

Newest means latest ``fetched_at``; on equal fetch times a feed version beats
a landed record and a larger feed offset wins.  Because merging keeps the
newest version per id, it is idempotent and order-free: replaying a batch of
versions, or merging batches out of order, gives the same state.

The state is stored as a folder of parts, one for each batch of versions, and
a reader takes the newest version per id over all of them.  A merge only adds
a part of its own, so its cost follows the batch, nothing that is being read
is ever replaced, and a merge that failed at any point can be run again.
``compact`` folds the parts so far into one, which readers then start from.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinestat.operators.cleaning import row_local_clean
from cinestat.schema import CLEAN_COLUMNS, LANDED_SCHEMA, RELEASED
from cinestat.sources import files

LANDED = 0
FEED = 1

VERSION_COLUMNS = ("fetched_at", "source", "feed_offset", "valid")
PART, COMPACTED = "part", "whole"


def versions(records: DataFrame, source: int, columns: Sequence[str] = CLEAN_COLUMNS) -> DataFrame:
    """Cleaned versions of film records that carry an id.

    ``records`` are landed rows, or parsed feed rows with ``feed_offset``.
    ``columns`` are the clean columns to keep.
    """
    keep = ("feed_offset",) if "feed_offset" in records.columns else ()
    rows = row_local_clean(records.where(F.col("id").isNotNull()), keep=keep)
    if "feed_offset" not in rows.columns:
        rows = rows.withColumn("feed_offset", F.lit(None).cast("bigint"))
    valid = F.col("title").isNotNull() & F.coalesce(F.col("status") == F.lit(RELEASED), F.lit(False))
    return rows.select(
        *columns,
        "fetched_at",
        F.lit(source).alias("source"),
        "feed_offset",
        valid.alias("valid"),
    )


def newest_first():
    return (
        F.col("fetched_at").desc_nulls_last(),
        F.col("source").desc(),
        F.col("feed_offset").desc_nulls_last(),
    )


def newest_per_id(df: DataFrame) -> DataFrame:
    """The newest version of each id.

    ``row_number() == 1`` plans a window group limit on both sides of the
    shuffle, so a film with many versions is cut to one per map task before
    it moves.
    """
    window = Window.partitionBy("id").orderBy(*newest_first())
    return df.withColumn("_rank", F.row_number().over(window)).where(F.col("_rank") == 1).drop("_rank")


def catalog_of(state: DataFrame) -> DataFrame:
    """The catalogue: valid rows of the state, in clean columns."""
    return state.where(F.col("valid")).select(*CLEAN_COLUMNS)


def state_schema(spark: SparkSession) -> StructType:
    """Columns of a stored version."""
    return versions(spark.createDataFrame([], LANDED_SCHEMA), LANDED).schema


def state_parts(spark: SparkSession, path: str, before: int | None = None) -> list[tuple[int, str]]:
    """Number and folder of the complete parts that make up the state, from
    the latest compacted one on; with ``before``, of those with lower numbers."""
    found = []
    for name in files.child_names(spark, path):
        kind, _, number = name.partition("-")
        if kind in (PART, COMPACTED) and (before is None or int(number) < before):
            if files.is_complete(spark, os.path.join(path, name)):
                found.append((int(number), kind == COMPACTED, os.path.join(path, name)))
    start = max([f[:2] for f in found if f[1]], default=(-1, False))
    return [(number, folder) for number, compacted, folder in sorted(found) if (number, compacted) >= start]


def read_state(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The newest stored version of every id; no rows before the first merge."""
    parts = [folder for _, folder in state_parts(spark, path, before)]
    schema = state_schema(spark)
    if not parts:
        return spark.createDataFrame([], schema)
    return newest_per_id(spark.read.schema(schema).parquet(*parts))


def merge_versions(spark: SparkSession, path: str, updates: DataFrame, number: int | None = None) -> None:
    """Merge ``updates`` (version rows) into the state at ``path``.

    New ids are inserted, newer versions replace older ones and the rest is
    untouched.  ``number`` names the part to write; repeating a merge with
    its number replaces that part alone.  By default it is the next one, as
    it is where ``compact`` has folded the numbered part into a later one:
    merging keeps the newest versions in whichever part they lie.
    """
    parts = state_parts(spark, path)
    folded = max([n for n, folder in parts if os.path.basename(folder).startswith(COMPACTED)], default=-1)
    if number is None or number <= folded:
        number = max([n for n, _ in parts], default=-1) + 1
    newest_per_id(updates).write.mode("overwrite").parquet(os.path.join(path, f"{PART}-{number}"))


def compact(spark: SparkSession, path: str) -> None:
    """Fold all parts so far into one.  The parts it replaces are left for
    readers that still use them; they may be deleted once none does."""
    parts = state_parts(spark, path)
    if len(parts) > 1:
        read_state(spark, path).write.mode("overwrite").parquet(os.path.join(path, f"{COMPACTED}-{parts[-1][0]}"))


def changed_versions(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Updates newer than the stored version of their id, beside that stored
    version (``old_*`` columns, null for a new id)."""
    old = current.select([F.col(c).alias(f"old_{c}") for c in current.columns])
    joined = updates.join(old, updates["id"] == old["old_id"], "left")
    return joined.where(F.col("old_id").isNull() | (_version_order() > _version_order("old_")))


def _version_order(prefix: str = ""):
    """Versions compare by fetch time, then source, then feed offset."""
    return F.struct(
        F.col(f"{prefix}fetched_at"),
        F.col(f"{prefix}source"),
        F.coalesce(F.col(f"{prefix}feed_offset"), F.lit(-1).cast("bigint")),
    )


def catalog_changes(landed: DataFrame, delivered: DataFrame) -> DataFrame:
    """What delivered versions change in the catalogue of the landed ones.

    One row per film whose catalogue row differs: ``change`` is 'added',
    'removed' or 'changed', ``changed_columns`` names the columns that differ
    in a changed row, and the clean columns hold the new values (null for a
    removed film).  Nulls are equal, and so are NaNs.  Only films with a newer
    delivery are compared.
    """
    rows = changed_versions(newest_per_id(landed), newest_per_id(delivered))
    before, after = F.coalesce("old_valid", F.lit(False)), F.col("valid")
    values = [c for c in CLEAN_COLUMNS if c != "id"]
    differing = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"old_{c}")), F.lit(c)) for c in values]))
    change = (F.when(after & ~before, "added").when(before & ~after, "removed")
              .when(before & after & (F.size(differing) > 0), "changed"))
    return rows.withColumn("change", change).where("change is not null").select(
        "id", "change", F.when(F.col("change") == "changed", differing).alias("changed_columns"),
        *[F.when(after, F.col(c)).alias(c) for c in values])
