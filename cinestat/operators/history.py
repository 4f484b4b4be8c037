"""Histories of films from all their landed and delivered versions.

A history keeps the versions at which something changed.  A film may have a
very large share of all versions, so versions are compared within pieces of
time first; only one row for each film and piece is needed to tell whether a
piece begins with a change, or when the last period of a piece ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinestat.operators.cleaning import row_local_clean
from cinestat.schema import CLEAN_COLUMNS

PIECE = 7 * 24 * 3600  # seconds
LANDED, DELIVERED = 0, 1

# Read at fetch time and always moving, so no part of a film's history.
MOVING = ("popularity", "vote_count", "vote_average")
TRACKED = ("status", *[c for c in CLEAN_COLUMNS if c not in ("id", *MOVING)])


def _piece(seconds: int) -> Column:
    return F.floor(F.unix_seconds("fetched_at") / F.lit(seconds))


def changes(versions: DataFrame, value: str, order: tuple[str, ...] = ("fetched_at",), seconds: int = PIECE) -> DataFrame:
    """The versions whose ``value`` differs from that of the version before
    it of the same ``id``, and each film's first one.  ``value`` is never null."""
    piece = Window.partitionBy("id", "_piece")
    rows = versions.withColumn("_piece", _piece(seconds))
    rows = rows.withColumn("_before", F.lag(value).over(piece.orderBy(*order)))
    last = rows.groupBy("id", "_piece").agg(F.max_by(value, F.struct(*order)).alias("_last"))
    carried = last.select("id", "_piece", F.lag("_last").over(Window.partitionBy("id").orderBy("_piece")).alias("_carried"))
    return (rows.join(carried, ["id", "_piece"])
            .where(~F.col(value).eqNullSafe(F.coalesce("_before", "_carried")))
            .drop("_piece", "_before", "_carried"))


def until_next(rows: DataFrame, name: str = "valid_to", seconds: int = PIECE) -> DataFrame:
    """``rows`` with the ``fetched_at`` of the same film's next row, null for
    its last; no film has two rows of one time."""
    piece = Window.partitionBy("id", "_piece").orderBy("fetched_at")
    rows = rows.withColumn("_piece", _piece(seconds)).withColumn("_next", F.lead("fetched_at").over(piece))
    first = rows.groupBy("id", "_piece").agg(F.min("fetched_at").alias("_first"))
    carried = first.select("id", "_piece", F.lead("_first").over(Window.partitionBy("id").orderBy("_piece")).alias("_carried"))
    return (rows.join(carried, ["id", "_piece"]).withColumn(name, F.coalesce("_next", "_carried"))
            .drop("_piece", "_next", "_carried"))


def version_history(landed: DataFrame, delivered: DataFrame) -> DataFrame:
    """``id, valid_from, valid_to`` and the catalogue columns of each period in
    which a film's entry stayed the same; ``valid_to`` is null for the last.

    ``landed`` are landed records, ``delivered`` parsed deliveries with their
    ``feed_offset``.  Of versions fetched at the same time a delivery beats a
    landed record and the latest delivery wins.  Versions count whatever their
    title or status.  Popularity and votes are not tracked.
    """
    with_offset = landed.withColumn("feed_offset", F.lit(None).cast("bigint"))
    versions = [row_local_clean(rows.where("id is not null"), keep=("feed_offset",)).withColumn("_source", F.lit(source))
                for rows, source in ((with_offset, LANDED), (delivered, DELIVERED))]
    same_time = Window.partitionBy("id", "fetched_at").orderBy(F.desc("_source"), F.desc("feed_offset"))
    # A digest of the JSON text tells nulls, blanks and list borders apart.
    entry = F.sha2(F.to_json(F.struct(*TRACKED)), 256)
    rows = (versions[0].unionByName(versions[1]).withColumn("_rank", F.row_number().over(same_time)).where("_rank = 1")
            .select("id", "fetched_at", *TRACKED, entry.alias("_entry")))
    return until_next(changes(rows, "_entry")).select("id", F.col("fetched_at").alias("valid_from"), "valid_to", *TRACKED)


def status_history(landed: DataFrame, delivered: DataFrame) -> DataFrame:
    """``id, landed_versions, delivered_versions, statuses``: how many times
    each film was fetched on either way, and the statuses it went through,
    oldest first, without nulls and direct repeats.

    Versions of one fetch time are ordered landed first, then by
    ``feed_offset``.
    """
    columns = ("id", "fetched_at", "status")
    rows = (landed.select(*columns, F.lit(LANDED).alias("source"), F.lit(0).cast("bigint").alias("feed_offset")).distinct()
            .unionByName(delivered.select(*columns, F.lit(DELIVERED).alias("source"), "feed_offset"))
            .where("id is not null"))
    fetches = rows.groupBy("id", "fetched_at").agg(F.min("source").alias("first"), F.max("source").alias("last"))
    counts = fetches.groupBy("id").agg(F.count_if(F.col("first") == LANDED).alias("landed_versions"),
                                       F.count_if(F.col("last") == DELIVERED).alias("delivered_versions"))
    order = ("fetched_at", "source", "feed_offset")
    steps = changes(rows.where("status is not null"), "status", order)
    lists = steps.groupBy("id").agg(F.sort_array(F.collect_list(F.struct(*order, "status"))).getField("status").alias("statuses"))
    return (counts.join(lists, "id", "left")
            .select("id", "landed_versions", "delivered_versions", F.coalesce("statuses", F.array().cast("array<string>")).alias("statuses")))
