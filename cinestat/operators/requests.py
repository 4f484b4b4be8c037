"""Landed records matched against the fetch lists."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def requested_ids(requests: DataFrame, col: str = "film_id") -> DataFrame:
    """Distinct non-null requested ids, as ``id``."""
    return requests.where(F.col(col).isNotNull()).select(F.col(col).alias("id")).distinct()


def select_requested(raw: DataFrame, requests: DataFrame, col: str = "film_id") -> DataFrame:
    """Records whose id was requested, each as often as it was landed.

    A semi join never multiplies a record by repeated requests.  The list is
    joined as it is: making it distinct would put an aggregate between the
    shuffle and the join, and adaptive execution could then no longer split
    the partition of a film that was landed very often.
    """
    asked = requests.where(F.col(col).isNotNull()).select(F.col(col).alias("id"))
    return raw.join(asked, "id", "left_semi")


def request_coverage(requests: DataFrame, raw: DataFrame, col: str = "film_id") -> DataFrame:
    """``film_id, found``: each distinct requested id and whether any landed
    record has it.  Ids 0 and negatives are treated like any other.

    Landed ids are made distinct first, mostly before they are shuffled, so
    a film landed very often is one row in the join.
    """
    wanted = requested_ids(requests, col)
    found = raw.where("id is not null").select("id").distinct().withColumn("_found", F.lit(True))
    return wanted.join(found, "id", "left").select(
        F.col("id").alias("film_id"), F.coalesce(F.col("_found"), F.lit(False)).alias("found")
    )


def list_coverage(requests: DataFrame, raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Per fetch list: distinct requested ids, how many have a landed record
    and how many a clean catalogue row; by list name.

    ``clean`` is the catalogue.  Landed ids are made distinct before they are
    joined.
    """
    asked = requests.where(F.col("film_id").isNotNull()).select("list_name", F.col("film_id").alias("id")).distinct()
    landed = raw.where("id is not null").select("id").distinct().withColumn("_landed", F.lit(1))
    listed = clean.select("id").withColumn("_clean", F.lit(1))
    return (
        asked.join(landed, "id", "left")
        .join(listed, "id", "left")
        .groupBy("list_name")
        .agg(
            F.count(F.lit(1)).alias("requested_ids"),
            F.count("_landed").alias("found_ids"),
            F.count("_clean").alias("catalog_ids"),
        )
        .orderBy("list_name")
    )


def fulfilment(requests: DataFrame, raw: DataFrame, seconds: int = 3600) -> DataFrame:
    """Every request with ``fetched_at``, the first fetch of its film at or
    after it, and ``outcome``: 'fetched', 'stale' if the film was only fetched
    before, 'missing' if it never was.

    Requests and fetches are laid out on one time line and read backwards, so
    they are never multiplied.  Time is cut into pieces of ``seconds``, each
    read by itself; what a piece does not answer comes from a table with one
    row for each film and piece.  A film that is requested or fetched very
    often is thereby spread over tasks.  A null film id matches nothing.
    """
    asked = requests.select("request_id", "film_id", "requested_at", "list_name", F.unix_micros("requested_at").alias("_at"),
                            F.lit(None).cast("timestamp").alias("_fetch"))
    fetched = raw.where("id is not null").select(F.col("id").alias("film_id"), F.col("fetched_at").alias("_fetch")).distinct()
    events = asked.unionByName(fetched.withColumn("_at", F.unix_micros("_fetch")), allowMissingColumns=True)
    events = events.withColumn("_piece", F.floor(F.col("_at") / F.lit(seconds * 1_000_000)))
    # The default frame ends with the rows of the same time.
    backwards = Window.partitionBy("film_id", "_piece").orderBy(F.desc("_at"))
    answered = events.withColumn("_next", F.min("_fetch").over(backwards))
    film = Window.partitionBy("film_id")
    later = film.orderBy(F.desc("_piece")).rowsBetween(Window.unboundedPreceding, -1)
    pieces = (events.groupBy("film_id", "_piece").agg(F.min("_fetch").alias("_first"))
              .select(F.col("film_id").alias("_film"), F.col("_piece").alias("_own"), F.min("_first").over(later).alias("_later"),
                      F.max("_first").over(film).isNotNull().alias("_known")))
    same = F.col("film_id").eqNullSafe(F.col("_film")) & (F.col("_piece") == F.col("_own"))
    fetched_at = F.coalesce("_next", "_later")
    outcome = F.when(fetched_at.isNotNull(), "fetched").when(F.col("_known"), "stale").otherwise("missing")
    return (answered.where("request_id is not null").join(pieces, same)
            .select("request_id", "film_id", "requested_at", "list_name", fetched_at.alias("fetched_at"), outcome.alias("outcome")))


def open_requests(requests: DataFrame, *fetches: DataFrame) -> DataFrame:
    """``film_id, open_since, open_requests, last_fetched_at`` of every film
    that was not fetched since it was last asked for.

    ``fetches`` are tables of ``id, fetched_at``.  A request is open if no
    fetch of its film came at or after it, so the latest fetch of each film
    decides; ``last_fetched_at`` is null if there is none.  Requests of one
    film and time are counted before they are joined.
    """
    fetched = [rows.select(F.col("id").alias("film_id"), "fetched_at") for rows in fetches]
    latest = reduce(DataFrame.unionByName, fetched).where("film_id is not null").groupBy("film_id").agg(F.max("fetched_at").alias("last_fetched_at"))
    asked = requests.where("film_id is not null").groupBy("film_id", "requested_at").agg(F.count("*").alias("_requests"))
    return (asked.join(latest, "film_id", "left").where("last_fetched_at is null or last_fetched_at < requested_at")
            .groupBy("film_id")
            .agg(F.min("requested_at").alias("open_since"), F.sum("_requests").alias("open_requests"), F.max("last_fetched_at").alias("last_fetched_at")))
