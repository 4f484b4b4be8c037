"""Searches of the catalogue by cast, genre and director."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def search_by_genres(df: DataFrame, actor: str | None, genres: Sequence[str]) -> DataFrame:
    """Films whose cast holds ``actor`` exactly and whose genre text contains
    every label of ``genres`` (case-sensitive substring), best rated first.

    NaN ratings come first, nulls last, ties by id.  No actor (None)
    matches no film.
    """
    match = F.array_contains(F.col("cast"), F.lit(actor).cast("string"))
    for genre in genres:
        match = match & F.col("genres").contains(F.lit(genre))
    return (
        df.where(match)
        .select("id", "title", "vote_average", "genres", "release_date")
        .orderBy(F.col("vote_average").desc_nulls_last(), F.col("id").asc())
    )


def search_by_director(df: DataFrame, actor: str | None, director: str | None) -> DataFrame:
    """Films whose cast holds ``actor`` and whose director is ``director``,
    shortest first with unknown runtimes first, ties by id."""
    match = F.array_contains(F.col("cast"), F.lit(actor).cast("string")) & (
        F.col("director") == F.lit(director).cast("string")
    )
    return (
        df.where(match)
        .select("id", "title", "director", "runtime", "release_date")
        .orderBy(F.col("runtime").asc_nulls_first(), F.col("id").asc())
    )


def credited_name(person_id: int, role: str = "cast"):
    """Aggregate: the name credited to ``person_id`` in ``role`` ('cast' or
    'crew'): per record the entry listed first for that person, and the
    smallest such name over all records.

    Written with field projections instead of a lambda, so Parquet reads
    only the entries' ``id`` and ``name`` leaves.
    """
    entries = F.col(f"credits.{role}")
    position = F.array_position(entries.getField("id"), F.lit(person_id))
    return F.min(F.get(entries.getField("name"), (position - 1).cast("int")))


def person_names(raw: DataFrame, people: dict[str, tuple[int, str]]) -> DataFrame:
    """One row with a column per entry of ``people`` (name -> (person id,
    role)): the name credited to that person.  One pass, combined map-side;
    only one row reaches the caller."""
    return raw.agg(*[credited_name(pid, role).alias(name) for name, (pid, role) in people.items()])


def lookup_person(raw: DataFrame, person_id: int, role: str = "cast") -> str | None:
    """The name credited to ``person_id``, a single value for search defaults."""
    return person_names(raw, {"name": (person_id, role)}).first()["name"]
