"""The nested catalogue as relational tables keyed by the source's ids."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestat.operators.cleaning import clean_catalog
from cinestat.operators.measures import with_kpis

# Nested fields the tables are made of, by the names they are carried under.
NESTED = {
    "_fetched_at": "fetched_at",
    "_collection": "named_struct('id', belongs_to_collection.id, 'name', belongs_to_collection.name)",
    "_genres": "arrays_zip(genres.id, genres.name)",
    "_companies": "arrays_zip(production_companies.id, production_companies.name)",
    "_cast": "arrays_zip(credits.cast.id, credits.cast.name, credits.cast.character)",
    "_crew": "arrays_zip(credits.crew.id, credits.crew.name, credits.crew.job)",
}
ZIPPED = {"_genres": ("id", "name"), "_companies": ("id", "name"), "_cast": ("id", "name", "character"), "_crew": ("id", "name", "job")}

# Film columns that the entity and link tables replace.
REPLACED = ("genres", "production_companies", "belongs_to_collection", "cast", "director")


def with_nested(raw: DataFrame) -> DataFrame:
    """The clean catalogue with the nested fields its relations need."""
    return clean_catalog(raw.withColumns({name: F.expr(sql) for name, sql in NESTED.items()}), keep=tuple(NESTED))


def _entries(films: DataFrame, col: str, key: str) -> DataFrame:
    """One row per film and list entry with an id: ``film_id``, ``key``,
    ``position`` from 0, and the entry's other fields."""
    rows = films.select(F.col("id").alias("film_id"), "_fetched_at", F.posexplode(col).alias("position", "entry"))
    # Zipped fields are numbered where they have no name of their own.
    names = rows.schema["entry"].dataType.fieldNames()
    fields = [F.col("entry").getField(at).alias(key if name == "id" else name) for at, name in zip(names, ZIPPED[col])]
    return rows.select("film_id", *fields[:1], "position", *fields[1:], "_fetched_at").where(F.col(key).isNotNull())


def _entities(entries: list[DataFrame], keys: list[str], key: str) -> DataFrame:
    """One row per id with its name: the one fetched last, of several the
    smallest by code point; null if it never had one."""
    rows = reduce(DataFrame.unionByName, [e.select(F.col(k).alias(key), "name", "_fetched_at") for e, k in zip(entries, keys)])
    names = rows.groupBy(key, "_fetched_at").agg(F.min("name").alias("name"))
    latest = F.max_by("name", F.when(F.col("name").isNotNull(), F.col("_fetched_at")))
    return names.groupBy(key).agg(latest.alias("name"))


def film_cast(films: DataFrame) -> DataFrame:
    """One row per cast entry with an id: ``film_id, person_id, position, name, character``."""
    return _entries(films, "_cast", "person_id")


def people(films: DataFrame) -> DataFrame:
    """``person_id, name`` of everybody in the cast or crew of a film."""
    return _entities([film_cast(films), _entries(films, "_crew", "person_id")], ["person_id"] * 2, "person_id")


def relational_tables(films: DataFrame) -> dict[str, DataFrame]:
    """The tables by name, from what ``with_nested`` returns.

    Every id in a link table, and every ``collection_id``, has a row in its
    entity table.  People who share a name stay apart; repeated list entries
    are kept.
    """
    cast, crew = film_cast(films), _entries(films, "_crew", "person_id")
    genres, companies = _entries(films, "_genres", "genre_id"), _entries(films, "_companies", "company_id")
    collections = films.select(F.col("_collection.id").alias("collection_id"), "_collection.name", "_fetched_at").where("collection_id is not null")
    links = {"film_cast": cast, "film_crew": crew, "film_genres": genres, "film_companies": companies}
    return {
        "films": with_kpis(films).withColumn("collection_id", F.col("_collection.id")).drop(*REPLACED, *NESTED),
        "people": people(films),
        "genres": _entities([genres], ["genre_id"], "genre_id"),
        "companies": _entities([companies], ["company_id"], "company_id"),
        "collections": _entities([collections], ["collection_id"], "collection_id"),
        **{name: rows.drop("name", "_fetched_at") for name, rows in links.items()},
    }
