"""Declared schemas and the fixed vocabularies of the catalogue."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


COLLECTION = _struct(
    ("id", LongType()),
    ("name", StringType()),
    ("poster_path", StringType()),
    ("backdrop_path", StringType()),
)
GENRE = _struct(("id", LongType()), ("name", StringType()))
COMPANY = _struct(("id", LongType()), ("name", StringType()), ("origin_country", StringType()))
COUNTRY = _struct(("iso_3166_1", StringType()), ("name", StringType()))
LANGUAGE = _struct(("iso_639_1", StringType()), ("english_name", StringType()), ("name", StringType()))
CAST_MEMBER = _struct(
    ("id", LongType()),
    ("name", StringType()),
    ("character", StringType()),
    ("order", LongType()),
    ("gender", LongType()),
    ("credit_id", StringType()),
)
CREW_MEMBER = _struct(
    ("id", LongType()),
    ("name", StringType()),
    ("job", StringType()),
    ("department", StringType()),
    ("credit_id", StringType()),
)
CREDITS = _struct(("cast", ArrayType(CAST_MEMBER)), ("crew", ArrayType(CREW_MEMBER)))

# The fields of one film record as the film API returns it, in landing order.
RECORD_FIELDS: list[tuple[str, object]] = [
    ("id", LongType()),
    ("adult", BooleanType()),
    ("backdrop_path", StringType()),
    ("belongs_to_collection", COLLECTION),
    ("budget", LongType()),
    ("genres", ArrayType(GENRE)),
    ("homepage", StringType()),
    ("imdb_id", StringType()),
    ("original_language", StringType()),
    ("original_title", StringType()),
    ("overview", StringType()),
    ("popularity", DoubleType()),
    ("poster_path", StringType()),
    ("production_companies", ArrayType(COMPANY)),
    ("production_countries", ArrayType(COUNTRY)),
    ("release_date", StringType()),
    ("revenue", LongType()),
    ("runtime", LongType()),
    ("spoken_languages", ArrayType(LANGUAGE)),
    ("status", StringType()),
    ("tagline", StringType()),
    ("title", StringType()),
    ("video", BooleanType()),
    ("vote_average", DoubleType()),
    ("vote_count", LongType()),
    ("credits", CREDITS),
]

# One film record as the JSON body of a feed delivery carries it.
RECORD_SCHEMA = _struct(*RECORD_FIELDS)
RECORD_COLUMNS = [name for name, _ in RECORD_FIELDS]

# A landed film record: the record plus the time it was fetched.
LANDED_SCHEMA = _struct(RECORD_FIELDS[0], ("fetched_at", TimestampType()), *RECORD_FIELDS[1:])

# One delivery of the JSON feed.
FEED_SCHEMA = _struct(
    ("feed_offset", LongType()),
    ("received_at", TimestampType()),
    ("fetched_at", TimestampType()),
    ("film_id", LongType()),
    ("body", StringType()),
)

# One entry of a fetch list.
REQUEST_SCHEMA = _struct(
    ("request_id", LongType()),
    ("film_id", LongType()),
    ("requested_at", TimestampType()),
    ("list_name", StringType()),
)

# Separator between the names of a list field once it is joined into text.
NAME_SEPARATOR = " | "

# Raw fields the catalogue never uses.
UNUSED_FIELDS = (
    "adult",
    "backdrop_path",
    "homepage",
    "imdb_id",
    "original_title",
    "video",
    "poster_path",
)

# List-of-named-entries fields that become joined text.
NAMED_LIST_FIELDS = ("genres", "spoken_languages", "production_companies", "production_countries")

# Raw numeric fields cast to double; the film id stays a 64-bit integer.
NUMERIC_FIELDS = ("budget", "revenue", "popularity", "vote_count", "vote_average", "runtime")

# Fields where zero means unknown.
ZERO_MEANS_UNKNOWN = ("budget", "revenue", "runtime")

# Texts the film API uses in place of a missing overview or tagline (exact, case-sensitive).
PLACEHOLDER_TEXTS = ("", " ", "No Data", "N/A")
PLACEHOLDER_FIELDS = ("overview", "tagline")

# The only status a catalogue film may have.
RELEASED = "Released"

# The crew job that names a film's director.
DIRECTOR_JOB = "Director"

# The clean catalogue's columns, in order.
CLEAN_COLUMNS = (
    "id",
    "title",
    "tagline",
    "overview",
    "release_date",
    "genres",
    "belongs_to_collection",
    "original_language",
    "spoken_languages",
    "production_companies",
    "production_countries",
    "budget_musd",
    "revenue_musd",
    "runtime",
    "popularity",
    "vote_count",
    "vote_average",
    "cast",
    "cast_size",
    "director",
    "crew_size",
)

KPI_COLUMNS = CLEAN_COLUMNS + ("profit_musd", "roi")

# Columns a ranking returns, when present.
RANKING_COLUMNS = (
    "id",
    "title",
    "release_date",
    "budget_musd",
    "revenue_musd",
    "profit_musd",
    "roi",
    "vote_count",
    "vote_average",
    "popularity",
)

FRANCHISE_LABEL = "Franchise"
STANDALONE_LABEL = "Standalone"
