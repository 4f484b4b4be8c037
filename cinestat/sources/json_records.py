"""Feed bodies parsed into film records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinestat.functions.json import one_object, parse_body, present, rejection_reason
from cinestat.schema import RECORD_SCHEMA

ID_ONLY = StructType([RECORD_SCHEMA["id"]])
FEED_KEYS = ("feed_offset", "fetched_at")


def parse_records(
    feed: DataFrame,
    body: str = "body",
    keep: Sequence[str] = FEED_KEYS,
    schema=RECORD_SCHEMA,
) -> DataFrame:
    """One row per delivery: the ``keep`` columns, then the record's fields.

    Fields are read by name; absent fields and JSON null give null, and a
    value that does not fit its declared type gives null in that field only.
    A body that is not one JSON object gives a row of null fields.  Repeats
    are kept.
    """
    parsed = feed.select(*keep, parse_body(F.col(body), schema).alias("_parsed"))
    return parsed.select(*keep, one_object(F.col("_parsed")).alias("_record")).select(
        *keep, *[F.col(f"_record.{name}").alias(name) for name in schema.fieldNames()]
    )


def parse_with_reason(feed: DataFrame, body: str = "body") -> DataFrame:
    """Every delivery parsed once: ``feed_offset, film_id, fetched_at``,
    ``reason`` (null for a usable record, else as in ``quarantine``) and the
    record's fields (null unless the body is one JSON object)."""
    keep = ("feed_offset", "film_id", "fetched_at")
    parsed = feed.select(*keep, F.col(body).alias("_body"), parse_body(F.col(body)).alias("_parsed"))
    return parsed.select(
        *keep,
        rejection_reason(F.col("_body"), F.col("_parsed")).alias("reason"),
        one_object(F.col("_parsed")).alias("_record"),
    ).select(*keep, "reason", *[F.col(f"_record.{name}").alias(name) for name in RECORD_SCHEMA.fieldNames()])


def quarantine(feed: DataFrame, body: str = "body") -> DataFrame:
    """Deliveries whose body yields no usable film record, with the reason.

    'empty' for a null or blank body, 'malformed' when it is not exactly one
    complete JSON object, 'no_id' when the object's id is absent, null or not
    an integer.  An object with an integer id is never listed.  Each body is
    parsed once.
    """
    parsed = feed.select("feed_offset", "film_id", "fetched_at", F.col(body).alias("_body"),
                         parse_body(F.col(body), ID_ONLY).alias("_parsed"))
    return parsed.select(
        "feed_offset", "film_id", "fetched_at", present(rejection_reason(F.col("_body"), F.col("_parsed"))).alias("reason")
    )


def feed_versions(feed: DataFrame, keep: Sequence[str] = FEED_KEYS, body: str = "body", schema=RECORD_SCHEMA) -> DataFrame:
    """Parsed deliveries that carry a film id: the ``keep`` columns, then the
    record's fields.  Each body is parsed once."""
    parsed = feed.select(*keep, parse_body(F.col(body), schema).alias("_parsed"))
    record = one_object(F.col("_parsed"))
    return parsed.select(*keep, present(F.when(record["id"].isNotNull(), record)).alias("_record")).select(
        *keep, *[F.col(f"_record.{name}").alias(name) for name in schema.fieldNames()]
    )
