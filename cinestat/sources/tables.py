"""Readers for the landed catalogue tables.

A data folder holds one Parquet dataset per table: ``film_records`` (landed
film records), ``film_feed`` (JSON deliveries) and ``film_requests`` (fetch
lists).  Readers are lazy; Parquet pushes filters and prunes columns, nested
fields included.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cinestat.schema import FEED_SCHEMA, LANDED_SCHEMA, RECORD_SCHEMA, REQUEST_SCHEMA

RECORDS = "film_records"
FEED = "film_feed"
REQUESTS = "film_requests"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    """One landed table; with a declared ``schema`` no file footer is read
    to plan the query."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed film records, one row per fetched API response."""
    return read_table(spark, data_dir, RECORDS, LANDED_SCHEMA)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON feed deliveries, one row per delivery."""
    return read_table(spark, data_dir, FEED, FEED_SCHEMA)


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch-list entries, one row per requested id."""
    return read_table(spark, data_dir, REQUESTS, REQUEST_SCHEMA)


def read_json_records(spark: SparkSession, path: str, schema=RECORD_SCHEMA) -> DataFrame:
    """Film records stored as JSON Lines, one object per line.

    The schema is declared by default, so no inference pass runs and a batch
    without, say, any franchise still has the collection struct.  Lines that
    are not JSON become rows of nulls, which cleaning removes.  Pass
    ``schema=None`` to infer it, for feeds that quote numbers.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
