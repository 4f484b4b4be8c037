"""Queries that parse, store and export: JSON ingestion, Parquet snapshots
of the raw and clean tables, and the CSV preview.

Written outputs go under the session's shared folder (see
``cinestat.session.output_dir``); each rerun replaces the previous output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cinestat.operators import export
from cinestat.plans.catalog import clean
from cinestat.session import output_dir
from cinestat.sources import sinks
from cinestat.sources.json_records import parse_records
from cinestat.sources.tables import read_feed, read_records


def json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed bodies parsed into film records with the declared schema."""
    return parse_records(read_feed(spark, data_dir))


def raw_parquet_roundtrip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the landed records as a Parquet snapshot and read it back."""
    path = path or os.path.join(output_dir(spark, "raw_snapshot", data_dir), "raw")
    sinks.write_table(read_records(spark, data_dir), path)
    return sinks.read_back(spark, path)


def clean_parquet_roundtrip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the clean catalogue as Parquet and read it back."""
    path = path or os.path.join(output_dir(spark, "clean_table", data_dir), "clean")
    sinks.write_table(clean(spark, data_dir), path)
    return sinks.read_back(spark, path)


def flatten_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean catalogue with its arrays as text."""
    return export.flatten_arrays(clean(spark, data_dir))


def csv_preview(spark: SparkSession, data_dir: str, path: str | None = None, n: int = 100) -> DataFrame:
    """Write the first ``n`` clean films by id as one CSV file; return them."""
    path = path or os.path.join(output_dir(spark, "preview", data_dir), "preview")
    return sinks.write_preview(clean(spark, data_dir), path, n)
