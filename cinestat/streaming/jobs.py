"""Runnable streaming queries over a data folder's ``film_feed``.

Each run processes every delivery not yet processed and stops when caught
up (``availableNow``); calling it again resumes from its checkpoint, so
stops and restarts neither lose nor repeat a delivery.  Outputs and
checkpoints live under the session's shared folder unless ``root`` is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cinestat.operators import upsert
from cinestat.schema import CLEAN_COLUMNS
from cinestat.session import output_dir
from cinestat.sources.json_records import parse_records
from cinestat.sources.tables import FEED, table_path
from cinestat.streaming import totals
from cinestat.streaming.feed_stream import CatalogSink, append_raw, upsert_catalog


def feed_raw_append_stream(
    spark: SparkSession, data_dir: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append every feed delivery, parsed, to a raw table; return the table."""
    root = root or output_dir(spark, "feed_raw_append_stream", data_dir)
    table = os.path.join(root, "raw")
    append_raw(spark, table_path(data_dir, FEED), table, os.path.join(root, "checkpoint"), max_files_per_trigger)
    return spark.read.parquet(table)


def _run_catalog(spark, data_dir, root, specs, max_files_per_trigger) -> CatalogSink:
    sink = CatalogSink(root, specs)
    upsert_catalog(spark, table_path(data_dir, FEED), sink, os.path.join(root, "checkpoint"), max_files_per_trigger)
    return sink


def _empty_catalog(spark: SparkSession) -> DataFrame:
    sample = spark.createDataFrame([], parse_records(spark.createDataFrame([], "feed_offset bigint, fetched_at timestamp, body string")).schema)
    return upsert.versions(sample, upsert.FEED).select(*CLEAN_COLUMNS)


def feed_ingest_stream(
    spark: SparkSession, data_dir: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Upsert every feed delivery into the catalogue; return the catalogue."""
    root = root or output_dir(spark, "feed_ingest_stream", data_dir)
    sink = _run_catalog(spark, data_dir, root, (), max_files_per_trigger)
    catalog = sink.catalog(spark)
    return catalog if catalog is not None else _empty_catalog(spark)


def _totals_query(spark, data_dir, root, spec, view, max_files_per_trigger) -> DataFrame:
    sink = _run_catalog(spark, data_dir, root, (spec,), max_files_per_trigger)
    current = sink.current_totals(spark, spec)
    if current is None:
        empty = _empty_catalog(spark)
        current = totals.add_up(totals.contributions(empty, spec, 1), spec)
    return view(current)


def franchise_totals_stream(
    spark: SparkSession, data_dir: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Franchise totals kept current while the feed streams in."""
    root = root or output_dir(spark, "franchise_totals_stream", data_dir)
    return _totals_query(spark, data_dir, root, totals.FRANCHISES, totals.franchise_view, max_files_per_trigger)


def yearly_revenue_stream(
    spark: SparkSession, data_dir: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Revenue per release year kept current while the feed streams in."""
    root = root or output_dir(spark, "yearly_revenue_stream", data_dir)
    return _totals_query(spark, data_dir, root, totals.YEARS, totals.yearly_view, max_files_per_trigger)
