"""Batch queries over the JSON feed and the fetch lists."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinestat.operators import audit, history, numbering, popularity, requests, upsert
from cinestat.operators.cleaning import clean_catalog
from cinestat.schema import RECORD_SCHEMA
from cinestat.session import output_dir
from cinestat.sources import sinks
from cinestat.sources.json_records import ID_ONLY, feed_versions, quarantine
from cinestat.sources.staging import stage, staged
from cinestat.sources.tables import read_feed, read_records, read_requests


def feed_quarantine(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Deliveries whose body yields no usable film record, written to their
    own table and read back."""
    path = path or os.path.join(output_dir(spark, "feed_quarantine", data_dir), "quarantine")
    sinks.write_table(quarantine(read_feed(spark, data_dir)), path)
    return sinks.read_back(spark, path)


def late_feed_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries that arrived after a newer fetch of the same film.

    The bodies are parsed once and the narrow (offset, id, fetch time) rows
    staged in the shared folder, so the two levels of the running maximum
    read them without parsing the JSON twice.
    """
    parsed = feed_versions(read_feed(spark, data_dir)).select("feed_offset", "id", "fetched_at")
    return audit.late_versions(stage(parsed, "feed-versions"))


def feed_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of arrival: deliveries and hours from fetch to arrival."""
    return audit.arrival_lag(read_feed(spark, data_dir))


def rejected_records(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Every landed record cleaning drops, with the rule that dropped it,
    written to its own table and read back."""
    path = path or os.path.join(output_dir(spark, "rejected_records", data_dir), "rejected")
    raw = read_records(spark, data_dir).select("id", "fetched_at", "title", "status")
    sinks.write_table(audit.rejected_records(raw), path)
    return sinks.read_back(spark, path)


def requested_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed records of the requested films, as often as they were landed."""
    raw = read_records(spark, data_dir).select("id", "fetched_at", "title", "status")
    return requests.select_requested(raw, read_requests(spark, data_dir))


def request_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct requested id and whether a landed record has it."""
    return requests.request_coverage(read_requests(spark, data_dir), read_records(spark, data_dir))


def request_list_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fetch list: requested ids, and how many landed and are catalogued."""
    reqs = read_requests(spark, data_dir)
    raw = read_records(spark, data_dir)
    return requests.list_coverage(reqs, raw, clean_catalog(raw))


def requested_catalog_refresh(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Clean catalogue rows of the requested films, written as the clean table.

    Records are cleaned first: that keeps one row per id, mostly before the
    shuffle, so a film landed very often is one row in the join.  The
    found and missing id counts are written beside the table, in
    ``coverage``.
    """
    root = path or output_dir(spark, "requested_catalog_refresh", data_dir)
    reqs = read_requests(spark, data_dir)
    raw = read_records(spark, data_dir)
    refreshed = requests.select_requested(clean_catalog(raw), reqs)
    sinks.write_table(refreshed, os.path.join(root, "clean"))
    counts = requests.request_coverage(reqs, raw).agg(
        F.count(F.when(F.col("found"), 1)).alias("found_ids"),
        F.count(F.when(~F.col("found"), 1)).alias("missing_ids"),
    )
    sinks.write_table(counts, os.path.join(root, "coverage"))
    return sinks.read_back(spark, os.path.join(root, "clean"))


def request_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every request the first fetch that answered it, or whether the film
    is only known from older fetches or not at all."""
    return requests.fulfilment(read_requests(spark, data_dir), read_records(spark, data_dir))


def catalog_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each film's catalogue entry said from when to when."""
    return history.version_history(read_records(spark, data_dir), feed_versions(read_feed(spark, data_dir)))


def film_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each film was fetched, and the statuses it went through."""
    status = StructType([RECORD_SCHEMA["id"], RECORD_SCHEMA["status"]])
    return history.status_history(read_records(spark, data_dir), feed_versions(read_feed(spark, data_dir), schema=status))


def next_fetch_list(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The films to download next: those not fetched since they were last
    asked for, the longest-waiting first.  Replaces the previous list."""
    path = path or os.path.join(output_dir(spark, "next_fetch_list", data_dir), "list")
    delivered = feed_versions(read_feed(spark, data_dir), schema=ID_ONLY)
    waiting = requests.open_requests(read_requests(spark, data_dir), read_records(spark, data_dir), delivered)
    with staged(numbering.in_ranges(waiting, "open_since", "film_id"), "open-requests") as ranges:
        sinks.write_table(numbering.numbered(ranges), path)
    return sinks.read_back(spark, path)


def catalog_changes(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The films that the feed adds to the catalogue of landed records, changes
    in it or removes from it, written to their own table and read back."""
    path = path or os.path.join(output_dir(spark, "catalog_changes", data_dir), "changes")
    landed = upsert.versions(read_records(spark, data_dir), upsert.LANDED)
    delivered = upsert.versions(feed_versions(read_feed(spark, data_dir)), upsert.FEED)
    sinks.write_table(upsert.catalog_changes(landed, delivered), path)
    return sinks.read_back(spark, path)


def monthly_popularity_charts(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The ten most popular films at the end of every month, with their place a
    month before, written to their own table and read back."""
    path = path or os.path.join(output_dir(spark, "monthly_popularity_charts", data_dir), "charts")
    fields = StructType([RECORD_SCHEMA[c] for c in (*popularity.COLUMNS, "status")])
    landed = read_records(spark, data_dir).select(*fields.fieldNames(), "fetched_at")
    delivered = feed_versions(read_feed(spark, data_dir), schema=fields)
    versions = (upsert.versions(landed, upsert.LANDED, popularity.COLUMNS)
                .unionByName(upsert.versions(delivered, upsert.FEED, popularity.COLUMNS)))
    with staged(popularity.closing_versions(versions), "closing-versions") as closing:
        sinks.write_table(popularity.monthly_charts(closing), path)
    return sinks.read_back(spark, path)
