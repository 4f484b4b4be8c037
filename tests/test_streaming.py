"""Streaming jobs: restarts lose and repeat nothing, a replayed batch
changes nothing, and the final state equals the batch computation."""

import json
import os

import pyarrow.parquet as pq
import pytest
from compare import diff, normalise, spark_rows
from pyspark.sql import functions as F

from cinestat.operators import upsert
from cinestat.operators.measures import with_kpis
from cinestat.sources.json_records import parse_records
from cinestat.sources.tables import read_feed
from cinestat.streaming import totals
from cinestat.streaming.feed_stream import CatalogSink, append_raw

PARTS = 5


def _land(data_dir, landing, upto):
    """Copy the first ``upto`` of PARTS offset-ordered slices of the feed into ``landing``."""
    table = pq.read_table(f"{data_dir}/film_feed.parquet").sort_by("feed_offset")
    size = -(-table.num_rows // PARTS)
    os.makedirs(landing, exist_ok=True)
    for i in range(upto):
        target = os.path.join(landing, f"part-{i:03d}.parquet")
        if not os.path.exists(target):
            pq.write_table(table.slice(i * size, size), target)


def _expected_catalog(spark, data_dir):
    versions = upsert.versions(parse_records(read_feed(spark, data_dir)), upsert.FEED)
    return upsert.catalog_of(upsert.newest_per_id(versions))


@pytest.fixture(params=["sf0.01", "odd"])
def feed_dir(request, data_root):
    return f"{data_root}/{request.param}"


def parse_ok(body):
    """Whether a body is one JSON object with an integer id."""
    if body is None or not body.strip():
        return False
    try:
        value = json.loads(body)
    except ValueError:
        return False
    return isinstance(value, dict) and isinstance(value.get("id"), int) and not isinstance(value.get("id"), bool)


def test_replayed_batch_changes_nothing(spark, feed_dir, tmp_path):
    feed = read_feed(spark, feed_dir)
    cut = feed.agg(F.percentile_approx("feed_offset", 0.5)).first()[0]
    sink = CatalogSink(str(tmp_path), (totals.FRANCHISES,))
    sink(feed.where(F.col("feed_offset") <= cut), 0)
    later = feed.where(F.col("feed_offset") > cut)
    sink(later, 1)
    first = normalise(sink.catalog(spark).collect()), normalise(sink.current_totals(spark, totals.FRANCHISES).collect())
    sink(later, 1)
    again = normalise(sink.catalog(spark).collect()), normalise(sink.current_totals(spark, totals.FRANCHISES).collect())
    assert sorted(first[0]) == sorted(again[0]) and sorted(first[1]) == sorted(again[1])
    expected = _expected_catalog(spark, feed_dir)
    assert diff(spark_rows(sink.catalog(spark)), spark_rows(expected)) is None


def test_raw_append_is_exactly_once(spark, feed_dir, tmp_path):
    landing, table = str(tmp_path / "landing"), str(tmp_path / "raw")
    checkpoint = str(tmp_path / "checkpoint")
    for upto in (2, 2, 5):
        _land(feed_dir, landing, upto)
        append_raw(spark, landing, table, checkpoint, 1)
    got = spark.read.parquet(table)
    expected = parse_records(read_feed(spark, feed_dir))
    assert diff(spark_rows(got), spark_rows(expected)) is None


def test_stream_queries_keep_inputs_apart(spark, data_root):
    from cinestat.streaming import jobs

    small, larger = f"{data_root}/sf0.001", f"{data_root}/sf0.01"
    for data_dir in (small, larger, small):
        got = jobs.feed_ingest_stream(spark, data_dir)
        assert diff(spark_rows(got), spark_rows(_expected_catalog(spark, data_dir))) is None


def test_continuous_stream_picks_up_new_files(spark, tmp_path, data_root):
    from cinestat.streaming.feed_stream import start_catalog_stream

    feed_dir = f"{data_root}/sf0.01"
    landing, root = str(tmp_path / "landing"), str(tmp_path / "out")
    sink = CatalogSink(root)
    _land(feed_dir, landing, 2)
    query = start_catalog_stream(spark, landing, sink, os.path.join(root, "checkpoint"), "1 second")
    try:
        query.processAllAvailable()
        _land(feed_dir, landing, PARTS)
        query.processAllAvailable()
    finally:
        query.stop()
    assert diff(spark_rows(sink.catalog(spark)), spark_rows(_expected_catalog(spark, feed_dir))) is None


def test_streams_over_an_empty_feed(spark, tmp_path):
    from cinestat.schema import CLEAN_COLUMNS
    from cinestat.streaming import jobs

    data_dir = tmp_path / "data"
    feed = data_dir / "film_feed.parquet"
    feed.mkdir(parents=True)
    catalog = jobs.feed_ingest_stream(spark, str(data_dir))
    assert catalog.columns == list(CLEAN_COLUMNS) and catalog.count() == 0
    franchises = jobs.franchise_totals_stream(spark, str(data_dir))
    assert franchises.columns[:2] == ["belongs_to_collection", "movie_count"] and franchises.count() == 0
    years = jobs.yearly_revenue_stream(spark, str(data_dir))
    assert years.columns == ["year", "revenue_musd"] and years.count() == 0
