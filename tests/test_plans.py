"""Physical plans have the shape the operators promise: pruned and
pushed-down reads, one shuffle to clean, top-k instead of global sorts,
map-side partial limits and aggregates, and no Python evaluation."""

import pytest

from cinestat.plans import catalog, feed, storage

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


def count(text: str, node: str) -> int:
    return text.count(node)


@pytest.mark.parametrize(
    "query",
    [catalog.clean_catalog, catalog.kpi_catalog, catalog.franchise_performance, catalog.roi_by_genre,
     catalog.budget_revenue_band, storage.json_ingest, feed.late_feed_versions, feed.request_coverage],
    ids=lambda q: q.__name__,
)
def test_no_python_evaluation(spark, sf001, query):
    text = plan_text(query(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)


def test_cleaning_shuffles_once_with_partial_limit(spark, sf001):
    text = plan_text(catalog.clean_catalog(spark, sf001))
    assert count(text, "Exchange hashpartitioning(id") == 1
    assert "WindowGroupLimit" in text and "Partial" in text


def test_cleaning_reads_only_needed_leaves(spark, sf001):
    text = plan_text(catalog.clean_catalog(spark, sf001))
    schema = text[text.index("ReadSchema"):].split("\n")[0]
    assert "cast:array<struct<name:string>>" in schema
    assert "crew:array<struct<name:string,job:string>>" in schema
    assert "belongs_to_collection:struct<name:string>" in schema
    assert "genres:array<struct<name:string>>" in schema
    assert "poster_path" not in schema and "imdb_id" not in schema
    assert "PushedFilters: [IsNotNull(id)]" in text


def test_rankings_are_top_k(spark, sf001):
    for query in (catalog.top_revenue, catalog.top_roi, catalog.rank_bottom_profit, catalog.top_franchises):
        text = plan_text(query(spark, sf001))
        assert "TakeOrderedAndProject" in text, query.__name__


def test_summaries_aggregate_map_side(spark, sf001):
    text = plan_text(catalog.director_performance(spark, sf001))
    assert "partial_sum" in text and "partial_avg" in text


def test_semi_join_keeps_records_unmultiplied(spark, sf001):
    text = plan_text(feed.requested_records(spark, sf001))
    assert "LeftSemi" in text


def test_feed_bodies_are_parsed_once(spark, sf001):
    from cinestat.operators import upsert
    from cinestat.sources.json_records import feed_versions, quarantine
    from cinestat.sources.tables import read_feed

    feed = read_feed(spark, sf001)
    for df in (quarantine(feed), upsert.versions(feed_versions(feed), upsert.FEED)):
        text = plan_text(df)
        assert text.count("from_json") == 1
