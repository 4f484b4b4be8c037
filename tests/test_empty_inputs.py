"""Every query runs on empty tables, returning no rows (or zero counts),
and on the folder of odd rows (nulls, repeats, repeated keys)."""

import inspect

import pytest

from cinestat.plans import catalog, feed, jobs, storage
from cinestat.schema import FEED_SCHEMA, LANDED_SCHEMA, REQUEST_SCHEMA
from cinestat.streaming import jobs as streams

HELPERS = {"clean", "kpis", "default_people", "default_actor", "report", "run_pipeline"}


def _queries():
    for module in (catalog, storage, feed, jobs, streams):
        for name, fn in vars(module).items():
            if name.startswith("_") or name in HELPERS or not inspect.isfunction(fn):
                continue
            if fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                yield name, fn


QUERIES = sorted(_queries())


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("empty")
    spark.createDataFrame([], LANDED_SCHEMA).write.parquet(str(root / "film_records.parquet"))
    spark.createDataFrame([], FEED_SCHEMA).write.parquet(str(root / "film_feed.parquet"))
    spark.createDataFrame([], REQUEST_SCHEMA).write.parquet(str(root / "film_requests.parquet"))
    return str(root)


@pytest.mark.parametrize("name,query", QUERIES, ids=[q[0] for q in QUERIES])
def test_query_on_empty_tables(spark, empty_dir, name, query):
    rows = query(spark, empty_dir).collect()
    if name == "budget_revenue_fit":
        assert [tuple(r) for r in rows] == [(0, None, None)]
    elif name == "report_tables":
        assert len(rows) == 21 and all(r["row_count"] == (1 if r["name"] == "budget_revenue_fit" else 0) for r in rows)
    elif name == "catalog_relational_tables":
        assert len(rows) == 9 and all(r["row_count"] == 0 for r in rows)
    else:
        assert rows == [], name


@pytest.mark.parametrize("name,query", QUERIES, ids=[q[0] for q in QUERIES])
def test_query_on_odd_tables(spark, odd_dir, name, query):
    df = query(spark, odd_dir)
    df.collect()
    assert len(df.columns) == len(set(df.columns))
