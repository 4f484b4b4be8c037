"""End-to-end jobs: every written output equals the query of its name."""

import os

from compare import diff, spark_rows
from films import frame

from cinestat.plans import catalog, jobs
from cinestat.sources.tables import read_records


def test_batch_run_writes_each_result(spark, sf001, tmp_path):
    out = str(tmp_path / "run")
    counts = {r["output"]: r["row_count"] for r in jobs.catalog_batch_run(spark, sf001, out).collect()}
    assert list(counts)[:3] == ["raw", "clean", "preview"]
    assert counts["raw"] == read_records(spark, sf001).count()
    assert diff(spark_rows(spark.read.parquet(f"{out}/clean")), spark_rows(catalog.clean_catalog(spark, sf001))) is None
    for name in jobs.BATCH_RESULTS:
        written = spark.read.parquet(os.path.join(out, name))
        assert written.count() == counts[name], name
        assert diff(spark_rows(written), spark_rows(getattr(catalog, name)(spark, sf001))) is None, name
    assert counts["preview"] == min(100, counts["clean"])


def test_batch_run_writes_nothing_for_empty_input(spark, tmp_path):
    out = str(tmp_path / "empty")
    assert jobs.run_pipeline(spark, frame(spark, []), out).count() == 0
    assert not os.path.exists(out)


def test_report_counts_match_queries(spark, sf001):
    counts = {r["name"]: r["row_count"] for r in jobs.report_tables(spark, sf001).collect()}
    assert len(counts) == 21
    for name, n in counts.items():
        assert getattr(catalog, name)(spark, sf001).count() == n, name


def test_batch_run_fails_on_a_failed_write(spark, sf001, tmp_path):
    import pytest

    blocker = tmp_path / "blocker"
    blocker.write_text("a file where the output folder should go")
    with pytest.raises(Exception):
        jobs.run_pipeline(spark, read_records(spark, sf001), str(blocker / "run"))


def test_merge_over_empty_tables(spark, tmp_path):
    from cinestat.schema import CLEAN_COLUMNS, FEED_SCHEMA, LANDED_SCHEMA

    data_dir = tmp_path / "data"
    spark.createDataFrame([], LANDED_SCHEMA).write.parquet(str(data_dir / "film_records.parquet"))
    spark.createDataFrame([], FEED_SCHEMA).write.parquet(str(data_dir / "film_feed.parquet"))
    merged = jobs.catalog_merge_upsert(spark, str(data_dir), str(tmp_path / "out"))
    assert merged.columns == list(CLEAN_COLUMNS) and merged.count() == 0
