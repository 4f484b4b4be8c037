"""Histories and request fulfilment against plain Python over all versions."""

from collections import defaultdict
from itertools import groupby

import pytest
from compare import normalise

from cinestat.operators import history, requests
from cinestat.operators.cleaning import row_local_clean
from cinestat.plans import feed, jobs
from cinestat.sources.json_records import feed_versions
from cinestat.sources.tables import read_feed, read_records, read_requests


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def versions_of(spark, folder):
    """(fetched_at, delivered, feed_offset, tracked columns) of each film."""
    films = defaultdict(list)
    landed, delivered = read_records(spark, folder), feed_versions(read_feed(spark, folder))
    for row in row_local_clean(landed).select("id", "fetched_at", *history.TRACKED).collect():
        films[row[0]].append((row[1], 0, 0, row[2:]))
    for row in row_local_clean(delivered, keep=("feed_offset",)).select("id", "fetched_at", "feed_offset", *history.TRACKED).collect():
        films[row[0]].append((row[1], 1, row[2], row[3:]))
    films.pop(None, None)
    return films


def test_periods_match_runs_of_equal_versions(spark, folder):
    expected = []
    for film, versions in versions_of(spark, folder).items():
        latest = {at: entry for at, _, _, entry in sorted(versions, key=lambda v: v[:3])}
        runs = [(entry, min(at for at, _ in run)) for entry, run in groupby(sorted(latest.items(), key=lambda v: v[0]), key=lambda v: v[1])]
        ends = [start for _, start in runs[1:]] + [None]
        expected += [(film, start, end, *entry) for (entry, start), end in zip(runs, ends)]
    found = feed.catalog_version_history(spark, folder).collect()
    assert sorted(normalise(found), key=str) == sorted(normalise(expected), key=str)


def test_open_periods_are_the_merged_catalogue(spark, folder, tmp_path):
    now = feed.catalog_version_history(spark, folder).where("valid_to is null and title is not null and status = 'Released'")
    merged = jobs.catalog_merge_upsert(spark, folder, str(tmp_path / "merged"))
    assert sorted(r.id for r in now.select("id").collect()) == sorted(r.id for r in merged.select("id").collect())


def test_statuses_match_a_plain_list(spark, folder):
    expected = {}
    for film, versions in versions_of(spark, folder).items():
        steps = [entry[0] for _, _, _, entry in sorted(versions, key=lambda v: v[:3]) if entry[0] is not None]
        counts = [len({at for at, source, _, _ in versions if source == which}) for which in (0, 1)]
        expected[film] = (*counts, [status for status, _ in groupby(steps)])
    found = {r.id: tuple(r)[1:] for r in feed.film_status_history(spark, folder).collect()}
    assert found == expected


@pytest.mark.parametrize("seconds", [1, 7, 10_000])
def test_changes_across_pieces_of_time(spark, seconds):
    values = "aabbbacccccdaaab"
    rows = spark.createDataFrame([(film, k, v) for film in (1, 2) for k, v in enumerate(values)], "id long, at long, value string")
    rows = rows.selectExpr("id", "timestamp_seconds(at) as fetched_at", "at", "value").repartition(3)
    kept = history.until_next(history.changes(rows, "value", seconds=seconds), seconds=seconds)
    found = sorted((r.id, r.at, r.value, r.next) for r in kept.selectExpr("id", "at", "value", "unix_seconds(valid_to) as next").collect())
    starts = [k for k, v in enumerate(values) if k == 0 or values[k - 1] != v]
    assert found == [(film, k, values[k], end) for film in (1, 2) for k, end in zip(starts, starts[1:] + [None])]


@pytest.mark.parametrize("seconds", [3600, 10 ** 9])
def test_requests_get_the_first_fetch_after_them(spark, folder, seconds):
    fetches = defaultdict(set)
    for r in read_records(spark, folder).where("id is not null").select("id", "fetched_at").collect():
        fetches[r.id].add(r.fetched_at)
    asked = read_requests(spark, folder)
    expected = []
    for r in asked.collect():
        known = fetches.get(r.film_id, set())
        first = min((at for at in known if at >= r.requested_at), default=None)
        expected.append((r.request_id, r.film_id, r.requested_at, r.list_name, first, "fetched" if first else "stale" if known else "missing"))
    found = requests.fulfilment(asked, read_records(spark, folder), seconds)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_a_request_is_answered_by_a_fetch_at_its_time(spark):
    asked = spark.sql("select * from values (1L, 5L, timestamp'2024-01-01 10:00:00', 'a'), (2L, null, timestamp'2024-01-01', 'a') "
                      "as t(request_id, film_id, requested_at, list_name)")
    raw = spark.sql("select * from values (5L, timestamp'2024-01-01 10:00:00'), (null, timestamp'2024-01-02') as t(id, fetched_at)")
    assert {r.request_id: r.outcome for r in requests.fulfilment(asked, raw).collect()} == {1: "fetched", 2: "missing"}
