"""Fetch lists, franchise timelines, catalogue changes and monthly charts
against plain Python over all rows."""

import datetime as dt
import math
from collections import defaultdict

import pytest
from compare import normalise
from films import at, film, frame

from cinestat.operators import franchises, numbering, popularity, requests, upsert
from cinestat.operators.cleaning import clean_catalog, row_local_clean
from cinestat.plans import catalog, feed, jobs
from cinestat.schema import CLEAN_COLUMNS
from cinestat.sources.json_records import feed_versions
from cinestat.sources.tables import read_feed, read_records, read_requests


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def delivered(spark, folder):
    return feed_versions(read_feed(spark, folder))


def same_rows(found, expected):
    assert sorted(normalise(found), key=str) == sorted(normalise(expected), key=str)


def test_fetch_list_matches_a_plain_search(spark, folder, tmp_path):
    fetches = defaultdict(list)
    for rows in (read_records(spark, folder), delivered(spark, folder)):
        for r in rows.select("id", "fetched_at").collect():
            fetches[r.id].append(r.fetched_at)
    waiting = defaultdict(list)
    for r in read_requests(spark, folder).collect():
        if r.film_id is not None and not any(t >= r.requested_at for t in fetches.get(r.film_id, [])):
            waiting[r.film_id].append(r.requested_at)
    films = sorted((min(times), film, len(times), max(fetches.get(film, []), default=None)) for film, times in waiting.items())
    expected = [(k, film, since, n, last) for k, (since, film, n, last) in enumerate(films, 1)]
    assert expected
    same_rows(feed.next_fetch_list(spark, folder, str(tmp_path / "list")).collect(), expected)


def test_without_deliveries_stale_and_missing_films_are_fetched_next(spark, folder):
    asked, raw = read_requests(spark, folder), read_records(spark, folder)
    unanswered = requests.fulfilment(asked, raw).where("outcome <> 'fetched' and film_id is not null").select("film_id").distinct()
    assert sorted(requests.open_requests(asked, raw).select("film_id").collect()) == sorted(unanswered.collect())


@pytest.mark.parametrize("rows", [0, 1, 1000])
def test_rows_are_numbered_without_gaps(spark, tmp_path, rows):
    numbers = spark.range(rows).selectExpr("id * 7919 % 1009 as value").repartition(5)
    numbering.in_ranges(numbers, "value").write.parquet(str(tmp_path / "ranges"))
    found = sorted(map(tuple, numbering.numbered(spark.read.parquet(str(tmp_path / "ranges")), "place").collect()))
    assert found == list(enumerate(sorted(k * 7919 % 1009 for k in range(rows)), 1))


def test_franchise_timeline_matches_a_plain_walk(spark, folder):
    series = defaultdict(list)
    for r in franchises.franchise_films(read_records(spark, folder)).collect():
        series[r.collection_id].append(r)
    expected = []
    for collection, films in series.items():
        so_far, earning = None, None
        for k, r in enumerate(sorted(films, key=lambda r: (r.release_date, r.id)), 1):
            so_far = so_far if r.revenue_musd is None else (so_far or 0) + r.revenue_musd
            ratio = r.revenue_musd / earning.revenue_musd if earning and r.revenue_musd is not None else None
            expected.append((collection, k, r.id, r.title, r.release_date, r.revenue_musd, r.vote_average, earning and earning.id, ratio, so_far))
            earning = r if (r.revenue_musd or 0) > 0 else earning
    assert expected
    same_rows(catalog.franchise_timeline(spark, folder).collect(), expected)


def test_franchises_are_told_apart_by_id_and_skip_unknown_revenues(spark):
    rows = [film(1, "A", "2001-01-01", revenue=10, collection="Saga"), film(2, "B", "2001-06-01", collection="Saga"),
            film(3, "C", "2001-06-01", revenue=-5, collection="Saga"), film(4, "D", "2009-01-01", revenue=40, collection=None),
            film(5, "E", "2010-01-01", revenue=20, collection="Saga"), film(6, "F", "2005-01-01", revenue=1, collection="Saga"),
            film(7, "G", "", revenue=1, collection="Saga")]
    rows[5]["belongs_to_collection"]["id"] = 2  # same name, another franchise
    rows[4]["belongs_to_collection"]["name"] = None
    found = {r.id: tuple(r)[-3:] for r in franchises.timeline(franchises.franchise_films(frame(spark, rows))).collect()}
    assert found == {1: (None, None, 10), 2: (1, None, 10), 3: (1, -0.5, 5), 5: (1, 2, 25), 6: (None, None, 1)}


def test_changes_turn_the_landed_catalogue_into_the_merged_one(spark, folder, tmp_path):
    key = lambda row: normalise([row])[0]
    before = {r.id: key(r) for r in clean_catalog(read_records(spark, folder)).collect()}
    after = {r.id: key(r) for r in jobs.catalog_merge_upsert(spark, folder, str(tmp_path / "merged")).collect()}
    expected = []
    for film_id in before.keys() | after.keys():
        old, new = before.get(film_id), after.get(film_id)
        if old is None or new is None:
            expected.append((film_id, "added" if old is None else "removed", None, *(new or [None] * len(CLEAN_COLUMNS))[1:]))
        elif old != new:
            expected.append((film_id, "changed", [c for c, a, b in zip(CLEAN_COLUMNS, old, new) if a != b], *new[1:]))
    assert {row[1] for row in expected} == {"added", "removed", "changed"}
    same_rows(feed.catalog_changes(spark, folder, str(tmp_path / "changes")).collect(), expected)


def test_equal_and_older_deliveries_change_nothing(spark):
    versions = lambda rows, source: upsert.versions(frame(spark, rows), source)
    landed = versions([film(1, "A", popularity=float("nan"), fetched=5), film(2, "B", fetched=5), film(3, "C", status="Rumored", fetched=5)], upsert.LANDED)
    same = versions([film(1, "A", popularity=float("nan"), fetched=6), film(2, "b", fetched=4), film(3, None, fetched=6)], upsert.FEED)
    assert upsert.catalog_changes(landed, same).count() == 0
    assert upsert.catalog_changes(landed, same.limit(0)).count() == 0


def test_monthly_charts_match_every_months_catalogue(spark, folder, tmp_path):
    versions = defaultdict(list)
    for source, rows in enumerate((read_records(spark, folder), delivered(spark, folder))):
        keep = ("feed_offset",) if source else ()
        for r in row_local_clean(rows, keep=keep).where("id is not null").collect():
            versions[r.id].append((r.fetched_at, source, r.feed_offset if source else 0, r))
    month_of = lambda t: t.year * 12 + t.month - 1
    months = [month_of(v[0]) for rows in versions.values() for v in rows]
    expected, places, charts = [], {}, defaultdict(int)
    for month in range(min(months), max(months) + 1):
        standing = []
        for rows in versions.values():
            known = [v for v in rows if month_of(v[0]) <= month]
            r = max(known, key=lambda v: v[:3])[3] if known else None
            if r and r.title is not None and r.status == "Released" and r.popularity is not None:
                standing.append((-math.inf if math.isnan(r.popularity) else -r.popularity, r.id, r))
        chart = [r for _, _, r in sorted(standing, key=lambda s: s[:2])[:10]]
        for k, r in enumerate(chart, 1):
            charts[r.id] += 1
            expected.append((dt.date(month // 12, month % 12 + 1, 1), k, r.id, r.title, r.popularity, places.get(r.id), charts[r.id]))
        places = {r.id: k for k, r in enumerate(chart, 1)}
    assert expected
    same_rows(feed.monthly_popularity_charts(spark, folder, str(tmp_path / "charts")).collect(), expected)


def test_months_without_fetches_repeat_the_standing(spark):
    rows = [film(1, "A", popularity=5, fetched=0), film(2, "B", popularity=5, fetched=0), film(3, "C", popularity=9, fetched=0),
            film(3, "C", popularity=9, status="Rumored", fetched=24 * 70), film(2, "B", popularity=6, fetched=24 * 100)]
    assert (at(24 * 70).month, at(24 * 100).month) == (3, 4)
    closing = popularity.closing_versions(upsert.versions(frame(spark, rows), upsert.LANDED))
    found = sorted((r.month.month, r.position, r.id, r.previous_position, r.months_on_chart) for r in popularity.monthly_charts(closing, 2).collect())
    assert found == [(1, 1, 3, None, 1), (1, 2, 1, None, 1), (2, 1, 3, 1, 2), (2, 2, 1, 2, 2), (3, 1, 1, 2, 3), (3, 2, 2, None, 1),
                     (4, 1, 2, 2, 2), (4, 2, 1, 1, 4)]
    assert popularity.monthly_charts(closing.limit(0)).count() == 0
