"""Feed parsing, quarantine, late deliveries and the merge, each checked
against a plain-Python reading of the same deliveries."""

import datetime as dt
import json
import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cinestat.operators import audit, upsert
from cinestat.plans import jobs, storage
from cinestat.sources.json_records import parse_records, quarantine
from cinestat.sources.tables import read_feed

INT64 = (-(2**63), 2**63 - 1)


def _feed_rows(data_dir):
    return pq.read_table(f"{data_dir}/film_feed.parquet").to_pylist()


def _object(body):
    if body is None:
        return None
    try:
        value = json.loads(body)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _int(value):
    ok = isinstance(value, int) and not isinstance(value, bool) and INT64[0] <= value <= INT64[1]
    return value if ok else None


def _utc(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


@pytest.fixture(params=["sf0.01", "odd"])
def feed_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_parsed_fields_match_python_json(spark, feed_dir):
    got = {r["feed_offset"]: r for r in storage.json_ingest(spark, feed_dir).collect()}
    rows = _feed_rows(feed_dir)
    assert len(got) == len(rows)
    for row in rows:
        record = _object(row["body"]) or {}
        parsed = got[row["feed_offset"]]
        assert parsed["id"] == _int(record.get("id"))
        assert parsed["budget"] == _int(record.get("budget"))
        assert parsed["vote_count"] == _int(record.get("vote_count"))
        assert parsed["title"] == (record.get("title") if isinstance(record.get("title"), str) else None)
        want = record.get("vote_average")
        if isinstance(want, float) and math.isnan(want):
            assert math.isnan(parsed["vote_average"])
        elif isinstance(want, (int, float)) and not isinstance(want, bool):
            assert parsed["vote_average"] == float(want)
        genres = record.get("genres")
        assert (parsed["genres"] is None) == (not isinstance(genres, list))
        if isinstance(genres, list):
            assert [g["name"] for g in parsed["genres"]] == [g.get("name") for g in genres]


def test_quarantine_reasons_match_python_json(spark, feed_dir):
    got = {r["feed_offset"]: r["reason"] for r in quarantine(read_feed(spark, feed_dir)).collect()}
    want = {}
    for row in _feed_rows(feed_dir):
        body = row["body"]
        if body is None or body.strip() == "":
            want[row["feed_offset"]] = "empty"
        elif _object(body) is None:
            want[row["feed_offset"]] = "malformed"
        elif _int(_object(body).get("id")) is None:
            want[row["feed_offset"]] = "no_id"
    assert got == want


def test_quarantine_edge_bodies(spark):
    # Made-up delivery bodies, some deliberately broken.
    bodies = ['{"id": 1}', '{"id": "1"}', '{"id": 1.5}', '{"id": 1', "[]", "null", "", "  ", None,
              "<html></html>", '{"id": 2} trailing', '{"ok": false}', '{"id": 3, "vote_average": NaN}']
    feed = spark.createDataFrame(
        [(i, i, dt.datetime(2024, 1, 1), b) for i, b in enumerate(bodies)],
        "feed_offset bigint, film_id bigint, fetched_at timestamp, body string",
    )
    got = {r["feed_offset"]: r["reason"] for r in quarantine(feed).collect()}
    assert got == {1: "no_id", 2: "no_id", 3: "malformed", 4: "malformed", 5: "malformed", 6: "empty",
                   7: "empty", 8: "empty", 9: "malformed", 10: "malformed", 11: "no_id"}
    parsed = {r["feed_offset"]: r["id"] for r in parse_records(feed).collect()}
    assert parsed[10] is None and parsed[12] == 3


@pytest.mark.parametrize("chunk_rows", [1, 7, 1 << 20])
def test_late_versions_match_brute_force(spark, feed_dir, chunk_rows):
    versions = parse_records(read_feed(spark, feed_dir)).where(F.col("id").isNotNull())
    got = {(r["feed_offset"], r["id"], r["newer_fetched_at"]) for r in audit.late_versions(versions, chunk_rows).collect()}
    seen, want = {}, set()
    for row in sorted(_feed_rows(feed_dir), key=lambda r: r["feed_offset"]):
        body_id = _int((_object(row["body"]) or {}).get("id"))
        if body_id is None:
            continue
        fetched = _utc(row["fetched_at"])
        newest = seen.get(body_id)
        if newest is not None and newest > fetched:
            want.add((row["feed_offset"], body_id, newest))
        seen[body_id] = max(fetched, newest) if newest else fetched
    assert got == want


def test_merge_upsert_keeps_newest_version(spark, feed_dir, tmp_path):
    got = {r["id"]: r["title"] for r in jobs.catalog_merge_upsert(spark, feed_dir, str(tmp_path)).collect()}
    versions = {}
    for r in pq.read_table(f"{feed_dir}/film_records.parquet").to_pylist():
        if r["id"] is not None:
            versions.setdefault(r["id"], []).append(((_utc(r["fetched_at"]), 0, -1), r["title"], r["status"]))
    for row in _feed_rows(feed_dir):
        record = _object(row["body"]) or {}
        body_id = _int(record.get("id"))
        if body_id is not None:
            title = record.get("title") if isinstance(record.get("title"), str) else None
            status = record.get("status") if isinstance(record.get("status"), str) else None
            versions.setdefault(body_id, []).append(((_utc(row["fetched_at"]), 1, row["feed_offset"]), title, status))
    want = {}
    for film_id, options in versions.items():
        _, title, status = max(options, key=lambda v: v[0])
        if title is not None and status == "Released":
            want[film_id] = title
    assert got == want


def test_merges_replay_and_compact(spark, tmp_path, feed_dir):
    path = str(tmp_path / "state")
    landed = upsert.versions(spark.read.parquet(f"{feed_dir}/film_records.parquet"), upsert.LANDED)
    upsert.merge_versions(spark, path, landed, number=0)
    newer = landed.where("id % 7 = 0").withColumn("fetched_at", F.col("fetched_at") + F.expr("INTERVAL 1 DAY"))
    # A merge that stopped half way leaves a part without its marker, which readers skip.
    newer.limit(3).write.parquet(f"{path}/part-1")
    (tmp_path / "state" / "part-1" / "_SUCCESS").unlink()
    assert upsert.read_state(spark, path).exceptAll(upsert.newest_per_id(landed)).isEmpty()
    for _ in range(2):
        upsert.merge_versions(spark, path, newer, number=1)
    want = upsert.newest_per_id(landed.unionByName(newer)).collect()
    assert sorted(map(str, upsert.read_state(spark, path).collect())) == sorted(map(str, want))
    upsert.compact(spark, path)
    assert [folder.rsplit("/", 1)[1] for _, folder in upsert.state_parts(spark, path)] == ["whole-1"]
    assert sorted(map(str, upsert.read_state(spark, path).collect())) == sorted(map(str, want))


def test_broken_deliveries_are_not_records(spark):
    # Made-up bodies: text after an object, two objects, and not an object.
    broken = ['{"id": 7} junk }', '{"id": 7} {"id": 8}', '{"id": 7}, {"id": 8}', "[]", "null", "7", '{"id": 7', '{"id": 7}] junk', "{'id': 7}"]
    good = ['{"id": 7, "title": "A", "budget": "x"}', ' {"id": 7} ']
    rows = [(k, k, body) for k, body in enumerate(broken + good)]
    feed = spark.createDataFrame(rows, "feed_offset long, film_id long, body string").withColumn("fetched_at", F.current_timestamp())
    assert [r["id"] for r in parse_records(feed).orderBy("feed_offset").collect()] == [None] * len(broken) + [7, 7]
    assert {r["feed_offset"]: r["reason"] for r in quarantine(feed).collect()} == {k: "malformed" for k in range(len(broken))}


def test_single_parse_agrees_with_quarantine_and_ingest(spark, feed_dir):
    from cinestat.sources.json_records import parse_with_reason

    feed = read_feed(spark, feed_dir)
    both = {r["feed_offset"]: (r["reason"], r["id"], r["title"]) for r in parse_with_reason(feed).collect()}
    reasons = {r["feed_offset"]: r["reason"] for r in quarantine(feed).collect()}
    ingested = {r["feed_offset"]: (r["id"], r["title"]) for r in parse_records(feed).collect()}
    assert {k: v[0] for k, v in both.items() if v[0] is not None} == reasons
    assert {k: v[1:] for k, v in both.items()} == ingested
    assert all((reason is None) == (record_id is not None) for reason, record_id, _ in both.values())


def test_arrival_days_are_utc_whatever_the_session_zone(spark, sf001):
    from cinestat.plans.feed import feed_arrival_lag

    want = [tuple(r) for r in feed_arrival_lag(spark, sf001).collect()]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = [tuple(r) for r in feed_arrival_lag(spark, sf001).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == want


def _expected_scalar(value, dtype):
    if value is None:
        return None
    if dtype == "bigint":
        return _int(value)
    if dtype == "double":
        ok = isinstance(value, (int, float)) and not isinstance(value, bool)
        return float(value) if ok else None
    if dtype == "boolean":
        return value if isinstance(value, bool) else None
    return value if isinstance(value, str) else "skip"


def test_every_scalar_field_matches_python_json(spark, feed_dir):
    from cinestat.schema import RECORD_SCHEMA

    scalars = {f.name: f.dataType.simpleString() for f in RECORD_SCHEMA.fields
               if f.dataType.simpleString() in ("bigint", "double", "boolean", "string")}
    got = {r["feed_offset"]: r for r in storage.json_ingest(spark, feed_dir).collect()}
    checked = 0
    for row in _feed_rows(feed_dir):
        record = _object(row["body"]) or {}
        parsed = got[row["feed_offset"]]
        for name, dtype in scalars.items():
            want = _expected_scalar(record.get(name), dtype)
            if want == "skip":
                continue
            have = parsed[name]
            if isinstance(want, float) and math.isnan(want):
                assert math.isnan(have), (row["feed_offset"], name)
            else:
                assert have == want, (row["feed_offset"], name, have, want)
            checked += 1
    assert checked > len(scalars) * len(got) // 2


def test_nested_fields_match_python_json(spark, feed_dir):
    got = {r["feed_offset"]: r for r in storage.json_ingest(spark, feed_dir).collect()}

    def names(entries, field="name"):
        if not isinstance(entries, list):
            return None
        return [e.get(field) if isinstance(e, dict) else None for e in entries]

    for row in _feed_rows(feed_dir):
        record = _object(row["body"]) or {}
        parsed = got[row["feed_offset"]]
        collection = record.get("belongs_to_collection")
        want_collection = collection.get("name") if isinstance(collection, dict) else None
        have_collection = parsed["belongs_to_collection"]["name"] if parsed["belongs_to_collection"] else None
        assert have_collection == want_collection
        for field in ("spoken_languages", "production_companies", "production_countries"):
            have = [e["name"] for e in parsed[field]] if parsed[field] is not None else None
            assert have == names(record.get(field)), (row["feed_offset"], field)
        credits = record.get("credits") if isinstance(record.get("credits"), dict) else None
        have_credits = parsed["credits"]
        if credits is None:
            assert have_credits is None
            continue
        for part, field in (("cast", "name"), ("crew", "job")):
            have = [e[field] for e in have_credits[part]] if have_credits[part] is not None else None
            assert have == names(credits.get(part), field), (row["feed_offset"], part)
