"""Relational tables, catalogues made from JSON Lines, and partial sources."""

import os

import pytest
from compare import diff, spark_rows
from films import catalogue_rows, film, frame

from cinestat.operators import ranking, upsert
from cinestat.plans import catalog, jobs
from cinestat.schema import CLEAN_COLUMNS
from cinestat.sources import json_lines
from cinestat.sources.tables import read_records

LINKS = {"film_cast": ("person_id", "people"), "film_crew": ("person_id", "people"), "film_genres": ("genre_id", "genres"),
         "film_companies": ("company_id", "companies")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_relational_tables(spark, data_root, folder, tmp_path):
    data_dir, out = f"{data_root}/{folder}", str(tmp_path / "tables")
    for _ in range(2):  # the second run replaces the first one's tables
        counts = {r.table_name: r.row_count for r in jobs.catalog_relational_tables(spark, data_dir, out).collect()}
    tables = {name: spark.read.parquet(os.path.join(out, name)) for name in counts}
    assert len(tables) == 9 and {name: t.count() for name, t in tables.items()} == counts
    for link, (key, entity) in LINKS.items():
        assert tables[link].join(tables[entity], key, "left_anti").count() == 0
    assert tables["films"].where("collection_id is not null").join(tables["collections"], "collection_id", "left_anti").count() == 0
    for entity in ("people", "genres", "companies", "collections"):
        key = tables[entity].columns[0]
        assert tables[entity].where(f"{key} is not null").select(key).distinct().count() == counts[entity]

    ids = [r.id for r in catalog.clean_catalog(spark, data_dir).select("id").collect()]
    newest = {}
    for r in read_records(spark, data_dir).where("id is not null").collect():
        if r.id not in newest or r.fetched_at > newest[r.id].fetched_at:
            newest[r.id] = r
    kept = [newest[i] for i in ids]
    cast = [(r.id, p.id, k, p.character) for r in kept for k, p in enumerate((r.credits and r.credits.cast) or []) if p.id is not None]
    assert sorted(map(tuple, tables["film_cast"].collect()), key=str) == sorted(cast, key=str)
    names = {}
    for r in kept:
        for p in [p for part in ((r.credits and r.credits.cast), (r.credits and r.credits.crew)) for p in part or [] if p.id is not None]:
            names.setdefault(p.id, []).append((r.fetched_at, p.name))
    for r in tables["people"].collect():
        named = [n for n in names[r.person_id] if n[1] is not None]
        assert r.name == (min(n for at, n in named if at == max(named)[0]) if named else None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_catalogue_from_json_lines_loses_nothing(spark, data_root, folder, tmp_path):
    records = read_records(spark, f"{data_root}/{folder}")
    json_lines.write_records(records, str(tmp_path / "landed"))
    found = jobs.catalog_from_json(spark, str(tmp_path / "landed"), str(tmp_path / "out"))
    assert diff(spark_rows(found), spark_rows(catalog.clean_catalog(spark, f"{data_root}/{folder}"))) is None
    assert diff(spark_rows(spark.read.parquet(str(tmp_path / "out" / "raw"))), spark_rows(records)) is None
    assert spark.read.parquet(str(tmp_path / "out" / "unreadable")).count() == 0


def test_broken_lines_are_set_aside(spark, tmp_path):
    # Deliberately broken lines, made up for the test.
    broken = ['{"id": 7', "", "null", "[]", '{"id": 7}] junk', "{'id': 7}", '{"id": 7} {"id": 8}', "<html>"]
    good = ['{"title": "Caf\\u00e9 \\n \\"x\\"", "id": 9007199254740993, "status": "Released", "other": [1], "fetched_at": "2024-01-01T00:00:00.123456Z"}']
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.json").write_text("\n".join(broken[:4] + good + broken[4:]) + "\n", encoding="utf-8")
    found = jobs.catalog_from_json(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
    assert [(r.id, r.title) for r in found] == [(9007199254740993, 'Café \n "x"')]
    assert sorted(r.line for r in spark.read.parquet(str(tmp_path / "out" / "unreadable")).collect()) == sorted(broken)
    (tmp_path / "none").mkdir()
    (tmp_path / "none" / "a.json").write_text("null\n")
    empty = jobs.catalog_from_json(spark, str(tmp_path / "none"), str(tmp_path / "nothing"))
    assert empty.collect() == [] and empty.columns == list(CLEAN_COLUMNS) and not (tmp_path / "nothing").exists()


def test_rankings_of_full_and_partial_sources(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    raw = read_records(spark, data_dir)
    found = {}
    for r in jobs.ranking_report(raw).orderBy("ranking", "position").collect():
        found.setdefault(r.ranking, []).append((r.position, r.id, r.score))
    assert set(found) == set(ranking.STANDARD)
    for name, rows in found.items():
        by = ranking.STANDARD[name][0]
        assert [(k, r.id, r[by]) for k, r in enumerate(getattr(catalog, name)(spark, data_dir).collect(), 1)] == rows
    partial = jobs.ranking_report(raw.drop("budget", "vote_count"))
    assert {r.ranking for r in partial.collect()} == {"top_revenue", "top_rated", "top_popular"}
    assert jobs.ranking_report(frame(spark, catalogue_rows()).select("id", "title", "status", "fetched_at")).collect() == []


def test_a_merge_after_compaction_is_seen(spark, tmp_path):
    path = str(tmp_path / "state")
    merge = lambda number, *rows: upsert.merge_versions(spark, path, upsert.versions(frame(spark, rows), upsert.LANDED), number)
    merge(0, film(1, "Old"))
    merge(1, film(2, "Other"))
    upsert.compact(spark, path)
    merge(0, film(1, "New", fetched=5), film(3, "Third"))
    merge(1, film(2, "Other", fetched=1))
    assert {r.id: r.title for r in upsert.catalog_of(upsert.read_state(spark, path)).collect()} == {1: "New", 2: "Other", 3: "Third"}
