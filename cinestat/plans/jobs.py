"""End-to-end jobs: the batch run, the report run and the merge of feed
versions into the stored catalogue."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cinestat.operators import charts, connections, effects, export, ranking, relations, search, summaries, upsert
from cinestat.operators.cleaning import clean_catalog
from cinestat.operators.measures import with_kpis
from cinestat.plans.catalog import DEFAULT_ACTOR_ID, DEFAULT_DIRECTOR_ID, DEFAULT_GENRES
from cinestat.plans.parallel import run_all
from cinestat.session import output_dir
from cinestat.sources import json_lines, sinks
from cinestat.sources.json_records import feed_versions
from cinestat.sources.staging import staged
from cinestat.sources.tables import read_feed, read_records

# The result tables a batch run writes, each computed from the stored clean
# table with its measures added.
BATCH_RESULTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "top_revenue": ranking.top_revenue,
    "top_roi": ranking.top_roi,
    "top_franchises": summaries.top_franchises,
    "top_directors": summaries.top_directors,
    "budget_revenue_points": charts.budget_revenue_points,
    "budget_revenue_fit": charts.linear_fit,
    "budget_revenue_band": charts.fit_band,
    "explode_genres": charts.explode_labels,
    "roi_by_genre": charts.roi_by_genre,
    "popularity_rating_points": charts.popularity_rating_points,
    "franchise_chart": charts.franchise_chart,
    "yearly_revenue": charts.yearly_revenue,
}

RUN_SCHEMA = "output string, row_count bigint"
REPORT_SCHEMA = "name string, row_count bigint"
TABLES_SCHEMA = "table_name string, row_count bigint"


def _write_counted(df: DataFrame, write: Callable[[DataFrame], None], name: str) -> int:
    """Write ``df`` and return its row count, gathered during the write."""
    seen = Observation(name)
    write(df.observe(seen, F.count(F.lit(1)).alias("rows")))
    return int(seen.get["rows"])


def run_pipeline(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Snapshot ``raw``, clean it, export a preview and write the standard
    result tables under ``out_dir``, each replacing earlier output.

    Results are computed from the written clean table, read back, so the
    cleaning shuffle runs once.  Returns ``output, row_count`` per written
    output; with no input rows nothing is written and no row returned.
    """
    if raw.isEmpty():
        return spark.createDataFrame([], RUN_SCHEMA)
    counts: list[tuple[str, int]] = []

    def parquet_at(name: str) -> Callable[[DataFrame], None]:
        return lambda df: sinks.write_table(df, os.path.join(out_dir, name))

    counts.append(("raw", _write_counted(raw, parquet_at("raw"), "raw")))
    counts.append(("clean", _write_counted(clean_catalog(raw), parquet_at("clean"), "clean")))
    stored = sinks.read_back(spark, os.path.join(out_dir, "clean"))
    preview = export.preview_rows(stored)
    counts.append(
        ("preview", _write_counted(preview, lambda df: sinks.write_csv_file(df, os.path.join(out_dir, "preview")), "preview"))
    )
    kpis = with_kpis(stored)
    written = run_all(
        {
            name: (lambda name=name, build=build: _write_counted(build(kpis), parquet_at(name), name))
            for name, build in BATCH_RESULTS.items()
        }
    )
    counts.extend(written.items())
    return spark.createDataFrame(counts, RUN_SCHEMA)


def catalog_batch_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The batch run over the landed records of ``data_dir``."""
    return run_pipeline(spark, read_records(spark, data_dir), out_dir or output_dir(spark, "catalog_batch_run", data_dir))


def report(kpis: DataFrame, actor: str | None, director: str | None, genres=DEFAULT_GENRES) -> dict[str, DataFrame]:
    """Every named report result over one KPI catalogue, as lazy frames."""
    comparison = summaries.franchise_vs_standalone(kpis)
    return {
        "kpi_sample": ranking.first_rows(kpis, 5),
        "top_revenue": ranking.top_revenue(kpis),
        "top_budget": ranking.top_budget(kpis),
        "top_profit": ranking.top_profit(kpis),
        "top_roi": ranking.top_roi(kpis),
        "top_rated": ranking.top_rated(kpis),
        "top_popular": ranking.top_popular(kpis),
        "search_actor_genres": search.search_by_genres(kpis, actor, genres),
        "search_actor_director": search.search_by_director(kpis, actor, director),
        "franchise_performance": summaries.franchise_performance(kpis),
        "director_performance": summaries.director_performance(kpis),
        "franchise_vs_standalone": comparison,
        "budget_revenue_points": charts.budget_revenue_points(kpis),
        "budget_revenue_fit": charts.linear_fit(kpis),
        "budget_revenue_band": charts.fit_band(kpis),
        "explode_genres": charts.explode_labels(kpis),
        "roi_by_genre": charts.roi_by_genre(kpis),
        "popularity_rating_points": charts.popularity_rating_points(kpis),
        "franchise_chart": charts.franchise_chart(kpis),
        "yearly_revenue": charts.yearly_revenue(kpis),
        "comparison_long": charts.comparison_long(comparison),
    }


def report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every report result, all built over one KPI catalogue.

    The catalogue is cleaned once and kept in executor memory (spilling to
    local disk) while one job counts every result; nothing is written.
    """
    raw = read_records(spark, data_dir)
    people = search.person_names(
        raw, {"actor": (DEFAULT_ACTOR_ID, "cast"), "director": (DEFAULT_DIRECTOR_ID, "crew")}
    ).first()
    kpis = with_kpis(clean_catalog(raw)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        kpis.count()
        results = report(kpis, people["actor"], people["director"])
        counts = run_all({name: df.count for name, df in results.items()})
    finally:
        kpis.unpersist()
    return spark.createDataFrame(list(counts.items()), REPORT_SCHEMA)


def catalog_merge_upsert(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Build the catalogue state from the landed records, merge the feed's
    versions into it, and return the resulting catalogue."""
    state_path = os.path.join(path or output_dir(spark, "catalog_merge_upsert", data_dir), "state")
    landed = upsert.versions(read_records(spark, data_dir), upsert.LANDED)
    upsert.merge_versions(spark, state_path, landed, number=0)
    delivered = upsert.versions(feed_versions(read_feed(spark, data_dir)), upsert.FEED)
    upsert.merge_versions(spark, state_path, delivered, number=1)
    return upsert.catalog_of(upsert.read_state(spark, state_path))


def catalog_relational_tables(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Store the catalogue as a table of films, four of the people, genres,
    companies and collections they name, and four that link them, each
    replacing an earlier one; return the rows of each."""
    path = path or output_dir(spark, "catalog_relational_tables", data_dir)
    with staged(relations.with_nested(read_records(spark, data_dir)), "nested-catalogue") as films:
        writes = {}
        for name, rows in relations.relational_tables(films).items():
            write = partial(sinks.write_table, path=os.path.join(path, name))
            writes[name] = partial(_write_counted, rows, write, name)
        return spark.createDataFrame(list(run_all(writes).items()), TABLES_SCHEMA)


def actor_connections(spark: SparkSession, data_dir: str, start: int = DEFAULT_ACTOR_ID, path: str | None = None) -> DataFrame:
    """How many shared films link every actor to the actor ``start``, with a
    film and a person that lead one step back; written to a table of its own."""
    path = path or os.path.join(output_dir(spark, "actor_connections", data_dir), f"from-{start}")
    films = relations.with_nested(read_records(spark, data_dir))
    with staged(relations.film_cast(films).select("film_id", "person_id").distinct(), "roles") as roles:
        with connections.reached_from(roles, start) as reached:
            actors = roles.select("person_id").distinct().join(relations.people(films), "person_id", "left")
            sinks.write_table(actors.join(reached, "person_id", "left").select("person_id", "name", "steps", "film_id", "linked_id"), path)
    return sinks.read_back(spark, path)


def people_revenue_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """By what factor each actor and director moves a film's revenue, apart from
    its budget and the people they work with."""
    raw = read_records(spark, data_dir)
    found = effects.people_effects(effects.earning_films(raw))
    names = relations.people(relations.with_nested(raw))
    return found.join(names, "person_id", "left").select("person_id", "name", "film_count", "revenue_factor")


def catalog_from_json(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """The clean catalogue of landed records stored as JSON Lines under
    ``source``.

    Writes the ``raw`` and the ``clean`` table under ``out_dir``, replacing
    earlier ones, and sets lines that are not one complete JSON object aside
    in ``unreadable``.  Without any record nothing is written.
    """
    lines = json_lines.read_lines(spark, source)
    raw = json_lines.read_records(lines)
    if raw.isEmpty():
        return clean_catalog(raw)
    sinks.write_table(raw, os.path.join(out_dir, "raw"))
    sinks.write_table(json_lines.unreadable_lines(lines), os.path.join(out_dir, "unreadable"))
    sinks.write_table(clean_catalog(sinks.read_back(spark, os.path.join(out_dir, "raw"))), os.path.join(out_dir, "clean"))
    return sinks.read_back(spark, os.path.join(out_dir, "clean"))


def ranking_report(raw: DataFrame) -> DataFrame:
    """Every standard ranking that the columns of landed records allow, as
    rows of ``ranking, position, id, title, score``."""
    return ranking.standard_rankings(with_kpis(clean_catalog(raw)))
