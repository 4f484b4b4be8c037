"""Queries over the landed film records: cleaning steps, the catalogue, its
measures, rankings, searches, summaries and chart datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinestat.operators import charts, cleaning, estimates, franchises, measures, ranking, related, search, summaries
from cinestat.sources.tables import read_records

# Default search: films with the cast member credited as person 1 that are
# both science fiction and action, and films of that actor directed by the
# crew member credited as person 2.
DEFAULT_ACTOR_ID = 1
DEFAULT_DIRECTOR_ID = 2
DEFAULT_GENRES = ("Science Fiction", "Action")

_KEYS = ("id", "fetched_at")


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_records(spark, data_dir)


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_catalog(_records(spark, data_dir))


def kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.with_kpis(clean(spark, data_dir))


# Single cleaning steps, each on every landed row.


def drop_unused(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_unused(_records(spark, data_dir))


def join_names(spark: SparkSession, data_dir: str) -> DataFrame:
    df = cleaning.join_names(_records(spark, data_dir))
    return df.select(*_KEYS, "genres", "spoken_languages", "production_companies", "production_countries")


def collection_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.struct_name(_records(spark, data_dir)).select(*_KEYS, "belongs_to_collection")


def parse_release_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.parse_dates(_records(spark, data_dir)).select(*_KEYS, "release_date")


def cast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    df = cleaning.cast_numeric(_records(spark, data_dir))
    return df.select(*_KEYS, "budget", "revenue", "popularity", "vote_count", "vote_average", "runtime")


def zero_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.zero_to_null(_records(spark, data_dir)).select(*_KEYS, "budget", "revenue", "runtime")


def mask_unrated(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.mask_unrated(_records(spark, data_dir)).select(*_KEYS, "vote_count", "vote_average")


def to_millions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.to_millions(_records(spark, data_dir)).select(*_KEYS, "budget_musd", "revenue_musd")


def null_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.null_placeholders(_records(spark, data_dir)).select(*_KEYS, "overview", "tagline")


def dedupe_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _records(spark, data_dir).select(*_KEYS, "status", "title", "popularity", "vote_count")
    return cleaning.dedupe(df)


def require_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.require_fields(_records(spark, data_dir).select(*_KEYS, "title"))


def released_only(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.keep_status(_records(spark, data_dir).select(*_KEYS, "title", "status"))


def cast_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cast_members(_records(spark, data_dir)).select(*_KEYS, "cast", "cast_size")


def first_director(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.first_crew(_records(spark, data_dir)).select(*_KEYS, "director")


def crew_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.crew_size(_records(spark, data_dir)).select(*_KEYS, "crew_size")


def canonical_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.select_existing(_records(spark, data_dir))


def clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(spark, data_dir)


# Measures.


def kpi_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.with_profit(clean(spark, data_dir)).select("id", "profit_musd")


def kpi_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.with_roi(clean(spark, data_dir)).select("id", "roi")


def kpi_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis(spark, data_dir)


def kpi_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.first_rows(kpis(spark, data_dir), 5)


# Rankings.


def rank_bottom_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.bottom_profit(kpis(spark, data_dir))


def top_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.top_revenue(kpis(spark, data_dir))


def top_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.top_budget(kpis(spark, data_dir))


def top_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.top_profit(kpis(spark, data_dir))


def top_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.top_roi(kpis(spark, data_dir))


def top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.top_rated(kpis(spark, data_dir))


def top_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.top_popular(kpis(spark, data_dir))


# Searches.


def default_people(spark: SparkSession, data_dir: str) -> tuple[str | None, str | None]:
    """The default search actor and director, looked up in one pass."""
    row = search.person_names(
        _records(spark, data_dir), {"actor": (DEFAULT_ACTOR_ID, "cast"), "director": (DEFAULT_DIRECTOR_ID, "crew")}
    ).first()
    return row["actor"], row["director"]


def default_actor(spark: SparkSession, data_dir: str) -> str | None:
    return search.lookup_person(_records(spark, data_dir), DEFAULT_ACTOR_ID, "cast")


def search_actor_genres(spark: SparkSession, data_dir: str, actor: str | None = None, genres=DEFAULT_GENRES) -> DataFrame:
    if actor is None:
        actor = default_actor(spark, data_dir)
    return search.search_by_genres(kpis(spark, data_dir), actor, genres)


def search_actor_director(
    spark: SparkSession, data_dir: str, actor: str | None = None, director: str | None = None
) -> DataFrame:
    if actor is None or director is None:
        found_actor, found_director = default_people(spark, data_dir)
        actor = found_actor if actor is None else actor
        director = found_director if director is None else director
    return search.search_by_director(kpis(spark, data_dir), actor, director)


# Summaries.


def franchise_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.franchise_performance(kpis(spark, data_dir))


def director_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.director_performance(kpis(spark, data_dir))


def collection_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.with_collection_status(clean(spark, data_dir)).select("id", "collection_status")


def franchise_vs_standalone(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.franchise_vs_standalone(kpis(spark, data_dir))


def franchise_vs_standalone_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.franchise_vs_standalone(kpis(spark, data_dir), exact=True)


def language_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.language_performance(kpis(spark, data_dir))


def yearly_release_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.yearly_release_profile(clean(spark, data_dir))


def shared_collection_names(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _records(spark, data_dir)
    with_ids = raw.withColumn("collection_id", raw["belongs_to_collection"].getField("id"))
    return summaries.shared_collection_names(cleaning.clean_catalog(with_ids, keep=("collection_id",)))


def top_franchises(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.top_franchises(kpis(spark, data_dir))


def top_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.top_directors(kpis(spark, data_dir))


# Chart datasets.


def budget_revenue_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.budget_revenue_points(kpis(spark, data_dir))


def budget_revenue_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.linear_fit(kpis(spark, data_dir))


def budget_revenue_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.fit_band(kpis(spark, data_dir))


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.explode_labels(clean(spark, data_dir))


def roi_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.roi_by_genre(kpis(spark, data_dir))


def popularity_rating_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.popularity_rating_points(kpis(spark, data_dir))


def genre_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.genre_performance(kpis(spark, data_dir))


def franchise_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.franchise_chart(kpis(spark, data_dir))


def yearly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.yearly_revenue(clean(spark, data_dir))


def comparison_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.comparison_long(summaries.franchise_vs_standalone(kpis(spark, data_dir)))


def related_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten films closest to each film by shared people, then genres."""
    return related.related_films(related.film_people(_records(spark, data_dir)))


def revenue_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every film's revenue as its catalogue entry suggests, beside the known one."""
    return estimates.revenue_estimates(clean(spark, data_dir))


def franchise_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every franchise film's place in its series, with its revenue against the
    film before and the franchise's revenue so far."""
    return franchises.timeline(franchises.franchise_films(_records(spark, data_dir)))
