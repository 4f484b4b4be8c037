"""Related films against all pairs, and estimates that never see their own film."""

import math
import statistics

import pytest
from films import frame, film
from pyspark.sql import functions as F

from cinestat.operators import estimates, related
from cinestat.plans import catalog
from cinestat.sources.tables import read_records


@pytest.mark.parametrize("frequent", [0, 3, 10_000])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_related_films_match_all_pairs(spark, data_root, folder, frequent):
    people = related.film_people(read_records(spark, f"{data_root}/{folder}"))
    films = {r.id: (set(r.people), set(r.genres)) for r in people.collect()}
    expected = set()
    for one, (cast, genres) in films.items():
        pairs = [(-len(cast & c), -len(genres & g), other) for other, (c, g) in films.items() if other != one and cast & c]
        expected |= {(one, k, other, -p, -g) for k, (p, g, other) in enumerate(sorted(pairs)[:10], 1)}
    assert {tuple(r) for r in related.related_films(people, frequent=frequent).collect()} == expected


@pytest.mark.parametrize("frequent", [30, 10_000])
def test_films_are_searched_in_blocks(spark, frequent):
    """Two people share all films between them, so pairs grow with the square
    of the films; the best of several blocks together are the best of all."""
    films = {k: (sorted({k % 2, *(2 + (k * step) % 23 for step in (1, 3, 7))}), ["Drama", "Crime", "War"][:k % 4]) for k in range(200)}
    table = spark.createDataFrame([(k, *film) for k, film in films.items()], "id long, people array<long>, genres array<string>")
    expected = set()
    for one, (cast, genres) in films.items():
        pairs = [(-len({*cast} & {*c}), -len({*genres} & {*g}), other) for other, (c, g) in films.items() if other != one and {*cast} & {*c}]
        expected |= {(one, k, other, -p, -g) for k, (p, g, other) in enumerate(sorted(pairs)[:4], 1)}
    assert {tuple(r) for r in related.related_films(table, n=4, frequent=frequent, block=60).collect()} == expected


def test_film_people_are_cast_and_directors(spark):
    rows = [film(1, "A", people=("x", "y"), staff=(("p", "Writer"), ("q", "Co-Director"), ("r", "Director")), genres=("Drama", "Drama", "")),
            film(2, "B", people=None, staff=None, genres=None), film(3, "C", people=None, staff=(("p", "Director"),))]
    found = {r.id: (sorted(r.people), sorted(r.genres)) for r in related.film_people(frame(spark, rows)).collect()}
    assert found == {1: ([0, 1, 2], ["Drama"]), 2: ([], []), 3: ([0], [])}


def test_estimates_are_close_and_blind_to_their_own_film(spark, data_root):
    films = catalog.clean(spark, f"{data_root}/sf0.1")
    found = {r.id: r for r in estimates.revenue_estimates(films).collect()}
    assert len(found) == films.count()
    assert all(r.estimated_revenue_musd > 0 and math.isfinite(r.estimated_revenue_musd) for r in found.values())
    known = [r for r in found.values() if (r.revenue_musd or 0) > 0]
    middle = statistics.median(r.revenue_musd for r in known)
    error = statistics.mean(abs(math.log(r.estimated_revenue_musd / r.revenue_musd)) for r in known)
    assert len(known) >= 1000 and error <= 0.85 * statistics.mean(abs(math.log(middle / r.revenue_musd)) for r in known)
    one = known[0].id
    changed = films.withColumn("revenue_musd", F.when(F.col("id") == one, 1e9).otherwise(F.col("revenue_musd")))
    again = {r.id: r.estimated_revenue_musd for r in estimates.revenue_estimates(changed).where(F.col("id") == one).collect()}
    assert again[one] == pytest.approx(found[one].estimated_revenue_musd, rel=1e-6)


def test_estimates_from_few_revenues(spark):
    from cinestat.operators.cleaning import clean_catalog

    bare = film(3, "C", release_date=None, popularity=float("nan"), vote_average=None, vote_count=None, genres=None, people=None, staff=None)
    estimate = lambda rows: {r.id: r.estimated_revenue_musd for r in estimates.revenue_estimates(clean_catalog(frame(spark, rows))).collect()}
    assert estimate([film(1, "A"), bare]) == {1: None, 3: None}
    assert estimate([film(1, "A", revenue=50), bare])[1] == 1  # no other film tells anything
    found = estimate([film(k, "A", revenue=k, budget=k) for k in range(10, 20)] + [bare, film(4, "D", revenue=-5)])
    assert len(found) == 12 and all(0 < x < 30 for x in found.values())
