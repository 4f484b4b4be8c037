"""Links between actors and people's effects against plain Python and numpy."""

from collections import defaultdict

import numpy as np
import pytest
from films import film, frame

from cinestat.operators import connections, effects, relations
from cinestat.plans import jobs
from cinestat.sources.staging import staged
from cinestat.sources.tables import read_records


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def plain_links(casts, start):
    """steps, film and next person of everybody, by a search over all casts."""
    steps = {start: 0} if any(start in cast for cast in casts.values()) else {}
    latest = set(steps)
    while latest:
        latest = {p for cast in casts.values() if latest & cast for p in cast} - steps.keys()
        steps.update(dict.fromkeys(latest, max(steps.values()) + 1))
    found = {}
    for person in set().union(*casts.values()):
        nearer = [(f, p) for f, cast in casts.items() if person in cast for p in cast if steps.get(person) and steps[p] == steps[person] - 1]
        found[person] = (steps.get(person), *min(nearer, default=(None, None)))
    return found


def test_connections_match_a_plain_search(spark, folder, tmp_path):
    films = relations.with_nested(read_records(spark, folder))
    casts = defaultdict(set)
    for r in relations.film_cast(films).collect():
        casts[r.film_id].add(r.person_id)
    names = {r.person_id: r.name for r in relations.people(films).collect()}
    found = jobs.actor_connections(spark, folder, path=str(tmp_path / "links")).collect()
    assert len(found) == len({r.person_id for r in found})
    assert {r.person_id: (r.steps, r.film_id, r.linked_id) for r in found} == plain_links(casts, 1)
    assert all(r.name == names[r.person_id] for r in found)


@pytest.mark.parametrize("start", [1, 4, 99])
def test_long_chains_and_actors_out_of_reach(spark, start):
    casts = {10: {1, 2, 3}, 11: {3, 4}, 12: {2, 4}, 13: {4, 5}, 14: {5, 6}, 15: {6, 7}, 16: {8, 9}, 17: {8}}
    roles = spark.createDataFrame([(f, p) for f, cast in casts.items() for p in cast], "film_id long, person_id long")
    with connections.reached_from(roles, start) as reached:
        found = {r.person_id: (r.steps, r.film_id, r.linked_id) for r in reached.collect()}
    assert found == {p: link for p, link in plain_links(casts, start).items() if link[0] is not None}


def exact_factors(films):
    """The penalised equations written out in full and solved at once."""
    people = sorted({p for r in films for p in r.people})
    design = np.array([[1.0, r.x] + [float(p in r.people) for p in people] for r in films])
    penalty = np.diag([0.0, 0.0] + [10.0] * len(people))
    solution = np.linalg.lstsq(design.T @ design + penalty, design.T @ np.array([r.y for r in films]), rcond=None)[0]
    return dict(zip(people, np.exp(solution[2:])))


def test_effects_match_the_equations_solved_at_once(spark, folder):
    films = effects.earning_films(read_records(spark, folder)).collect()
    expected = exact_factors(films)
    found = {r.person_id: r for r in jobs.people_revenue_effect(spark, folder).collect()}
    assert found.keys() == expected.keys() and found
    assert all(found[p].revenue_factor == pytest.approx(factor, rel=1e-6) for p, factor in expected.items())
    assert all(r.film_count == sum(p in f.people for f in films) for p, r in list(found.items())[:50])


def test_effects_of_few_films(spark):
    fit = lambda rows: {r.person_id: r.revenue_factor for r in effects.people_effects(effects.earning_films(frame(spark, rows))).collect()}
    assert fit([film(1, "A", people=("x",))]) == {}
    assert fit([film(1, "A", budget=5, revenue=9, people=("x", "y"))]) == {0: 1, 1: 1}
    rows = [film(k, "A", budget=5, revenue=10 * k, people=("x",) * (k % 3)) for k in range(1, 8)]  # one budget, films without people
    expected = exact_factors(effects.earning_films(frame(spark, rows)).collect())
    assert fit(rows) == pytest.approx(expected, rel=1e-6)


def test_steps_send_no_table_through_the_driver(spark, monkeypatch, capsys):
    def explained(df, label):
        df.explain()
        return staged(df, label)

    monkeypatch.setattr(effects, "staged", explained)
    films = spark.createDataFrame([(k, [k % 3, 3 + k % 5], float(k % 4), float(k % 7)) for k in range(40)], "id long, people array<long>, x double, y double")
    assert effects.people_effects(films).count() == 8
    plans = capsys.readouterr().out
    assert "ShuffledHashJoin" in plans and "Broadcast" not in plans
