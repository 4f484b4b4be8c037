"""Invariants of cleaning and summaries on generated records."""

from collections import Counter

from films import film, frame
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cinestat.operators import charts, cleaning
from cinestat.operators.audit import rejected_records
from cinestat.operators.measures import with_kpis

LABELS = ["Action", "Drama", "Science Fiction", "TV Movie", "Comédie", "", "x | y"]
STATUSES = ["Released", "Released", "Released", "Post Production", "Rumored", None]

records = st.lists(
    st.builds(
        film,
        id=st.one_of(st.none(), st.integers(1, 12)),
        title=st.one_of(st.none(), st.sampled_from(["A", "B", "", " C "])),
        release_date=st.sampled_from(["2001-05-04", "2009", "", "2011-02-30", "1999-12"]),
        budget=st.sampled_from([0, 1, 10, 250.5]),
        revenue=st.sampled_from([0, 3, 40, -2]),
        vote_count=st.sampled_from([0, 5, 12]),
        vote_average=st.sampled_from([0.0, 6.5, 9.1, float("nan")]),
        collection=st.sampled_from([None, "Saga", "Cycle"]),
        genres=st.lists(st.sampled_from(LABELS), max_size=3).map(tuple),
        people=st.lists(st.sampled_from(["Ann", "Bo", "Ann"]), max_size=3).map(tuple),
        staff=st.lists(st.tuples(st.sampled_from(["Di", "Ed"]), st.sampled_from(["Director", "Writer"])),
                       max_size=3).map(tuple),
        status=st.sampled_from(STATUSES),
        fetched=st.integers(0, 5),
    ),
    max_size=25,
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _rows(df):
    return Counter(repr(tuple(r)) for r in df.collect())


@SETTINGS
@given(rows=records)
def test_splitting_undoes_joining(spark, rows):
    clean = cleaning.clean_catalog(frame(spark, rows))
    joined = {r["id"]: r["genres"] for r in clean.collect()}
    exploded = {}
    for r in charts.explode_labels(clean).collect():
        exploded.setdefault(r["id"], []).append(r["genre"])
    for film_id, text in joined.items():
        expected = [label for label in (text.split(" | ") if text else []) if label]
        assert exploded.get(film_id, []) == expected
