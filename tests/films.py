"""Hand-written film records for the unit tests (all invented).

Money is given in millions and stored in dollars; times are fetch times.
"""

from __future__ import annotations

import datetime as dt

from cinestat.schema import LANDED_SCHEMA

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def at(hours: int) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def names(*labels):
    return None if labels == (None,) else [{"id": i, "name": n} for i, n in enumerate(labels)]


def crew(*entries):
    if entries == (None,):
        return None
    return [{"id": i, "name": n, "job": j, "department": None, "credit_id": None} for i, (n, j) in enumerate(entries)]


def cast(*people):
    if people == (None,):
        return None
    return [
        {"id": i, "name": n, "character": None, "order": i, "gender": None, "credit_id": None}
        for i, n in enumerate(people)
    ]


def film(
    id,
    title,
    release_date="2001-01-01",
    budget=0,
    revenue=0,
    runtime=100,
    vote_count=10,
    vote_average=5.0,
    popularity=1.0,
    collection=None,
    genres=(),
    people=(),
    staff=(),
    tagline="Tag",
    status="Released",
    fetched=0,
    overview="Story",
):
    credits = None
    if people is not None or staff is not None:
        credits = {
            "cast": cast(*people) if people is not None else None,
            "crew": crew(*staff) if staff is not None else None,
        }
    return {
        "id": id,
        "fetched_at": at(fetched),
        "adult": False,
        "backdrop_path": "",
        "belongs_to_collection": None if collection is None else {"id": 1, "name": collection},
        "budget": None if budget is None else int(round(budget * 1_000_000)),
        "genres": [{"id": i, "name": g} for i, g in enumerate(genres)] if genres is not None else None,
        "homepage": "",
        "imdb_id": None,
        "original_language": "en",
        "original_title": title,
        "overview": overview,
        "popularity": None if popularity is None else float(popularity),
        "poster_path": None,
        "production_companies": [],
        "production_countries": [{"iso_3166_1": "US", "name": "United States"}],
        "release_date": release_date,
        "revenue": None if revenue is None else int(round(revenue * 1_000_000)),
        "runtime": runtime,
        "spoken_languages": [{"iso_639_1": "en", "english_name": "English", "name": "English"}],
        "status": status,
        "tagline": tagline,
        "title": title,
        "video": False,
        "vote_average": None if vote_average is None else float(vote_average),
        "vote_count": vote_count,
        "credits": credits,
    }


def catalogue_rows():
    """Five good films, then rows cleaning must drop."""
    good = [
        film(1, "Alpha", "2001-05-04", 100, 400, 120, 100, 8.0, 50, "Saga", ("Action", "Science Fiction"),
             ("Ann", "Bo"), (("Wu", "Writer"), ("Di", "Director"), ("Ed", "Director")), "Hello", fetched=5),
        film(2, "Beta", "2001-11-30", 10, 20, 0, 10, 6.0, 20, "Saga", ("Action",), ("Ann",),
             (("Di", "Director"),), ""),
        film(3, "Gamma", "", 5, 50, 90, 0, 7.0, 5, None, ("Drama",), (), (("Wu", "Writer"),), "No Data"),
        film(4, "Delta", "2003-01-01", 0, 0, 100, 9, 9.0, 1, None, (), None, None, "N/A"),
        film(5, "Epsilon", "2004-07-01", 40, 20, 95, 50, 6.0, 20, None, ("Drama", "Science Fiction"), ("Bo",),
             (("Ed", "Co-Director"), ("Ed", "Director")), "n/a"),
    ]
    dropped = [
        film(1, "Alpha (old fetch)", fetched=1),
        film(6, "Zeta", status="Rumored"),
        film(7, None),
        film(None, "No id"),
        film(8, "Eta", status="Released", fetched=1),
        film(8, "Eta", status="Post Production", fetched=2),
    ]
    return good + dropped


def frame(spark, rows):
    return spark.createDataFrame(rows, LANDED_SCHEMA)
