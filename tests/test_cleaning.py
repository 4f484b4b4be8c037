"""Cleaning, measures, rankings, searches and summaries on hand-written films."""

import math

import pytest
from films import catalogue_rows, film, frame
from pyspark.sql import functions as F

from cinestat.operators import charts, cleaning, ranking, search
from cinestat.operators.audit import rejected_records
from cinestat.operators.measures import with_kpis
from cinestat.schema import CLEAN_COLUMNS


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


@pytest.fixture
def kpis(spark, ansi):
    return with_kpis(cleaning.clean_catalog(frame(spark, catalogue_rows())))


def by_id(df, col):
    return {r["id"]: r[col] for r in df.select("id", col).collect()}


def test_clean_keeps_one_row_per_released_titled_film(kpis):
    assert sorted(r["id"] for r in kpis.collect()) == [1, 2, 3, 4, 5]
    assert kpis.columns[: len(CLEAN_COLUMNS)] == list(CLEAN_COLUMNS)


def test_credits(kpis):
    assert by_id(kpis, "cast_size") == {1: 2, 2: 1, 3: 0, 4: None, 5: 1}
    assert by_id(kpis, "director") == {1: "Di", 2: "Di", 3: None, 4: None, 5: "Ed"}
    assert by_id(kpis, "crew_size") == {1: 3, 2: 1, 3: 1, 4: None, 5: 2}
    assert by_id(kpis, "cast")[1] == ["Ann", "Bo"]


def test_placeholders_dates_and_zeros(kpis):
    assert by_id(kpis, "tagline") == {1: "Hello", 2: None, 3: None, 4: None, 5: "n/a"}
    dates = by_id(kpis, "release_date")
    assert dates[3] is None and str(dates[1]) == "2001-05-04"
    assert by_id(kpis, "runtime")[2] is None
    assert by_id(kpis, "vote_average")[3] is None
    assert by_id(kpis, "budget_musd")[4] is None


def test_profit_and_roi(kpis):
    assert by_id(kpis, "profit_musd") == {1: 300.0, 2: 10.0, 3: 45.0, 4: None, 5: -20.0}
    assert by_id(kpis, "roi") == {1: 4.0, 2: 2.0, 3: 10.0, 4: None, 5: 0.5}


def test_rankings(kpis):
    assert [r["title"] for r in ranking.top_roi(kpis).collect()] == ["Alpha", "Beta", "Epsilon"]
    assert [r["title"] for r in ranking.top_rated(kpis).collect()] == ["Alpha", "Beta", "Epsilon"]
    assert [r["id"] for r in ranking.bottom_profit(kpis, 2).collect()] == [5, 2]
    plan = ranking.top_revenue(kpis)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_searches(kpis):
    found = search.search_by_genres(kpis, "Ann", ["Action", "Science Fiction"]).collect()
    assert [r["title"] for r in found] == ["Alpha"]
    found = search.search_by_director(kpis, "Ann", "Di").collect()
    assert [r["title"] for r in found] == ["Beta", "Alpha"]


def test_charts(kpis):
    fit = charts.linear_fit(kpis).first()
    assert fit["n"] == 4 and round(fit["slope"], 4) == 3.8929 and round(fit["intercept"], 4) == -28.3497
    genres = [(r["genre"], r["avg_roi"]) for r in charts.roi_by_genre(kpis).collect()]
    assert genres == [("Drama", 5.25), ("Action", 3.0), ("Science Fiction", 2.25)]
    years = [(r["year"], r["revenue_musd"]) for r in charts.yearly_revenue(kpis).collect()]
    assert years == [(2001, 420.0), (2003, 0.0), (2004, 20.0)]
    band = charts.fit_band(kpis).collect()
    assert len(band) == 100 and band[0]["x"] == 5.0 and band[-1]["x"] == 100.0
    assert all(r["lo"] < r["fit"] < r["hi"] for r in band)


def test_rejected_records_account_for_every_landed_row(spark, ansi):
    raw = frame(spark, catalogue_rows())
    reasons = sorted((r["id"] or 0, r["reason"]) for r in rejected_records(raw).collect())
    assert reasons == [(0, "no_id"), (1, "superseded"), (6, "not_released"), (7, "no_title"),
                       (8, "not_released"), (8, "superseded")]
    assert cleaning.clean_catalog(raw).count() + len(reasons) == raw.count()


def test_odd_values(spark, ansi):
    big = 2**53
    rows = [
        film(big, "Big"),
        film(big + 1, "Bigger"),
        film(10, "NaN rating", vote_average=float("nan"), release_date="2009"),
        film(11, "Month", release_date="2009-05"),
        film(12, "Impossible", release_date="2011-02-30"),
        film(13, "Loose", release_date=" 2011-02-03"),
        film(14, "Quoted \"title\", with comma", genres=("", "Science Fiction")),
        film(15, "No credits", people=None, staff=None, genres=None),
    ]
    clean = cleaning.clean_catalog(frame(spark, rows))
    got = {r["id"]: r for r in clean.collect()}
    assert big in got and big + 1 in got
    assert math.isnan(got[10]["vote_average"]) and str(got[10]["release_date"]) == "2009-01-01"
    assert str(got[11]["release_date"]) == "2009-05-01"
    assert got[12]["release_date"] is None and str(got[13]["release_date"]) == "2011-02-03"
    assert got[14]["genres"] == " | Science Fiction"
    assert got[15]["cast"] is None and got[15]["cast_size"] is None and got[15]["genres"] is None
    labels = charts.explode_labels(clean).where(F.col("id") == 14).collect()
    assert [r["genre"] for r in labels] == ["Science Fiction"]


def test_empty_input_gives_empty_catalogue(spark):
    empty = frame(spark, [])
    clean = cleaning.clean_catalog(empty)
    assert clean.columns == list(CLEAN_COLUMNS) and clean.count() == 0


def test_steps_skip_absent_columns(spark):
    partial = frame(spark, catalogue_rows()).select("id", "fetched_at", "title", "status")
    assert cleaning.clean_catalog(partial).columns == ["id", "title"]


def test_hot_film_with_a_third_of_the_rows(spark):
    hot = [film(42, f"Hot v{i}", popularity=float(i), fetched=i, status="Released" if i % 3 else "Post Production")
           for i in range(1, 1200)]
    rest = [film(1000 + i, f"Film {i}", fetched=i % 7) for i in range(2400)]
    repeats = [film(1000 + i, f"Film {i}", fetched=i % 7) for i in range(0, 2400, 50)]
    raw = frame(spark, hot + rest + repeats).repartition(8)
    clean = {r["id"]: r for r in cleaning.clean_catalog(raw).collect()}
    assert len(clean) == 2401
    assert clean[42]["title"] == "Hot v1199" and clean[42]["popularity"] == 1199.0
    rejected = rejected_records(raw).collect()
    assert len(clean) + len(rejected) == len(hot) + len(rest) + len(repeats)
    assert sum(r["reason"] == "repeat" for r in rejected) == len(repeats)


def test_rejected_copies_in_small_chunks(spark):
    rows = [film(5, "Copy", fetched=1)] * 37 + [film(5, "Old", fetched=0)] * 5 + [film(None, "No id")] * 3
    raw = frame(spark, rows)
    for chunk_rows in (1, 4, 1 << 16):
        got = sorted((r["reason"]) for r in rejected_records(raw, chunk_rows).collect())
        assert got == ["no_id"] * 3 + ["repeat"] * 36 + ["superseded"] * 5


def test_band_on_collinear_pairs_has_zero_width(spark):
    rows = [film(i, f"Line {i}", budget=i * 1.7, revenue=i * 5.1 + 3) for i in range(1, 40)]
    band = charts.fit_band(cleaning.clean_catalog(frame(spark, rows))).collect()
    assert len(band) == 100
    assert all(abs(r["hi"] - r["lo"]) < 1e-6 for r in band)


def test_release_dates_as_sources_write_them(spark):
    texts = {" 2009-01-01": "2009-01-01", "2009-1-5": "2009-01-05", "2009-5": "2009-05-01", "2009": "2009-01-01", "2009-01-01 10:00:00": "2009-01-01",
             "2009-01-01T10": "2009-01-01", "2009-01-01\n": "2009-01-01", "2011-02-30": None, "": None, "soon": None, "01/02/2009": None, None: None}
    rows = spark.createDataFrame([(text,) for text in texts], "release_date string").withColumn("text", F.col("release_date"))
    found = {r.text: r.release_date and str(r.release_date) for r in cleaning.parse_dates(rows).collect()}
    assert found == texts
