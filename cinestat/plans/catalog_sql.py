"""Reference SQL for the catalogue queries, in DuckDB's dialect.

Each constant states what one query returns, over views named after the
landed tables (``film_records``, ``film_feed``, ``film_requests``).  The
tests run them in DuckDB and compare the results with the Spark queries.
"""

# Film records cleaned row by row, before de-duplication.
_ROW_CLEAN = """
row_clean AS (
  SELECT
    id, fetched_at, status, title,
    CASE WHEN tagline IN ('', ' ', 'No Data', 'N/A') THEN NULL ELSE tagline END AS tagline,
    CASE WHEN overview IN ('', ' ', 'No Data', 'N/A') THEN NULL ELSE overview END AS overview,
    try_cast(
      regexp_extract(release_date, '^[\\x00-\\x20]*([0-9]{4})(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?[\\x00-\\x20]*$', 1) || '-'
      || coalesce(nullif(regexp_extract(release_date, '^[\\x00-\\x20]*[0-9]{4}-([0-9]{1,2})', 1), ''), '1') || '-'
      || coalesce(nullif(regexp_extract(release_date, '^[\\x00-\\x20]*[0-9]{4}-[0-9]{1,2}-([0-9]{1,2})', 1), ''), '1')
    AS DATE) AS release_date,
    array_to_string(list_filter(list_transform(genres, lambda x: x.name), lambda x: x IS NOT NULL), ' | ') AS genres,
    belongs_to_collection.name AS belongs_to_collection,
    original_language,
    array_to_string(list_filter(list_transform(spoken_languages, lambda x: x.name), lambda x: x IS NOT NULL), ' | ') AS spoken_languages,
    array_to_string(list_filter(list_transform(production_companies, lambda x: x.name), lambda x: x IS NOT NULL), ' | ') AS production_companies,
    array_to_string(list_filter(list_transform(production_countries, lambda x: x.name), lambda x: x IS NOT NULL), ' | ') AS production_countries,
    CAST(nullif(budget, 0) AS DOUBLE) / 1000000 AS budget_musd,
    CAST(nullif(revenue, 0) AS DOUBLE) / 1000000 AS revenue_musd,
    CAST(nullif(runtime, 0) AS DOUBLE) AS runtime,
    CAST(popularity AS DOUBLE) AS popularity,
    CAST(vote_count AS DOUBLE) AS vote_count,
    CASE WHEN vote_count = 0 THEN NULL ELSE vote_average END AS vote_average,
    list_transform(credits."cast", lambda x: x.name) AS "cast",
    CAST(len(credits."cast") AS INTEGER) AS cast_size,
    list_filter(credits.crew, lambda x: x.job = 'Director')[1].name AS director,
    CAST(len(credits.crew) AS INTEGER) AS crew_size,
    belongs_to_collection.id AS collection_id
  FROM film_records
)"""

_CLEAN_COLUMNS = """id, title, tagline, overview, release_date, genres, belongs_to_collection,
  original_language, spoken_languages, production_companies, production_countries,
  budget_musd, revenue_musd, runtime, popularity, vote_count, vote_average,
  "cast", cast_size, director, crew_size"""

# The clean catalogue and the KPI catalogue as common table expressions.
CATALOG_CTES = (
    "WITH"
    + _ROW_CLEAN
    + """,
newest AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn FROM row_clean
),
clean AS (
  SELECT """
    + _CLEAN_COLUMNS
    + """
  FROM newest
  WHERE rn = 1 AND id IS NOT NULL AND title IS NOT NULL AND status = 'Released'
),
kpi AS (
  SELECT *, revenue_musd - budget_musd AS profit_musd,
    CASE WHEN budget_musd > 0 THEN revenue_musd / budget_musd END AS roi
  FROM clean
)
"""
)

CLEAN_CATALOG_SQL = CATALOG_CTES + "SELECT * FROM clean"
KPI_CATALOG_SQL = CATALOG_CTES + "SELECT * FROM kpi"
KPI_PROFIT_SQL = CATALOG_CTES + "SELECT id, profit_musd FROM kpi"
KPI_ROI_SQL = CATALOG_CTES + "SELECT id, roi FROM kpi"
KPI_SAMPLE_SQL = CATALOG_CTES + "SELECT * FROM kpi ORDER BY id LIMIT 5"
COLLECTION_STATUS_SQL = (
    CATALOG_CTES
    + "SELECT id, CASE WHEN belongs_to_collection IS NOT NULL THEN 'Franchise' ELSE 'Standalone' END AS collection_status FROM clean"
)

# Single cleaning steps over every landed row.
DROP_UNUSED_SQL = """SELECT * EXCLUDE (adult, backdrop_path, homepage, imdb_id, original_title, video, poster_path)
FROM film_records"""
JOIN_NAMES_SQL = "WITH" + _ROW_CLEAN + """
SELECT id, fetched_at, genres, spoken_languages, production_companies, production_countries FROM row_clean"""
COLLECTION_NAME_SQL = "SELECT id, fetched_at, belongs_to_collection.name AS belongs_to_collection FROM film_records"
PARSE_RELEASE_DATE_SQL = "WITH" + _ROW_CLEAN + "\nSELECT id, fetched_at, release_date FROM row_clean"
CAST_NUMERIC_SQL = """SELECT id, fetched_at, CAST(budget AS DOUBLE) AS budget, CAST(revenue AS DOUBLE) AS revenue,
  CAST(popularity AS DOUBLE) AS popularity, CAST(vote_count AS DOUBLE) AS vote_count,
  CAST(vote_average AS DOUBLE) AS vote_average, CAST(runtime AS DOUBLE) AS runtime
FROM film_records"""
ZERO_TO_NULL_SQL = """SELECT id, fetched_at, nullif(budget, 0) AS budget, nullif(revenue, 0) AS revenue,
  nullif(runtime, 0) AS runtime FROM film_records"""
MASK_UNRATED_SQL = """SELECT id, fetched_at, vote_count,
  CASE WHEN vote_count = 0 THEN NULL ELSE vote_average END AS vote_average FROM film_records"""
TO_MILLIONS_SQL = """SELECT id, fetched_at, CAST(budget AS DOUBLE) / 1000000 AS budget_musd,
  CAST(revenue AS DOUBLE) / 1000000 AS revenue_musd FROM film_records"""
NULL_PLACEHOLDERS_SQL = "WITH" + _ROW_CLEAN + "\nSELECT id, fetched_at, overview, tagline FROM row_clean"
DEDUPE_BY_ID_SQL = """SELECT id, fetched_at, status, title, popularity, vote_count FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn FROM film_records
) WHERE rn = 1"""
REQUIRE_FIELDS_SQL = "SELECT id, fetched_at, title FROM film_records WHERE id IS NOT NULL AND title IS NOT NULL"
RELEASED_ONLY_SQL = "SELECT id, fetched_at, title FROM film_records WHERE status = 'Released'"
CAST_MEMBERS_SQL = "WITH" + _ROW_CLEAN + '\nSELECT id, fetched_at, "cast", cast_size FROM row_clean'
FIRST_DIRECTOR_SQL = "WITH" + _ROW_CLEAN + "\nSELECT id, fetched_at, director FROM row_clean"
CREW_SIZE_SQL = "WITH" + _ROW_CLEAN + "\nSELECT id, fetched_at, crew_size FROM row_clean"
CANONICAL_COLUMNS_SQL = """SELECT id, title, tagline, overview, release_date, genres, belongs_to_collection,
  original_language, spoken_languages, production_companies, production_countries,
  runtime, popularity, vote_count, vote_average FROM film_records"""


def _ranking(score: str, n: int, floor: str = "", ascending: bool = False) -> str:
    direction = "ASC" if ascending else "DESC"
    return (
        CATALOG_CTES
        + f"""SELECT id, title, release_date, budget_musd, revenue_musd, profit_musd, roi,
  vote_count, vote_average, popularity
FROM kpi WHERE {score} IS NOT NULL {floor}
ORDER BY {score} {direction}, id LIMIT {n}"""
    )


RANK_BOTTOM_PROFIT_SQL = _ranking("profit_musd", 10, ascending=True)
TOP_REVENUE_SQL = _ranking("revenue_musd", 5)
TOP_BUDGET_SQL = _ranking("budget_musd", 5)
TOP_PROFIT_SQL = _ranking("profit_musd", 5)
TOP_ROI_SQL = _ranking("roi", 5, "AND budget_musd >= 10")
TOP_RATED_SQL = _ranking("vote_average", 5, "AND vote_count >= 10")
TOP_POPULAR_SQL = _ranking("popularity", 5)

# The default search people: the names credited as person 1 (cast) and 2 (crew).
_PEOPLE = """,
actor AS (SELECT min(c.name) AS name FROM (SELECT unnest(credits."cast") AS c FROM film_records) WHERE c.id = 1),
director_name AS (SELECT min(c.name) AS name FROM (SELECT unnest(credits.crew) AS c FROM film_records) WHERE c.id = 2)
"""

SEARCH_ACTOR_GENRES_SQL = (
    CATALOG_CTES.rstrip()
    + _PEOPLE
    + """SELECT id, title, vote_average, genres, release_date
FROM kpi, actor
WHERE list_contains("cast", actor.name)
  AND contains(genres, 'Science Fiction') AND contains(genres, 'Action')
ORDER BY vote_average DESC NULLS LAST, id"""
)

SEARCH_ACTOR_DIRECTOR_SQL = (
    CATALOG_CTES.rstrip()
    + _PEOPLE
    + """SELECT id, title, director, runtime, release_date
FROM kpi, actor, director_name
WHERE list_contains("cast", actor.name) AND kpi.director = director_name.name
ORDER BY runtime ASC NULLS FIRST, id"""
)

_FRANCHISE_PERFORMANCE = """SELECT belongs_to_collection, CAST(count(*) AS BIGINT) AS movie_count,
  sum(budget_musd) AS total_budget, avg(budget_musd) AS avg_budget,
  sum(revenue_musd) AS total_revenue, avg(revenue_musd) AS avg_revenue,
  avg(vote_average) AS avg_rating, avg(popularity) AS avg_popularity
FROM kpi WHERE belongs_to_collection IS NOT NULL
GROUP BY belongs_to_collection"""

FRANCHISE_PERFORMANCE_SQL = (
    CATALOG_CTES + _FRANCHISE_PERFORMANCE + "\nORDER BY total_revenue DESC NULLS LAST, belongs_to_collection"
)
TOP_FRANCHISES_SQL = (
    CATALOG_CTES
    + "SELECT belongs_to_collection, total_revenue, avg_rating FROM ("
    + _FRANCHISE_PERFORMANCE
    + ") ORDER BY total_revenue DESC NULLS LAST, belongs_to_collection LIMIT 5"
)
FRANCHISE_CHART_SQL = TOP_FRANCHISES_SQL.replace("LIMIT 5", "LIMIT 10")

_DIRECTOR_PERFORMANCE = """SELECT director, CAST(count(*) AS BIGINT) AS movies_directed,
  sum(budget_musd) AS total_budget, sum(revenue_musd) AS total_revenue, avg(vote_average) AS avg_rating
FROM kpi GROUP BY director"""

DIRECTOR_PERFORMANCE_SQL = (
    CATALOG_CTES + _DIRECTOR_PERFORMANCE + "\nORDER BY total_revenue DESC NULLS LAST, director ASC NULLS FIRST"
)
TOP_DIRECTORS_SQL = (
    CATALOG_CTES
    + "SELECT director, total_revenue, avg_rating FROM ("
    + _DIRECTOR_PERFORMANCE
    + ") ORDER BY total_revenue DESC NULLS LAST, director ASC NULLS FIRST LIMIT 5"
)

# The lower median (position ceil(n/2)) is also a valid answer for the
# approximate median, whose rank may be off by at most n/10,000.
FRANCHISE_VS_STANDALONE_EXACT_SQL = (
    CATALOG_CTES
    + """SELECT CASE WHEN belongs_to_collection IS NOT NULL THEN 'Franchise' ELSE 'Standalone' END AS collection_status,
  avg(revenue_musd) AS revenue_musd, avg(budget_musd) AS budget_musd,
  avg(popularity) AS popularity, avg(vote_average) AS vote_average,
  quantile_disc(roi, 0.5) AS median_roi
FROM kpi GROUP BY 1"""
)
FRANCHISE_VS_STANDALONE_SQL = FRANCHISE_VS_STANDALONE_EXACT_SQL

COMPARISON_LONG_SQL = (
    "WITH comparison AS ("
    + FRANCHISE_VS_STANDALONE_EXACT_SQL
    + """)
SELECT collection_status, Metric, Value FROM comparison
UNPIVOT INCLUDE NULLS (Value FOR Metric IN (revenue_musd, budget_musd, vote_average, median_roi))"""
)

BUDGET_REVENUE_POINTS_SQL = (
    CATALOG_CTES + "SELECT id, budget_musd, revenue_musd FROM kpi WHERE budget_musd IS NOT NULL AND revenue_musd IS NOT NULL"
)
POPULARITY_RATING_POINTS_SQL = (
    CATALOG_CTES
    + """SELECT id, vote_average, popularity, vote_count FROM kpi
WHERE vote_average IS NOT NULL AND popularity IS NOT NULL AND vote_count IS NOT NULL
  AND NOT isnan(vote_average) AND NOT isnan(popularity) AND NOT isnan(vote_count)"""
)

_FIT = """fit AS (
  SELECT CAST(regr_count(revenue_musd, budget_musd) AS BIGINT) AS n,
    CASE WHEN regr_sxx(revenue_musd, budget_musd) > 0 THEN regr_slope(revenue_musd, budget_musd) END AS slope,
    CASE WHEN regr_sxx(revenue_musd, budget_musd) > 0 THEN regr_intercept(revenue_musd, budget_musd) END AS intercept,
    min(budget_musd) FILTER (WHERE revenue_musd IS NOT NULL) AS x_min,
    max(budget_musd) FILTER (WHERE revenue_musd IS NOT NULL) AS x_max,
    regr_avgx(revenue_musd, budget_musd) AS x_mean,
    regr_sxx(revenue_musd, budget_musd) AS sxx,
    regr_syy(revenue_musd, budget_musd) AS syy,
    regr_sxy(revenue_musd, budget_musd) AS sxy
  FROM kpi
)
"""

BUDGET_REVENUE_FIT_SQL = CATALOG_CTES.rstrip() + ",\n" + _FIT + "SELECT n, slope, intercept FROM fit"

BUDGET_REVENUE_BAND_SQL = (
    CATALOG_CTES.rstrip()
    + ",\n"
    + _FIT
    + """, grid AS (
  SELECT CAST(step AS INTEGER) AS step, x_min + step * (x_max - x_min) / 99 AS x, * EXCLUDE (step)
  FROM fit, range(100) AS r(step) WHERE n > 0
)
SELECT step, x, intercept + slope * x AS fit,
  CASE WHEN n > 2 AND sxx > 0 THEN intercept + slope * x
    - 1.959964 * sqrt(greatest((syy - sxy * sxy / sxx) / (n - 2), 0.0)) * sqrt(1.0 / n + (x - x_mean) ^ 2 / sxx) END AS lo,
  CASE WHEN n > 2 AND sxx > 0 THEN intercept + slope * x
    + 1.959964 * sqrt(greatest((syy - sxy * sxy / sxx) / (n - 2), 0.0)) * sqrt(1.0 / n + (x - x_mean) ^ 2 / sxx) END AS hi
FROM grid"""
)

EXPLODE_GENRES_SQL = (
    CATALOG_CTES + "SELECT id, genre FROM (SELECT id, unnest(string_split(genres, ' | ')) AS genre FROM clean) WHERE genre <> ''"
)
ROI_BY_GENRE_SQL = (
    CATALOG_CTES
    + """SELECT genre, avg(roi) AS avg_roi FROM (
  SELECT roi, unnest(string_split(genres, ' | ')) AS genre FROM kpi
) WHERE genre <> '' GROUP BY genre ORDER BY avg_roi DESC NULLS LAST, genre"""
)
YEARLY_REVENUE_SQL = (
    CATALOG_CTES
    + """SELECT CAST(year(release_date) AS INTEGER) AS year, coalesce(sum(revenue_musd), 0.0) AS revenue_musd
FROM clean WHERE release_date IS NOT NULL GROUP BY 1 ORDER BY 1"""
)

GENRE_PERFORMANCE_SQL = (
    CATALOG_CTES
    + """SELECT genre, CAST(count(*) AS BIGINT) AS movie_count, sum(budget_musd) AS total_budget,
  sum(revenue_musd) AS total_revenue, avg(revenue_musd) AS avg_revenue,
  avg(vote_average) AS avg_rating, avg(roi) AS avg_roi
FROM (SELECT *, unnest(string_split(genres, ' | ')) AS genre FROM kpi)
WHERE genre <> '' GROUP BY genre ORDER BY total_revenue DESC NULLS LAST, genre"""
)

SHARED_COLLECTION_NAMES_SQL = (
    CATALOG_CTES.replace("""  FROM newest
  WHERE rn = 1""", """, collection_id
  FROM newest
  WHERE rn = 1""")
    + """SELECT belongs_to_collection, CAST(count(DISTINCT collection_id) AS BIGINT) AS collection_count,
  min(collection_id) AS first_collection_id, max(collection_id) AS last_collection_id,
  CAST(count(*) AS BIGINT) AS movie_count
FROM clean WHERE belongs_to_collection IS NOT NULL
GROUP BY belongs_to_collection HAVING count(DISTINCT collection_id) > 1
ORDER BY belongs_to_collection"""
)

LANGUAGE_PERFORMANCE_SQL = (
    CATALOG_CTES
    + """SELECT original_language, CAST(count(*) AS BIGINT) AS movie_count, sum(budget_musd) AS total_budget,
  sum(revenue_musd) AS total_revenue, avg(vote_average) AS avg_rating, avg(roi) AS avg_roi
FROM kpi GROUP BY original_language
ORDER BY total_revenue DESC NULLS LAST, original_language ASC NULLS FIRST"""
)

YEARLY_RELEASE_PROFILE_SQL = (
    CATALOG_CTES
    + """SELECT CAST(year(release_date) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS movie_count,
  avg(runtime) AS avg_runtime, avg(vote_average) AS avg_rating,
  avg(CASE WHEN belongs_to_collection IS NOT NULL THEN 1.0 ELSE 0.0 END) AS franchise_share
FROM clean WHERE release_date IS NOT NULL GROUP BY 1 ORDER BY 1"""
)
