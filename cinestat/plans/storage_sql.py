"""Reference SQL (DuckDB) for the storage and export queries."""

from cinestat.plans.catalog_sql import CATALOG_CTES

RAW_PARQUET_ROUNDTRIP_SQL = "SELECT * FROM film_records"
CLEAN_PARQUET_ROUNDTRIP_SQL = CATALOG_CTES + "SELECT * FROM clean"

_FLAT = """SELECT * REPLACE (coalesce(array_to_string(list_filter("cast", lambda x: x IS NOT NULL), ', '), '') AS "cast")
FROM clean"""

FLATTEN_ARRAYS_SQL = CATALOG_CTES + _FLAT
CSV_PREVIEW_SQL = CATALOG_CTES + _FLAT + " ORDER BY id LIMIT 100"
