"""Reference SQL (DuckDB) for the fetch-list and audit queries."""

from cinestat.plans.catalog_sql import CATALOG_CTES

REQUESTED_RECORDS_SQL = """SELECT id, fetched_at, title, status FROM film_records
WHERE id IN (SELECT film_id FROM film_requests WHERE film_id IS NOT NULL)"""

REQUEST_COVERAGE_SQL = """SELECT film_id, film_id IN (SELECT id FROM film_records WHERE id IS NOT NULL) AS found
FROM (SELECT DISTINCT film_id FROM film_requests WHERE film_id IS NOT NULL)"""

REQUESTED_CATALOG_REFRESH_SQL = (
    CATALOG_CTES + "SELECT * FROM clean WHERE id IN (SELECT film_id FROM film_requests WHERE film_id IS NOT NULL)"
)

REJECTED_RECORDS_SQL = """WITH ranked AS (
  SELECT id, fetched_at, title, status,
    max(fetched_at) OVER (PARTITION BY id) AS newest,
    row_number() OVER (PARTITION BY id, fetched_at) AS copy
  FROM film_records
)
SELECT id, fetched_at,
  CASE
    WHEN id IS NULL THEN 'no_id'
    WHEN fetched_at < newest THEN 'superseded'
    WHEN copy > 1 THEN 'repeat'
    WHEN title IS NULL THEN 'no_title'
    WHEN status IS DISTINCT FROM 'Released' THEN 'not_released'
  END AS reason
FROM ranked
WHERE id IS NULL OR fetched_at < newest OR copy > 1 OR title IS NULL OR status IS DISTINCT FROM 'Released'"""

REQUEST_LIST_COVERAGE_SQL = (
    CATALOG_CTES
    + """SELECT list_name, CAST(count(*) AS BIGINT) AS requested_ids,
  CAST(count(*) FILTER (WHERE film_id IN (SELECT id FROM film_records WHERE id IS NOT NULL)) AS BIGINT) AS found_ids,
  CAST(count(*) FILTER (WHERE film_id IN (SELECT id FROM clean)) AS BIGINT) AS catalog_ids
FROM (SELECT DISTINCT list_name, film_id FROM film_requests WHERE film_id IS NOT NULL)
GROUP BY list_name ORDER BY list_name"""
)

FEED_ARRIVAL_LAG_SQL = """SELECT CAST(received_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS deliveries,
  quantile_disc(lag_hours, 0.5) AS median_lag_hours, max(lag_hours) AS max_lag_hours
FROM (SELECT received_at, (epoch_us(received_at) - epoch_us(fetched_at)) / 3600000000.0 AS lag_hours FROM film_feed)
GROUP BY 1 ORDER BY 1"""
