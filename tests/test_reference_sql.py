"""Every query that has reference SQL returns what the SQL returns."""

import pytest
from compare import diff, duck_connection, duck_rows, spark_rows

from cinestat.plans import catalog, catalog_sql, feed, feed_sql, storage, storage_sql

# Queries whose order is part of the result.
ORDERED = {
    "kpi_sample",
    "rank_bottom_profit",
    "top_revenue",
    "top_budget",
    "top_profit",
    "top_roi",
    "top_rated",
    "top_popular",
    "search_actor_genres",
    "search_actor_director",
    "franchise_performance",
    "director_performance",
    "top_franchises",
    "top_directors",
    "franchise_chart",
    "roi_by_genre",
    "yearly_revenue",
    "genre_performance",
    "request_list_coverage",
    "feed_arrival_lag",
    "shared_collection_names",
    "language_performance",
    "yearly_release_profile",
}


def _pairs():
    seen = set()
    for module, sql_module in ((catalog, catalog_sql), (storage, storage_sql), (feed, feed_sql)):
        for const, sql in sorted(vars(sql_module).items()):
            if not const.endswith("_SQL") or const.startswith("_"):
                continue
            name = const[: -len("_SQL")].lower()
            if name in seen or not hasattr(module, name):
                continue
            seen.add(name)
            yield name, getattr(module, name), sql


PAIRS = list(_pairs())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_query_matches_reference_sql(spark, data_root, folder, name, query, sql):
    data_dir = f"{data_root}/{folder}"
    con = duck_connection(data_dir)
    problem = diff(spark_rows(query(spark, data_dir)), duck_rows(con, sql), ordered=name in ORDERED)
    assert problem is None, problem
