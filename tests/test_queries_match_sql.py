"""Every query that has SQL beside it returns the columns, types and rows of that SQL."""

import importlib
import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import jobtide.queries
from jobtide.queries import crawl, feed, market, monitoring, reports, stacks
from tests.compare import assert_matches_sql

QUERY_MODULES = [
    importlib.import_module(f"jobtide.queries.{module.name}")
    for module in pkgutil.iter_modules(jobtide.queries.__path__)
]
SQL_BY_QUERY = {
    query: getattr(module, f"{name.upper()}_SQL")
    for module in QUERY_MODULES
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if hasattr(module, f"{name.upper()}_SQL")
}
# The queries that take another path when nothing can be broadcast or a group spans partitions.
SIZE_DEPENDENT_QUERIES = [
    crawl.tag_index_pages,
    feed.load_listing_batches,
    feed.upsert_listings,
    feed.batch_audit,
    feed.listing_changes,
    feed.refresh_trends_incrementally,
    reports.ranked_pairs,
    reports.skill_options,
    reports.cooccurrence_matrix,
    market.skill_pair_salary,
    market.salary_by_facets,
    market.employer_skill_benchmark,
    stacks.companion_skills,
    stacks.frequent_skill_stacks,
    stacks.repost_groups,
    stacks.opening_demand,
    stacks.skill_clusters,
    monitoring.audit_crawl_pacing,
    feed.import_listings,
]


def assert_queries_match_sql(spark, data_dir, queries, subtests):
    """Run the queries side by side, since each alone leaves most cores idle, and report on each."""

    def compare(query):
        assert_matches_sql(query(spark, data_dir), data_dir, SQL_BY_QUERY[query])

    with ThreadPoolExecutor(max_workers=6) as pool:
        outcomes = {query: pool.submit(compare, query) for query in queries}
    for query, outcome in outcomes.items():
        with subtests.test(query.__name__):
            outcome.result()


def test_queries_match_their_sql(spark, data_dir, subtests):
    assert_queries_match_sql(spark, data_dir, SQL_BY_QUERY, subtests)


def test_queries_match_their_sql_on_the_path_for_large_data(
    spark, odd_data, as_if_large, subtests
):
    assert_queries_match_sql(spark, odd_data, SIZE_DEPENDENT_QUERIES, subtests)
