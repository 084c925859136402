"""Queries that turn captured pages into stored listings, as single steps and end-to-end jobs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jobtide.functions.dates import resolve_relative_date
from jobtide.functions.links import is_index_url
from jobtide.operators import captures, extract, monitoring, upkeep
from jobtide.operators.captures import CAPTURE_KEY, INDEX_PAGE_KEY
from jobtide.plans import ingest
from jobtide.plans import upkeep as upkeep_jobs
from jobtide.queries.dataset import (
    DEEP_CRAWL,
    WEEKLY_CRAWL,
    create_empty_warehouse,
    create_seeded_warehouse,
    table,
)
from jobtide.runtime import checkpoint_eagerly, ensure_parallelism
from jobtide.settings import BLOCK_MARKERS, CrawlSettings
from jobtide.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_CARD_COLUMNS = ("card_no", "id", "title", "company", "location_restriction")

FLAGGED_CAPTURES_SQL = f"""
SELECT DISTINCT *, marker IS NOT NULL AS is_blocked
FROM (SELECT *, [m FOR m IN {list(BLOCK_MARKERS)} IF contains(lower(html), m)][1] AS marker
      FROM captures)
"""


def flag_block_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each distinct capture looks like a bot challenge instead of real content."""
    flagged = captures.flag_block_pages(table(spark, data_dir, "captures"))
    return flagged.select(*CAPTURE_KEY, "is_blocked", "marker").distinct()


FLAG_BLOCK_PAGES_SQL = f"""
SELECT run_id, url, attempt, is_blocked, marker FROM ({FLAGGED_CAPTURES_SQL})
"""


def pick_captures(
    spark: SparkSession, data_dir: str, settings: CrawlSettings = WEEKLY_CRAWL
) -> DataFrame:
    """Select the best capture among the attempts for each run and URL."""
    best_captures = captures.select_best_captures(
        _load_usable_attempts(spark, data_dir, settings)
    )
    return best_captures.select(*CAPTURE_KEY, "fetched_at", "is_blocked", "html")


PICK_CAPTURES_SQL = f"""
SELECT run_id, url, attempt, fetched_at, is_blocked, html
FROM ({FLAGGED_CAPTURES_SQL})
WHERE attempt IN (0, 1, 2) AND html IS NOT NULL
WINDOW page AS (PARTITION BY run_id, url)
QUALIFY attempt = coalesce(min(attempt) FILTER (NOT is_blocked) OVER page, max(attempt) OVER page)
"""


def tag_index_pages(
    spark: SparkSession, data_dir: str, settings: CrawlSettings = DEEP_CRAWL
) -> DataFrame:
    """Tag the best captures of configured index pages with their category and crawl position."""
    best_captures = captures.select_best_captures(
        _load_usable_attempts(spark, data_dir, settings).drop("html")
    )
    pages = captures.tag_index_pages(
        best_captures, table(spark, data_dir, "crawl_sources"), settings
    )
    return pages.select(*INDEX_PAGE_KEY, "crawl_order", "url", "fetched_at")


TAG_INDEX_PAGES_SQL = f"""
WITH paths AS (
    SELECT category, crawl_order, unnest(paths) AS path, generate_subscripts(paths, 1) AS path_no
    FROM crawl_sources
),
addresses AS (SELECT *, unnest([1, 2, 3, 4, 5]) AS page_no FROM paths)
SELECT run_id, category, path_no::INT AS path_no, page_no, crawl_order, url, fetched_at
FROM addresses
JOIN ({PICK_CAPTURES_SQL}) ON url = '{DEEP_CRAWL.base_url}' || path || '?page=' || page_no
"""


def extract_legacy_cards(
    spark: SparkSession, data_dir: str, settings: CrawlSettings = WEEKLY_CRAWL
) -> DataFrame:
    """Extract legacy-layout listings from each distinct index page capture."""
    return _extract_cards_by_layout(spark, data_dir, "legacy", settings).select(
        "run_id", "page_url", "attempt", *_CARD_COLUMNS, "date_text", "url"
    )


def extract_modern_cards(
    spark: SparkSession, data_dir: str, settings: CrawlSettings = WEEKLY_CRAWL
) -> DataFrame:
    """Extract recent, unlocked modern-layout listings from each distinct index page capture."""
    date_posted = resolve_relative_date(col("fetched_at"), col("age_days")).alias(
        "date_posted"
    )
    return _extract_cards_by_layout(spark, data_dir, "modern", settings).select(
        "run_id",
        "page_url",
        "attempt",
        *_CARD_COLUMNS,
        "salary_raw",
        "age_days",
        date_posted,
        "url",
    )


def extract_listings(
    spark: SparkSession, data_dir: str, settings: CrawlSettings = DEEP_CRAWL
) -> DataFrame:
    """Extract listings from each configured index page using its detected layout."""
    return extract.extract_listings(
        _load_index_pages(spark, data_dir, settings)
    ).select(
        *INDEX_PAGE_KEY,
        *("card_no", "layout", "id", "title", "company", "url", "location_restriction"),
        *("date_text", "salary_raw"),
    )


def extract_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the date, salary line and description from each distinct detail page capture."""
    pages = (
        table(spark, data_dir, "captures")
        .filter(~is_index_url("url"))
        .drop("fetched_at")
    )
    return extract.extract_details(ensure_parallelism(pages)).distinct()


def enrich_listings(
    spark: SparkSession, data_dir: str, settings: CrawlSettings = DEEP_CRAWL
) -> DataFrame:
    """Enrich each card from its detail page to produce the loader's input records."""
    attempts = extract.parse_pages(
        _load_usable_attempts(spark, data_dir, settings), settings
    )
    pages = checkpoint_eagerly(captures.select_best_captures(attempts))
    index_pages = captures.tag_index_pages(
        pages, table(spark, data_dir, "crawl_sources"), settings
    )
    return extract.enrich_listings(extract.extract_listings(index_pages), pages).select(
        *INDEX_PAGE_KEY,
        *(
            "card_no",
            "id",
            "title",
            "company",
            "date_posted",
            "url",
            "location_restriction",
        ),
        *("salary_raw", "description_raw", "fetched_at"),
    )


def stop_at_empty_page(
    spark: SparkSession, data_dir: str, settings: CrawlSettings = DEEP_CRAWL
) -> DataFrame:
    """Flag the pages of each path that precede its first missing or empty page."""
    pages = captures.flag_pages_before_first_empty(
        _load_index_pages(spark, data_dir, settings)
    )
    return pages.select(*INDEX_PAGE_KEY, "listing_count", "is_kept")


def load_counts(
    spark: SparkSession, data_dir: str, settings: CrawlSettings = WEEKLY_CRAWL
) -> DataFrame:
    """Count the listings passed to the loader per run and category."""
    return monitoring.load_counts(_load_index_pages(spark, data_dir, settings))


def detail_fetch_list(
    spark: SparkSession, data_dir: str, settings: CrawlSettings = DEEP_CRAWL
) -> DataFrame:
    """Return the detail page URLs to fetch for cards whose listing is not stored yet."""
    cards = extract_listings(spark, data_dir, settings)
    return upkeep.get_detail_urls_to_fetch(
        cards, table(spark, data_dir, "raw_listings")
    )


def ingest_captures(
    spark: SparkSession, data_dir: str, settings: CrawlSettings = WEEKLY_CRAWL
) -> DataFrame:
    """Ingest the first index page of each path in each run and return the merged listings table."""
    return _ingest(create_seeded_warehouse(spark, data_dir), data_dir, settings)


def ingest_deep_crawl(
    spark: SparkSession, data_dir: str, settings: CrawlSettings = DEEP_CRAWL
) -> DataFrame:
    """Run an initial load into an empty table, following each path up to its first empty page."""
    return _ingest(create_empty_warehouse(spark), data_dir, settings)


def backfill_details(
    spark: SparkSession, data_dir: str, settings: CrawlSettings = WEEKLY_CRAWL
) -> DataFrame:
    """Backfill missing fields from the latest detail page captures and return the listings table."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    report = upkeep_jobs.backfill_details(
        warehouse, table(spark, data_dir, "captures"), settings
    )
    log.info("%s", report)
    return warehouse.listings.read()


def _load_usable_attempts(
    spark: SparkSession, data_dir: str, settings: CrawlSettings
) -> DataFrame:
    return captures.filter_usable_attempts(table(spark, data_dir, "captures"), settings)


def _load_index_pages(
    spark: SparkSession, data_dir: str, settings: CrawlSettings
) -> DataFrame:
    attempts = _load_usable_attempts(spark, data_dir, settings).filter(
        is_index_url("url")
    )
    pages = captures.select_best_captures(
        extract.parse_cards(attempts, settings).drop("legacy", "modern")
    )
    return captures.tag_index_pages(
        pages, table(spark, data_dir, "crawl_sources"), settings
    )


def _extract_cards_by_layout(
    spark: SparkSession, data_dir: str, layout: str, settings: CrawlSettings
) -> DataFrame:
    pages = ensure_parallelism(
        table(spark, data_dir, "captures").filter(is_index_url("url"))
    )
    page_columns = ["run_id", col("url").alias("page_url"), "attempt", "fetched_at"]
    return extract.explode_kept_cards(
        extract.parse_cards(pages, settings), layout, page_columns
    ).distinct()


def _ingest(warehouse: Warehouse, data_dir: str, settings: CrawlSettings) -> DataFrame:
    pages, sources = (
        table(warehouse.spark, data_dir, name) for name in ("captures", "crawl_sources")
    )
    report = ingest.ingest_captures(warehouse, pages, sources, settings)
    log.info("%s", report)
    return warehouse.listings.read()
