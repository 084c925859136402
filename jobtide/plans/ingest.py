"""Ingest captured pages into the listings table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, array_size, zeroifnull

from jobtide.operators.captures import (
    PAGE_KEY,
    build_index_urls,
    select_best_captures,
    filter_usable_attempts,
)
from jobtide.operators.extract import (
    CRAWL_ORDER,
    extract_crawled_listings,
    enrich_listings,
    extract_details,
    parse_cards,
)
from jobtide.operators.joins import bloom_prefilter
from jobtide.plans.load import merge_records
from jobtide.runtime import checkpoint_eagerly, run_concurrently
from jobtide.settings import CrawlSettings
from jobtide.sources.warehouse import Warehouse


@dataclass(frozen=True)
class IngestReport:
    """Summary of an ingestion run. `loaded` counts a listing once per card it appears on."""

    loaded: dict[str, int]
    categories_without_paths: list[str]
    listings_written: int


def ingest_captures(
    warehouse: Warehouse,
    captures: DataFrame,
    sources: DataFrame,
    settings: CrawlSettings,
) -> IngestReport:
    """Extract cards from all runs, enrich them from detail pages and merge them into the listings.

    Only configured index pages and the detail pages their cards link to are parsed.
    """
    index_pages = bloom_prefilter(
        captures, build_index_urls(sources, settings).select("url")
    )
    parsed_pages = parse_cards(filter_usable_attempts(index_pages, settings), settings)
    pages = select_best_captures(parsed_pages.drop("legacy", "modern"))
    cards = checkpoint_eagerly(extract_crawled_listings(pages, sources, settings))

    detail_pages = filter_usable_attempts(
        bloom_prefilter(captures, cards.select(*PAGE_KEY)), settings
    )
    details = select_best_captures(extract_details(detail_pages))
    records = enrich_listings(cards, details).withColumnRenamed(
        "fetched_at", "scraped_at"
    )
    counts = sources.join(cards.groupBy("category").count(), "category", "left").select(
        "category", zeroifnull("count"), array_size(array_compact("paths"))
    )
    written_count, category_stats = run_concurrently(
        warehouse.spark,
        lambda: merge_records(warehouse.listings, records, CRAWL_ORDER),
        counts.collect,
    )
    return IngestReport(
        loaded={
            category: count
            for category, count, n_paths in sorted(category_stats)
            if n_paths
        },
        categories_without_paths=sorted(
            category for category, _, n_paths in category_stats if not n_paths
        ),
        listings_written=written_count,
    )
