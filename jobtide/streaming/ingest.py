"""Incrementally update listings from captured pages that may arrive out of order.

A detail page can arrive before or long after its card, and a better fetch attempt can supersede a
page whose cards were already loaded. Merges are irreversible, so the selected pages are stored as
parsed, and every listing a micro-batch may affect is recomputed from them. An index table maps each
listing to the pages that affect it, so only those pages are read.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    broadcast,
    col,
    collect_set,
    explode,
    flatten,
    isnull,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from jobtide.functions.links import extract_listing_id_from_url
from jobtide.operators.captures import PAGE_KEY, best_attempt, filter_usable_attempts
from jobtide.operators.extract import (
    CARD,
    CRAWL_ORDER,
    extract_crawled_listings,
    enrich_listings,
    parse_pages,
)
from jobtide.operators.joins import fits_broadcast, build_key_filter, salted_join
from jobtide.operators.merge import latest_values, overlay
from jobtide.runtime import cached, checkpoint_eagerly, run_concurrently
from jobtide.schemas import BOOLEAN, INT, LONG, TIMESTAMP_NTZ, TEXT, struct
from jobtide.settings import CrawlSettings, SettingError
from jobtide.sources.tables import KeyedTable
from jobtide.sources.warehouse import Warehouse
from jobtide.streaming.runner import start_stream

_PAGES_SCHEMA = struct(
    run_id=LONG,
    url=TEXT,
    attempt=INT,
    fetched_at=TIMESTAMP_NTZ,
    is_blocked=BOOLEAN,
    cards=ArrayType(CARD),
    date_text=TEXT,
    salary_raw=TEXT,
    description_raw=TEXT,
    affected_ids=ArrayType(TEXT),
)
_PAGES_BY_LISTING_SCHEMA = struct(id=TEXT, run_id=LONG, url=TEXT)


def stream_ingest_captures(
    warehouse: Warehouse,
    captures: DataFrame,
    sources: DataFrame,
    settings: CrawlSettings,
    initial_listings: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the listings table as `initial_listings` merged with all captures received so far.

    `initial_listings` must be identical across restarts, and this stream must be the only writer
    to the listings table. Only the first index page of each path is read.
    """
    if settings.max_pages != 1:
        raise SettingError("the capture stream reads one index page for each path")
    spark = warehouse.spark
    stream_dir = warehouse.path("streams/ingest_captures")
    pages_table = KeyedTable(spark, f"{stream_dir}/pages", _PAGES_SCHEMA, PAGE_KEY)
    index_table = KeyedTable(
        spark, f"{stream_dir}/by_listing", _PAGES_BY_LISTING_SCHEMA, ["id", *PAGE_KEY]
    )

    def process_micro_batch(micro_batch: DataFrame, _: int) -> None:
        with cached(micro_batch):
            best_pages = checkpoint_eagerly(
                _get_current_best_attempts(pages_table, micro_batch, settings)
            )
        index_entries = best_pages.select(
            explode("affected_ids").alias("id"), *PAGE_KEY
        )
        prev_pages_version = pages_table.version
        prev_index_version = index_table.version
        if not all(
            run_concurrently(
                spark,
                lambda: pages_table.upsert(best_pages),
                lambda: index_table.upsert(index_entries),
            )
        ):
            return
        with cached(index_entries.select("id").distinct()) as ids:
            # The pages just written are already available, so only look up those from earlier micro-batches.
            indexed_keys = (
                index_table.read(prev_index_version, matching=ids)
                .select(*PAGE_KEY)
                .distinct()
            )
            lookup_keys = checkpoint_eagerly(
                indexed_keys.join(best_pages, list(PAGE_KEY), "left_anti")
            )
            prev_pages = pages_table.read(prev_pages_version, matching=lookup_keys)
            # Exclude pages with a null run ID or URL, since they could never be looked up again.
            with cached(
                best_pages.dropna(subset=PAGE_KEY).unionByName(prev_pages)
            ) as relevant_pages:
                listings = _rebuild_listings(
                    ids, relevant_pages, sources, initial_listings, settings
                )
                warehouse.listings.upsert(listings, remove_if=isnull("title"))

    warehouse.listings.create(initial_listings)
    attempts = parse_pages(filter_usable_attempts(captures, settings), settings)
    return start_stream(
        warehouse, "ingest_captures", attempts, process_micro_batch, every
    )


def _get_current_best_attempts(
    pages_table: KeyedTable, incoming: DataFrame, settings: CrawlSettings
) -> DataFrame:
    """Return the best fetch attempt so far for each incoming page.

    `affected_ids` accumulates listing IDs across all attempts for a page, so a replayed micro-batch
    still covers the cards of an attempt it has already superseded.
    """
    url_listing_id = extract_listing_id_from_url(col("url"), settings.base_url)
    ids = array_compact(array_append("cards.id", url_listing_id))
    attempts = incoming.withColumn("affected_ids", ids)
    return (
        attempts.unionByName(
            pages_table.read(matching=incoming.select(*PAGE_KEY).distinct())
        )
        .groupBy(*PAGE_KEY)
        .agg(
            best_attempt(
                [name for name in incoming.columns if name not in PAGE_KEY]
            ).alias("best"),
            array_distinct(flatten(collect_set("affected_ids"))).alias("affected_ids"),
        )
        .select(*PAGE_KEY, "best.*", "affected_ids")
    )


def _rebuild_listings(
    ids: DataFrame,
    pages: DataFrame,
    sources: DataFrame,
    initial_listings: DataFrame,
    settings: CrawlSettings,
) -> DataFrame:
    """Recompute each ID's listing from the selected pages, with null fields if it no longer exists."""
    cards = extract_crawled_listings(pages, sources, settings)
    if fits_broadcast(ids):
        target_ids = broadcast(ids)
        cards = cards.join(target_ids, "id", "left_semi")
    else:
        target_ids = ids
        cards = salted_join(cards, ids, ["id"], CRAWL_ORDER, "left_semi")
    details = pages.withColumn(
        "id", extract_listing_id_from_url(col("url"), settings.base_url)
    )
    records = enrich_listings(cards, details.join(target_ids, "id", "left_semi"))
    latest = latest_values(
        records.withColumnRenamed("fetched_at", "scraped_at"), CRAWL_ORDER
    )
    if (pushdown_filter := build_key_filter(ids)) is not None:
        initial_listings = initial_listings.filter(pushdown_filter)
    base_listings = initial_listings.join(target_ids, "id", "left_semi")
    return overlay(base_listings, ids.join(latest, "id", "left"))
