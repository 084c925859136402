"""Select captured pages: bot-challenge detection, retries, configured paths and pagination."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    contains,
    count_if,
    explode,
    isnotnull,
    lit,
    lower,
    min_by,
    posexplode,
    sequence,
    struct,
    when,
)

from jobtide.functions.links import build_index_url, is_index_url
from jobtide.operators.joins import lookup_join
from jobtide.runtime import ensure_parallelism
from jobtide.settings import BLOCK_MARKERS, CrawlSettings

PAGE_KEY = ("run_id", "url")
CAPTURE_KEY = (*PAGE_KEY, "attempt")
INDEX_PAGE_KEY = ("run_id", "category", "path_no", "page_no")


def flag_block_pages(
    captures: DataFrame, markers: Sequence[str] = BLOCK_MARKERS
) -> DataFrame:
    """Add `marker` (the first of `markers` found in the lowercased HTML) and `is_blocked`.

    The search includes markup, and a legitimate page that quotes a marker is a false positive.
    """
    matches = [when(contains("_lowered", lit(marker)), marker) for marker in markers]
    return (
        ensure_parallelism(captures)
        .withColumn("_lowered", lower("html"))
        .withColumn("marker", coalesce(*matches, lit(None).cast("string")))
        .withColumn("is_blocked", isnotnull("marker"))
        .drop("_lowered")
    )


def filter_usable_attempts(captures: DataFrame, settings: CrawlSettings) -> DataFrame:
    """Keep fetches that returned HTML within the attempt limit, and add `is_blocked`."""
    within_limit = col("attempt").between(0, settings.max_attempts - 1)
    usable = captures.filter(within_limit & isnotnull("html"))
    return flag_block_pages(usable, settings.block_markers).drop("marker")


def best_attempt(columns: Sequence[str]) -> Column:
    """Aggregate to `columns` of the first unblocked attempt, or of the last if all are blocked."""
    attempt = col("attempt")
    sort_key = struct(
        "is_blocked", when(col("is_blocked"), -attempt).otherwise(attempt)
    )
    return min_by(struct(*columns), sort_key)


def select_best_captures(attempts: DataFrame) -> DataFrame:
    """Deduplicate the output of `filter_usable_attempts` to the best attempt per run and URL.

    All columns are shuffled, so parse the pages or drop `html` first where possible.
    Partial aggregation removes duplicate captures before the shuffle.
    """
    value_columns = [name for name in attempts.columns if name not in PAGE_KEY]
    return (
        attempts.groupBy(*PAGE_KEY)
        .agg(best_attempt(value_columns).alias("best"))
        .select(*PAGE_KEY, "best.*")
    )


def build_index_urls(sources: DataFrame, settings: CrawlSettings) -> DataFrame:
    """Return the `url`, category and crawl position of every configured index page."""
    return (
        sources.select(
            "category", "crawl_order", posexplode("paths").alias("at", "path")
        )
        .filter(isnotnull("path"))
        .withColumn("page_no", explode(sequence(lit(1), lit(settings.max_pages))))
        .select(
            build_index_url("path", col("page_no"), settings.base_url).alias("url"),
            "category",
            "crawl_order",
            (col("at") + 1).alias("path_no"),
            "page_no",
        )
    )


def tag_index_pages(
    pages: DataFrame, sources: DataFrame, settings: CrawlSettings
) -> DataFrame:
    """Join selected pages to the configured index URLs, one row per matching source path."""
    index_urls = build_index_urls(sources, settings)
    return lookup_join(
        pages.filter(is_index_url("url")), index_urls, ["url"], spread_by=["run_id"]
    )


def flag_pages_before_first_empty(index_pages: DataFrame) -> DataFrame:
    """Add `listing_count` and `is_kept`, true until the path's first missing or empty page."""
    path_window = Window.partitionBy("run_id", "category", "path_no").orderBy("page_no")
    non_empty_count = count_if(col("listing_count") > 0).over(path_window)
    return index_pages.withColumn(
        "listing_count", array_size("cards").cast("long")
    ).withColumn("is_kept", non_empty_count == col("page_no"))
