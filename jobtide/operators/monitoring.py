"""Health and data quality metrics for the crawl and the feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    struct,
    transform,
    when,
    zeroifnull,
)

from jobtide.functions.dates import week_start
from jobtide.functions.links import is_index_url
from jobtide.operators.batches import RECORD_KEY
from jobtide.operators.captures import (
    CAPTURE_KEY,
    PAGE_KEY,
    flag_block_pages,
    select_best_captures,
    filter_usable_attempts,
)
from jobtide.operators.extract import parse_cards
from jobtide.operators.ordering import with_previous
from jobtide.schemas import LISTING_FIELDS
from jobtide.settings import CrawlSettings


def classify_fetches(captures: DataFrame, settings: CrawlSettings) -> DataFrame:
    """Return each capture's key and fetch time with `is_blocked` and `is_failed` flags."""
    return flag_block_pages(captures, settings.block_markers).select(
        *CAPTURE_KEY, "fetched_at", "is_blocked", isnull("html").alias("is_failed")
    )


def fetch_counts() -> list[Column]:
    """Return aggregates that count total, blocked and failed fetches from `classify_fetches`."""
    return [
        count("*").alias("fetches"),
        count_if("is_blocked").alias("blocked"),
        count_if("is_failed").alias("failed"),
    ]


def audit_crawl_pacing(
    captures: DataFrame,
    settings: CrawlSettings,
    min_gap_seconds: float = 1.5,
    min_retry_seconds: float = 6.0,
) -> DataFrame:
    """Compute each fetch's gap since the previous fetch and attempt, and flag pacing violations.

    All runs hit the same site, so they are audited together. Timestamps are timezone-naive and are
    never converted.
    """

    def micros_since(fetch_column: str) -> Column:
        # `timestamp_diff` would interpret the timestamps in the session time zone.
        elapsed = col("fetched_at") - col(f"{fetch_column}.fetched_at")
        return call_function("div", elapsed, expr("INTERVAL 1 MICROSECOND"))

    def is_below(gap_column: str, seconds: float) -> Column:
        return coalesce(col(gap_column) < round(seconds * 1_000_000), lit(False))

    is_same_page = struct("tried.run_id", "tried.url") == struct(*PAGE_KEY)
    return (
        captures.groupBy(*CAPTURE_KEY)
        .agg(F.min("fetched_at").alias("fetched_at"))
        .transform(with_previous, [*CAPTURE_KEY, "fetched_at"], "tried")
        .withColumn("tried", when(is_same_page, micros_since("tried")))
        .transform(with_previous, ["fetched_at", *CAPTURE_KEY], "previous")
        .withColumns(
            {"gap_micros": micros_since("previous"), "retry_gap_micros": col("tried")}
        )
        .drop("tried", "previous")
        .withColumn("too_soon", is_below("gap_micros", min_gap_seconds))
        .withColumn("early_retry", is_below("retry_gap_micros", min_retry_seconds))
        .withColumn("extra_attempt", col("attempt") >= settings.max_attempts)
    )


def crawl_health(captures: DataFrame, settings: CrawlSettings) -> DataFrame:
    """Summarise each run: blocked and failed fetches, URLs recovered by a retry, and URLs lost."""
    attempt = col("attempt")
    is_successful = (
        attempt.between(0, settings.max_attempts - 1)
        & ~col("is_blocked")
        & ~col("is_failed")
    )
    url_stats = (
        classify_fetches(captures, settings)
        .distinct()
        .groupBy(*PAGE_KEY)
        .agg(
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
            F.min(when(is_successful, attempt)).alias("first_clean"),
            *fetch_counts(),
        )
    )
    return url_stats.groupBy("run_id").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *(F.sum(name).alias(name) for name in ("fetches", "blocked", "failed")),
        count("*").alias("urls"),
        count_if(col("first_clean") > 0).alias("urls_recovered"),
        count_if(isnull("first_clean")).alias("urls_lost"),
    )


def card_rejections(captures: DataFrame, settings: CrawlSettings) -> DataFrame:
    """Count cards on selected index pages per week, layout and outcome.

    If a page has any legacy card, its modern cards count as `shadowed` regardless of their outcome.
    """
    has_legacy = array_size("legacy") > 0
    modern_outcomes = transform(
        "modern.outcome", lambda x: when(has_legacy, "shadowed").otherwise(x)
    )
    attempts = parse_cards(
        filter_usable_attempts(captures.filter(is_index_url("url")), settings), settings
    )
    pages = select_best_captures(
        attempts.withColumns(
            {"legacy": col("legacy.outcome"), "modern": modern_outcomes}
        ).drop("cards")
    )
    return (
        pages.unpivot("fetched_at", ["legacy", "modern"], "layout", "outcomes")
        .withColumn("outcome", explode("outcomes"))
        .groupBy(week_start("fetched_at").alias("week_start"), "layout", "outcome")
        .agg(count("*").alias("cards"))
    )


def load_counts(index_pages: DataFrame) -> DataFrame:
    """Count index pages, listings and distinct listing ids per run and category."""
    exploded_ids = posexplode_outer("cards.id").alias("at", "id")
    cards = index_pages.select("run_id", "category", exploded_ids)
    return cards.groupBy("run_id", "category").agg(
        count_if(zeroifnull("at") == 0).alias("pages"),
        count("id").alias("loaded"),
        count_distinct("id").alias("distinct_ids"),
    )


def feed_completeness(batches: DataFrame) -> DataFrame:
    """Count null and empty values per week and field across distinct records."""
    fields = ("id", *LISTING_FIELDS)
    # Reduce each field to a flag (null, empty or populated) to avoid shuffling its text.
    flags = batches.select(
        *RECORD_KEY,
        week_start("flushed_at").alias("week_start"),
        *((col(name) == "").alias(name) for name in fields),
    ).distinct()

    def count_missing(name: str) -> Column:
        return struct(
            count_if(isnull(name)).alias("null_count"),
            count_if(name).alias("empty_count"),
        ).alias(name)

    return (
        flags.groupBy("week_start")
        .agg(count("*").alias("records"), *map(count_missing, fields))
        .unpivot(["week_start", "records"], list(fields), "column_name", "gaps")
        .select("week_start", "column_name", "records", "gaps.*")
    )


def feed_duplicate_ids(batches: DataFrame) -> DataFrame:
    """Return duplicate ids with their counts of rows, distinct records and batches."""
    return (
        batches.filter(isnotnull("id"))
        .groupBy("id", "batch_id")
        .agg(count("*").alias("n_records"), count_distinct("seq").alias("n_distinct"))
        .groupBy("id")
        .agg(
            F.sum("n_records").alias("n_records"),
            F.sum("n_distinct").alias("n_distinct"),
            count("*").alias("n_batches"),
        )
        .filter(col("n_records") > 1)
    )


def data_freshness(listings: DataFrame) -> DataFrame:
    """Return each category's last update and its lag in days behind the table's latest update."""
    return (
        listings.groupBy("category")
        .agg(
            count("*").alias("listing_count"),
            F.max("scraped_at").alias("last_updated"),
            F.max("date_posted").alias("newest_posted"),
        )
        .withColumn("table_last_updated", listings.agg(F.max("scraped_at")).scalar())
        .withColumn("days_behind", datediff("table_last_updated", "last_updated"))
    )
