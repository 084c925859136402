"""Monitoring queries for the crawl, the feed and the listings table."""

from pyspark.sql import DataFrame, SparkSession

from jobtide.operators import monitoring
from jobtide.queries.crawl import FLAGGED_CAPTURES_SQL
from jobtide.queries.dataset import WEEKLY_CRAWL, table
from jobtide.schemas import LISTING_FIELDS
from jobtide.settings import CrawlSettings


def crawl_health(
    spark: SparkSession, data_dir: str, settings: CrawlSettings = WEEKLY_CRAWL
) -> DataFrame:
    """Count blocked fetches, failed fetches and URLs recovered by retries for each run."""
    return monitoring.crawl_health(table(spark, data_dir, "captures"), settings)


CRAWL_HEALTH_SQL = f"""
WITH fetches AS (
    SELECT *, attempt IN (0, 1, 2) AND html IS NOT NULL AND NOT is_blocked AS is_clean
    FROM ({FLAGGED_CAPTURES_SQL})
)
SELECT run_id, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS fetches,
       count(*) FILTER (is_blocked) AS blocked, count(*) - count(html) AS failed,
       count(DISTINCT url) AS urls,
       count(DISTINCT url) FILTER (is_clean) - count(*) FILTER (is_clean AND attempt = 0)
           AS urls_recovered,
       count(DISTINCT url) - count(DISTINCT url) FILTER (is_clean) AS urls_lost
FROM fetches GROUP BY run_id
"""


def audit_crawl_pacing(
    spark: SparkSession, data_dir: str, settings: CrawlSettings = WEEKLY_CRAWL
) -> DataFrame:
    """Return every fetch with flags for rate limit and retry policy violations."""
    return monitoring.audit_crawl_pacing(table(spark, data_dir, "captures"), settings)


AUDIT_CRAWL_PACING_SQL = """
SELECT *, coalesce(gap_micros < 1500000, false) AS too_soon,
       coalesce(retry_gap_micros < 6000000, false) AS early_retry, attempt >= 3 AS extra_attempt
FROM (
    SELECT *,
           epoch_us(fetched_at) - lag(epoch_us(fetched_at))
               OVER (ORDER BY fetched_at, run_id, url, attempt) AS gap_micros,
           epoch_us(fetched_at) - lag(epoch_us(fetched_at))
               OVER (PARTITION BY run_id, url ORDER BY attempt) AS retry_gap_micros
    FROM (SELECT DISTINCT run_id, url, attempt, fetched_at FROM captures)
)
"""


def card_rejections(
    spark: SparkSession, data_dir: str, settings: CrawlSettings = WEEKLY_CRAWL
) -> DataFrame:
    """Summarize card rejection reasons per week and layout to detect dropped listings."""
    return monitoring.card_rejections(table(spark, data_dir, "captures"), settings)


def feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in the feed per field and week to detect page layout changes."""
    return monitoring.feed_completeness(table(spark, data_dir, "listing_batches"))


FEED_COMPLETENESS_SQL = f"""
SELECT date_trunc('week', flushed_at)::DATE AS week_start, column_name, count(*) AS records,
       count(*) - count(cell) AS null_count, count(*) FILTER (cell = '') AS empty_count
FROM (SELECT DISTINCT * FROM listing_batches)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (id, {", ".join(LISTING_FIELDS)}))
GROUP BY ALL
"""


def feed_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate listing ids in the feed."""
    return monitoring.feed_duplicate_ids(table(spark, data_dir, "listing_batches"))


FEED_DUPLICATE_IDS_SQL = """
SELECT id, count(*) AS n_records, count(DISTINCT (batch_id, seq)) AS n_distinct,
       count(DISTINCT batch_id) AS n_batches
FROM listing_batches WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""


def data_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when the listings were last updated, overall and per board category."""
    return monitoring.data_freshness(table(spark, data_dir, "raw_listings"))


DATA_FRESHNESS_SQL = """
SELECT category, count(*) AS listing_count, max(scraped_at) AS last_updated,
       max(date_posted) AS newest_posted, max(max(scraped_at)) OVER () AS table_last_updated,
       (table_last_updated::DATE - last_updated::DATE)::INT AS days_behind
FROM raw_listings GROUP BY category
"""
