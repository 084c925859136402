"""Maintenance operators for stored listings: backfills, fetch queues and retention."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    desc_nulls_first,
    explode,
    isnotnull,
    isnull,
    max_by,
    struct,
    to_date,
)

from jobtide.functions.dates import parse_iso_date
from jobtide.functions.salary import salary_line
from jobtide.functions.text import null_if_empty
from jobtide.operators.captures import filter_usable_attempts
from jobtide.operators.extract import extract_details
from jobtide.operators.joins import salted_join
from jobtide.operators.ordering import top_rows
from jobtide.runtime import ensure_parallelism
from jobtide.schemas import LISTINGS
from jobtide.settings import CrawlSettings


def filter_incomplete_listings(listings: DataFrame) -> DataFrame:
    """Keep listings that have a URL but are missing a date, salary or description."""
    is_incomplete = (
        isnull("date_posted") | isnull("salary_raw") | isnull("description_raw")
    )
    return listings.filter(isnotnull("url") & is_incomplete)


def build_backfill_queue(listings: DataFrame, limit: int = 100) -> DataFrame:
    """Return the most recently scraped incomplete listings, with flags for their missing fields."""
    queue = filter_incomplete_listings(listings).select(
        "id",
        "url",
        "scraped_at",
        isnull("date_posted").alias("lacks_date"),
        isnull("salary_raw").alias("lacks_salary"),
        isnull("description_raw").alias("lacks_description"),
    )
    return top_rows(queue, [desc_nulls_first("scraped_at"), "id"], limit)


def get_latest_details(captures: DataFrame, settings: CrawlSettings) -> DataFrame:
    """Return the latest detail fields for each `url` as a `page` struct.

    The fields come from the first unblocked attempt of the latest run that has one.
    """
    details = extract_details(
        filter_usable_attempts(captures, settings).filter(~col("is_blocked"))
    )
    fields = struct("fetched_at", "date_text", "salary_raw", "description_raw")
    return details.groupBy("url").agg(
        max_by(fields, struct("run_id", -col("attempt"))).alias("page")
    )


def repair_listings(incomplete: DataFrame, details: DataFrame) -> DataFrame:
    """Fill missing fields from `get_latest_details` output, returning only matched listings."""

    def fill_missing(column: str) -> Column:
        return coalesce(null_if_empty(column), f"page.{column}", column)

    return (
        salted_join(incomplete, details, ["url"], spread_by=["id"])
        .withColumns(
            {
                "date_posted": coalesce(
                    "date_posted", parse_iso_date("page.date_text")
                ),
                "salary_raw": fill_missing("salary_raw"),
                "description_raw": fill_missing("description_raw"),
                "scraped_at": col("page.fetched_at"),
            }
        )
        .select(*LISTINGS.names)
    )


def recover_salary_lines(listings: DataFrame) -> DataFrame:
    """Extract the salary line from the description of each listing without salary text."""
    # Explode drops listings with no match; a filter would evaluate the search twice.
    line = explode(array_compact(array(salary_line("description_raw"))))
    without_salary = listings.filter(isnull("salary_raw") | (col("salary_raw") == ""))
    return ensure_parallelism(without_salary).select("id", line.alias("salary_line"))


def get_detail_urls_to_fetch(cards: DataFrame, stored_listings: DataFrame) -> DataFrame:
    """Return the distinct URLs of cards whose listing is not stored yet."""
    urls = cards.groupBy("url", "id").agg(
        count("*").alias("cards"), F.min("run_id").alias("first_run_id")
    )
    return urls.join(stored_listings.select("id"), "id", "left_anti").select(
        *urls.columns
    )


def last_seen() -> Column:
    """Return the date a listing was last scraped, falling back to its posting date."""
    return coalesce(to_date("scraped_at"), "date_posted")
