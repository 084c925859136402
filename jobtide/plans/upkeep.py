"""Maintenance jobs that backfill incomplete listings and archive expired ones."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from jobtide.operators.joins import bloom_prefilter
from jobtide.operators.upkeep import (
    filter_incomplete_listings,
    last_seen,
    get_latest_details,
    repair_listings,
)
from jobtide.settings import CrawlSettings, SettingError
from jobtide.sources.warehouse import Warehouse, require_table


@dataclass(frozen=True)
class BackfillReport:
    """Counts of incomplete listings and of those updated from a matching detail page."""

    incomplete: int
    updated: int


def backfill_details(
    warehouse: Warehouse, captures: DataFrame, settings: CrawlSettings
) -> BackfillReport:
    """Backfill missing listing fields from the latest unblocked captures in a single upsert."""
    incomplete = filter_incomplete_listings(require_table(warehouse.listings).read())
    candidate_captures = bloom_prefilter(captures, incomplete.select("url"))
    repaired = repair_listings(
        incomplete, get_latest_details(candidate_captures, settings)
    )
    return BackfillReport(incomplete.count(), warehouse.listings.upsert(repaired))


def apply_retention(
    warehouse: Warehouse, today: date, retention_days: int = 365
) -> int:
    """Archive listings last seen more than `retention_days` ago and return the number archived.

    The archive is written first and is keyed by id, so rerunning after a failure between the two
    writes neither loses nor duplicates listings. Listings with no date at all are retained.
    """
    if retention_days < 0:
        raise SettingError("the retention period cannot be negative")
    listings = require_table(warehouse.listings).read()
    is_expired = coalesce(
        last_seen() < today - timedelta(days=retention_days), lit(False)
    )
    archived_count = warehouse.archive.upsert(listings.filter(is_expired))
    if archived_count:
        warehouse.listings.replace(listings.filter(~is_expired))
    return archived_count
