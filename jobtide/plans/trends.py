"""Incrementally refresh the weekly trends without rescanning every description.

The mart's label records the listings and dictionary versions it was built from. For listings
changed since then, a refresh subtracts their old counts and adds their new ones. This works
regardless of which job changed them, and a refresh is safe to interrupt or rerun.
"""

import re
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from jobtide.operators.marts import stage_listings, weekly_trends
from jobtide.operators.matching import build_skill_matcher, tag_listings
from jobtide.runtime import cached
from jobtide.sources.warehouse import Warehouse, require_table

_TREND_KEY = ("week_start", "skill", "skill_category")


class SourceVersions(NamedTuple):
    """The versions of the stored listings and dictionary that a mart is built from.

    Pinning reads to these versions keeps the label accurate even if a load commits mid-build.
    """

    listings: int
    dictionary: int

    @classmethod
    def current(cls, warehouse: Warehouse) -> Self:
        """Return the latest version of each source table."""
        return cls(
            require_table(warehouse.listings).version,
            require_table(warehouse.dictionary).version,
        )

    @classmethod
    def from_label(cls, label: str) -> Self | None:
        """Parse the versions from a mart label, or return None if the format does not match."""
        match = re.fullmatch(r"listings(\d+)\.dictionary(\d+)", label)
        return cls(*map(int, match.groups())) if match else None

    @property
    def label(self) -> str:
        """The label for a mart built from these versions."""
        return f"listings{self.listings}.dictionary{self.dictionary}"


class OverwrittenListings(NamedTuple):
    """The old listing rows that a load overwrote between table versions `since` and `until`."""

    since: int
    until: int
    rows: DataFrame


def refresh_trends(
    warehouse: Warehouse, overwritten: OverwrittenListings | None = None
) -> None:
    """Update the stored weekly trends to match a full rebuild, incrementally where possible.

    If `overwritten` covers the only load since the last refresh, its rows are reused, not reread.
    """
    listings = warehouse.listings
    trends = warehouse.trends
    previous = SourceVersions.from_label(trends.label)
    current = SourceVersions.current(warehouse)
    if previous == current:
        return
    matcher = build_skill_matcher(warehouse.dictionary.read(current.dictionary))

    def compute_trends(df: DataFrame) -> DataFrame:
        return weekly_trends(tag_listings(stage_listings(df), matcher))

    same_dictionary = previous is not None and previous.dictionary == current.dictionary
    changed_keys = (
        listings.changed_keys(previous.listings, current.listings)
        if same_dictionary
        else None
    )
    if changed_keys is None:
        trends.replace(compute_trends(listings.read(current.listings)), current.label)
        return

    with cached(changed_keys):
        if overwritten and (overwritten.since, overwritten.until) == (
            previous.listings,
            current.listings,
        ):
            old_rows = overwritten.rows
        else:
            old_rows = listings.read(previous.listings, matching=changed_keys)
        aligned_counts = _align_trend_counts(
            stored=trends.read(),
            before=compute_trends(old_rows),
            after=compute_trends(
                listings.changed_rows(previous.listings, current.listings)
            ),
        )
        updates = aligned_counts.filter(col("before") != col("after")).withColumn(
            "listing_count", col("stored") - col("before") + col("after")
        )
        trends.upsert(updates, remove_if=col("listing_count") == 0, label=current.label)


def diff_trends(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the counts that differ between two weekly trend snapshots. Missing keys count as 0."""
    return _align_trend_counts(old_count=old, new_count=new).filter(
        col("old_count") != col("new_count")
    )


def _align_trend_counts(**snapshots: DataFrame) -> DataFrame:
    """Return one row per trend key, with a count column for each snapshot.

    Uses a union and aggregation because an equi-join would not match null keys.
    """
    combined, *others = (
        df.withColumnRenamed("listing_count", name) for name, df in snapshots.items()
    )
    for other in others:
        combined = combined.unionByName(other, allowMissingColumns=True)
    return combined.groupBy(*_TREND_KEY).agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in snapshots)
    )
