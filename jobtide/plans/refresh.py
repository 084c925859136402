"""The weekly refresh pipeline, from captured pages to validated marts."""

from collections.abc import Collection
from dataclasses import dataclass
from itertools import compress

from pyspark.sql import DataFrame

from jobtide.plans.ingest import IngestReport, ingest_captures
from jobtide.plans.transform import (
    Staging,
    build_marts,
    run_data_tests,
    seed_dictionary,
    stage,
)
from jobtide.plans.trends import SourceVersions
from jobtide.runtime import run_concurrently
from jobtide.settings import CrawlSettings
from jobtide.sources.warehouse import Warehouse


@dataclass(frozen=True)
class CheckReport:
    """The result of each data quality check, and whether all passed.

    An empty mart passes every check but usually means a broken crawl, so it is listed as a warning.
    """

    checks: list[dict]
    passed: bool
    empty_marts: list[str]


@dataclass(frozen=True)
class RefreshReport(CheckReport):
    """The ingestion summary and data quality results of a weekly refresh."""

    ingest: IngestReport


def stage_warehouse(
    warehouse: Warehouse, versions: SourceVersions | None = None
) -> Staging:
    """Stage the stored listings with the stored dictionary, defaulting to their latest versions."""
    listings_version, dictionary_version = versions or SourceVersions.current(warehouse)
    return stage(
        warehouse.listings.read(listings_version),
        warehouse.dictionary.read(dictionary_version),
    )


def rebuild_marts(
    warehouse: Warehouse,
    mart_names: Collection[str] = (),
    target: Warehouse | None = None,
) -> Staging:
    """Rebuild marts from the stored tables, overwriting them in `warehouse` or in `target`."""
    versions = SourceVersions.current(warehouse)
    staging = stage_warehouse(warehouse, versions)
    build_marts(
        target or warehouse, staging, mart_names, "" if target else versions.label
    )
    return staging


def check_marts(warehouse: Warehouse, staging: Staging) -> CheckReport:
    """Run all declared checks against the stored marts."""
    marts = warehouse.read_marts()
    tests = run_data_tests(staging, marts)
    results, *empty_flags = run_concurrently(
        warehouse.spark, tests.collect, *(mart.isEmpty for mart in marts.values())
    )
    return CheckReport(
        checks=[row.asDict() for row in sorted(results)],
        passed=all(row.passed for row in results),
        empty_marts=list(compress(marts, empty_flags)),
    )


def weekly_refresh(
    warehouse: Warehouse,
    captures: DataFrame,
    sources: DataFrame,
    dictionary_lines: DataFrame,
    settings: CrawlSettings,
) -> RefreshReport:
    """Ingest captures, reload the dictionary, rebuild the marts and validate them.

    An exception in one step aborts the rest. Every step is idempotent, so an interrupted run can be
    restarted from the beginning. Failed checks are reported but do not roll back the marts.
    """
    ingest_report = ingest_captures(warehouse, captures, sources, settings)
    seed_dictionary(warehouse, dictionary_lines)
    check_report = check_marts(warehouse, rebuild_marts(warehouse))
    return RefreshReport(**vars(check_report), ingest=ingest_report)
