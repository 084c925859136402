"""End-to-end tests for batch jobs: run reports, quarantined records and failure recovery."""

import csv
import re
from datetime import date, datetime
from pathlib import Path

import pytest

from jobtide.operators import extract
from jobtide.operators.marts import weekly_trends
from jobtide.plans import ingest, refresh, trends, upkeep
from jobtide.schemas import (
    BATCHES,
    CAPTURES,
    CRAWL_SOURCES,
    CSV_LINES,
    DICTIONARY,
    LISTINGS,
)
from jobtide.settings import SettingError
from jobtide.sources.warehouse import Warehouse
from tests.compare import assert_rows, get_physical_plan, collect_sorted_rows
from tests.conftest import Stopped
from tests.made_up import (
    BOARD_URL,
    MONDAY,
    SETTINGS,
    make_capture,
    make_detail_page,
    make_df,
    listing,
    make_modern_card,
)

TODAY = MONDAY.date()
STORED_LISTINGS = [
    listing(
        "a",
        company="A",
        category="web",
        date_posted=TODAY,
        description_raw="Go and Rust",
    ),
    listing(
        "b",
        category='we"b, ',
        date_posted=TODAY,
        description_raw="Go, Rust",
        salary_raw="$9k",
    ),
    listing("c", url=f"{BOARD_URL}/remote-jobs/c", scraped_at=datetime(2020, 1, 1)),
]
PAGES = [
    make_capture(
        "/a?page=1",
        make_modern_card("a") + make_modern_card("new") + make_modern_card("new"),
    ),
    make_capture("/remote-jobs/a", make_detail_page("Only Go")),
    make_capture(
        "/remote-jobs/c", make_detail_page("Salary: $80k", posted="2025-07-01")
    ),
]
SOURCES = [("web", 1, ["/a"]), ("quiet", 2, ["/q"]), ("idle", 3, [])]


@pytest.fixture
def stocked(spark, warehouse):
    warehouse.listings.create(make_df(spark, LISTINGS, STORED_LISTINGS))
    warehouse.dictionary.replace(
        make_df(spark, DICTIONARY, [("Go", None), ("Rust", "language")])
    )
    return warehouse


def run_weekly_refresh(warehouse):
    lines = enumerate(["skill,category", "Go,language", "Rust,language", "oops"])
    inputs = ((CAPTURES, PAGES), (CRAWL_SOURCES, SOURCES), (CSV_LINES, lines))
    return refresh.weekly_refresh(
        warehouse, *(make_df(warehouse.spark, *args) for args in inputs), SETTINGS
    )


def test_weekly_refresh_reports_every_stage_and_is_idempotent(stocked):
    for _ in range(2):
        report = run_weekly_refresh(stocked)
        assert report.ingest == ingest.IngestReport({"quiet": 0, "web": 3}, ["idle"], 2)
        assert len(report.checks) == 22 and report.passed
        assert collect_sorted_rows(stocked.rejected_lines.read()) == [(3, "oops")]
        frequency_df = stocked.marts["skill_frequency"].read()
        assert collect_sorted_rows(frequency_df, "skill", "listing_count") == [
            ("Go", 2),
            ("Rust", 1),
        ]


@pytest.mark.parametrize(
    ("table", "marts"), [("listings", 0), ("dictionary", 0), ("skill_salary", 4)]
)
def test_weekly_refresh_recovers_from_failed_write_on_rerun(
    stocked, stop_at_write, table, marts
):
    stop_at_write(table)
    with pytest.raises(Stopped):
        run_weekly_refresh(stocked)
    assert sum(mart.exists() for mart in stocked.marts.values()) == marts
    assert run_weekly_refresh(stocked).passed
    frequency_df = stocked.marts["skill_frequency"].read()
    assert collect_sorted_rows(frequency_df, "skill", "listing_count") == [
        ("Go", 2),
        ("Rust", 1),
    ]


def test_rebuild_overwrites_marts_and_registers_views(spark, stocked):
    refresh.rebuild_marts(stocked)
    assert (spark.table("staged").count(), spark.table("mentions").count()) == (3, 4)
    stocked.listings.replace(make_df(spark, LISTINGS, []))
    report = refresh.check_marts(stocked, refresh.rebuild_marts(stocked))
    assert all(mart_df.isEmpty() for mart_df in stocked.read_marts().values())
    assert report.passed and report.empty_marts == list(stocked.marts)


def test_builds_single_mart_into_target_warehouse(spark, stocked, tmp_path):
    target = Warehouse(spark, str(tmp_path / "trial"))
    refresh.rebuild_marts(stocked, ["skill_salary"], target)
    assert [name for name, mart in target.marts.items() if mart.exists()] == [
        "skill_salary"
    ]
    with pytest.raises(SettingError, match="no table"):
        stocked.read_marts()
    with pytest.raises(SettingError, match="no such mart"):
        refresh.rebuild_marts(stocked, ["typo"])


def assert_trends_match_full_rebuild(warehouse):
    assert_rows(
        warehouse.trends.read(),
        weekly_trends(refresh.stage_warehouse(warehouse).tagged).collect(),
    )


def test_refresh_rebuilds_trends_after_dictionary_or_listings_overwrite(spark, stocked):
    trends.refresh_trends(stocked)
    stocked.dictionary.replace(
        make_df(spark, DICTIONARY, [("and", "word"), ("Go", "language")])
    )
    trends.refresh_trends(stocked)
    assert_trends_match_full_rebuild(stocked)
    stocked.listings.replace(make_df(spark, LISTINGS, STORED_LISTINGS[1:]))
    trends.refresh_trends(stocked)
    assert_trends_match_full_rebuild(stocked)


def test_backfill_reports_counts_and_is_idempotent(spark, stocked):
    pages_df = make_df(spark, CAPTURES, PAGES)
    assert upkeep.backfill_details(
        stocked, pages_df, SETTINGS
    ) == upkeep.BackfillReport(1, 1)
    assert upkeep.backfill_details(
        stocked, pages_df, SETTINGS
    ) == upkeep.BackfillReport(0, 0)
    backfilled_row = collect_sorted_rows(
        stocked.listings.read(), "id", "date_posted", "salary_raw", "scraped_at"
    )[2]
    assert backfilled_row == ("c", date(2025, 7, 1), "Salary: $80k", MONDAY)


@pytest.mark.parametrize("table", ["archive", "listings"])
def test_retention_recovers_without_data_loss_or_duplicates(
    stocked, stop_at_write, table
):
    stop_at_write(table)
    with pytest.raises(Stopped):
        upkeep.apply_retention(stocked, TODAY)
    assert [upkeep.apply_retention(stocked, TODAY) for _ in range(2)] == [1, 0]
    assert_rows(stocked.listings.read(), STORED_LISTINGS[:2])
    assert_rows(stocked.archive.read(), STORED_LISTINGS[2:])


@pytest.fixture
def parsed(monkeypatch):
    """Record the URL path of each page passed to the HTML parser."""
    original_read_markup = extract.read_markup
    paths = []

    def spy_read_markup(pages_df, selectors):
        paths.extend(page.url.removeprefix(BOARD_URL) for page in pages_df.collect())
        assert not re.search(r"Exchange\nInput .*\bhtml#", get_physical_plan(pages_df))
        return original_read_markup(pages_df, selectors)

    monkeypatch.setattr(extract, "read_markup", spy_read_markup)
    return paths


def test_initial_ingest_parses_only_required_pages_and_writes_once(
    spark, warehouse, parsed
):
    unrelated_pages = [
        make_capture(path, "<p>") for path in ("/a?page=2", "/other?page=1")
    ]
    pages_df = make_df(
        spark,
        CAPTURES,
        [*PAGES, *unrelated_pages, make_capture("/remote-jobs/a", "<p>", run_id=2)],
    )
    ingest.ingest_captures(
        warehouse, pages_df, make_df(spark, CRAWL_SOURCES, SOURCES), SETTINGS
    )
    assert parsed == ["/a?page=1", "/remote-jobs/a"]
    assert warehouse.listings.version == 1 and warehouse.listings.read().count() == 2


def test_backfill_parses_only_unblocked_pages_of_incomplete_listings(
    spark, stocked, parsed
):
    blocked_page = make_capture("/remote-jobs/c", "Just a moment", run_id=2)
    upkeep.backfill_details(
        stocked, make_df(spark, CAPTURES, [*PAGES, blocked_page]), SETTINGS
    )
    assert parsed == ["/remote-jobs/c"]
