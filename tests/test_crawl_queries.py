"""Test the HTML parsing queries against a reference implementation that builds a full DOM tree."""

from collections import Counter, defaultdict
from datetime import timedelta

from jobtide.queries import crawl, marts, monitoring
from tests import by_hand, made_up
from tests.by_hand import Crawl
from tests.compare import assert_matches_sql, assert_rows, run_sql


def read_index_captures(data_dir):
    captures = Crawl.of(data_dir).captures
    return [
        page | {"page_url": page["url"]} for page in captures if "?page=" in page["url"]
    ]


def compute_expected_listings(data_dir):
    return by_hand.merge_records(
        by_hand.read(data_dir, "raw_listings"), Crawl.of(data_dir).records(1)
    )


def test_extract_legacy_cards(spark, data_dir):
    expected = [
        page | card
        for page in read_index_captures(data_dir)
        for card in by_hand.kept(by_hand.parse_legacy_cards(page["html"]))
    ]
    assert_rows(crawl.extract_legacy_cards(spark, data_dir), expected)


def test_extract_modern_cards(spark, data_dir):
    expected = [
        page | card
        for page in read_index_captures(data_dir)
        for card in by_hand.kept(
            by_hand.parse_modern_cards(page["html"], page["fetched_at"])
        )
    ]
    assert_rows(crawl.extract_modern_cards(spark, data_dir), expected)


def test_extract_listings(spark, data_dir):
    assert_rows(crawl.extract_listings(spark, data_dir), Crawl.of(data_dir).listings(5))


def test_extract_details(spark, data_dir):
    pages = [
        page for page in Crawl.of(data_dir).captures if "?page=" not in page["url"]
    ]
    expected = [page | by_hand.parse_details(page["html"]) for page in pages]
    assert_rows(crawl.extract_details(spark, data_dir), expected)


def test_enrich_listings(spark, data_dir):
    assert_rows(crawl.enrich_listings(spark, data_dir), Crawl.of(data_dir).records(5))


def test_stop_at_empty_page(spark, data_dir):
    assert_rows(
        crawl.stop_at_empty_page(spark, data_dir), Crawl.of(data_dir).index_pages(5)
    )


def test_load_counts(spark, data_dir):
    groups = defaultdict(list)
    for page in Crawl.of(data_dir).index_pages(1):
        groups[page["run_id"], page["category"]].append(
            [card["id"] for card in page["cards"]]
        )
    expected = [
        (*key, len(pages), sum(map(len, pages)), len(set().union(*pages)))
        for key, pages in groups.items()
    ]
    assert_rows(crawl.load_counts(spark, data_dir), expected)


def test_detail_fetch_list(spark, data_dir):
    existing_ids = {row["id"] for row in by_hand.read(data_dir, "raw_listings")}
    runs_by_listing = defaultdict(list)
    for card in Crawl.of(data_dir).listings(5):
        if card["id"] not in existing_ids:
            runs_by_listing[card["url"], card["id"]].append(card["run_id"])
    expected = [
        (*key, len(run_ids), min(run_ids)) for key, run_ids in runs_by_listing.items()
    ]
    assert_rows(crawl.detail_fetch_list(spark, data_dir), expected)


def test_card_rejections(spark, data_dir):
    counts = Counter()
    for page in Crawl.of(data_dir).picked.values():
        if "?page=" in page["url"]:
            week = page["fetched_at"].date() - timedelta(
                days=page["fetched_at"].weekday()
            )
            legacy = by_hand.parse_legacy_cards(page["html"])
            modern = by_hand.parse_modern_cards(page["html"], page["fetched_at"])
            counts.update((week, "legacy", card["outcome"]) for card in legacy)
            counts.update(
                (week, "modern", "shadowed" if legacy else c["outcome"]) for c in modern
            )
    expected = [(*key, card_count) for key, card_count in counts.items()]
    assert_rows(monitoring.card_rejections(spark, data_dir), expected)


def test_ingest_captures(spark, data_dir):
    assert_rows(
        crawl.ingest_captures(spark, data_dir), compute_expected_listings(data_dir)
    )


def test_ingest_captures_on_large_data_code_path(spark, odd_data, as_if_large):
    assert_rows(
        crawl.ingest_captures(spark, odd_data), compute_expected_listings(odd_data)
    )


def test_ingest_deep_crawl(spark, data_dir):
    records = [record for record in Crawl.of(data_dir).records(5) if record["is_kept"]]
    assert_rows(
        crawl.ingest_deep_crawl(spark, data_dir), by_hand.merge_records([], records)
    )


def test_backfill_details(spark, data_dir):
    sorted_captures = sorted(Crawl.of(data_dir).picked.items())
    latest_by_url = {
        url: page for (_, url), page in sorted_captures if not page["is_blocked"]
    }
    listings = by_hand.read(data_dir, "raw_listings")
    for row in listings:
        page = latest_by_url.get(row["url"])
        if page and None in (
            row["date_posted"],
            row["salary_raw"],
            row["description_raw"],
        ):
            details = by_hand.parse_details(page["html"])
            row["scraped_at"] = page["fetched_at"]
            row["date_posted"] = row["date_posted"] or by_hand.parse_date(
                details["date_text"]
            )
            for column in ("salary_raw", "description_raw"):
                row[column] = row[column] or details[column] or row[column]
    assert_rows(crawl.backfill_details(spark, data_dir), listings)


def test_weekly_refresh_builds_marts_from_merged_listings(spark, data_dir, tmp_path):
    new_dictionary = run_sql(data_dir, marts.SEED_SKILL_DICTIONARY_SQL).fetchall()
    refreshed_dir = made_up.write_dataset(
        tmp_path,
        raw_listings=compute_expected_listings(data_dir),
        skills=new_dictionary,
    )
    assert_matches_sql(
        marts.weekly_refresh(spark, data_dir), refreshed_dir, marts.BUILD_MARTS_SQL
    )
