"""Streaming results match batch results regardless of arrival order or failure point."""

import os
import random
import re
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from jobtide.plans.trends import refresh_trends
from jobtide.queries import crawl, dataset, feed, marts
from jobtide.schemas import BATCHES, CRAWL_SOURCES, DICTIONARY, LISTINGS
from jobtide.sources.inputs import stream_input
from jobtide.sources.tables import KeyedTable
from jobtide.streaming import ingest, load, tracking
from tests import by_hand
from tests.compare import assert_matches_sql, assert_rows, collect_sorted_rows
from tests.made_up import (
    SETTINGS,
    make_capture,
    make_detail_page,
    make_df,
    listing,
    make_modern_card,
    make_record,
    write_input,
)

VALID_RECORDS_SQL = "(SELECT DISTINCT * FROM listing_batches WHERE id IS NOT NULL AND title IS NOT NULL)"


class FileStreamSource:
    """A streaming source directory that is read one file per micro-batch."""

    def __init__(self, spark, folder: Path, kind: str):
        folder.mkdir()
        self.folder, self.kind = folder, kind
        self.stream = stream_input(spark, kind, str(folder), files_per_increment=1)

    def deliver(self, *rows) -> str:
        file_index = len(list(self.folder.iterdir()))
        return write_input(self.folder / f"{file_index}.parquet", self.kind, rows)

    def deliver_scrambled(self, data_dir: str) -> None:
        """Write the full input as two random splits, then write a duplicate of the first."""
        splits = [[], []]
        for row_index, row in enumerate(by_hand.read(data_dir, self.kind)):
            random.Random(row.get("batch_id", row_index)).choice(splits).append(row)
        for rows in (*splits, splits[0]):
            self.deliver(*rows)


@pytest.fixture
def batches(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "batches", "listing_batches")


@pytest.fixture
def captures(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "captures", "captures")


@pytest.fixture
def run_with_stops(stop_at_write):
    """Run a stream to completion, restarting it after each injected write failure.

    Each keyword maps a table name to the number of writes that succeed before the failure.
    """

    def run(start_query, **writes_before_failure):
        for table_name, write_count in writes_before_failure.items():
            stop_at_write(table_name, write_count)
            with pytest.raises(StreamingQueryException, match="Stopped"):
                start_query().awaitTermination()
        start_query().awaitTermination()

    return run


@pytest.fixture
def folders_looked_up(monkeypatch) -> list[str]:
    """Record "table/version" for each directory scanned by a key lookup."""
    scanned_versions = []
    original_read = KeyedTable.read

    def read_spy(table, version=None, matching=None):
        if matching is not None:
            dirs = {
                Path(file).parent for file in original_read(table, version).inputFiles()
            }
            scanned_versions.extend(
                f"{d.parent.name}/{int(d.name[:10])}" for d in sorted(dirs)
            )
        return original_read(table, version, matching)

    monkeypatch.setattr(KeyedTable, "read", read_spy)
    return scanned_versions


def test_late_batch_fills_nulls_without_overwriting_newer_values(warehouse, batches):
    batches.deliver(make_record(2, 1, "a", hour=5, company="New"))
    load.stream_load_listings(warehouse, batches.stream).awaitTermination()
    late_file = batches.deliver(
        make_record(1, 1, "a", hour=1, company="Old", salary_raw="$1")
    )
    os.utime(late_file, (1e9, 1e9))
    load.stream_load_listings(warehouse, batches.stream).awaitTermination()
    row = warehouse.listings.read().first()
    assert (row.company, row.salary_raw, row.scraped_at.hour) == ("New", "$1", 11)


def test_stream_stays_active_with_trigger_interval(warehouse, batches):
    batches.deliver(make_record(1, 1, "a"))
    query = tracking.stream_listing_sightings(
        warehouse, batches.stream, every="1 second"
    )
    try:
        query.processAllAvailable()
        assert (
            query.isActive and tracking.sightings_table(warehouse).read().count() == 1
        )
    finally:
        query.stop()


def test_empty_micro_batch_writes_nothing(warehouse, batches):
    batches.deliver()
    load.stream_load_listings(warehouse, batches.stream).awaitTermination()
    assert warehouse.listings.version == 1


def test_listings_quarantine_and_trends(
    spark, odd_data, warehouse, batches, run_with_stops
):
    warehouse.listings.create(dataset.table(spark, odd_data, "raw_listings"))
    warehouse.dictionary.replace(dataset.table(spark, odd_data, "skills"))
    batches.deliver_scrambled(odd_data)
    start_query = partial(load.stream_weekly_trends, warehouse, batches.stream)
    run_with_stops(start_query, listings=0, weekly_trends=0, positions=1)
    assert_matches_sql(
        warehouse.listings.read(), odd_data, feed.LOAD_LISTING_BATCHES_SQL
    )
    assert_matches_sql(warehouse.trends.read(), odd_data, feed.LOADED_TRENDS_SQL)
    rejected_sql = f"""
        SELECT DISTINCT * FROM listing_batches
        ANTI JOIN ({feed.ACCEPTED_RECORDS_SQL}) USING (batch_id)"""
    assert not warehouse.rejected_batches.read().isEmpty()
    assert_matches_sql(warehouse.rejected_batches.read(), odd_data, rejected_sql)


def test_trends_micro_batch_scans_listings_once(
    spark, warehouse, batches, folders_looked_up
):
    existing_rows = [
        listing(key, description_raw="Go") for key in ("a", "twice", "twice", None)
    ]
    warehouse.listings.create(
        make_df(spark, LISTINGS, [*existing_rows, listing("no text")])
    )
    warehouse.dictionary.replace(
        make_df(spark, DICTIONARY, [("Go", None), ("Rust", None)])
    )
    updates = [
        make_record(1, seq, key, description_raw="Rust")
        for seq, key in enumerate(["twice", "new"])
    ]
    batches.deliver(*updates, make_record(1, 2, "no text"), make_record(2, 1, None))
    load.stream_weekly_trends(warehouse, batches.stream).awaitTermination()
    assert collect_sorted_rows(warehouse.trends.read(), "skill", "listing_count") == [
        ("Go", 1),
        ("Rust", 3),
    ]
    assert folders_looked_up == ["listings/1"]


def test_trends_refresh_with_pre_images_includes_earlier_upsert(spark, warehouse):
    existing_rows = [listing(key, description_raw="Go") for key in "abc"]
    warehouse.listings.create(make_df(spark, LISTINGS, existing_rows))
    warehouse.dictionary.replace(
        make_df(spark, DICTIONARY, [("Go", None), ("Rust", None)])
    )
    refresh_trends(warehouse)
    warehouse.listings.upsert(
        make_df(spark, LISTINGS, [listing("a", description_raw="Rust")])
    )
    updates_df = make_df(
        spark, BATCHES, [make_record(1, 1, "b", description_raw="Rust")]
    )
    refresh_trends(warehouse, load.apply_batches(warehouse, updates_df, keep_old=True))
    assert collect_sorted_rows(warehouse.trends.read(), "skill", "listing_count") == [
        ("Go", 1),
        ("Rust", 2),
    ]


def make_ingest_stream_starter(warehouse, captures, sources_df, existing_df):
    return lambda: ingest.stream_ingest_captures(
        warehouse, captures.stream, sources_df, SETTINGS, existing_df
    )


def test_retry_reverts_changes_from_superseded_attempt(
    spark, warehouse, captures, run_with_stops
):
    existing_rows = [listing("known", title="Stored")]
    sources_df = make_df(spark, CRAWL_SOURCES, [("web", 1, ["/a"])])
    start_query = make_ingest_stream_starter(
        warehouse, captures, sources_df, make_df(spark, LISTINGS, existing_rows)
    )

    blocked_html = (
        make_modern_card("ghost") + make_modern_card("known", "Wrong") + "Ray ID"
    )
    captures.deliver(
        make_capture("/remote-jobs/real", make_detail_page("Early")),
        make_capture("/a?page=1", blocked_html),
    )
    run_with_stops(start_query)
    assert collect_sorted_rows(warehouse.listings.read(), "id", "title") == [
        ("ghost", "Engineer"),
        ("known", "Wrong"),
    ]

    captures.deliver(make_capture("/a?page=1", make_modern_card("real"), attempt=1))
    run_with_stops(start_query, listings=0)
    listings_df = warehouse.listings.read()
    assert collect_sorted_rows(listings_df, "id", "description_raw") == [
        ("known", None),
        ("real", "Early"),
    ]
    assert_rows(listings_df.filter("id = 'known'"), existing_rows)


def test_micro_batch_looks_up_only_previously_ingested_pages(
    spark, warehouse, captures, folders_looked_up
):
    sources_df = make_df(spark, CRAWL_SOURCES, [("web", 1, ["/a"])])
    start_query = make_ingest_stream_starter(
        warehouse, captures, sources_df, make_df(spark, LISTINGS, [])
    )
    captures.deliver(make_capture("/remote-jobs/real", make_detail_page("Early")))
    start_query().awaitTermination()
    assert folders_looked_up == []
    captures.deliver(make_capture("/a?page=1", make_modern_card("real")))
    start_query().awaitTermination()
    assert collect_sorted_rows(warehouse.listings.read(), "id", "description_raw") == [
        ("real", "Early")
    ]
    assert folders_looked_up == ["pages/1", "by_listing/1", "pages/1"]


def test_ingest_handles_malformed_captures_and_write_failures(
    spark, warehouse, captures, run_with_stops
):
    sources_df = make_df(spark, CRAWL_SOURCES, [("web", 1, ["/a"])])
    existing_df = make_df(
        spark, LISTINGS, [listing("known", title="Stored"), listing(None)]
    )
    null_run_page = make_capture(
        "/a?page=1",
        make_modern_card("lost") + make_modern_card("known", "Wrong"),
        run_id=None,
    )
    null_url_page = {**make_capture("", make_modern_card("nowhere")), "url": None}
    index_page = make_capture("/a?page=1", make_modern_card("real") * 2)
    captures.deliver(
        null_run_page,
        null_url_page,
        index_page,
        index_page,
        make_capture("/remote-jobs/real", None),
    )
    captures.deliver(
        index_page,
        make_capture("/remote-jobs/real", make_detail_page("Late"), attempt=1),
    )
    run_with_stops(
        make_ingest_stream_starter(warehouse, captures, sources_df, existing_df),
        by_listing=0,
        pages=1,
    )
    assert collect_sorted_rows(
        warehouse.listings.read(), "id", "title", "description_raw"
    ) == [
        (None, "Engineer", None),
        ("known", "Stored", None),
        ("real", "Engineer", "Late"),
    ]


def test_streaming_ingest_matches_batch_ingest(
    spark, odd_data, warehouse, captures, either_size
):
    sources_df, existing_df = (
        dataset.table(spark, odd_data, name)
        for name in ("crawl_sources", "raw_listings")
    )
    captures.deliver_scrambled(odd_data)
    make_ingest_stream_starter(
        warehouse, captures, sources_df, existing_df
    )().awaitTermination()
    records = by_hand.Crawl.of(odd_data).records(1)
    assert_rows(
        warehouse.listings.read(),
        by_hand.merge_records(by_hand.read(odd_data, "raw_listings"), records),
    )


def test_mention_log(
    spark, odd_data, warehouse, batches, run_with_stops, either_matcher
):
    skills_df = dataset.table(spark, odd_data, "skills")
    batches.deliver_scrambled(odd_data)
    start_query = partial(
        tracking.stream_skill_mentions, warehouse, batches.stream, skills_df
    )
    run_with_stops(start_query, skill_mentions=1)
    key_expr = "struct_pack(batch_id, seq, id, flushed_at)"
    keyed_records_sql = (
        f"(SELECT * REPLACE ({key_expr} AS id) FROM {VALID_RECORDS_SQL})"
    )
    sql = f"""
        SELECT DISTINCT id.batch_id, id.seq, skill, id.id AS listing_id, id.flushed_at
        FROM ({marts.mentions_sql(keyed_records_sql)})"""
    assert_matches_sql(tracking.mention_log(warehouse).read(), odd_data, sql)


def test_sightings(odd_data, warehouse, batches, run_with_stops):
    batches.deliver_scrambled(odd_data)
    start_query = partial(tracking.stream_listing_sightings, warehouse, batches.stream)
    run_with_stops(start_query, listing_sightings=1)
    sql = f"""
        SELECT id, min(flushed_at) AS first_seen_at, max(flushed_at) AS last_seen_at,
               count(*) AS sightings, count(DISTINCT date_trunc('week', flushed_at)) AS weeks_seen
        FROM {VALID_RECORDS_SQL} GROUP BY id"""
    assert_matches_sql(tracking.sightings_table(warehouse).read(), odd_data, sql)


def test_category_volume(odd_data, warehouse, batches, run_with_stops):
    batches.deliver_scrambled(odd_data)
    start_query = partial(tracking.stream_category_volume, warehouse, batches.stream)
    run_with_stops(start_query, category_volume=1)
    sql = f"""
        SELECT date_trunc('week', flushed_at)::DATE AS week_start, category,
               count(DISTINCT id) AS listing_count
        FROM {VALID_RECORDS_SQL} WHERE category IS NOT NULL GROUP BY ALL"""
    assert_matches_sql(tracking.category_volume_table(warehouse).read(), odd_data, sql)


def test_block_rate(odd_data, warehouse, captures, run_with_stops):
    captures.deliver_scrambled(odd_data)
    start_query = partial(
        tracking.stream_block_rate, warehouse, captures.stream, SETTINGS
    )
    run_with_stops(start_query, block_rate=1)
    sql = f"""
        SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS fetches,
               count(marker) AS blocked, count(*) - count(html) AS failed,
               blocked / fetches AS block_rate
        FROM ({crawl.FLAGGED_CAPTURES_SQL}) GROUP BY hour_start"""
    assert_matches_sql(tracking.block_rate_table(warehouse).read(), odd_data, sql)


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, warehouse, batches
):
    batches.deliver(make_record(1, 1, "a"))
    query = tracking.stream_listing_sightings(warehouse, batches.stream)
    query.awaitTermination()
    assert any(
        "rocksdb" in metric
        for metric in query.lastProgress.stateOperators[0].customMetrics
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_rows_are_partially_deduplicated_before_state_store(warehouse, batches):
    batches.deliver(*[make_record(1, 1, "a")] * 50_000)
    query = tracking.stream_listing_sightings(warehouse, batches.stream)
    query.awaitTermination()
    dedupe_op = next(
        op for op in query.lastProgress.stateOperators if op.operatorName == "dedupe"
    )
    assert dedupe_op.customMetrics["numDroppedDuplicateRows"] < 50
    assert collect_sorted_rows(
        tracking.sightings_table(warehouse).read(), "id", "sightings"
    ) == [("a", 1)]


def test_deduplication_state_excludes_descriptions(
    spark, odd_data, warehouse, batches, capsys
):
    batches.deliver(make_record(1, 1, "a", description_raw="Quorl"))
    skills_df = dataset.table(spark, odd_data, "skills")
    query = tracking.stream_skill_mentions(warehouse, batches.stream, skills_df)
    query.awaitTermination()
    query.explain()
    assert re.search(
        r"StreamingDeduplicate \[batch_id#\w+, seq#\w+\]", capsys.readouterr().out
    )


def test_mention_log_does_not_shuffle_descriptions(
    spark, warehouse, batches, monkeypatch
):
    shuffled_columns = []
    original_first_arrivals = tracking.first_arrivals

    def first_arrivals_spy(df, key):
        shuffled_columns.extend(df.columns)
        return original_first_arrivals(df, key)

    monkeypatch.setattr(tracking, "first_arrivals", first_arrivals_spy)
    skills_df = make_df(spark, DICTIONARY, [("Go", None)])
    tracking.stream_skill_mentions(
        warehouse, batches.stream, skills_df
    ).awaitTermination()
    assert "mentions" in shuffled_columns and "description_raw" not in shuffled_columns
