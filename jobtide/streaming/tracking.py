"""Running metrics over the two feeds, held in Spark's state store and materialized to tables.

Input is deduplicated first and counts are exact. Each micro-batch writes only the rows it changed,
with their updated totals, so writes are idempotent.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, collect_set, count, isnotnull
from pyspark.sql.streaming import StreamingQuery

from jobtide.functions.dates import hour_start, week_start
from jobtide.operators.batches import RECORD_KEY, is_complete
from jobtide.operators.captures import CAPTURE_KEY
from jobtide.operators.matching import listing_skills, build_skill_matcher, tag_listings
from jobtide.operators.monitoring import fetch_counts, classify_fetches
from jobtide.runtime import cached
from jobtide.schemas import DATE, DOUBLE, INT, LONG, TIMESTAMP_NTZ, TEXT, struct
from jobtide.settings import CrawlSettings
from jobtide.sources.tables import KeyedTable, AppendOnlyTable
from jobtide.sources.warehouse import Warehouse
from jobtide.streaming.runner import start_stream


def mention_log(warehouse: Warehouse) -> AppendOnlyTable:
    """Return the append-only sink table for `stream_skill_mentions`."""
    schema = struct(
        batch_id=LONG, seq=INT, skill=TEXT, listing_id=TEXT, flushed_at=TIMESTAMP_NTZ
    )
    return AppendOnlyTable(
        warehouse.spark, warehouse.path("tracking/skill_mentions"), schema
    )


def sightings_table(warehouse: Warehouse) -> KeyedTable:
    """Return the sink table for `stream_listing_sightings`."""
    schema = struct(
        id=TEXT,
        first_seen_at=TIMESTAMP_NTZ,
        last_seen_at=TIMESTAMP_NTZ,
        sightings=LONG,
        weeks_seen=LONG,
    )
    return KeyedTable(
        warehouse.spark, warehouse.path("tracking/listing_sightings"), schema, ["id"]
    )


def category_volume_table(warehouse: Warehouse) -> KeyedTable:
    """Return the sink table for `stream_category_volume`."""
    schema = struct(week_start=DATE, category=TEXT, listing_count=LONG)
    path = warehouse.path("tracking/category_volume")
    return KeyedTable(warehouse.spark, path, schema, ["week_start", "category"])


def block_rate_table(warehouse: Warehouse) -> KeyedTable:
    """Return the sink table for `stream_block_rate`."""
    schema = struct(
        hour_start=TIMESTAMP_NTZ,
        fetches=LONG,
        blocked=LONG,
        failed=LONG,
        block_rate=DOUBLE,
    )
    path = warehouse.path("tracking/block_rate")
    return KeyedTable(warehouse.spark, path, schema, ["hour_start"])


def first_arrivals(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate a stream, keeping the first row per key. Only the keys are stored as state.

    Streaming `dropDuplicates` shuffles every duplicate to the single task that owns its key, with
    no built-in map-side combine. Each Arrow batch is therefore deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = (
                pa.table(batch)
                .select(key)
                .append_column("_row", pa.arange(0, len(batch)))
            )
            first_indices = keys.group_by(list(key), use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return rows.mapInArrow(deduplicate_batches, rows.schema).dropDuplicates(list(key))


def stream_skill_mentions(
    warehouse: Warehouse,
    batches: DataFrame,
    dictionary: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Log each complete record's skills exactly once, regardless of other records in its batch.

    Descriptions are matched before deduplication, so only the matched skills are shuffled. If the
    dictionary is large enough to require a join, matching must happen after deduplication.
    """
    matcher = build_skill_matcher(dictionary)
    log_table = mention_log(warehouse)

    def tag_skills(rows: DataFrame) -> DataFrame:
        return tag_listings(rows, matcher, key=RECORD_KEY).drop("description_raw")

    def process_micro_batch(micro_batch: DataFrame, epoch_id: int) -> None:
        with cached(micro_batch):
            mentions = listing_skills(
                micro_batch if matcher.works_in_scan else tag_skills(micro_batch)
            )
            log_table.append(mentions, label=f"increment{epoch_id}")

    complete_records = batches.filter(is_complete()).select(
        *RECORD_KEY, col("id").alias("listing_id"), "flushed_at", "description_raw"
    )
    records = first_arrivals(
        tag_skills(complete_records) if matcher.works_in_scan else complete_records,
        RECORD_KEY,
    )
    return start_stream(
        warehouse, "skill_mentions", records, process_micro_batch, every
    )


def stream_listing_sightings(
    warehouse: Warehouse, batches: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Track when each listing was first and last seen, how often, and in how many distinct weeks."""
    sightings = (
        batches.filter(is_complete())
        .select(*RECORD_KEY, "id", "flushed_at")
        .transform(first_arrivals, RECORD_KEY)
        .groupBy("id")
        .agg(
            F.min("flushed_at").alias("first_seen_at"),
            F.max("flushed_at").alias("last_seen_at"),
            count("*").alias("sightings"),
            array_size(collect_set(week_start("flushed_at")))
            .cast("long")
            .alias("weeks_seen"),
        )
    )
    return _start_upsert_stream(
        warehouse, "listing_sightings", sightings, sightings_table(warehouse), every
    )


def stream_category_volume(
    warehouse: Warehouse, batches: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Count distinct listings per week and category."""
    volume = (
        batches.filter(is_complete() & isnotnull("category"))
        .select(week_start("flushed_at").alias("week_start"), "category", "id")
        .transform(first_arrivals, ["week_start", "category", "id"])
        .groupBy("week_start", "category")
        .agg(count("*").alias("listing_count"))
    )
    return _start_upsert_stream(
        warehouse, "category_volume", volume, category_volume_table(warehouse), every
    )


def stream_block_rate(
    warehouse: Warehouse,
    captures: DataFrame,
    settings: CrawlSettings,
    every: str | None = None,
) -> StreamingQuery:
    """Track the hourly fraction of fetches blocked by a bot challenge."""
    rates = (
        classify_fetches(captures, settings)
        .transform(first_arrivals, CAPTURE_KEY)
        .groupBy(hour_start("fetched_at").alias("hour_start"))
        .agg(*fetch_counts())
        .withColumn("block_rate", col("blocked") / col("fetches"))
    )
    return _start_upsert_stream(
        warehouse, "block_rate", rates, block_rate_table(warehouse), every
    )


def _start_upsert_stream(
    warehouse: Warehouse,
    name: str,
    aggregates: DataFrame,
    table: KeyedTable,
    every: str | None,
) -> StreamingQuery:
    return start_stream(
        warehouse,
        name,
        aggregates,
        lambda rows, _: table.upsert(rows),
        every,
        output_mode="update",
    )
