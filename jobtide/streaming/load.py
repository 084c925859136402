"""Merge batches of parsed listings that may arrive out of order or more than once.

A late batch must not overwrite values set by a newer record, so a separate table tracks, per ID and
field, the feed position of the record that set it. A field the stream has never set has no
position, and its stored value is treated as older than any record.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from jobtide.operators.batches import FEED_ORDER, split_batches
from jobtide.operators.merge import MERGED_COLUMNS, last_value, overlay, position_if_set
from jobtide.plans.trends import OverwrittenListings, refresh_trends
from jobtide.runtime import cached, checkpoint_eagerly, run_concurrently
from jobtide.schemas import BATCHES, TEXT, struct
from jobtide.sources.tables import KeyedTable
from jobtide.sources.warehouse import Warehouse
from jobtide.streaming.runner import start_stream

_SET_AT_COLUMNS = {column: f"{column}_set_at" for column in MERGED_COLUMNS}
_POSITION_TYPE = StructType([BATCHES[name] for name in FEED_ORDER])
_POSITIONS_SCHEMA = struct(
    id=TEXT, **dict.fromkeys(_SET_AT_COLUMNS.values(), _POSITION_TYPE)
)


def stream_load_listings(
    warehouse: Warehouse, batches: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert listings from a stream in which all rows of a feed batch arrive together."""
    warehouse.listings.create()
    return start_stream(
        warehouse,
        "load_listings",
        batches,
        lambda micro_batch, _: apply_batches(warehouse, micro_batch),
        every,
    )


def stream_weekly_trends(
    warehouse: Warehouse, batches: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Like `stream_load_listings`, but also refresh the weekly trends after each micro-batch."""

    def process_micro_batch(micro_batch: DataFrame, _: int) -> None:
        overwritten = apply_batches(warehouse, micro_batch, keep_old=True)
        refresh_trends(warehouse, overwritten)

    warehouse.listings.create()
    refresh_trends(warehouse)
    return start_stream(warehouse, "weekly_trends", batches, process_micro_batch, every)


def apply_batches(
    warehouse: Warehouse, batches: DataFrame, keep_old: bool = False
) -> OverwrittenListings:
    """Merge batches into the listings table as if they had arrived in feed order.

    Returns the overwritten listings. `keep_old` checkpoints them so using them needs no table scan.
    """
    with cached(batches):
        accepted, rejected = split_batches(batches)
        _, overwritten = run_concurrently(
            warehouse.spark,
            lambda: warehouse.rejected_batches.upsert(rejected),
            lambda: _merge_by_position(warehouse, accepted, keep_old),
        )
    return overwritten


def _merge_by_position(
    warehouse: Warehouse, records: DataFrame, keep_old: bool
) -> OverwrittenListings:
    """Merge by feed position. Incoming records win ties, so retrying after any failure is safe."""
    positions_table = KeyedTable(
        warehouse.spark, warehouse.path("streams/positions"), _POSITIONS_SCHEMA, ["id"]
    )
    incoming = records.groupBy("id").agg(
        *(last_value(column, FEED_ORDER) for column in MERGED_COLUMNS),
        *(
            F.max(position_if_set(column, FEED_ORDER)).alias(position_col)
            for column, position_col in _SET_AT_COLUMNS.items()
        ),
    )
    stored_positions = positions_table.read(matching=records.select("id").distinct())
    with cached(_nullify_stale_fields(incoming, stored_positions)) as latest:
        prev_version = warehouse.listings.version
        stored_listings = warehouse.listings.read(prev_version, matching=latest)
        if keep_old:
            stored_listings = checkpoint_eagerly(stored_listings)
        listings = overlay(stored_listings, latest)
        run_concurrently(
            warehouse.spark,
            lambda: positions_table.upsert(latest),
            lambda: warehouse.listings.upsert(listings),
        )
    return OverwrittenListings(
        prev_version, warehouse.listings.version, stored_listings
    )


def _nullify_stale_fields(
    incoming: DataFrame, stored_positions: DataFrame
) -> DataFrame:
    """Null out incoming fields already set by a newer record, keeping each field's latest position."""
    columns: list[Column] = []
    for column, position_col in _SET_AT_COLUMNS.items():
        latest_position = greatest(f"arrived.{position_col}", f"held.{position_col}")
        value = when(col(f"arrived.{position_col}") == latest_position, col(column))
        columns += [value.alias(column), latest_position.alias(position_col)]
    return (
        incoming.alias("arrived")
        .join(stored_positions.alias("held"), "id", "left")
        .select("id", *columns)
    )
