"""Row numbers, ranks and exact quantiles without sorting a whole group in one task.

Rows are range-partitioned and processed within each partition. Only per-partition summaries are
combined across partitions, so a group of any size is distributed over many tasks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    floor,
    get,
    isnotnull,
    lag,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from jobtide.functions.text import nested_literal
from jobtide.runtime import checkpoint_eagerly

RANGE_ID = "_slice"

Order = Sequence[Column | str]


def assign_range_ids(rows: DataFrame, order: Order) -> DataFrame:
    """Range-partition the rows by `order` and add the partition ID as `RANGE_ID`.

    Range boundaries are sampled, so the result is checkpointed to keep them stable across reads.
    """
    return checkpoint_eagerly(
        rows.repartitionByRange(*order).withColumn(RANGE_ID, spark_partition_id())
    )


def with_previous(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add a struct column `name` with the previous row's `order` columns (null for the first row)."""
    partitioned = assign_range_ids(rows, order)
    sort_key = struct(*order)
    # One row per partition, so the global window below stays small.
    last_keys = partitioned.groupBy(RANGE_ID).agg(F.max(sort_key).alias(name))
    previous_last_keys = last_keys.withColumn(
        name, lag(name).over(Window.orderBy(RANGE_ID))
    )
    local_lag = lag(sort_key).over(Window.partitionBy(RANGE_ID).orderBy(*order))
    joined = partitioned.join(broadcast(previous_last_keys), RANGE_ID)
    return joined.select(*rows.columns, coalesce(local_lag, name).alias(name))


def top_rows(rows: DataFrame, order: Order, limit: int) -> DataFrame:
    """Return the first `limit` rows by `order`, with a 1-based `row_no` as the first column."""
    row_number = F.row_number().over(Window.orderBy(*order)).cast("long")
    return rows.orderBy(*order).limit(limit).select(row_number.alias("row_no"), "*")


def with_row_number(rows: DataFrame, order: Order, name: str = "row_no") -> DataFrame:
    """Sort all rows by `order` and prepend a 1-based row number column `name`."""
    ordered = checkpoint_eagerly(
        rows.orderBy(*order).withColumns(
            {RANGE_ID: spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    # Adaptive execution coalesces small inputs into one partition, whose IDs simply start at 0.
    offsets = (
        _compute_range_offsets(ordered) if ordered.rdd.getNumPartitions() > 1 else [1]
    )
    row_number = col("_serial") + get(
        nested_literal(offsets, "array<bigint>"), RANGE_ID
    )
    return ordered.select(row_number.alias(name), *rows.columns)


def _compute_range_offsets(ordered: DataFrame) -> list[int]:
    """Compute the per-partition offsets that convert `_serial` IDs into global row numbers."""
    partition_stats = sorted(
        ordered.groupBy(RANGE_ID).agg(F.min("_serial"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][RANGE_ID] + 1 if partition_stats else 0)
    next_row_number = 1
    for range_id, first_serial, row_count in partition_stats:
        offsets[range_id] = next_row_number - first_serial
        next_row_number += row_count
    return offsets


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, float],
    weight: Column | None = None,
) -> DataFrame:
    """Compute each group's non-null `value_count` and exact quantiles, one column per quantile.

    Quantile p is the value at position p * (n - 1) of the n sorted values, interpolated linearly.
    Each row is counted `weight` times. Null keys are grouped like any other key. Unlike the
    `percentile` aggregate, this never holds all values of a group in one task.
    """
    histogram = (
        rows.filter(isnotnull(value_column))
        .groupBy(*keys, value_column)
        .agg(F.sum(lit(1) if weight is None else weight).alias("_times"))
        .select(struct(*keys).alias("_group"), value_column, "_times")
    )
    partitioned = assign_range_ids(histogram, ["_group", value_column])

    group_window = Window.partitionBy("_group")
    offsets = (
        partitioned.groupBy("_group", RANGE_ID)
        .agg(F.sum("_times").alias("_size"))
        .withColumns(
            {
                "_offset": F.sum("_size").over(group_window.orderBy(RANGE_ID))
                - col("_size"),
                "value_count": F.sum("_size").over(group_window),
            }
        )
    )
    partition_window = Window.partitionBy("_group", RANGE_ID).orderBy(value_column)
    cumulative_counts = partitioned.join(offsets, ["_group", RANGE_ID]).withColumn(
        "_so_far", col("_offset") + F.sum("_times").over(partition_window)
    )

    def value_at(position: Column) -> Column:
        return F.min(when(col("_so_far") > position, col(value_column)))

    def interpolate_quantile(p: float) -> Column:
        position = (col("value_count") - 1) * p
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * (position - floor(position))

    return (
        cumulative_counts.groupBy("_group", "value_count")
        .agg(*(interpolate_quantile(p).alias(name) for name, p in quantiles.items()))
        .select("_group.*", "value_count", *quantiles)
    )
