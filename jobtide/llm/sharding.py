"""Size-bounded document sharding using extendible hashing (Fagin et al., 1979).

A shard holds the rows that share its hash prefix. Only buckets over the byte limit are split, on
their next bit, so when the corpus grows only the shards that fill up change.

The directory is multi-level, like a page table. Each level is indexed by eight more bits and has
entries only for buckets that are still oversized. It is never collected to the driver.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    left,
    lit,
    log2,
    lpad,
    octet_length,
    row_number,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from jobtide.operators.joins import lookup_join
from jobtide.runtime import ScratchTables, materialize_to_parquet

DEFAULT_SHARD_BYTES = 64 * 1024 * 1024

_HASH_BITS = 64
_BITS_PER_LEVEL = 8


def assign_shards(
    docs: DataFrame,
    max_bytes: int = DEFAULT_SHARD_BYTES,
    key_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add each row's `shard`, the shard's `depth` in bits, and the UTF-8 text size `n_bytes`.

    A shard's name is `b` followed by its binary hash prefix. Rows with the same key, such as
    duplicates or null ids, cannot be split by hash; if they exceed the limit they go to overflow
    shards, whose names end in `-` and a number. A shard therefore only exceeds the limit when it
    consists of a single oversized text. Null texts count as zero bytes. Existing columns with the
    three output names are replaced, and empty input produces no shards.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    shard_cols = ["shard", "depth", "n_bytes"]
    hashed_df = docs.select(
        struct("*").alias("row"),
        xxhash64(*key_cols).alias("hash"),
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
    )
    levels = _build_prefix_directory(hashed_df.select("hash", "n_bytes"), max_bytes)

    bucketed_df = hashed_df.withColumn("bucket", lit(None))
    for bits, level_df in levels.items():
        # As usual in extendible hashing, look up only as many bits as the deepest bucket needs.
        max_depth = level_df.agg(F.max("bucket.depth")).first()[0] or 1
        prefix = shiftrightunsigned("prefix", bits - max_depth).alias("prefix")
        leaf_buckets_df = (
            level_df.select(prefix, col("bucket").alias("found")).dropna().distinct()
        )
        bucketed_df = (
            lookup_join(
                _with_hash_prefix(bucketed_df, max_depth),
                leaf_buckets_df,
                ["prefix"],
                ["hash", "n_bytes"],
                "left",
            )
            .withColumn("bucket", coalesce("bucket", "found"))
            .drop("prefix", "found")
        )
    depth = col("bucket.depth")
    shard_name = concat(lit("b"), left(lpad(F.bin("hash"), _HASH_BITS, "0"), depth))
    assigned_df = bucketed_df.withColumns({"shard": shard_name, "depth": depth})

    overflows = col("bucket.overflows")
    if any(not level_df.filter(overflows).isEmpty() for level_df in levels.values()):
        overflow_df = _assign_overflow_shards(assigned_df.filter(overflows), max_bytes)
        assigned_df = assigned_df.filter(~overflows).unionByName(overflow_df)
    passthrough_cols = [
        col("row")[column].alias(column) for column in docs.drop(*shard_cols).columns
    ]
    return assigned_df.select(*passthrough_cols, *shard_cols)


def write_shards(assigned_df: DataFrame, path: str) -> DataFrame:
    """Write one Parquet file per shard to a new directory and read the result back."""
    assigned_df.repartition("shard").write.partitionBy("shard").parquet(path)
    return assigned_df.sparkSession.read.schema(assigned_df.schema).parquet(path)


def build_shard_manifest(assigned_df: DataFrame) -> DataFrame:
    """Return the `depth`, `n_documents` and `n_bytes` of each `shard`."""
    return assigned_df.groupBy("shard", "depth").agg(
        count("*").alias("n_documents"), F.sum("n_bytes").alias("n_bytes")
    )


def _with_hash_prefix(df: DataFrame, bits: int) -> DataFrame:
    return df.withColumn("prefix", shiftrightunsigned("hash", _HASH_BITS - bits))


def _build_prefix_directory(
    sizes_df: DataFrame, max_bytes: int
) -> dict[int, DataFrame]:
    """Build the directory levels, keyed by prefix length in bits.

    Each level maps every `prefix` in use to its `bucket`, or to null if a deeper level resolves it.
    """
    scratch, levels = ScratchTables(), {}
    sizes_df = scratch.write(sizes_df)
    for bits in range(_BITS_PER_LEVEL, _HASH_BITS + 1, _BITS_PER_LEVEL):
        prefixed_df = _with_hash_prefix(sizes_df, bits)
        levels[bits] = materialize_to_parquet(
            _build_directory_level(prefixed_df, bits, max_bytes)
        )
        oversized_df = levels[bits].filter(isnull("bucket")).select("prefix")
        if oversized_df.isEmpty():
            break
        unresolved_df = lookup_join(
            prefixed_df, oversized_df, ["prefix"], ["hash"], "left_semi"
        ).drop("prefix")
        sizes_df = scratch.write(unresolved_df, replacing=[sizes_df])
    scratch.free(sizes_df)
    return levels


def _build_directory_level(sizes_df: DataFrame, bits: int, max_bytes: int) -> DataFrame:
    """Map each prefix to its shallowest enclosing bucket that fits the limit or cannot be split."""
    aggregations = {
        "n_rows": F.sum,
        "n_bytes": F.sum,
        "lowest": F.min,
        "highest": F.max,
    }
    prefix_stats_df = (
        sizes_df.withColumns(
            {"n_rows": lit(1), "lowest": col("hash"), "highest": col("hash")}
        )
        .groupBy("prefix")
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in aggregations.items()))
    )
    depths = explode(sequence(lit(bits - _BITS_PER_LEVEL), lit(bits)))
    # A bucket spans at most 256 prefixes at this level.
    bucket_window = Window.partitionBy(
        "depth", expr(f"shiftrightunsigned(prefix, {bits} - depth)")
    )
    bucket_stats_df = prefix_stats_df.withColumn("depth", depths).withColumns(
        {
            name: agg_fn(name).over(bucket_window)
            for name, agg_fn in aggregations.items()
        }
    )
    overflows = (col("n_bytes") > max_bytes) & (col("n_rows") > 1)
    is_leaf = ~overflows | (col("lowest") == col("highest"))
    return bucket_stats_df.groupBy("prefix").agg(
        F.min(when(is_leaf, struct("depth", overflows.alias("overflows")))).alias(
            "bucket"
        )
    )


def _assign_overflow_shards(df: DataFrame, max_bytes: int) -> DataFrame:
    """Group each bucket's rows by size class and assign overflow shards by row number.

    Rows are numbered per input partition, so a hot key is never shuffled to a single task. The
    ordering depends only on row content, so a retried task produces the same assignments.
    """
    max_rows = floor(max_bytes / greatest("n_bytes", lit(1)))
    rows_per_shard = F.pow(2, floor(log2(greatest(max_rows, lit(1))))).cast("long")
    sized_df = df.withColumn("per_shard", rows_per_shard)
    partitioned_df = materialize_to_parquet(
        sized_df.withColumn("slice", spark_partition_id())
    )
    group_cols = ["shard", "per_shard"]
    partition_offset = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy("slice")
    ) - col("count")
    offsets_df = (
        partitioned_df.groupBy(*group_cols, "slice")
        .count()
        .withColumn("before", partition_offset)
    )
    content_hash = xxhash64(to_json("row"))
    local_index = (
        row_number().over(
            Window.partitionBy(*group_cols, "slice").orderBy(content_hash)
        )
        - 1
    )
    shard_index = floor((col("before") + local_index) / col("per_shard"))
    return (
        partitioned_df.join(offsets_df, [*group_cols, "slice"])
        .withColumn("shard", concat_ws("-", "shard", "per_shard", shard_index))
        .select(df.columns)
    )
