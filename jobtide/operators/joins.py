"""Join strategies that handle key skew or avoid a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
    zeroifnull,
)

from jobtide.runtime import checkpoint_eagerly, get_shuffle_partitions

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
_BYTES_PER_VALUE = 16

ROWS_PER_SALT = 1_000
_SALTS_PER_REDUCER = 8
_MOST_HOT_KEYS = 10_000

# Maximum number of keys in a filter pushed down to the scan. Larger key sets use a join.
MAX_PUSHED_KEYS = 20_000
# Key sets above this size also use a join. Spark renders the full filter for every scan in every
# revision of every dependent plan, and retains those plan strings after the query ends.
MAX_PUSHED_BYTES = 8 * 1024
# Maximum number of rows in a Bloom filter. At two longs per row, this is 64 MB.
_BLOOM_WORDS = 1 << 22


def fits_broadcast(table: DataFrame) -> bool:
    """Scan `table` to estimate its size, and return whether it is small enough to broadcast."""
    return table.agg(_estimate_total_bytes(table)).first()[0] <= MAX_BROADCAST_BYTES


def _estimate_total_bytes(table: DataFrame) -> Column:
    """Build an aggregate expression that estimates the size of `table` in bytes."""
    row_bytes = lit(_BYTES_PER_VALUE * len(table.columns))
    for name, dtype in table.dtypes:
        if dtype.startswith(("string", "binary", "array", "struct")):
            row_bytes += zeroifnull(octet_length(col(name).cast("string")))
    return zeroifnull(F.sum(row_bytes))


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if `table` is small enough; otherwise joins with it shuffle.

    The table is checkpointed, so it is computed only once for the size check and all joins.
    """
    table = checkpoint_eagerly(table)
    return broadcast(table) if fits_broadcast(table) else table


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `rows`, which may be skewed, to `table`, which has few rows per key.

    Rows with a hot key are salted across reducers by a hash of `spread_by`, and the matching rows
    of `table` are replicated for each salt. Other keys join as usual: beyond the most frequent
    ones, no key can hold more than 1/10,000 of the rows. The salt depends only on the data, so
    task retries are deterministic. `how` must be `inner` or one of the left join types.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    key_hash = xxhash64(*on)
    hot_key_salts = least(
        ceil(col("count") / ROWS_PER_SALT), lit(_SALTS_PER_REDUCER * num_partitions)
    )
    hot_keys = broadcast(
        rows.groupBy(key_hash.alias("_hot_key"))
        .count()
        .filter(col("count") > ROWS_PER_SALT)
        .orderBy(desc("count"), "_hot_key")
        .limit(_MOST_HOT_KEYS)
        .select("_hot_key", hot_key_salts.alias("_salts"))
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.join(hot_keys, key_hash == col("_hot_key"), "left")
        return with_salt_counts.select(*df.columns, salt.alias("_salt"))

    # Join keys need the same types on both sides to produce the same hash.
    table = table.withColumns(
        {name: col(name).cast(dict(rows.dtypes)[name]) for name in on}
    )
    num_salts = coalesce("_salts", lit(1))
    salted_rows = add_salt(rows, pmod(xxhash64(*spread_by), num_salts))
    replicated_table = add_salt(table, explode(sequence(lit(0), num_salts - 1)))
    return salted_rows.join(replicated_table, [*on, "_salt"], how).drop("_salt")


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if `table` is small enough, otherwise fall back to `salted_join`."""
    if fits_broadcast(table):
        return rows.join(broadcast(table), list(on), how)
    return salted_join(rows, table, on, spread_by, how)


def bloom_prefilter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep rows that match a row of `keys` on all its columns, allowing false positives.

    The keys are broadcast as a Bloom filter of bounded size, so `rows` is never shuffled.
    """
    key_hash = xxhash64(*keys.columns)
    word_index = pmod(key_hash, lit(_BLOOM_WORDS))
    first_bit, second_bit, third_bit = (
        call_function(
            "shiftleft", lit(1).cast("long"), shiftright(key_hash, n).cast("int")
        )
        for n in (40, 46, 52)
    )
    mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom = keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(broadcast(bloom), might_contain, "left_semi")


def build_key_filter(keys: DataFrame) -> Column | None:
    """Build an IN filter on every column of `keys`, or return None if they exceed the limits.

    Unlike a join, the filter is pushed down to the scan, which prunes buckets and row groups.
    """
    within_limits = (count("*") <= MAX_PUSHED_KEYS) & (
        _estimate_total_bytes(keys) <= MAX_PUSHED_BYTES
    )
    value_sets = (when(within_limits, collect_set(name)) for name in keys.columns)
    # Keep the values in the JVM to avoid separate Py4J calls for each literal.
    java_row = (
        keys.limit(MAX_PUSHED_KEYS + 1).agg(within_limits, *value_sets)._jdf.first()
    )
    if not java_row.getBoolean(0):
        return None
    condition = lit(True)
    for index, name in enumerate(keys.columns, 1):
        condition &= Column(col(name)._jc.isInCollection(java_row.getList(index)))
    return condition
