"""Parquet directories bucketed by key, so that joins on the key do not shuffle them.

Spark reads bucketing metadata only from its catalog, so each session that uses a bucketed
directory registers it as an external table, with a name derived from its path.
"""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from jobtide.runtime import estimate_size_bytes
from jobtide.sources import files

BYTES_PER_BUCKET = 512 * 1024 * 1024
_FEWEST_BUCKETS = 8
_MOST_BUCKETS = 65_536
# Spark reports an estimate in exabytes when the size is unknown.
_UNKNOWN_SIZE = 2**55

# Force Spark to write the `_SUCCESS` marker even if the cluster config disables it.
MARK_SUCCESS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def bucket_count(rows: DataFrame) -> int:
    """Return the bucket count for `rows`, or 0 if the data is too small or of unknown size."""
    size = estimate_size_bytes(rows)
    buckets = size // BYTES_PER_BUCKET
    return (
        min(buckets, _MOST_BUCKETS)
        if buckets >= _FEWEST_BUCKETS and size < _UNKNOWN_SIZE
        else 0
    )


def write_bucketed(
    rows: DataFrame, path: str, key: Sequence[str], buckets: int
) -> None:
    """Write `rows` to a new directory with one file per bucket, each sorted by key."""
    location = files.qualify_path(rows.sparkSession, path)
    writer = (
        rows.repartition(buckets, *key)
        .write.bucketBy(buckets, *key)
        .options(**MARK_SUCCESS)
    )
    writer.sortBy(*key).saveAsTable(_table_name(location), "parquet", path=location)


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, key: Sequence[str], buckets: int
) -> DataFrame:
    """Read a directory written by `write_bucketed`, preserving its bucketing."""
    location = files.qualify_path(spark, path)
    name = _table_name(location)
    escaped_path = location.replace("\\", r"\\").replace("'", r"\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()}) USING parquet "
        f"CLUSTERED BY ({', '.join(key)}) INTO {buckets} BUCKETS LOCATION '{escaped_path}'"
    )
    return spark.table(name)


def _table_name(location: str) -> str:
    return f"jobtide_{hashlib.sha256(location.encode()).hexdigest()[:24]}"
