"""Deterministic, bounded-size sampling for model training."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

# The pre-filter oversamples by this factor to compensate for duplicates.
_OVERSAMPLING_FACTOR = 4


def sample_bottom_k(df: DataFrame, sample_size: int, *aggregates: Column) -> pa.Table:
    """Return up to `sample_size` of the smallest distinct `draw` hashes, with their `aggregates`.

    Rows are pre-filtered during the scan, so the sort input does not grow with the number of tasks.
    """
    fraction = _OVERSAMPLING_FACTOR * sample_size / max(1, df.count())
    candidates_df = df.filter(col("draw") / 2.0**64 + 0.5 <= fraction)
    return (
        candidates_df.groupBy("draw")
        .agg(*aggregates)
        .orderBy("draw")
        .limit(sample_size)
        .toArrow()
    )
