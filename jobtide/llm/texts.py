"""Helpers for applying vectorised functions to a text column in size-bounded chunks.

Arrow batches and Python workers use memory outside the executor heap, which Spark can neither
track nor spill. Inputs and results are therefore transferred in small batches. Workers are reused
across tasks, so each task releases its freed memory to the OS.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from jobtide.runtime import ship_package, ensure_parallelism

# Sized so that the arrays built from one chunk fit in a core's cache.
CHUNK_BYTES = 1 << 18
# Each running task holds several copies of a batch, in the executor and in its Python worker.
BATCH_BYTES = 1 << 20
# Per-row overhead, which bounds a chunk's row count even when all its texts are empty.
_ROW_BYTES = 64
_BATCH_LIMIT_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

TextFunction = Callable[[Column | str], Column]


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package, and limit Arrow batches to `BATCH_BYTES` unless the session sets a limit.

    The limit is left set because Spark only reads it at query execution time. A row that exceeds
    the limit is still sent in full.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_LIMIT_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_LIMIT_CONFIG_KEY, BATCH_BYTES)


def release_memory() -> None:
    """Release unused memory held by this process's Arrow and C allocators back to the OS."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_text_chunks(
    texts: pa.Array, size: int = CHUNK_BYTES
) -> Iterator[tuple[slice, list[str]]]:
    """Yield (row slice, texts) for consecutive chunks of about `size` bytes, never splitting a text.

    Nulls become empty strings, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    start = 0
    for chunk in _rechunk_batches([texts], size):
        yield slice(start, start + len(chunk)), chunk
        start += len(chunk)


def make_text_udf(
    func: Callable[[list[str]], Sequence | pa.Array],
    return_type: str,
    size: int = CHUNK_BYTES,
) -> TextFunction:
    """Create an Arrow UDF from `func`, which takes a chunk of texts and returns one value per text."""
    prepare_workers(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _rechunk_batches(batches, size):
            yield from _split_into_batches(pa.array(func(texts), arrow_type))
        release_memory()

    return arrow_udf(process_texts, spark_type)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `func` to Arrow batches of text rows in the scan task. It may emit any number of rows."""
    prepare_workers(df.sparkSession)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    return ensure_parallelism(df).mapInArrow(process_batches, schema)


def _rechunk_batches(batches: Iterable[pa.Array], size: int) -> Iterator[list[str]]:
    """Regroup texts into chunks of about `size` bytes, independent of input batch boundaries."""
    chunk, used_bytes = [], 0
    for batch in batches:
        for raw in batch.cast(pa.large_binary()).fill_null(b"").to_pylist():
            overflows, used_bytes = divmod(used_bytes + len(raw) + _ROW_BYTES, size)
            if overflows and chunk:
                yield chunk
                chunk = []
            chunk.append(raw.decode(errors="replace"))
    if chunk:
        yield chunk


def _split_into_batches(values: pa.Array) -> Iterator[pa.Array]:
    """Yield slices with a fixed row count, chosen so that they average `BATCH_BYTES`."""
    rows_per_batch = max(
        1, len(values) * BATCH_BYTES // max(values.nbytes, BATCH_BYTES)
    )
    for start in range(0, len(values), rows_per_batch):
        yield values[start : start + rows_per_batch]
