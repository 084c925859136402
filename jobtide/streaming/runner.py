"""Start streaming queries that write micro-batches to warehouse tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from jobtide.runtime import session_setting
from jobtide.sources.warehouse import Warehouse

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_micro_batch: Callable[[DataFrame, int], object],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `process_micro_batch(micro_batch, epoch_id)` for each micro-batch of `stream_df`.

    If `every` is set to a trigger interval such as "5 minutes", the query runs indefinitely;
    otherwise it stops after processing the available data. The checkpoint is stored in the
    warehouse under `name`. The last micro-batch is replayed after an interruption, so
    `process_micro_batch` must be idempotent.

    None of these streams use a watermark, because duplicates and late rows must be handled however
    late they arrive. State is therefore unbounded, and is stored in RocksDB unless the session
    configures another provider. Its shuffle partition count is fixed when the query first runs.
    """
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", warehouse.path(f"streams/{name}/progress"))
        .foreachBatch(process_micro_batch)
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    spark = stream_df.sparkSession
    # A streaming query copies the session configuration when it starts.
    with session_setting(
        spark,
        _STATE_STORE_PROVIDER_KEY,
        spark.conf.get(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER),
    ):
        return writer.start()
