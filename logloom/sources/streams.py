"""Run streaming queries with a foreachBatch sink."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from logloom.session import set_defaults

# Late data is never dropped, so state never expires. Keep it on disk rather than on the heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    checkpoint_location: str,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new and updated rows to ``process_batch``.

    With an ``interval`` the query keeps running; otherwise it stops once all available data is
    processed. The last batch is replayed after a crash, so ``process_batch`` must be idempotent.
    """
    set_defaults(stream_df.sparkSession, _ROCKSDB_STATE_CONF)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(lambda batch_df, _: process_batch(batch_df))
        .option("checkpointLocation", checkpoint_location)
        .trigger(**trigger)
        .start()
    )
