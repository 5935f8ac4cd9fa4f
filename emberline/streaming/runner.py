"""Helpers for starting streaming queries.

Each stream stores its tables and checkpoint in one directory; restart it with the same directory
to resume. With ``interval=None`` it processes all available input and then stops. With a trigger
interval such as ``"1 minute"`` it keeps running.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from emberline.filesystem import SharedPath
from emberline.workspace import checkpoint

_STREAMING = "org.apache.spark.sql.execution.streaming"
# State grows with the number of keys, so it is kept on disk rather than on the heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider"
}
# A plain rename is atomic on local disk, and Spark's default manager spawns several processes per rename.
_CHECKPOINT_MANAGER_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
}
_query_start_lock = Lock()

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class StreamHandle:
    """A started streaming ``query`` and a ``read`` function that returns its output so far."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def final(self) -> DataFrame:
        """Wait for the query to terminate and return its result."""
        self.query.awaitTermination()
        return self.read()


def start(
    spark: SparkSession, writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query with its checkpoint under ``folder``."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    is_local = SharedPath(spark, folder).qualified().startswith("file:")
    with _query_start_lock, _apply_default_conf(
        spark,
        _ROCKSDB_STATE_STORE_CONF | (_CHECKPOINT_MANAGER_CONF if is_local else {}),
    ):
        return (
            writer.option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )


def start_batch_stream(
    df: DataFrame, handler: BatchHandler, folder: str, interval: str | None
) -> StreamingQuery:
    """Call ``handler`` on each micro-batch. It must be idempotent, as the last batch may be replayed."""
    return start(
        df.sparkSession, df.writeStream.foreachBatch(handler), folder, interval
    )


def start_update_stream(
    aggregated_df: DataFrame, handler: BatchHandler, folder: str, interval: str | None
) -> StreamingQuery:
    """Run an aggregation in update mode with on-disk state, passing each batch's updated rows to ``handler``."""

    def checkpoint_and_process(updates_df: DataFrame, batch_id: int) -> None:
        # Spark commits state as a batch is consumed, so read it once in full even if ``handler`` skips it.
        handler(checkpoint(updates_df), batch_id)

    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(
        checkpoint_and_process
    )
    return start(aggregated_df.sparkSession, writer, folder, interval)


@contextmanager
def _apply_default_conf(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings not already set on the session. A query copies them at startup."""
    unset_keys = [key for key in settings if not spark.conf.get(key, None)]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
