"""Helpers for starting streaming queries and processing each micro-batch exactly once.

Each job takes a checkpoint directory and an optional trigger interval ``every``, such as
``"10 seconds"``. With an interval, the job runs until stopped. Without one, it processes all
available data and terminates.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skyledger.storage.table import VersionedTable

# Applied unless set on the session: keep operator state off-heap, and defer state eviction to the
# next batch with data instead of running an empty one.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

# Receives a batch and its metadata, which it must commit as table properties with its final write.
BatchMetadataHandler = Callable[[DataFrame, dict[str, Any]], None]


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame], None],
    checkpoint_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Pass new and updated rows to ``handler``, which must be idempotent as batches may be replayed."""
    writer = stream.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: handler(batch_df)
    )
    return _start(stream.sparkSession, writer, checkpoint_dir, every)


def for_each_named_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, str], object],
    checkpoint_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Pass each batch to ``handler`` with a unique name that is stable across replays."""

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        query_id = rows.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(rows, f"{query_id}/{batch_id}")

    return _start(
        stream.sparkSession,
        stream.writeStream.foreachBatch(process_batch),
        checkpoint_dir,
        every,
    )


def append_to_folder(
    stream: DataFrame, path: str, checkpoint_dir: str, every: str | None
) -> StreamingQuery:
    """Append each row to a Parquet directory exactly once."""
    writer = stream.writeStream.format("parquet").option("path", path)
    return _start(stream.sparkSession, writer, checkpoint_dir, every)


def once_per_batch(
    stream: DataFrame,
    state_table: VersionedTable,
    handler: BatchMetadataHandler,
    checkpoint_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Apply each batch to ``state_table`` exactly once, for updates that are not idempotent.

    ``handler`` must commit the batch metadata with its write to ``state_table``. If the job fails
    after that write, the replayed batch is identified by its metadata and skipped.
    """

    def process_batch(rows: DataFrame, batch_name: str) -> None:
        if state_table.properties().get("batch") != batch_name:
            handler(rows, {"batch": batch_name})

    return for_each_named_batch(stream, process_batch, checkpoint_dir, every)


def once_per_ordered_batch(
    stream: DataFrame,
    order_column: str,
    state_table: VersionedTable,
    handler: BatchMetadataHandler,
    checkpoint_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Like ``once_per_batch``, but require batches to be ordered by the integer ``order_column``.

    The ``clock`` metadata entry is the column's high-water mark. A batch that starts below it fails
    the job, since it would otherwise silently produce incorrect results.
    """

    def process_batch(rows: DataFrame, batch_metadata: dict[str, Any]) -> None:
        batch_min, batch_max = rows.agg(
            F.min(order_column), F.max(order_column)
        ).first()
        if batch_min is None:
            return
        high_water_mark = state_table.properties().get("clock", batch_min)
        if batch_min < high_water_mark:
            raise ValueError(
                f"batch out of order: it starts at {order_column} {batch_min}, before {high_water_mark}"
            )
        handler(rows, batch_metadata | {"clock": batch_max})

    return once_per_batch(stream, state_table, process_batch, checkpoint_dir, every)


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Cache ``rows`` for the duration of the context so that multiple outputs can reuse them."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the rest and raise its exception."""
    try:
        while pending := [
            query for query in queries if query.isActive or query.exception()
        ]:
            for query in pending:
                query.awaitTermination(1)
    finally:
        for query in queries:
            query.stop()


def _start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    every: str | None,
) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    unset_keys = [key for key in STREAM_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STREAM_DEFAULTS[key])
    try:
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
