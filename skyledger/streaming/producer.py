"""Streaming feed producer for snapshots that a poller continuously writes to a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyledger.plans.feeds.producers import send_snapshots
from skyledger.sources.files import read_api_snapshots
from skyledger.streaming.runner import await_queries, for_each_named_batch


def start_snapshot_producer(
    snapshots: DataFrame, topic: str, progress: str, every: str | None = None
) -> StreamingQuery:
    """Publish each new snapshot's records at least once. A failure may duplicate the last batch."""
    return for_each_named_batch(
        snapshots,
        lambda batch_df, batch_name: send_snapshots(batch_df, topic, batch_name),
        progress,
        every,
    )


def follow_snapshots(
    spark: SparkSession,
    snapshots: str,
    topic: str,
    progress: str,
    every: str | None = None,
) -> None:
    """Publish the snapshots added to a directory since the last checkpoint in ``progress``."""
    await_queries(
        start_snapshot_producer(
            read_api_snapshots(spark, snapshots, stream=True), topic, progress, every
        )
    )
