"""Replay stored tables as streams, to run streaming jobs over historical data."""

import math
from collections.abc import Iterator, Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.sources.topic import FolderTopic, max_batch_bytes
from skyledger.storage.filesystem import Folder
from skyledger.storage.workspace import create_scratch_folder

MIN_BATCHES = 3
MAX_ROWS_PER_COPIED_FILE = 60_000


def estimate_batch_count(spark: SparkSession, path: str) -> int:
    """Estimate how many micro-batches the table needs to fit the batch size limit, at least ``MIN_BATCHES``."""
    return max(
        math.ceil(Folder(spark, path).size() / max_batch_bytes(spark)), MIN_BATCHES
    )


def table_as_topic(
    spark: SparkSession, path: str, columns: Sequence[str] = ("*",)
) -> FolderTopic:
    """Expose a Parquet table as a topic of about ``estimate_batch_count`` micro-batches, in no particular order.

    The table is streamed in place unless it has too few files, in which case it is copied to smaller ones.
    """
    df = spark.read.parquet(path).select(*columns)
    batches = estimate_batch_count(spark, path)
    if len(df.inputFiles()) < batches:
        path = create_scratch_folder(spark) / "rows"
        rows_per_file = min(math.ceil(df.count() / batches), MAX_ROWS_PER_COPIED_FILE)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return FolderTopic(
        path, df.schema, batch_bytes=math.ceil(Folder(spark, path).size() / batches)
    )


class Replay:
    """Replays ``df`` into a topic one chunk at a time, in ascending ``chunk_id`` order."""

    def __init__(self, df: DataFrame, chunk_id: Column, batch_bytes: int | None = None):
        self._folder = create_scratch_folder(df.sparkSession)
        chunked_df = df.withColumn("instalment", F.format_string("%06d", chunk_id))
        chunked_df.write.partitionBy("instalment").parquet(self._folder / "waiting")
        self.topic = FolderTopic(
            self._folder / "delivered/*", df.schema, batch_bytes=batch_bytes
        )

    @classmethod
    def in_order(cls, df: DataFrame, order_col: Column, batches: int) -> Self:
        """Range-partition ``df`` by the numeric ``order_col`` into roughly equal chunks of one micro-batch each."""
        percentiles = [i / batches for i in range(1, batches + 1)]
        bounds = (
            df.agg(F.percentile_approx(order_col, percentiles, 100 * batches)).first()[
                0
            ]
            or []
        )
        exceeded_bounds = F.filter(F.lit(bounds[:-1]), lambda bound: order_col > bound)
        return cls(df, F.size(exceeded_bounds), batch_bytes=2**63 - 1)

    def deliveries(self) -> Iterator[int]:
        """Publish one chunk to the topic per iteration and yield its id.

        Yields once even for empty input, so that the job still runs and creates its outputs.
        """
        pending_paths = self._folder.glob("waiting/instalment=*")
        for path in pending_paths:
            chunk_id = path.partition("=")[2]
            self._folder.move(path, f"delivered/{chunk_id}")
            yield int(chunk_id)
        if not pending_paths:
            yield 0
