"""Parquet outputs partitioned by day."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.operators.latest import deduplicate
from skyledger.storage.filesystem import Folder


class DailyLog:
    """An append-only log deduplicated by ``seq`` and readable as plain Parquet.

    Rows with the same ``seq`` must be exact duplicates, so that they land in the same day partition.
    The stored rows are the only state, so there is no watermark to drop late data. Appends are
    idempotent: retrying a batch, even a partially written one, adds only the missing rows.
    """

    def __init__(self, spark: SparkSession, path: str, day: str, schema: StructType):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._day = day
        self._schema = schema
        self._folder.create()

    def read(self) -> DataFrame:
        """Read all stored rows."""
        return self._read(self._folder.path)

    def append_new(
        self,
        df: DataFrame,
        derive: Callable[[DataFrame], DataFrame] = lambda new_df: new_df,
    ) -> None:
        """Append the rows whose ``seq`` is not stored yet. ``df`` is evaluated twice.

        The lookup scans only the ``seq`` column of the affected partitions, within the batch's ``seq``
        range, so cost scales with the batch rather than the history. ``derive`` adds columns after
        deduplication, so they are computed for new rows only.
        """
        days, min_seq, max_seq = df.agg(
            F.collect_set(self._day), F.min("seq"), F.max("seq")
        ).first()
        if not days:
            return
        new_df = deduplicate(df, "seq")
        partitions = (f"{self._day}={day.isoformat()}" for day in days)
        existing_paths = [
            self._folder / name for name in partitions if self._folder.has(name)
        ]
        if existing_paths:
            existing_df = self._read(*existing_paths).filter(
                F.col("seq").between(min_seq, max_seq)
            )
            new_df = new_df.join(existing_df, "seq", "left_anti")
        writer = derive(new_df).select(*self._schema.names).write.mode("append")
        # With the default attempt id, the commit would pick up partial output left by a killed job.
        writer = writer.option(
            "mapreduce.job.application.attempt.id", uuid.uuid4().int % 2**31
        )
        writer.partitionBy(self._day).parquet(self._folder.path)

    def _read(self, *paths: str) -> DataFrame:
        reader = self._spark.read.schema(self._schema).option(
            "basePath", self._folder.path
        )
        return reader.parquet(*paths).select(*self._schema.names)


class VersionedDailyTable:
    """A table partitioned by day whose partitions can be overwritten independently.

    Each run adds a new version (``edition``) to every partition it writes, and readers use each
    partition's latest committed version. Nothing is deleted, so a failed rerun loses no data.
    """

    def __init__(self, spark: SparkSession, path: str, day: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._day = day

    def replace_days(self, df: DataFrame) -> None:
        """Overwrite the day partitions present in ``df``."""
        edition = f"e{len(self._folder.glob('_editions/*.started')) + 1:06d}"
        self._folder.write_text(f"_editions/{edition}.started", "")
        writer = df.withColumn("edition", F.lit(edition)).write.mode("append")
        writer.partitionBy(self._day, "edition").parquet(self._folder.path)
        self._folder.write_text(f"_editions/{edition}.finished", df.schema.toDDL())

    def read(self) -> DataFrame:
        """Read the latest committed version of every partition."""
        markers = self._folder.glob("_editions/*.finished")
        if not markers:
            raise FileNotFoundError(f"no finished edition at {self._folder.path}")
        committed, latest_paths = set(markers), {}
        for path in self._folder.glob(f"{self._day}=*/edition=*"):
            day, _, edition = path.partition("/edition=")
            if f"_editions/{edition}.finished" in committed:
                latest_paths[day] = self._folder / path
        schema = StructType.fromDDL(self._folder.read_text(markers[-1]))
        reader = self._spark.read.schema(schema).option("basePath", self._folder.path)
        return reader.parquet(*latest_paths.values()).select(*schema.names)
