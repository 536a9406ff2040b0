"""Deduplicate flight records, since every poll resends the unchanged ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType

from skyledger.operators.local_copies import drop_duplicates_within_batch
from skyledger.schemas import RECORD_SCHEMA
from skyledger.sources.dataset import Dataset
from skyledger.sources.replay import table_as_topic
from skyledger.storage.workspace import new_run_path
from skyledger.streaming.runner import append_to_folder, await_queries


def deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate reports on all record fields, keeping the first to arrive.

    Duplicates can arrive arbitrarily late, so there is no watermark. The state holds a 32-byte digest
    per distinct record.
    """
    # Adding zero normalises -0.0 to 0.0; they are numerically equal but serialise differently.
    fields = [
        (F.col(f.name) + 0.0).alias(f.name) if f.dataType == DoubleType() else f.name
        for f in RECORD_SCHEMA
    ]
    hashed_reports = reports.withColumn(
        "digest", F.unhex(F.sha2(F.to_json(F.struct(*fields)), 256))
    )
    return (
        drop_duplicates_within_batch(hashed_reports, ["digest"])
        .dropDuplicates(["digest"])
        .drop("digest")
    )


def start_deduplication(
    reports: DataFrame, path: str, checkpoint_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append each distinct record to ``path`` once, with the ``seq`` of one of its occurrences."""
    return append_to_folder(
        deduplicate_reports(reports.select("seq", *RECORD_SCHEMA.names)),
        path,
        checkpoint_dir,
        every,
    )


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated records of the report stream."""
    run_path = new_run_path(spark, "distinct-records")
    topic = table_as_topic(spark, Dataset(spark, data_dir).path("flight_reports"))
    await_queries(
        start_deduplication(
            topic.read_stream(spark), f"{run_path}/records", f"{run_path}/progress"
        )
    )
    return spark.read.parquet(f"{run_path}/records")
