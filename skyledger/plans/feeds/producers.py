"""Producers that publish polled snapshots and flight CSV files as messages to a topic."""

import logging

from pyspark.sql import DataFrame, SparkSession

from skyledger.ingest.enrich import flatten_points
from skyledger.ingest.flight_csv import CSV_ORDER, FlightFiles
from skyledger.ingest.messages import decode_messages
from skyledger.ingest.snapshots import (
    SNAPSHOT_ORDER,
    record_number_bounds,
    snapshot_messages,
)
from skyledger.schemas import CSV_MESSAGE_SCHEMA, FULL_MESSAGE_SCHEMA
from skyledger.sources.dataset import Dataset
from skyledger.sources.files import read_api_snapshots, read_csv_lines, write_flight_csv
from skyledger.sources.publishing import publish
from skyledger.sources.topic import PUBLISHED_SCHEMA, Topic
from skyledger.storage.workspace import new_run_path, stored_for_now

logger = logging.getLogger(__name__)


def send_snapshots(
    snapshots: DataFrame, topic: str, retry_key: str | None = None
) -> Topic:
    """Publish the records of every valid poll in ``snapshots``, ordered by poll and record number."""
    with stored_for_now(record_number_bounds(snapshots)) as ranges:
        return publish(
            snapshot_messages(snapshots), ranges, SNAPSHOT_ORDER, topic, retry_key
        )


def publish_snapshots(spark: SparkSession, snapshots: str, topic: str) -> Topic:
    """Publish the records of every valid poll, skipping failed and malformed polls."""
    return send_snapshots(read_api_snapshots(spark, snapshots), topic)


def publish_csv_files(
    spark: SparkSession, files: str, topic: str, faults: str
) -> Topic:
    """Publish flight CSV records, and append rejected and partially processed files to ``faults``."""
    flight_files = FlightFiles(read_csv_lines(spark, files))
    flight_files.faults.write.mode("append").parquet(faults)
    if fault_count := flight_files.faults.count():
        logger.warning(
            "%d flight files were refused or stopped; see %s", fault_count, faults
        )
    return publish(
        flight_files.messages(), flight_files.line_ranges(), CSV_ORDER, topic
    )


def record_csv_files(spark: SparkSession, archive: str, out: str) -> None:
    """Export archived reports as flight CSV files, which can be replayed in place of the live feed."""
    write_flight_csv(spark.read.parquet(archive), out)


def with_poll_ids(df: DataFrame) -> DataFrame:
    """Replace the publish metadata with the source poll table's ``snapshot_id`` and ``record_no``."""
    return _replace_publish_metadata(
        df, "bigint(source_id) AS snapshot_id", "int(item_no) AS record_no"
    )


def with_file_ids(df: DataFrame) -> DataFrame:
    """Replace the publish metadata with the source CSV line table's ``file_id`` and ``line_no``."""
    return _replace_publish_metadata(
        df, "bigint(source_id) AS file_id", "item_no AS line_no"
    )


def publish_api_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the polled snapshots to a new topic and read the decoded messages back."""
    dataset = Dataset(spark, data_dir)
    out = new_run_path(spark, "snapshot-messages")
    topic = publish_snapshots(spark, dataset.path("api_snapshots"), f"{out}/topic")
    return flatten_points(
        with_poll_ids(decode_messages(topic.read(spark), FULL_MESSAGE_SCHEMA))
    )


def publish_flight_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the flight CSV files to a new topic and read the decoded messages back."""
    dataset = Dataset(spark, data_dir)
    out = new_run_path(spark, "csv-messages")
    topic = publish_csv_files(
        spark, dataset.path("flight_csv_lines"), f"{out}/topic", f"{out}/faults"
    )
    return flatten_points(
        with_file_ids(decode_messages(topic.read(spark), CSV_MESSAGE_SCHEMA))
    )


def _replace_publish_metadata(df: DataFrame, *id_exprs: str) -> DataFrame:
    return df.selectExpr(*id_exprs, "*").drop(*PUBLISHED_SCHEMA.names)
