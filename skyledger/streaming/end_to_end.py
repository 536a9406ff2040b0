"""End-to-end pipelines from a source feed through the message topic to the current-state table.

The first run in an output directory creates an empty table. Later runs, from either feed, write to
the same topic and table, and their records take precedence over those of all earlier runs.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from skyledger.ingest.enrich import flatten_points
from skyledger.plans.feeds.producers import (
    publish_csv_files,
    publish_snapshots,
    with_file_ids,
    with_poll_ids,
)
from skyledger.schemas import SERVED_SCHEMA
from skyledger.sources.dataset import Dataset
from skyledger.storage.workspace import new_run_path
from skyledger.streaming.current_state import run_current_state


def snapshots_to_table(
    spark: SparkSession, snapshots: str, airport_file: str, out: str
) -> DataFrame:
    """Publish and consume API snapshots, writing the topic, table and checkpoint under ``out``."""
    topic = publish_snapshots(spark, snapshots, f"{out}/topic")
    return run_current_state(
        spark, topic, airport_file, f"{out}/table", f"{out}/progress"
    )


def csv_files_to_table(
    spark: SparkSession, files: str, airport_file: str, out: str
) -> DataFrame:
    """Publish and consume flight CSV files, also writing a report of invalid files under ``out``."""
    topic = publish_csv_files(spark, files, f"{out}/topic", f"{out}/faults")
    return run_current_state(
        spark, topic, airport_file, f"{out}/table", f"{out}/progress"
    )


def api_to_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid record for each aircraft in the API feed."""
    dataset = Dataset(spark, data_dir)
    run_path = new_run_path(spark, "from-snapshots")
    state_df = snapshots_to_table(
        spark, dataset.path("api_snapshots"), dataset.path("airports"), run_path
    )
    return flatten_points(with_poll_ids(state_df))


def csv_to_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last published record for each aircraft in the CSV feed."""
    dataset = Dataset(spark, data_dir)
    run_path = new_run_path(spark, "from-csv")
    state_df = csv_files_to_table(
        spark, dataset.path("flight_csv_lines"), dataset.path("airports"), run_path
    )
    return flatten_points(with_file_ids(state_df))


def both_feeds_to_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table state after each of three runs on a shared topic: CSV, API, then CSV again."""
    dataset = Dataset(spark, data_dir)
    run_path = new_run_path(spark, "both-feeds")
    csv_feed = (csv_files_to_table, "flight_csv_lines")
    api_feed = (snapshots_to_table, "api_snapshots")
    lineage_exprs = [
        "int(publication) AS sent_in_run",
        "bigint(source_id) AS source_id",
        "item_no",
    ]
    state_dfs = [
        run_pipeline(
            spark, dataset.path(feed_name), dataset.path("airports"), run_path
        ).selectExpr(f"{run_number} AS after_run", *lineage_exprs, *SERVED_SCHEMA.names)
        for run_number, (run_pipeline, feed_name) in enumerate(
            [csv_feed, api_feed, csv_feed], start=1
        )
    ]
    return flatten_points(reduce(DataFrame.unionByName, state_dfs))
