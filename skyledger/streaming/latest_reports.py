"""Streaming jobs that keep the latest report per aircraft: state by report time, and live counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.ingest.enrich import clean_hex, filter_position, flatten_points
from skyledger.ingest.messages import decode_messages
from skyledger.schemas import FULL_MESSAGE_SCHEMA, MESSAGE_SCHEMA
from skyledger.sources.dataset import Dataset
from skyledger.sources.replay import table_as_topic
from skyledger.storage.table import VersionedTable
from skyledger.storage.workspace import new_run_path
from skyledger.streaming.report_time import MAX_CLOCK_SKEW_S
from skyledger.streaming.runner import await_queries, for_each_batch

_LIVE_COUNT_COLUMNS = ["reg_number", "seq", "airline_iata", "status", "speed"]


def start_state_by_report_time(
    messages: DataFrame,
    table: VersionedTable,
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each aircraft's latest message by ``updated``, regardless of arrival order.

    Future-dated messages beyond the allowed clock skew are dropped, as they would block all valid
    updates until that time.
    """
    reports = (
        clean_hex(filter_position(decode_messages(messages, FULL_MESSAGE_SCHEMA)))
        .filter(F.col("updated") <= F.unix_seconds("sent_at") + MAX_CLOCK_SKEW_S)
        .select("seq", "updated", *MESSAGE_SCHEMA.names)
    )
    table.create_if_missing(reports.schema)

    def upsert_batch(batch_df: DataFrame) -> None:
        table.upsert(batch_df, ["reg_number"], ["updated", "seq"])

    return for_each_batch(reports, upsert_batch, checkpoint_dir, every)


def start_live_counts(
    reports: DataFrame,
    aircraft_table: VersionedTable,
    counts_table: VersionedTable,
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain aircraft counts by airline and status, based on each aircraft's latest report.

    ``counts_table`` is recomputed from the narrow ``aircraft_table`` after each batch rather than
    updated incrementally, so a replay cannot double-count.
    """

    def aggregate_counts(latest_reports: DataFrame) -> DataFrame:
        return latest_reports.groupBy("airline_iata", "status").agg(
            F.count("*").alias("aircraft"), F.avg("speed").alias("avg_speed")
        )

    def update_counts(batch_df: DataFrame) -> None:
        aircraft_table.upsert(batch_df, ["reg_number"], ["seq"])
        counts_table.replace(aggregate_counts(aircraft_table.read()))

    reports_with_position = reports.dropna(subset=["lat", "lng"]).select(
        _LIVE_COUNT_COLUMNS
    )
    counts_table.create_if_missing(aggregate_counts(reports_with_position).schema)
    return for_each_batch(reports_with_position, update_counts, checkpoint_dir, every)


def stream_state_by_report_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's latest position by report time, even if messages arrive out of order."""
    run_path = new_run_path(spark, "by-report-time")
    topic = table_as_topic(spark, Dataset(spark, data_dir).path("flight_messages"))
    table = VersionedTable(spark, f"{run_path}/table")
    await_queries(
        start_state_by_report_time(
            topic.read_stream(spark), table, f"{run_path}/progress"
        )
    )
    return flatten_points(table.read())


def stream_live_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return aircraft counts by airline and current status after processing all reports."""
    run_path = new_run_path(spark, "live-counts")
    topic = table_as_topic(
        spark,
        Dataset(spark, data_dir).path("flight_reports"),
        [*_LIVE_COUNT_COLUMNS, "lat", "lng"],
    )
    aircraft_table = VersionedTable(spark, f"{run_path}/aircraft")
    counts_table = VersionedTable(spark, f"{run_path}/counts")
    await_queries(
        start_live_counts(
            topic.read_stream(spark),
            aircraft_table,
            counts_table,
            f"{run_path}/progress",
        )
    )
    return counts_table.read()
