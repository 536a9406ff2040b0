"""Sessionize each aircraft's reports into periods of continuous contact.

Spark's session windows emit a session only after the watermark closes it. This job uses the output
table as its state, so open sessions are visible immediately and reports may arrive in any order.
"""

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.columns import floor_to_multiple
from skyledger.functions.times import DAY_S
from skyledger.sources.dataset import Dataset
from skyledger.sources.replay import table_as_topic
from skyledger.storage.table import VersionedTable
from skyledger.storage.workspace import new_run_path
from skyledger.streaming.report_time import is_timely
from skyledger.streaming.runner import await_queries, once_per_batch

MAX_GAP_S = 1800
MAX_DELAY_S = DAY_S


def start_contact_sessions(
    reports: DataFrame,
    table: VersionedTable,
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain contact sessions in ``table``. Read them with ``read_current_sessions``.

    Each batch is pre-aggregated to one span per aircraft and 30-minute bucket, so even a skewed key
    contributes few rows to the merge. Only sessions recent enough to be affected are read.
    """
    report_spans = reports.filter(
        is_timely(MAX_DELAY_S) & F.col("reg_number").isNotNull()
    ).selectExpr(
        "reg_number",
        "updated AS start_s",
        "updated AS end_s",
        "1L AS reports",
        "alt AS max_alt",
    )
    table.create_if_missing(report_spans.withColumn("superseded", F.lit(False)).schema)

    def update_sessions(batch_df: DataFrame, batch_metadata: dict[str, Any]) -> None:
        min_start_s = batch_df.agg(F.min("start_s")).first()[0]
        if min_start_s is None:
            return
        spans = batch_df.groupBy(
            "reg_number", floor_to_multiple("start_s", MAX_GAP_S).alias("slot")
        ).agg(*_span_aggregates())
        existing_sessions = table.read(
            where=F.col("end_s") >= min_start_s - MAX_GAP_S
        ).filter("NOT superseded")
        updates = _compute_session_updates(
            existing_sessions.drop("superseded"), spans.drop("slot")
        )
        table.upsert(
            updates,
            ["reg_number", "start_s"],
            ["superseded", "reports"],
            **batch_metadata,
        )

    return once_per_batch(report_spans, table, update_sessions, checkpoint_dir, every)


def read_current_sessions(table: VersionedTable) -> DataFrame:
    """Return the current sessions, excluding those merged into another by a late report."""
    return table.read().filter("NOT superseded").drop("superseded")


def stream_contact_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's contact sessions, split on gaps of more than 30 minutes."""
    run_path = new_run_path(spark, "sessions")
    table = VersionedTable(spark, f"{run_path}/sessions")
    required_columns = ["received_at", "reg_number", "updated", "alt"]
    topic = table_as_topic(
        spark, Dataset(spark, data_dir).path("flight_reports"), required_columns
    )
    await_queries(
        start_contact_sessions(topic.read_stream(spark), table, f"{run_path}/progress")
    )
    return read_current_sessions(table)


def _span_aggregates() -> list[Column]:
    return [
        F.min("start_s").alias("start_s"),
        F.max("end_s").alias("end_s"),
        F.sum("reports").alias("reports"),
        F.max("max_alt").alias("max_alt"),
    ]


def _compute_session_updates(
    existing_sessions: DataFrame, spans: DataFrame
) -> DataFrame:
    """Return the sessions created or extended by ``spans``, plus the existing ones they supersede."""
    aircraft_window = Window.partitionBy("reg_number").orderBy("start_s", "is_new")
    max_previous_end_s = F.max("end_s").over(
        aircraft_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessionized_spans = (
        existing_sessions.withColumn("is_new", F.lit(False))
        .unionByName(spans.withColumn("is_new", F.lit(True)))
        .withColumn(
            "leads",
            F.coalesce(F.col("start_s") - max_previous_end_s > MAX_GAP_S, F.lit(True)),
        )
        .withColumn("session", F.count_if("leads").over(aircraft_window))
    )
    updated_sessions = (
        sessionized_spans.groupBy("reg_number", "session")
        .agg(*_span_aggregates(), F.max("is_new").alias("changed"))
        .filter("changed")
        .select(*existing_sessions.columns, F.lit(False).alias("superseded"))
    )
    superseded_sessions = sessionized_spans.filter("NOT is_new AND NOT leads")
    return updated_sessions.union(
        superseded_sessions.select(*existing_sessions.columns, F.lit(True))
    )
