"""Windowed traffic counts, maintained incrementally in persisted tables.

Each batch upserts the windows it changed. A window's ``reports`` count increases monotonically, so
it serves as the version column, even during a replay. There is no watermark: reports may arrive in
any order, and none are dropped as late data.
"""

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from skyledger.functions.columns import floor_to_multiple
from skyledger.functions.times import HOUR_S
from skyledger.ingest.airports import build_static_airport_lookup
from skyledger.ingest.enrich import lookup_airports
from skyledger.operators.broadcast import broadcast_if_small
from skyledger.schemas import EN_ROUTE
from skyledger.sources.dataset import Dataset
from skyledger.sources.replay import table_as_topic
from skyledger.storage.table import VersionedTable
from skyledger.storage.workspace import new_run_path, stored_for_now
from skyledger.streaming.report_time import is_timely
from skyledger.streaming.runner import (
    append_to_folder,
    await_queries,
    for_each_batch,
    once_per_batch,
)

QUARTER_HOUR_S = 900
MAX_DELAY_S = HOUR_S

_INBOUND_STATE_KEY = ["quarter_s", "arr_iata", "reg_number"]
_INBOUND_SCHEMA = (
    "window_start timestamp, arr_iata string, aircraft bigint, reports bigint"
)


def start_traffic_windows(
    reports: DataFrame,
    airports: DataFrame,
    table: VersionedTable,
    untimely_path: str,
    checkpoint_dir: str,
    every: str | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Count timely reports by flight type and 15-minute window; append the rest to ``untimely_path``.

    The state is only three small rows per window, so it never needs to be evicted.
    """
    timely = is_timely(MAX_DELAY_S)
    classified_reports = lookup_airports(reports.filter(timely), airports).select(
        F.timestamp_seconds("updated").alias("reported_at"), "type", "speed", "alt"
    )
    windows = (
        classified_reports.groupBy(
            F.window("reported_at", f"{QUARTER_HOUR_S} seconds"), "type"
        )
        .agg(
            F.count("*").alias("reports"),
            F.avg("speed").alias("avg_speed"),
            F.max("alt").alias("max_alt"),
        )
        .select(
            F.unix_seconds("window.start").alias("window_s"),
            "type",
            "reports",
            "avg_speed",
            "max_alt",
        )
    )
    table.create_if_missing(windows.schema)

    def upsert_batch(batch_df: DataFrame) -> None:
        table.upsert(batch_df, ["window_s", "type"], ["reports"])

    return (
        for_each_batch(windows, upsert_batch, f"{checkpoint_dir}/windows", every),
        append_to_folder(
            reports.filter(~timely), untimely_path, f"{checkpoint_dir}/untimely", every
        ),
    )


def start_inbound_windows(
    reports: DataFrame,
    table: VersionedTable,
    state_table: VersionedTable,
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Count inbound reports and distinct aircraft per airport in one-hour sliding windows.

    ``state_table`` holds report counts per 15-minute bucket, airport and aircraft. Each batch
    recomputes the affected windows from those counts, so a skewed airport key is distributed across
    tasks by aircraft.
    """
    bucket_start = floor_to_multiple(
        F.unix_seconds("received_at"), QUARTER_HOUR_S
    ).alias("quarter_s")
    inbound_reports = (
        reports.filter(F.col("status") == EN_ROUTE)
        .select(bucket_start, "arr_iata", "reg_number")
        .dropna()
    )
    inbound_reports = inbound_reports.withColumn("reports", F.lit(1).cast("long"))
    state_table.create_if_missing(inbound_reports.schema)
    table.create_if_missing(StructType.fromDDL(_INBOUND_SCHEMA))
    overlap_s = HOUR_S - QUARTER_HOUR_S
    total_reports = F.sum("reports").alias("reports")
    any_touched = F.bool_or("touched").alias("touched")

    def explode_buckets(before_s: int, after_s: int) -> Column:
        return F.explode(
            F.sequence(
                F.col("quarter_s") - before_s,
                F.col("quarter_s") + after_s,
                F.lit(QUARTER_HOUR_S),
            )
        )

    def update_windows(batch_df: DataFrame, batch_metadata: dict[str, Any]) -> None:
        with stored_for_now(
            batch_df.groupBy(*_INBOUND_STATE_KEY).agg(total_reports)
        ) as batch_counts:
            first_s, last_s = batch_counts.agg(
                F.min("quarter_s") - overlap_s, F.max("quarter_s") + overlap_s
            ).first()
            if first_s is None:
                return
            join_keys = batch_counts.select(
                explode_buckets(overlap_s, overlap_s).alias("quarter_s"), "arr_iata"
            ).distinct()
            state_df = state_table.read(
                where=F.col("quarter_s").between(first_s, last_s)
            )
            state_df = state_df.join(
                broadcast_if_small(join_keys), join_keys.columns, "semi"
            ).withColumn("touched", F.lit(False))
            combined = batch_counts.withColumn("touched", F.lit(True)).unionByName(
                state_df
            )
            with stored_for_now(
                combined.groupBy(*_INBOUND_STATE_KEY).agg(total_reports, any_touched)
            ) as counts:
                windows = (
                    counts.withColumn("start_s", explode_buckets(overlap_s, 0))
                    .groupBy(
                        F.timestamp_seconds("start_s").alias("window_start"), "arr_iata"
                    )
                    .agg(
                        F.count_distinct("reg_number").alias("aircraft"),
                        total_reports,
                        any_touched,
                    )
                )
                table.upsert(
                    windows.filter("touched").drop("touched"),
                    ["window_start", "arr_iata"],
                    ["reports"],
                )
                state_table.upsert(
                    counts.filter("touched").drop("touched"),
                    _INBOUND_STATE_KEY,
                    ["reports"],
                    **batch_metadata,
                )

    return once_per_batch(
        inbound_reports, state_table, update_windows, checkpoint_dir, every
    )


def stream_traffic_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return domestic, international and unknown traffic statistics per 15-minute event-time window."""
    dataset = Dataset(spark, data_dir)
    run_path = new_run_path(spark, "traffic-windows")
    airports = build_static_airport_lookup(dataset.airports())
    table = VersionedTable(spark, f"{run_path}/windows")
    reports = table_as_topic(spark, dataset.path("flight_reports")).read_stream(spark)
    await_queries(
        *start_traffic_windows(
            reports, airports, table, f"{run_path}/untimely", f"{run_path}/progress"
        )
    )
    return table.read()


def stream_inbound_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inbound aircraft counts per airport in one-hour windows that slide every 15 minutes."""
    run_path = new_run_path(spark, "inbound-windows")
    table = VersionedTable(spark, f"{run_path}/windows")
    state_table = VersionedTable(spark, f"{run_path}/state")
    required_columns = ["received_at", "status", "arr_iata", "reg_number"]
    topic = table_as_topic(
        spark, Dataset(spark, data_dir).path("flight_reports"), required_columns
    )
    await_queries(
        start_inbound_windows(
            topic.read_stream(spark), table, state_table, f"{run_path}/progress"
        )
    )
    return table.read()
