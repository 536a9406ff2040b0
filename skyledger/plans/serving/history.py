"""SCD Type 2 history and end-of-day snapshots of the aircraft state that the current table overwrites."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.times import utc_day
from skyledger.operators.latest import latest_per_key, on_last_day
from skyledger.operators.sequences import Sequences
from skyledger.sources.dataset import Dataset
from skyledger.storage.daily import VersionedDailyTable
from skyledger.storage.table import VersionedTable
from skyledger.storage.workspace import new_run_path

TRACKED_COLUMNS = ("flight_icao", "dep_iata", "arr_iata", "status")


def load_history(table: VersionedTable, reports: DataFrame) -> None:
    """Merge reports into the history: extend or close each aircraft's open version, and insert new ones.

    A new version starts when the flight, airports or status change. Loads must run in ``seq``
    order; reports at or below the previous load's high-water mark are skipped.
    """
    high_water_mark = table.properties().get("through_seq")
    rows = reports.dropna(subset="reg_number").selectExpr(
        "reg_number",
        *TRACKED_COLUMNS,
        "seq AS first_seq",
        "received_at AS valid_from",
        "1L AS reports"
    )
    rows = rows.withColumn("version_no", F.lit(None).cast("long"))
    new_high_water_mark = rows.agg(
        F.greatest(F.max("first_seq"), F.lit(high_water_mark))
    ).first()[0]
    if high_water_mark is not None:
        open_versions = table.read().filter("NOT closed").select(*rows.columns)
        rows = rows.filter(F.col("first_seq") > high_water_mark).union(open_versions)
    key_cols = ["reg_number", "version_no"]
    order_cols = ["closed", "reports"]
    table.upsert(
        _build_versions(rows), key_cols, order_cols, through_seq=new_high_water_mark
    )


def build_daily_snapshots(
    reports: DataFrame, days: Sequence[datetime.date]
) -> DataFrame:
    """Return every aircraft's latest report with a position as of the end of each day in ``days``.

    Reports are first deduplicated to one per aircraft and day, so each partition of the
    forward-fill window holds at most one row per day.
    """
    position_reports = reports.dropna(subset=["lat", "lng"]).withColumn(
        "day", utc_day("received_at")
    )
    report = F.struct(
        "seq", "lat", F.col("lng").alias("lon"), "alt", "flight_icao", "status", "day"
    )
    last_day = F.lit(max(days, default=None)).cast("date")
    aircraft_window = Window.partitionBy("reg_number").orderBy("day")
    return (
        latest_per_key(
            position_reports.filter(F.col("day") <= last_day),
            ["reg_number", "day"],
            ["seq"],
        )
        .withColumn("shown", F.max(report).over(aircraft_window))
        .withColumn(
            "until",
            F.coalesce(F.date_sub(F.lead("day").over(aircraft_window), 1), last_day),
        )
        .select(
            F.explode(F.sequence("day", "until")).alias("state_day"),
            "reg_number",
            "shown.*",
        )
        .filter(F.col("state_day").isin(list(days)))
        .withColumn("days_silent", F.datediff("state_day", "day"))
        .drop("day")
    )


def aircraft_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each aircraft's flight, airport and status history, loading the last day incrementally."""
    reports = Dataset(spark, data_dir).reports()
    table = VersionedTable(spark, new_run_path(spark, "history"))
    is_last_day = on_last_day(reports, "received_at")
    cutoff_seq = F.lit(reports.filter(is_last_day).agg(F.min("seq")).first()[0])
    load_history(table, reports.filter(F.col("seq") < cutoff_seq))
    load_history(table, reports.filter(F.col("seq") >= cutoff_seq))
    return table.read().drop("closed")


def end_of_day_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return end-of-day snapshots of every aircraft's last known position, partitioned by day."""
    reports = Dataset(spark, data_dir).reports()
    days = reports.agg(F.collect_set(utc_day("received_at"))).first()[0]
    snapshot_table = VersionedDailyTable(
        spark, new_run_path(spark, "end-of-day"), "state_day"
    )
    snapshot_table.replace_days(build_daily_snapshots(reports, days))
    return snapshot_table.read()


def _build_versions(rows: DataFrame) -> DataFrame:
    """Collapse consecutive rows with equal state into versions, numbered from any stored open version."""
    has_changed = ~F.col("previous").eqNullSafe(F.struct(*TRACKED_COLUMNS))
    return (
        Sequences.by_quantile(rows, ["reg_number"], ["first_seq"])
        .with_neighbours(previous=TRACKED_COLUMNS, following=["valid_from"])
        .materialized()
        .with_totals(
            running={
                "version_no": (
                    F.sum,
                    F.coalesce("version_no", has_changed.cast("long")),
                )
            }
        )
        .rows.groupBy("reg_number", "version_no", *TRACKED_COLUMNS)
        .agg(
            F.min("first_seq").alias("first_seq"),
            F.min_by("valid_from", "first_seq").alias("valid_from"),
            F.max_by("following.valid_from", "first_seq").alias("valid_to"),
            F.sum("reports").alias("reports"),
        )
        .withColumn("closed", F.col("valid_to").isNotNull())
    )
