"""Expire inactive aircraft from the current table, which otherwise retains them indefinitely."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from skyledger.functions.times import DAY_S, utc_day, micros_to_seconds
from skyledger.operators.latest import latest_per_key
from skyledger.schemas import with_types
from skyledger.sources.dataset import Dataset
from skyledger.storage.daily import DailyLog
from skyledger.storage.table import VersionedTable
from skyledger.storage.workspace import new_run_path


def expire_stale_rows(
    current_table: VersionedTable,
    expired_log: DailyLog,
    now_us: int,
    ttl_s: int = DAY_S,
) -> None:
    """Move rows received more than ``ttl_s`` seconds before ``now_us`` to ``expired_log``.

    Rows are appended before they are deleted, and the append is idempotent. A retry therefore
    completes a run that failed between the two steps, and rerunning a successful run writes nothing.
    """
    rows = current_table.read()
    is_stale = _seconds_since_last_report(now_us) > ttl_s
    if rows.filter(is_stale).isEmpty():
        return
    expired_log.append_new(
        rows.filter(is_stale).withColumn("day", utc_day("received_at"))
    )
    current_table.replace(rows.filter(~is_stale), **current_table.properties())


def expire_silent_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run expiry and return every aircraft with the time since its last report and an ``expired`` flag."""
    reports = Dataset(spark, data_dir).reports()
    output_dir = new_run_path(spark, "expiry")
    now_us = reports.agg(F.unix_micros(F.max("received_at"))).first()[0]
    position_reports = reports.dropna(subset=["lat", "lng"]).select(
        "reg_number", "seq", "status", "received_at"
    )
    current_table = VersionedTable(spark, f"{output_dir}/current")
    current_table.replace(latest_per_key(position_reports, ["reg_number"], ["seq"]))
    expired_log = DailyLog(
        spark,
        f"{output_dir}/expired",
        "day",
        with_types(position_reports.schema, day=DateType()),
    )

    expire_stale_rows(current_table, expired_log, now_us)

    expired_rows = expired_log.read().drop("day").withColumn("expired", F.lit(True))
    all_rows = (
        current_table.read()
        .withColumn("expired", F.lit(False))
        .unionByName(expired_rows)
    )
    return all_rows.select(
        *position_reports.columns,
        _seconds_since_last_report(now_us).alias("silent_s"),
        "expired",
    )


def _seconds_since_last_report(now_us: int) -> Column:
    return micros_to_seconds(F.lit(now_us) - F.unix_micros("received_at"))
