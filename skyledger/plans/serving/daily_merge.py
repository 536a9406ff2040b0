"""Upsert batches of raw reports into a table keyed by registration, with audit columns."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType

from skyledger.functions.times import utc_day
from skyledger.operators.latest import latest_per_key
from skyledger.schemas import with_types
from skyledger.sources.dataset import Dataset
from skyledger.storage.table import VersionedTable
from skyledger.storage.workspace import materialize, new_run_path


def upsert_daily_batch(
    table: VersionedTable, updates: DataFrame, day: datetime.date
) -> None:
    """Upsert the ``updates`` (one per aircraft) that are new or have a higher ``seq`` than the stored row.

    Audit columns are ``inserted_on``, the date of the batch that inserted the aircraft, and ``writes``,
    the number of batches that changed its row. Only four table columns are read and only new or
    changed rows are written, so replaying a batch writes no rows.
    """
    existing = table.read().selectExpr(
        "reg_number", "seq AS stored_seq", "inserted_on", "writes"
    )
    changes = updates.join(existing, "reg_number", "left").filter(
        "stored_seq IS NULL OR seq > stored_seq"
    )
    audit_cols = {
        "inserted_on": F.coalesce("inserted_on", F.lit(day)),
        "writes": F.zeroifnull("writes") + 1,
    }
    table.upsert(
        changes.withColumns(audit_cols).drop("stored_seq"), ["reg_number"], ["seq"]
    )


def upsert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the archive in daily batches, replay the first day and return the resulting table."""
    reports = Dataset(spark, data_dir).reports()
    table = VersionedTable(spark, new_run_path(spark, "merged-reports"))
    table.reset(with_types(reports.schema, inserted_on=DateType(), writes=LongType()))

    # Deduplicate all daily batches to the latest report per aircraft in one pass over the archive.
    with_day = reports.withColumn("day", utc_day("received_at"))
    updates = materialize(
        latest_per_key(with_day, ["day", "reg_number"], ["seq"]), "day"
    )
    days = updates.agg(F.sort_array(F.collect_set("day"))).first()[0]
    for day in days + days[:1]:
        upsert_daily_batch(table, updates.filter(F.col("day") == day).drop("day"), day)
    return table.read()
