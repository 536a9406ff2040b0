"""Health checks and reconciliation for the polled API feed and the flight CSV files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.text import ascii_upper
from skyledger.ingest.flight_csv import CSV_ORDER, FlightFiles
from skyledger.ingest.snapshots import (
    HTTP_OK,
    POLLED_RECORD,
    SNAPSHOT_ORDER,
    explode_snapshot_records,
    extract_valid_response,
)
from skyledger.operators.sequences import Sequences
from skyledger.schemas import only
from skyledger.sources.dataset import Dataset
from skyledger.storage.workspace import materialize

IDENTITY_COLUMNS = ("hex", "aircraft_icao")


def validate_flight_files(files: FlightFiles) -> DataFrame:
    """Return one row per flight file with its record count, missing fields, bad lines and status."""
    is_invalid = F.size("bad_columns") > 0
    counts = (
        files.records()
        .groupBy("file_id")
        .agg(
            F.count("*").alias("records"),
            F.count_if(is_invalid).alias("bad_lines"),
            F.min(F.when(is_invalid, F.col("line_no"))).alias("first_bad_line"),
        )
    )
    file_status = F.when(F.size("missing") > 0, "refused").when(
        F.col("bad_lines") > 0, "stopped"
    )
    return (
        files.headers()
        .join(counts, "file_id", "left")
        .select(
            "file_id",
            F.zeroifnull("records").alias("records"),
            F.array_join(F.sort_array("missing"), ",").alias("missing_fields"),
            F.zeroifnull("bad_lines").alias("bad_lines"),
            "first_bad_line",
            file_status.otherwise("ok").alias("verdict"),
        )
    )


def summarize_poller_outcomes(snapshots: DataFrame) -> DataFrame:
    """Return one row per poller with poll counts by outcome and the longest run of failed polls.

    Outages are grouped by the running count of usable polls, which is constant within an outage.
    """
    status = F.col("http_status")
    is_usable = F.col("records").isNotNull()
    record_count = F.array_size(extract_valid_response())
    polls = materialize(snapshots.withColumn("records", record_count).drop("body"))
    metrics = {
        "polls": F.count("*"),
        "no_answer": F.count_if(status.isNull()),
        "http_error": F.count_if(status != HTTP_OK),
        "bad_body": F.count_if((status == HTTP_OK) & ~is_usable),
        "usable": F.count_if(is_usable),
        "records": F.sum(F.zeroifnull("records")),
    }
    return (
        Sequences.by_quantile(polls, ["poller_id"], ["snapshot_id"])
        .with_totals(running={"usable_so_far": (F.sum, is_usable.cast("long"))})
        .rows.groupBy("poller_id", "usable_so_far")
        .agg(
            *(metric.alias(name) for name, metric in metrics.items()),
            F.max(F.when(is_usable, F.col("polled_at"))).alias("usable_at"),
        )
        .groupBy("poller_id")
        .agg(
            *(F.sum(name).alias(name) for name in metrics),
            F.max(F.col("polls") - F.col("usable")).alias("longest_outage"),
            F.max("usable_at").alias("last_usable_at"),
        )
    )


def reconcile_feeds(api_records: DataFrame, csv_records: DataFrame) -> DataFrame:
    """Compare the latest API and CSV identity columns, with one row per registration in either feed."""

    def get_latest_identity(
        records: DataFrame, order_cols: Sequence[str], feed: str
    ) -> DataFrame:
        latest = F.max(F.struct(*order_cols, *IDENTITY_COLUMNS))
        identity_cols = (
            latest[name].alias(f"{feed}_{name}") for name in IDENTITY_COLUMNS
        )
        by_registration = records.dropna(subset="reg_number").groupBy("reg_number")
        return by_registration.agg(
            F.count("*").alias(f"{feed}_records"), *identity_cols
        )

    same_hex, same_type = (
        ascii_upper(f"api_{n}").eqNullSafe(ascii_upper(f"csv_{n}"))
        for n in IDENTITY_COLUMNS
    )
    match_status = (
        F.when(F.col("csv_records").isNull(), "only_api")
        .when(F.col("api_records").isNull(), "only_csv")
        .when(same_hex & same_type, "agree")
        .otherwise("differ")
    )
    api = get_latest_identity(api_records, SNAPSHOT_ORDER, "api")
    csv = get_latest_identity(csv_records, CSV_ORDER, "csv")
    return api.join(csv, "reg_number", "full").select(
        "reg_number",
        F.zeroifnull("api_records").alias("api_records"),
        F.zeroifnull("csv_records").alias("csv_records"),
        *(f"{feed}_{name}" for name in IDENTITY_COLUMNS for feed in ("api", "csv")),
        match_status.alias("verdict"),
    )


def validate_flight_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which flight CSV files the producer would reject or abort, and at which line."""
    return validate_flight_files(
        FlightFiles(Dataset(spark, data_dir).flight_csv_lines())
    )


def poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each poller's feed failures, which the producer silently ignores."""
    return summarize_poller_outcomes(Dataset(spark, data_dir).snapshots())


def compare_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which aircraft appear in the API feed and the CSV files, and whether they match."""
    dataset = Dataset(spark, data_dir)
    api_records = explode_snapshot_records(
        dataset.snapshots(), only(POLLED_RECORD, "reg_number", *IDENTITY_COLUMNS)
    )
    return reconcile_feeds(
        api_records, FlightFiles(dataset.flight_csv_lines()).publishable()
    )
