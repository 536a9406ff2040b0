"""Sinks for data that the main job overwrites or drops: message history and rejected messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StringType, StructType

from skyledger.functions.times import utc_day, utc_hour_of_day
from skyledger.ingest.airports import build_static_airport_lookup
from skyledger.ingest.enrich import enrich_flights, flatten_points, has_coordinates
from skyledger.ingest.messages import decode_messages
from skyledger.plans.quality.messages import validate_messages
from skyledger.schemas import ENVELOPE_SCHEMA, MESSAGE_SCHEMA, with_types
from skyledger.sources.dataset import Dataset
from skyledger.sources.replay import table_as_topic
from skyledger.storage.daily import DailyLog
from skyledger.storage.workspace import new_run_path
from skyledger.streaming.runner import (
    append_to_folder,
    cached,
    await_queries,
    for_each_batch,
)

ACCEPTED_SCHEMA = with_types(
    ENVELOPE_SCHEMA, reg_number=StringType(), sent_day=DateType()
)
REJECTED_SCHEMA = with_types(ACCEPTED_SCHEMA, reason=StringType())
ARCHIVE_SCHEMA = with_types(
    StructType([*ENVELOPE_SCHEMA, *MESSAGE_SCHEMA]), sent_day=DateType()
)


def open_archive_log(spark: SparkSession, path: str) -> DailyLog:
    """Open the message archive at ``path``."""
    return DailyLog(spark, path, "sent_day", ARCHIVE_SCHEMA)


def open_quarantine_logs(spark: SparkSession, path: str) -> tuple[DailyLog, DailyLog]:
    """Open the accepted and rejected message logs under ``path``."""
    return (
        DailyLog(spark, f"{path}/accepted", "sent_day", ACCEPTED_SCHEMA),
        DailyLog(spark, f"{path}/refused", "sent_day", REJECTED_SCHEMA),
    )


def start_enriched_output(
    messages: DataFrame,
    airports: DataFrame,
    path: str,
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Enrich valid messages and append them to ``path``, keeping duplicates and unregistered flights."""
    return append_to_folder(
        enrich_flights(decode_messages(messages), airports), path, checkpoint_dir, every
    )


def start_archive(
    messages: DataFrame,
    archive: DailyLog,
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Archive each message once, raw and decoded, partitioned by day. Malformed messages are included."""

    def archive_batch(batch_df: DataFrame) -> None:
        archive.append_new(
            batch_df,
            derive=lambda new_messages: decode_messages(new_messages, keep_value=True),
        )

    return for_each_batch(
        messages.withColumn("sent_day", utc_day("sent_at")),
        archive_batch,
        checkpoint_dir,
        every,
    )


def start_quarantine(
    messages: DataFrame,
    airports: DataFrame,
    accepted_log: DailyLog,
    rejected_log: DailyLog,
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Write each message once, routing those the main job would drop to ``rejected_log`` with a reason."""

    def route_batch(batch_df: DataFrame) -> None:
        with cached(batch_df):
            rejected_log.append_new(batch_df.filter(F.col("reason").isNotNull()))
            accepted_log.append_new(batch_df.filter(F.col("reason").isNull()))

    validated_messages = validate_messages(messages, airports).withColumn(
        "sent_day", utc_day("sent_at")
    )
    return for_each_batch(
        validated_messages.select(*REJECTED_SCHEMA.names),
        route_batch,
        checkpoint_dir,
        every,
    )


def summarize_archive(archived_messages: DataFrame) -> DataFrame:
    """Return the volume and ``seq`` range of archived messages for each UTC hour."""
    return archived_messages.groupBy(
        "sent_day", utc_hour_of_day("sent_at").alias("sent_hour")
    ).agg(
        F.count("*").alias("messages"),
        F.count_if(has_coordinates("position")).alias("positioned"),
        F.count_distinct("reg_number").alias("aircraft"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.sum(F.zeroifnull(F.octet_length("value"))).alias("value_bytes"),
    )


def read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic and return the payload size and checksum of each delivered message."""
    run_path = new_run_path(spark, "receipts")
    topic = table_as_topic(spark, Dataset(spark, data_dir).path("flight_messages"))
    receipts = topic.read_stream(spark).selectExpr(
        "seq",
        "sent_at",
        "octet_length(value) AS value_bytes",
        "md5(value) AS value_md5",
    )
    await_queries(
        append_to_folder(
            receipts, f"{run_path}/receipts", f"{run_path}/progress", every=None
        )
    )
    return spark.read.parquet(f"{run_path}/receipts")


def enrich_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid messages enriched with airports and flight type, for report-level consumers."""
    dataset = Dataset(spark, data_dir)
    run_path = new_run_path(spark, "enriched")
    messages = table_as_topic(spark, dataset.path("flight_messages")).read_stream(spark)
    airports = build_static_airport_lookup(dataset.airports())
    await_queries(
        start_enriched_output(
            messages, airports, f"{run_path}/flights", f"{run_path}/progress"
        )
    )
    return flatten_points(spark.read.parquet(f"{run_path}/flights").drop("sent_at"))


def archive_messages_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into an archive partitioned by day and return an hourly summary."""
    run_path = new_run_path(spark, "archive")
    archive = open_archive_log(spark, f"{run_path}/messages")
    topic = table_as_topic(spark, Dataset(spark, data_dir).path("flight_messages"))
    await_queries(
        start_archive(topic.read_stream(spark), archive, f"{run_path}/progress")
    )
    return summarize_archive(archive.read())


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages excluded from the serving table, each with its rejection reason."""
    dataset = Dataset(spark, data_dir)
    run_path = new_run_path(spark, "quarantine")
    messages = table_as_topic(spark, dataset.path("flight_messages")).read_stream(spark)
    airports = build_static_airport_lookup(dataset.airports())
    accepted_log, rejected_log = open_quarantine_logs(spark, run_path)
    await_queries(
        start_quarantine(
            messages, airports, accepted_log, rejected_log, f"{run_path}/progress"
        )
    )
    value_bytes = (
        F.zeroifnull(F.octet_length("value")).cast("long").alias("value_bytes")
    )
    return rejected_log.read().select(
        "seq", "sent_at", "reason", "reg_number", value_bytes
    )
