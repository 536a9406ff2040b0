"""Detect status changes, lost contact and landings in each aircraft's sequence of reports.

A per-key stateful function would have to sort all of a batch's reports for the most frequent
registration in one task. Instead, these jobs persist their state in a table, union it with each
batch, and detect events with operators that distribute a skewed key across many tasks.
"""

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    TimestampType,
)

from skyledger.functions.columns import floor_to_multiple
from skyledger.functions.times import HOUR_S, MICROS_PER_S, utc_day, micros_to_seconds
from skyledger.operators.asof import join_next_event
from skyledger.operators.broadcast import broadcast_if_small
from skyledger.operators.sequences import Sequences
from skyledger.schemas import (
    EN_ROUTE,
    FLIGHT_KEY,
    LANDED,
    REPORT_SCHEMA,
    ROUTE_KEY,
    SCHEDULED,
    only,
    with_types,
)
from skyledger.sources.dataset import Dataset
from skyledger.sources.replay import Replay, estimate_batch_count, table_as_topic
from skyledger.storage.daily import DailyLog
from skyledger.storage.table import VersionedTable
from skyledger.storage.workspace import new_run_path, stored_for_now
from skyledger.streaming.runner import (
    cached,
    await_queries,
    for_each_batch,
    once_per_ordered_batch,
)

LOST_CONTACT_TIMEOUT_US = 20 * 60 * MICROS_PER_S
MAX_TRIP_DURATION_US = 18 * HOUR_S * MICROS_PER_S
_RECEIVED_US_EXPR = "unix_micros(received_at) AS heard_us"

STATUS_EVENT_SCHEMA = with_types(
    only(REPORT_SCHEMA, "seq", "reg_number", "received_at", "flight_icao"),
    old_status=StringType(),
    status=StringType(),
    event=StringType(),
    previous_seq=LongType(),
    day=DateType(),
)
ALERT_SCHEMA = with_types(
    only(REPORT_SCHEMA, "seq", *FLIGHT_KEY),
    alert_at=TimestampType(),
    lat=DoubleType(),
    lng=DoubleType(),
    alt=DoubleType(),
    day=DateType(),
)
GROUND_REPORT_SCHEMA = with_types(
    only(REPORT_SCHEMA, "seq", *FLIGHT_KEY, *ROUTE_KEY, "status"),
    heard_us=LongType(),
    day=DateType(),
)
PAIR_SCHEMA = with_types(
    only(REPORT_SCHEMA, "seq", *FLIGHT_KEY, *ROUTE_KEY),
    landed_seq=LongType(),
    elapsed_s=LongType(),
    precedence=ArrayType(LongType()),
)


def start_status_changes(
    reports: DataFrame,
    event_log: DailyLog,
    state_table: VersionedTable,
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append an event for each aircraft status change. Batches must arrive in ``seq`` order.

    Reports with an unrecognised status are skipped. ``state_table`` holds each aircraft's latest report.
    """
    valid_reports = reports.filter(
        F.col("status").isin(SCHEDULED, EN_ROUTE, LANDED)
    ).dropna(subset="reg_number")
    valid_reports = valid_reports.select(
        "seq", "reg_number", "received_at", "flight_icao", "status"
    )
    state_table.create_if_missing(valid_reports.schema)
    old_status = F.col("previous.status")
    new_status = F.col("status")
    event = F.when(new_status == EN_ROUTE, "takeoff").when(
        (old_status == EN_ROUTE) & (new_status == LANDED), "landing"
    )
    event_columns = {
        "old_status": old_status,
        "event": event.otherwise("other"),
        "previous_seq": F.col("previous.seq"),
        "day": utc_day("received_at"),
    }

    def detect_status_changes(
        batch_df: DataFrame, batch_metadata: dict[str, Any]
    ) -> None:
        sequences = Sequences.by_quantile(
            batch_df.union(state_table.read()), ["reg_number"], ["seq"]
        )
        changes = sequences.with_neighbours(previous=["seq", "status"]).rows.filter(
            old_status != new_status
        )
        with cached(changes):
            event_log.append_new(changes.withColumns(event_columns))
        state_table.upsert(batch_df, ["reg_number"], ["seq"], **batch_metadata)

    return once_per_ordered_batch(
        valid_reports, "seq", state_table, detect_status_changes, checkpoint_dir, every
    )


def start_lost_contact(
    reports: DataFrame,
    alert_log: DailyLog,
    state_table: VersionedTable,
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append an alert when an airborne aircraft stops reporting. Batches must be in arrival order.

    Timeouts are measured against the latest arrival time across all reports, so an alert does not
    wait for the aircraft to report again. ``state_table`` holds the latest reports that may still
    trigger alerts.
    """
    contacts = reports.selectExpr(
        _RECEIVED_US_EXPR, "seq", *FLIGHT_KEY, "status", "lat", "lng", "alt"
    )
    state_table.create_if_missing(contacts.schema)
    aircraft_window = Window.partitionBy("reg_number").orderBy("slot")
    alert_at = F.timestamp_micros(F.col("heard_us") + LOST_CONTACT_TIMEOUT_US)

    def detect_lost_contact(
        batch_df: DataFrame, batch_metadata: dict[str, Any]
    ) -> None:
        # Time buckets are one timeout wide, so only an aircraft's last report in each can time out.
        candidates = (
            batch_df.dropna(subset="reg_number")
            .union(state_table.read())
            .groupBy(
                "reg_number",
                floor_to_multiple("heard_us", LOST_CONTACT_TIMEOUT_US).alias("slot"),
            )
            .agg(
                F.min("heard_us").alias("first_us"),
                F.max(F.struct(*contacts.columns)).alias("last"),
            )
            .select("last.*", F.lead("first_us").over(aircraft_window).alias("next_us"))
            .filter(F.col("status") == EN_ROUTE)
        )
        timed_out = (
            F.coalesce("next_us", F.lit(batch_metadata["clock"])) - F.col("heard_us")
            > LOST_CONTACT_TIMEOUT_US
        )
        with cached(candidates):
            alerts = candidates.filter(timed_out)
            alert_log.append_new(
                alerts.withColumns({"alert_at": alert_at, "day": utc_day(alert_at)})
            )
            pending = candidates.filter(F.col("next_us").isNull() & ~timed_out)
            state_table.replace(pending.drop("next_us"), **batch_metadata)

    return once_per_ordered_batch(
        contacts, "heard_us", state_table, detect_lost_contact, checkpoint_dir, every
    )


def start_departure_pairs(
    reports: DataFrame,
    pairs_table: VersionedTable,
    report_log: DailyLog,
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Join each scheduled report to its flight's next landing. Batches may arrive in any order.

    ``report_log`` stores both departures and landings, and each batch is matched against stored
    reports for the same flights within one day either side. A departure is upserted into
    ``pairs_table`` immediately, matched or not, and is rewritten only when it matches a new landing.
    Earlier landings have higher ``precedence``.
    """
    ground_reports = (
        reports.filter(F.col("status").isin(SCHEDULED, LANDED))
        .dropna(subset=FLIGHT_KEY)
        .withColumns(
            {"heard_us": F.unix_micros("received_at"), "day": utc_day("received_at")}
        )
        .select(*GROUND_REPORT_SCHEMA.names)
    )
    pairs_table.create_if_missing(PAIR_SCHEMA)
    landed_us = F.col("event.heard_us")
    landed_seq = F.col("event.seq")
    pair_columns = [
        "seq",
        *FLIGHT_KEY,
        *ROUTE_KEY,
        landed_seq.alias("landed_seq"),
        micros_to_seconds(landed_us - F.col("heard_us")).alias("elapsed_s"),
        F.array(F.bitwise_not(landed_us), F.bitwise_not(landed_seq)).alias(
            "precedence"
        ),
    ]

    def match_departures(batch_df: DataFrame) -> None:
        with stored_for_now(batch_df) as staged_df:
            # Trips are shorter than a day, so searching one day either side is enough.
            nearby_days = F.explode(
                F.sequence(F.date_sub("day", 1), F.date_add("day", 1))
            ).alias("day")
            days = staged_df.select(nearby_days).agg(F.collect_set("day")).first()[0]
            flight_keys = broadcast_if_small(staged_df.select(FLIGHT_KEY).distinct())
            history = (
                report_log.read()
                .filter(F.col("day").isin(days))
                .join(flight_keys, FLIGHT_KEY, "semi")
            )
            combined = staged_df.withColumn("old", F.lit(False)).unionByName(
                history.withColumn("old", F.lit(True))
            )
            departures = combined.filter(F.col("status") == SCHEDULED)
            landings = combined.filter(F.col("status") == LANDED).select(
                *FLIGHT_KEY, "heard_us", "seq", "old"
            )
            matched = join_next_event(
                departures,
                landings,
                FLIGHT_KEY,
                "heard_us",
                MAX_TRIP_DURATION_US,
                chunk_width=60 * MICROS_PER_S,
            )
            pairs_table.upsert(
                matched.filter("NOT old OR NOT event.old").select(*pair_columns),
                ["seq"],
                ["precedence"],
            )
            report_log.append_new(staged_df)

    return for_each_batch(ground_reports, match_departures, checkpoint_dir, every)


def stream_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all take-offs, landings and other status changes, detected in report arrival order."""
    run_path = new_run_path(spark, "status-changes")
    event_log = DailyLog(spark, f"{run_path}/events", "day", STATUS_EVENT_SCHEMA)
    state_table = VersionedTable(spark, f"{run_path}/state")
    required_columns = ["seq", "received_at", "reg_number", "flight_icao", "status"]
    replay = _replay_reports(Dataset(spark, data_dir), required_columns, F.col("seq"))
    for _ in replay.deliveries():
        await_queries(
            start_status_changes(
                replay.topic.read_stream(spark),
                event_log,
                state_table,
                f"{run_path}/progress",
            )
        )
    return event_log.read().drop("day")


def stream_lost_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airborne report after which the aircraft did not report for over 20 minutes."""
    run_path = new_run_path(spark, "lost-contact")
    alert_log = DailyLog(spark, f"{run_path}/alerts", "day", ALERT_SCHEMA)
    state_table = VersionedTable(spark, f"{run_path}/state")
    required_columns = [
        "seq",
        "received_at",
        "reg_number",
        "flight_icao",
        "status",
        "lat",
        "lng",
        "alt",
    ]
    replay = _replay_reports(
        Dataset(spark, data_dir), required_columns, F.unix_seconds("received_at")
    )
    for _ in replay.deliveries():
        await_queries(
            start_lost_contact(
                replay.topic.read_stream(spark),
                alert_log,
                state_table,
                f"{run_path}/progress",
            )
        )
    return alert_log.read().drop("day")


def stream_departure_arrival_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scheduled report with its flight's next landing within 18 hours, if any."""
    run_path = new_run_path(spark, "departure-pairs")
    pairs_table = VersionedTable(spark, f"{run_path}/pairs")
    report_log = DailyLog(spark, f"{run_path}/seen", "day", GROUND_REPORT_SCHEMA)
    required_columns = [
        "seq",
        "received_at",
        "reg_number",
        "flight_icao",
        "status",
        "dep_iata",
        "arr_iata",
    ]
    topic = table_as_topic(
        spark, Dataset(spark, data_dir).path("flight_reports"), required_columns
    )
    await_queries(
        start_departure_pairs(
            topic.read_stream(spark), pairs_table, report_log, f"{run_path}/progress"
        )
    )
    return (
        pairs_table.read().drop("precedence").withColumnRenamed("seq", "scheduled_seq")
    )


def _replay_reports(
    dataset: Dataset, columns: list[str], order_column: Column
) -> Replay:
    batch_count = estimate_batch_count(dataset.spark, dataset.path("flight_reports"))
    return Replay.in_order(dataset.reports().select(columns), order_column, batch_count)
