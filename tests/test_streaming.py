"""Tests for streaming jobs across micro-batches, restarts and replays."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from skyledger.plans.serving.refresh import overwrite_table
from skyledger.schemas import RECORD_SCHEMA
from skyledger.sources.replay import Replay, table_as_topic
from skyledger.sources.topic import BATCH_BYTES_SETTING, FolderTopic
from skyledger.storage.daily import DailyLog
from skyledger.storage.table import VersionedTable
from skyledger.streaming import events, message_sinks
from skyledger.streaming.current_state import start_current_state
from skyledger.streaming.heavy_routes import heavy_routes, start_heavy_routes
from skyledger.streaming.latest_reports import (
    start_live_counts,
    start_state_by_report_time,
)
from skyledger.streaming.resends import start_deduplication, stream_drop_resends
from skyledger.streaming.runner import STREAM_DEFAULTS, await_queries, for_each_batch
from skyledger.streaming.sessions import read_current_sessions, start_contact_sessions
from skyledger.streaming.windows import (
    start_inbound_windows,
    start_traffic_windows,
    stream_inbound_sliding,
)
from tests.compare import assert_same_rows, to_tuples, run_sql
from tests.tables import (
    SCHEMAS,
    START_S,
    create_df,
    make_message,
    make_report,
    values,
    write_dataset,
)


class StreamHarness:
    """A file-based topic that grows one file at a time, plus a job's checkpoint and output paths."""

    def __init__(self, spark, base_dir, table):
        self._spark = spark
        self._folder = base_dir
        self._schema = SCHEMAS[table]
        self._topic = FolderTopic(
            self.path("topic"), create_df(spark, table, []).schema
        )
        self._files = 0
        self.progress = self.path("progress")
        (base_dir / "topic").mkdir()

    def path(self, name):
        return str(self._folder / name)

    def table(self, name="table"):
        return VersionedTable(self._spark, self.path(name))

    def log(self, name, partition_col, schema):
        return DailyLog(self._spark, self.path(name), partition_col, schema)

    def receiving(self, *rows):
        """Append ``rows``, if any, to the topic and return a new streaming DataFrame."""
        if rows:
            self._files += 1
            pq.write_table(
                pa.Table.from_pylist(list(rows), self._schema),
                self.path(f"topic/{self._files}"),
            )
        return self._topic.read_stream(self._spark)


@pytest.fixture
def messages(spark, tmp_path):
    return StreamHarness(spark, tmp_path, "flight_messages")


@pytest.fixture
def reports(spark, tmp_path):
    return StreamHarness(spark, tmp_path, "flight_reports")


@pytest.fixture
def crash_and_replay(monkeypatch):
    """Return a runner that fails a job between its first ``write_method`` call and checkpoint commit, then restarts it."""

    def run(start_query, harness, rows, sink_cls, write_method):
        original_write = getattr(sink_cls, write_method)

        def write_then_fail(*args, **kwargs):
            original_write(*args, **kwargs)
            raise OSError("power cut")

        with monkeypatch.context() as patch:
            patch.setattr(sink_cls, write_method, write_then_fail)
            with pytest.raises(StreamingQueryException, match="power cut"):
                await_queries(start_query(harness.receiving(*rows)))
        await_queries(start_query(harness.receiving()))

    return run


def test_current_state_resumes_without_reprocessing_committed_input(
    messages, airports, crash_and_replay
):
    def start_query(stream):
        return start_current_state(
            stream, airports, messages.table(), messages.progress
        )

    await_queries(
        start_query(
            messages.receiving(make_message(1), make_message(5, reg_number="N2"))
        )
    )
    second_batch = [
        make_message(6, alt=None),
        make_message(3, reg_number="N2", alt=1.0),
        make_message(7, reg_number=None),
    ]
    crash_and_replay(start_query, messages, second_batch, VersionedTable, "upsert")
    await_queries(
        last_query := start_query(messages.receiving(make_message(9, lat=None)))
    )

    assert sum(batch.numInputRows for batch in last_query.recentProgress) == 1
    assert values(messages.table().read(), "reg_number", "seq", "alt") == [
        ("N1", 6, None),
        ("N2", 5, 10000),
    ]
    assert messages.table().read().first().dep_pos == (49.0, 2.5)


def test_truncated_table_is_backfilled_only_with_new_checkpoint(messages, airports):
    def run_query(checkpoint_dir, *rows):
        await_queries(
            start_current_state(
                messages.receiving(*rows), airports, messages.table(), checkpoint_dir
            )
        )
        return values(messages.table().read(), "reg_number")

    run_query(messages.progress, make_message(1))
    overwrite_table(messages.table())
    assert run_query(messages.progress, make_message(2, reg_number="N2")) == [("N2",)]
    assert run_query(messages.path("fresh")) == [("N1",), ("N2",)]


def test_late_or_future_message_does_not_overwrite_latest_position(messages):
    batches = [
        [make_message(1, second=1000, updated=START_S + 1300, v_speed=0.5)],
        [
            make_message(2, second=1001, updated=START_S),
            make_message(3, second=1002, updated=START_S + 1303),
        ],
    ]
    for batch in batches:
        await_queries(
            start_state_by_report_time(
                messages.receiving(*batch), messages.table(), messages.progress
            )
        )
    assert values(messages.table().read(), "seq", "v_speed") == [(1, 0.5)]


def test_enriched_output_keeps_duplicates_and_survives_restarts(
    spark, messages, airports
):
    for batch in (
        [make_message(1), make_message(1)],
        [],
        [make_message(2, reg_number=None), make_message(3, lat=None)],
    ):
        stream = messages.receiving(*batch)
        await_queries(
            message_sinks.start_enriched_output(
                stream, airports, messages.path("out"), messages.progress
            )
        )
    assert values(spark.read.parquet(messages.path("out")), "seq") == [(1,), (1,), (2,)]


def test_archive_drops_arbitrarily_late_duplicates(
    spark, messages, tmp_path, crash_and_replay
):
    archive = message_sinks.open_archive_log(spark, messages.path("archive"))

    def start_query(stream):
        return message_sinks.start_archive(stream, archive, messages.progress)

    await_queries(
        start_query(
            messages.receiving(make_message(1), make_message(3, second=30 * 86400))
        )
    )
    crash_and_replay(
        start_query,
        messages,
        [make_message(1), make_message(2) | {"value": None}],
        DailyLog,
        "append_new",
    )
    assert values(archive.read(), "seq", "reg_number") == [
        (1, "N1"),
        (2, None),
        (3, "N1"),
    ]
    partitions = sorted(path.name for path in tmp_path.glob("archive/sent_day=*"))
    assert partitions == ["sent_day=2024-03-04", "sent_day=2024-04-03"]


def test_quarantine_routes_each_message_to_exactly_one_log(
    spark, messages, airports, crash_and_replay
):
    accepted_log, rejected_log = message_sinks.open_quarantine_logs(
        spark, messages.path("quarantine")
    )

    def start_query(stream):
        return message_sinks.start_quarantine(
            stream, airports, accepted_log, rejected_log, messages.progress
        )

    # The truncated payload is synthetic.
    rows = [
        make_message(1, reg_number=""),
        make_message(2) | {"value": b'{"hex'},
        make_message(3, dep_iata="FFF"),
    ]
    crash_and_replay(start_query, messages, rows * 2, DailyLog, "append_new")
    assert values(accepted_log.read(), "seq") == [(1,)]
    assert values(rejected_log.read(), "seq", "reason") == [
        (2, "malformed"),
        (3, "bad_airport"),
    ]
    assert rejected_log.read().filter("seq = 2").first().value == b'{"hex'


def test_deduplication_state_survives_restart(spark, reports):
    original = make_report(1, alt=0.0)
    batches = [
        [original],
        [
            original | {"seq": 2, "alt": -0.0},
            make_report(3, flag=""),
            make_report(4, flag=""),
        ],
    ]
    for batch in batches:
        await_queries(
            start_deduplication(
                reports.receiving(*batch), reports.path("out"), reports.progress
            )
        )
    assert values(spark.read.parquet(reports.path("out")), "flag") == [(None,), ("",)]


def test_deduplication_emits_each_distinct_record_once(spark, awkward_dir):
    output_rows = to_tuples(stream_drop_resends(spark, awkward_dir).toArrow())
    source_rows = to_tuples(
        run_sql(
            f"SELECT seq, {', '.join(RECORD_SCHEMA.names)} FROM flight_reports",
            awkward_dir,
        )
    )
    assert set(output_rows) <= set(source_rows)
    assert_same_rows([row[1:] for row in output_rows], {row[1:] for row in source_rows})


def test_late_report_merges_two_sessions(reports, crash_and_replay):
    def start_query(stream):
        return start_contact_sessions(stream, reports.table(), reports.progress)

    def read_sessions():
        sessions = values(
            read_current_sessions(reports.table()), "start_s", "end_s", "reports"
        )
        return [
            (start_s - START_S, end_s - START_S, count)
            for start_s, end_s, count in sessions
        ]

    await_queries(
        start_query(
            reports.receiving(
                make_report(1, 100), make_report(2, 3700), make_report(3, 5501)
            )
        )
    )
    assert read_sessions() == [(100, 100, 1), (3700, 3700, 1), (5501, 5501, 1)]
    crash_and_replay(
        start_query,
        reports,
        [make_report(4, 9000, updated=START_S + 1900)],
        VersionedTable,
        "upsert",
    )
    assert read_sessions() == [(100, 3700, 3), (5501, 5501, 1)]
    await_queries(start_query(reports.receiving(make_report(5, 9001, updated=START_S))))
    assert read_sessions() == [(0, 3700, 4), (5501, 5501, 1)]


def test_status_changes_span_batches_without_duplicates(reports, crash_and_replay):
    log = reports.log("events", "day", events.STATUS_EVENT_SCHEMA)

    def start_query(stream):
        return events.start_status_changes(
            stream, log, reports.table(), reports.progress
        )

    await_queries(
        start_query(
            reports.receiving(
                make_report(1, status="scheduled"), make_report(2, status="unknown")
            )
        )
    )
    crash_and_replay(
        start_query, reports, [make_report(3), make_report(4)], DailyLog, "append_new"
    )
    await_queries(start_query(reports.receiving(make_report(6, status="landed"))))
    assert values(log.read(), "seq", "event", "previous_seq") == [
        (3, "takeoff", 1),
        (6, "landing", 4),
    ]

    with pytest.raises(StreamingQueryException, match="out of order"):
        await_queries(start_query(reports.receiving(make_report(5))))


def test_lost_contact_alert_fires_before_aircraft_reports_again(
    reports, crash_and_replay
):
    alerts = reports.log("alerts", "day", events.ALERT_SCHEMA)

    def start_query(stream):
        return events.start_lost_contact(
            stream, alerts, reports.table(), reports.progress
        )

    await_queries(
        start_query(
            reports.receiving(make_report(1, 0), make_report(2, 1200, reg_number=None))
        )
    )
    assert values(alerts.read(), "seq") == []
    crash_and_replay(
        start_query,
        reports,
        [make_report(3, 1200.001, reg_number=None)],
        VersionedTable,
        "replace",
    )
    assert values(alerts.read(), "seq") == [(1,)]
    await_queries(start_query(reports.receiving(make_report(4, 5000))))
    assert values(alerts.read(), "seq") == [(1,)]


@pytest.fixture
def match_departures(reports):
    ground_report_log = reports.log("seen", "day", events.GROUND_REPORT_SCHEMA)
    return lambda stream: events.start_departure_pairs(
        stream, reports.table(), ground_report_log, reports.progress
    )


def test_departure_is_matched_to_landing_across_restarts(
    reports, match_departures, crash_and_replay
):
    def read_pairs():
        return values(reports.table().read(), "seq", "landed_seq", "elapsed_s")

    departures = [
        make_report(1, status="scheduled"),
        make_report(2, status="scheduled", reg_number="N2"),
    ]
    await_queries(
        match_departures(
            reports.receiving(*departures, make_report(3, status="landed"))
        )
    )
    assert read_pairs() == [(1, None, None), (2, None, None)]
    crash_and_replay(
        match_departures,
        reports,
        [make_report(5, 64800, status="landed")],
        VersionedTable,
        "upsert",
    )
    out_of_window_landing = make_report(6, 64800.5, status="landed", reg_number="N2")
    await_queries(
        match_departures(
            reports.receiving(
                make_report(4, 64800, status="landed"), out_of_window_landing
            )
        )
    )
    assert read_pairs() == [(1, 4, 64800), (2, None, None)]


def test_departure_matches_earliest_landing_with_out_of_order_input(
    reports, match_departures
):
    def process_report(row):
        await_queries(match_departures(reports.receiving(row)))
        return values(reports.table().read(), "seq", "landed_seq", "elapsed_s")

    assert process_report(make_report(3, 90000, status="landed")) == []
    assert process_report(make_report(1, 80000, status="scheduled")) == [(1, 3, 10000)]
    assert process_report(make_report(2, 87000, status="landed")) == [(1, 2, 7000)]


def test_live_counts_update_when_aircraft_status_changes(reports, crash_and_replay):
    def start_query(stream):
        return start_live_counts(
            stream, reports.table("aircraft"), reports.table(), reports.progress
        )

    await_queries(
        start_query(
            reports.receiving(
                make_report(1, status="scheduled"),
                make_report(2, reg_number="N2", speed=600),
            )
        )
    )
    crash_and_replay(start_query, reports, [make_report(3)], VersionedTable, "replace")
    assert values(reports.table().read(), "status", "aircraft", "avg_speed") == [
        ("en-route", 2, 700)
    ]


def test_heavy_routes_counts_replayed_batch_once(reports, crash_and_replay):
    def start_query(stream):
        return start_heavy_routes(stream, reports.table(), reports.progress)

    await_queries(
        start_query(reports.receiving(make_report(1), make_report(2, dep_iata=None)))
    )
    crash_and_replay(start_query, reports, [make_report(3)], VersionedTable, "replace")
    assert heavy_routes(reports.table()).collect() == [("AAA", "BBB", 2, 2)]


def test_traffic_windows_accumulate_across_restarts_and_route_late_reports_to_side_output(
    spark, reports, airports
):
    batches = [
        [make_report(1, 10)],
        [make_report(2, 3600, updated=START_S), make_report(3, 3601, updated=START_S)],
    ]
    for batch in batches:
        stream = reports.receiving(*batch)
        side_output_path = reports.path("side")
        await_queries(
            *start_traffic_windows(
                stream, airports, reports.table(), side_output_path, reports.progress
            )
        )
    assert values(reports.table().read(), "window_s", "type", "reports") == [
        (START_S, "Domestic", 2)
    ]
    assert values(spark.read.parquet(reports.path("side")), "seq") == [(3,)]


def test_inbound_windows_accept_arbitrarily_late_reports_and_count_replays_once(
    reports, crash_and_replay
):
    def start_query(stream):
        return start_inbound_windows(
            stream, reports.table(), reports.table("state"), reports.progress
        )

    await_queries(
        start_query(reports.receiving(make_report(1), make_report(2, 30 * 86400)))
    )
    await_queries(start_query(reports.receiving(make_report(3, 30 * 86400 + 1))))
    crash_and_replay(
        start_query,
        reports,
        [make_report(4), make_report(5, 2700, reg_number="N2")],
        VersionedTable,
        "upsert",
    )
    counts = [
        row[1:]
        for row in values(reports.table().read(), "window_start", "aircraft", "reports")
    ]
    assert counts == [(1, 2)] * 3 + [(2, 3)] + [(1, 1)] * 3 + [(1, 2)] * 4


def test_pre_epoch_report_is_not_dropped_as_late(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path, flight_reports=[make_report(1, -START_S - 7200), make_report(2)]
    )
    assert values(stream_inbound_sliding(spark, data_dir), "reports") == [(1,)] * 8


@pytest.mark.parametrize(
    ("max_bytes", "batches"), [(2**30, range(3, 4)), (20_000, range(10, 50))]
)
def test_table_is_streamed_in_batches_of_bounded_size(
    spark, settings, sample_dir, tmp_path, max_bytes, batches
):
    settings(BATCH_BYTES_SETTING, str(max_bytes))
    path = f"{sample_dir}/flight_messages.parquet"
    batch_sizes = []
    topic = table_as_topic(spark, path)
    stream = topic.read_stream(spark)
    await_queries(
        for_each_batch(
            stream,
            lambda batch_df: batch_sizes.append(batch_df.count()),
            str(tmp_path),
            None,
        )
    )
    assert (
        len(batch_sizes) in batches
        and sum(batch_sizes) == spark.read.parquet(path).count()
    )
    settings(BATCH_BYTES_SETTING, str(2**30))
    assert table_as_topic(spark, topic.path).path == topic.path
    assert all(spark.conf.get(key, None) is None for key in STREAM_DEFAULTS)


def test_replay_delivers_all_rows_in_order(spark, awkward_dir):
    reports_df = spark.read.parquet(f"{awkward_dir}/flight_reports.parquet")
    replay = Replay.in_order(reports_df, F.col("seq"), batches=4)
    expected = values(reports_df, "seq")
    snapshots = [values(replay.topic.read(spark), "seq") for _ in replay.deliveries()]
    assert len(snapshots) == 4 and snapshots[-1] == expected
    assert all(snapshot == expected[: len(snapshot)] for snapshot in snapshots)
