"""Tests for serving table maintenance: reruns, incremental loads, exports and the dashboard."""

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skyledger.functions.times import DAY_S, MICROS_PER_S
from skyledger.plans.serving.daily_merge import upsert_daily_batch
from skyledger.plans.serving.dashboard import PANELS
from skyledger.plans.serving.expiry import expire_stale_rows
from skyledger.plans.serving.export import export_documents, export_index_documents
from skyledger.plans.serving.history import build_daily_snapshots, load_history
from skyledger.plans.serving.refresh import reenrich, overwrite_table, build_served_rows
from skyledger.schemas import SERVED_SCHEMA
from skyledger.sqlfiles import load_sql
from skyledger.storage import table as table_module
from skyledger.storage.daily import DailyLog
from skyledger.storage.table import VersionedTable
from skyledger.streaming.current_state import saved_dashboard_panels
from tests.compare import assert_matches_sql, run_sql
from tests.tables import START_S, at, create_df, make_report, values


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "table"))


@pytest.fixture
def serve(spark, airports):
    return lambda *reports: build_served_rows(
        create_df(spark, "flight_reports", reports), airports
    )


@pytest.fixture
def rows_written(tmp_path):
    """Return a function that counts the rows across all versions of ``table``."""
    return lambda: sum(
        pq.read_metadata(file).num_rows for file in tmp_path.glob("table/*/*.parquet")
    )


def test_daily_upsert_writes_only_inserted_and_updated_rows(spark, table, rows_written):
    def upsert_batch(day, *reports):
        upsert_daily_batch(
            table, create_df(spark, "flight_reports", reports), at(day * DAY_S).date()
        )
        return rows_written()

    table.reset(
        create_df(spark, "flight_reports", [])
        .selectExpr("*", "date(NULL) AS inserted_on", "0L AS writes")
        .schema
    )
    first_batch = [make_report(seq, reg_number=f"N{seq}") for seq in (4, 5, 6)]
    assert upsert_batch(0, *first_batch) == 3
    assert (
        upsert_batch(
            1,
            make_report(1, reg_number="N4"),
            make_report(7, reg_number="N5"),
            make_report(8),
        )
        == 5
    )
    assert upsert_batch(0, *first_batch) == 5
    audit = [
        (reg, seq, day.day, n)
        for reg, seq, day, n in values(
            table.read(), "reg_number", "seq", "inserted_on", "writes"
        )
    ]
    assert audit == [("N1", 8, 5, 1), ("N4", 4, 4, 1), ("N5", 7, 4, 2), ("N6", 6, 4, 1)]


def test_overwrite_replaces_all_existing_rows(table, serve):
    overwrite_table(table, serve(make_report(9)))
    overwrite_table(table, serve(make_report(1, reg_number="N2")))
    assert values(table.read(), "reg_number") == [("N2",)]
    overwrite_table(table)
    assert table.read().isEmpty()
    assert table.read().drop("seq").schema == SERVED_SCHEMA


def test_reenrich_updates_only_affected_rows_and_is_idempotent(
    table, serve, airports, rows_written
):
    overwrite_table(
        table, serve(make_report(1), make_report(2, reg_number="N2", dep_iata="EEE"))
    )
    airports_without_aaa = airports.filter("iata <> 'AAA'")
    changed_df = reenrich(table, airports_without_aaa)
    assert values(changed_df, "reg_number", "old_type", "type") == [
        ("N1", "Domestic", "Unknown")
    ]
    assert values(table.read(), "seq", "dep_pos") == [
        (1, (0.0, 0.0)),
        (2, (-22.5, 17.5)),
    ]

    files = table.read().inputFiles()
    assert reenrich(table, airports_without_aaa).isEmpty()
    assert set(table.read().inputFiles()) == set(files) and rows_written() == 2 + 1


def test_repeated_airport_updates_are_compacted_and_survive_replay(
    table, serve, airports, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_PARTS", 3)
    table.replace(serve(make_report(1)), batch=7)
    airports_without_aaa = airports.filter("iata <> 'AAA'")
    for lookup_df, expected_type in (
        (airports_without_aaa, "Unknown"),
        (airports, "Domestic"),
        (airports_without_aaa, "Unknown"),
    ):
        reenrich(table, lookup_df)
        assert values(table.read(), "seq", "type") == [(1, expected_type)]
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) <= 3
    assert table.properties() == {"batch": 7}

    table.upsert(serve(make_report(1)), ["reg_number"], ["seq"])
    assert values(table.read(), "seq", "type") == [(1, "Unknown")]


def test_expiry_is_idempotent(spark, table, tmp_path, rows_written):
    reports_df = create_df(
        spark,
        "flight_reports",
        [make_report(1, second=0), make_report(2, second=0.5, reg_number="N2")],
    )
    expired_log = DailyLog(
        spark,
        str(tmp_path / "old"),
        "day",
        reports_df.withColumn("day", F.current_date()).schema,
    )
    table.replace(reports_df)
    for _ in range(2):
        expire_stale_rows(
            table, expired_log, now_us=(START_S + DAY_S + 1) * MICROS_PER_S
        )
        assert (values(expired_log.read(), "seq"), values(table.read(), "seq")) == (
            [(1,)],
            [(2,)],
        )
        assert rows_written() == 2 + 1


def test_overlapping_history_loads_match_full_load(spark, table, awkward_dir):
    reports_df = spark.read.parquet(f"{awkward_dir}/flight_reports.parquet")
    for max_seq in (3000, 3000, 9000, 2**62):
        load_history(table, reports_df.filter(F.col("seq") <= max_seq))
    assert_matches_sql(
        table.read().drop("closed"), load_sql("aircraft_state_history"), awkward_dir
    )


def test_daily_snapshot_can_be_recomputed_for_single_day(spark):
    reports = [
        make_report(1),
        make_report(2, DAY_S, reg_number="N2"),
        make_report(3, 2 * DAY_S),
    ]
    tuesday = at(DAY_S).date()
    snapshot_df = build_daily_snapshots(
        create_df(spark, "flight_reports", reports), [tuesday]
    )
    assert values(snapshot_df, "state_day", "seq", "days_silent") == [
        (tuesday, 1, 1),
        (tuesday, 2, 0),
    ]


def test_export_writes_documents_and_rejected_rows_separately(spark, serve, tmp_path):
    served_df = serve(
        make_report(1),
        make_report(2, reg_number="", lat=91.0),
        make_report(3, reg_number="N3", lng=-181.0),
    )
    export_documents(served_df, str(tmp_path))
    assert values(spark.read.parquet(str(tmp_path / "documents")), "id") == [("N1",)]
    rejected_df = spark.read.parquet(str(tmp_path / "refused"))
    assert values(rejected_df, "seq", "refusal") == [
        (2, "empty_id"),
        (3, "bad_position"),
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_exported_documents_match_served_rows(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    served_by_seq = {
        row["seq"]: row
        for row in run_sql(load_sql("refresh_table"), data_dir).to_pylist()
    }
    exported = export_index_documents(spark, data_dir).collect()
    assert sorted(row.seq for row in exported) == sorted(served_by_seq)
    for row in exported:
        fields = served_by_seq[row.seq]
        prefixes = {"position": "", "dep_pos": "dep_", "arr_pos": "arr_"}
        points = {
            name: {"lat": fields[f"{p}lat"], "lon": fields[f"{p}lon"]}
            for name, p in prefixes.items()
        }
        errors = ["empty_id"] if row.reg_number == "" else []
        errors += [
            f"bad_{name}"
            for name, p in points.items()
            if abs(p["lat"]) > 90 or abs(p["lon"]) > 180
        ]
        assert (row.refusal, row.document is None) == (
            errors[0] if errors else None,
            bool(errors),
        )
        if not errors:
            expected = {
                name: points.get(name) or fields[name.lower()]
                for name in SERVED_SCHEMA.names
            }
            approx_fields = {
                name: pytest.approx(fields[name]) for name in ("alt", "dir")
            }
            assert json.loads(row.document) == expected | approx_fields


def test_every_panel_accounts_for_every_aircraft(spark, sample_dir):
    aircraft = run_sql(load_sql("stream_current_state"), sample_dir).to_pylist()
    panels = {panel.name: {} for panel in PANELS}
    for row in saved_dashboard_panels(spark, sample_dir).collect():
        panels[row.panel][row.bucket] = row

    for buckets in panels.values():
        assert sum(row.aircraft for row in buckets.values()) == len(aircraft)
        assert sum(row.share for row in buckets.values()) == pytest.approx(1)
    counts_by_type = {
        bucket: row.aircraft for bucket, row in panels["flight_types"].items()
    }
    assert counts_by_type == Counter(state["type"] for state in aircraft)
    markers = {
        bucket: (row.lat, row.lon) for bucket, row in panels["aircraft_map"].items()
    }
    assert markers == {
        state["reg_number"]: (state["lat"], state["lon"]) for state in aircraft
    }
