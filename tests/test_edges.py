"""Edge-case tests for the queries. Expected results are computed by hand, independently of the queries' SQL."""

import json
import math

import pytest

from skyledger.catalog import all_queries
from skyledger.schemas import CSV_RECORD_SCHEMA
from tests.compare import assert_same_rows, to_tuples
from tests.tables import (
    START_S,
    at,
    make_csv_line,
    lines,
    make_message,
    record,
    make_report,
    write_dataset,
)

KM_PER_DEGREE = math.pi * 6371 / 180


@pytest.fixture
def check(spark, tmp_path):
    """Return a function that runs a query and compares the given columns with the expected rows."""

    def assert_query_result(query_name, columns, expected, **tables):
        result_df = all_queries()[query_name](spark, write_dataset(tmp_path, **tables))
        assert_same_rows(
            to_tuples(result_df.select(columns.split()).toArrow()), expected
        )

    return assert_query_result


def make_snapshot(snapshot_id, *records, poller_id=1, **overrides):
    response = {"http_status": 200, "body": json.dumps({"response": records})}
    return (
        {
            "snapshot_id": snapshot_id,
            "poller_id": poller_id,
            "polled_at": at(snapshot_id),
        }
        | response
        | overrides
    )


def airport(line_no, iata, lat="0", lon="0", name=None):
    return {"line_no": line_no, "iata": iata, "lat": lat, "lon": lon, "name": name}


def make_trip_reports(seq, airborne_s, landed_s, **overrides):
    return [
        make_report(seq, airborne_s, **overrides),
        make_report(seq + 1, landed_s, status="landed", **overrides),
    ]


def test_leg_splits_only_when_gap_exceeds_one_hour(check):
    reports = [
        make_report(9, 0, lat=0.0, lng=0.0, status="scheduled", alt=None),
        make_report(1, 3600, lat=0.0, lng=5.0, alt=99999.0),
        make_report(2, 3600, lat=0.0, lng=1.0),
        make_report(3, 3660, lat=0.0, lng=2.0, status="landed"),
        make_report(4, 7261, lat=0.0, lng=2.0, alt=None),
        make_report(5, 5000, lat=91.0),
    ]
    expected = [
        (
            START_S,
            START_S + 3660,
            3,
            START_S + 3600,
            START_S + 3660,
            10000.0,
            KM_PER_DEGREE,
        ),
        (START_S + 7261, START_S + 7261, 1, START_S + 7261, None, None, 0.0),
    ]
    columns = "start_s end_s points airborne_s landed_s max_alt track_km"
    check("flight_legs", columns, expected, flight_reports=reports)


def test_upsert_counts_only_batches_that_change_a_row(check):
    daily_reports = [
        make_report(5, 86399),
        make_report(4, 86400),
        make_report(7, 2 * 86400),
        make_report(6, 2 * 86400),
    ]
    reports = [
        *daily_reports,
        make_report(1, 86400, reg_number=""),
        make_report(9, reg_number=None),
    ]
    expected = [("N1", 7, at(0).date(), 2), ("", 1, at(86400).date(), 1)]
    check(
        "upsert_by_key",
        "reg_number seq inserted_on writes",
        expected,
        flight_reports=reports,
    )


def test_adjacent_legs_do_not_overlap(check):
    adjacent = (
        make_trip_reports(1, 0, 100)
        + make_trip_reports(3, 100, 250, reg_number="N2")
        + [make_report(5, 50, reg_number="N3")]
    )
    overlapping = make_trip_reports(6, 0, 101, arr_iata="CCC") + make_trip_reports(
        8, 100, 200, reg_number="N2", arr_iata="CCC"
    )
    expected = [("BBB", 2, 1, START_S, 250), ("CCC", 2, 2, START_S + 100, 200)]
    columns = "arr_iata legs peak peak_s busy_s"
    check(
        "peak_inbound_flights", columns, expected, flight_reports=adjacent + overlapping
    )


def test_hotspot_merges_diagonal_cells_across_antimeridian(check):
    counts = {
        (0.1, 179.9): 4,
        (0.3, -180.0): 4,
        (0.1, 0.1): 3,
        (0.1, 179.6): 2,
        (0.1, 180.0): 9,
    }
    counts |= {(50.0, float(lng)): 1 for lng in range(5)}
    reports = [
        make_report(0, lat=lat, lng=lng, alt=2999.0)
        for (lat, lng), n in counts.items()
        for _ in range(n)
    ]
    reports.append(make_report(0, lat=0.1, lng=179.6, alt=3000.0))
    expected = [(0, 719, 0, 719, 2, 8), (1, -720, 0, 719, 2, 8), (0, 0, 0, 0, 1, 3)]
    columns = "cell_y cell_x peak_y peak_x hotspot_cells hotspot_reports"
    check("traffic_hotspots", columns, expected, flight_reports=reports)


def test_holding_pattern_requires_full_circle_with_gaps_of_at_most_two_minutes(check):
    flights = {
        "FULL": (120, [0.9, 120, 240, 360]),
        "NEARLY": (120, [0, 120, 240, 359.9]),
        "SLOW": (121, [0, 120, 240, 360]),
        "ABOUT": (60, [0, 180, 0]),
    }
    reports = [
        make_report(n, n * step_s, reg_number=reg_number, dir=float(heading))
        for reg_number, (step_s, headings) in flights.items()
        for n, heading in enumerate(headings)
    ]
    expected = [("FULL", 4, 360), ("ABOUT", 3, -360)]
    check(
        "holding_patterns",
        "reg_number points turn_deg",
        expected,
        flight_reports=reports,
    )


def test_empty_response_is_usable_and_ends_outage(check):
    polls = [
        make_snapshot(1, record(), record()),
        make_snapshot(2, record(), http_status=None),
        make_snapshot(3, record(), http_status=503),
        make_snapshot(4),
        make_snapshot(5, body='{"response": {}}'),
        make_snapshot(6, poller_id=2, body='{"response": ['),
    ]
    columns = "poller_id polls no_answer http_error bad_body usable records longest_outage last_usable_at"
    expected = [(1, 5, 1, 1, 1, 2, 2, 2, at(4)), (2, 1, 0, 0, 1, 0, 0, 1, None)]
    check("poll_health", columns, expected, api_snapshots=polls)


def test_snapshot_changes_skip_failed_polls_and_other_pollers(check):
    polls = [
        make_snapshot(
            1, record(alt=1), 7, record(alt=2), record(reg_number="N2", alt=3)
        ),
        make_snapshot(2, http_status=503),
        make_snapshot(3, poller_id=2),
        make_snapshot(4, record(alt=2, speed=1), record(reg_number="N2", alt=None)),
        make_snapshot(5, record(reg_number="N2", alt=None)),
    ]
    expected = [(1, "N1", "appeared", 2.0), (1, "N2", "appeared", 3.0)]
    expected += [(4, "N2", "changed", None), (5, "N1", "vanished", 2.0)]
    check(
        "snapshot_changes",
        "snapshot_id reg_number change alt",
        expected,
        api_snapshots=polls,
    )


def test_coverage_gap_lasts_over_ten_minutes_and_at_most_two_hours(check):
    reports = [
        make_report(n, second, lat=-0.5)
        for n, second in enumerate([0, 600, 1201, 8401, 15602])
    ]
    expected = [(-1, 3, 3, 2, 601 + 7200)]
    check(
        "coverage_gaps",
        "cell_lat cell_lon steps gaps silent_s",
        expected,
        flight_reports=reports,
    )


def test_position_spike_requires_excessive_inbound_and_outbound_speed(check):
    reports = [
        make_report(n, 3600 * n, lat=0.0, lng=float(lng))
        for n, lng in enumerate([90, 0, 1, 15, 0, 13, 99])
    ]
    expected = [(3, 14 * KM_PER_DEGREE, 15 * KM_PER_DEGREE)]
    check("position_spikes", "seq in_kmh out_kmh", expected, flight_reports=reports)


def test_report_with_equal_event_time_is_not_stale(check):
    reports = [
        make_report(seq, updated=updated)
        for seq, updated in enumerate([50, 50, 49, 70, 0, None])
    ]
    expected = [(2, 50, 1, False), (4, 70, 70, True)]
    check(
        "stale_overwrites",
        "seq newest_updated behind_s still_current",
        expected,
        flight_reports=reports,
    )


def test_resampling_interpolates_across_antimeridian_and_skips_long_gaps(check):
    reports = [
        make_report(1, 30, lng=179.0, alt=0.0),
        make_report(2, 150, lng=-179.0, alt=400.0),
        make_report(3, 1080),
    ]
    expected = [
        (START_S + 60, False, 179.5, 100.0),
        (START_S + 120, False, -179.5, 300.0),
    ]
    expected += [(START_S + 1080, True, 3.0, 10000.0)]
    check(
        "resample_tracks", "tick_s observed lng alt", expected, flight_reports=reports
    )


def test_turnaround_lasts_between_one_second_and_one_day(check):
    reports = []
    for ground_s in (0, 1, 86400, 86401):
        next_departure = make_report(
            3, 100 + ground_s, reg_number=f"N{ground_s}", dep_iata="BBB", arr_iata="CCC"
        )
        reports += [
            *make_trip_reports(1, 0, 100, reg_number=f"N{ground_s}"),
            next_departure,
        ]
    expected = [("BBB", 2, 1, 1, 86400, 43200.5)]
    check(
        "airport_turnarounds",
        "iata turnarounds min_s median_s max_s avg_s",
        expected,
        flight_reports=reports,
    )


def test_longitude_180_maps_to_last_tile(check):
    reports = [
        make_report(1, lat=0.0, lng=180.0),
        make_report(2, lat=0.0, lng=179.0),
        make_report(3, lat=85.1),
    ]
    expected = [
        (2, 3, 2, 2, 1, 179.5),
        (5, 31, 16, 2, 1, 179.5),
        (8, 255, 128, 2, 1, 179.5),
    ]
    expected += [(11, 2047, 1024, 1, 1, 180.0), (11, 2042, 1024, 1, 1, 179.0)]
    columns = "zoom tile_x tile_y reports aircraft centre_lon"
    check("traffic_map_tiles", columns, expected, flight_reports=reports)


def test_identity_groups_link_transitively_by_case_insensitive_address(check):
    edges = [
        ("b", "abc123"),
        ("B", "ABC123"),
        ("B", "000001"),
        ("C", "000001"),
        ("D", "ABC12G"),
        ("", "000001"),
    ]
    reports = [
        make_report(0, reg_number=reg, hex=address)
        for reg, address in [*edges, ("ABC123", "FFFFFF")]
    ]
    expected = [
        ("b", "B", 3, 2, 1),
        ("B", "B", 3, 2, 2),
        ("C", "B", 3, 2, 1),
        ("ABC123", "ABC123", 1, 1, 1),
    ]
    columns = "reg_number group_reg group_regs group_hexes own_hexes"
    check("aircraft_identity_groups", columns, expected, flight_reports=reports)


def test_network_components_are_computed_per_airline(check):
    routes = [
        ("X", "B", "A"),
        ("X", "A", "B"),
        ("X", "C", "D"),
        ("Y", "B", "C"),
        ("X", "E", "E"),
        ("", "A", "D"),
    ]
    reports = [
        make_report(0, airline_iata=airline, dep_iata=dep, arr_iata=arr)
        for airline, dep, arr in routes
    ]
    expected = [(*codes, 2, 1) for codes in ("XAA", "XBA", "XCC", "XDC", "YBB", "YCB")]
    columns = "airline_iata iata component component_size neighbours"
    check("airline_network_components", columns, expected, flight_reports=reports)


def test_diversion_requires_landing_at_airport_far_from_filed_destination(check):
    airports = [
        airport(1, "BBB"),
        airport(2, "NEAR", lon="0.4"),
        airport(3, "FAR", lon="1"),
    ]
    longitudes = [0.4, 1.05, 1.04, 1.0]
    reports = [
        make_report(seq, status="landed", lat=0.0, lng=lng)
        for seq, lng in enumerate(longitudes)
    ]
    expected = [("FAR", 2, KM_PER_DEGREE)]
    check(
        "diverted_flights",
        "landed_iata first_seq off_km",
        expected,
        flight_reports=reports,
        airports=airports,
    )


def test_top_routes_deduplicate_flights_per_day_and_compute_share_over_all_routes(
    check,
):
    reports = [make_report(0, second) for second in (0, 86399, 86400)] + [
        make_report(0, arr_iata=arr) for arr in "GFEDC"
    ]
    airports = [airport(1, "BBB", name="Old"), airport(2, "BBB", name="New")]
    expected = [(1, "BBB", "New", 2, 2 / 7)] + [
        (n, arr, None, 1, 1 / 7) for n, arr in enumerate("CDEF", 2)
    ]
    columns = "place arr_iata arrival flights share"
    check(
        "top_routes_by_airline",
        columns,
        expected,
        flight_reports=reports,
        airports=airports,
    )


def test_invalid_lines_are_also_counted_in_rejected_files(check):
    header = ",".join(CSV_RECORD_SCHEMA.names)
    invalid_line = make_csv_line(speed=2**31)
    files = [
        [header],
        [header, make_csv_line(alt=" 1e3 "), "", invalid_line, "short", invalid_line],
        [header.replace("hex", "x"), invalid_line],
    ]
    rows = [
        row
        for file_id, file_lines in enumerate(files)
        for row in lines("\n".join(file_lines), file_id)
    ]
    expected = [
        (0, 0, "", 0, None, "ok"),
        (1, 4, "", 2, 4, "stopped"),
        (2, 1, "hex", 1, 2, "refused"),
    ]
    columns = "file_id records missing_fields bad_lines first_bad_line verdict"
    check("validate_flight_csv", columns, expected, flight_csv_lines=rows)


def test_ingest_funnel_deduplicates_redelivered_messages(check):
    valid_messages = [
        make_message(1, 3599),
        make_message(1, 3599),
        make_message(2, reg_number=None),
        make_message(3, hex="", arr_iata=None),
    ]
    messages = [
        *valid_messages,
        make_message(4, lat=None),
        make_message(5, dep_iata="BAD"),
    ]
    airports = [airport(1, "AAA"), airport(2, "BBB"), airport(3, "BAD", lat="north")]
    columns = "hour_start delivered messages positioned enriched keyed hex_nulled airport_missed"
    expected = [(at(0), 6, 5, 4, 3, 2, 1, 1)]
    check(
        "ingest_funnel_hourly",
        columns,
        expected,
        flight_messages=messages,
        airports=airports,
    )


def test_registration_recovery_window_is_exactly_one_day_despite_clock_jump(check):
    reports = [
        make_report(1, 0, reg_number="EDGE", hex="4ca123"),
        make_report(2, -0.000001, reg_number="EARLY"),
        make_report(3, 86400, reg_number=None),
        make_report(4, 900_000, reg_number=""),
        make_report(5, 172800.000001, reg_number="LATE"),
        make_report(6, 172800, reg_number="EDGE"),
        make_report(7, 172800, reg_number=None),
        make_report(8, 172801, reg_number="OTHER"),
        make_report(9, 172801, reg_number=None, hex="4CA12"),
    ]
    expected = [
        (3, "EDGE", "EDGE", "recovered", "EDGE"),
        (4, None, None, "no_witness", None),
    ]
    expected += [
        (7, "EDGE", "OTHER", "conflict", None),
        (9, None, None, "no_address", None),
    ]
    columns = "seq before_reg after_reg verdict recovered_reg"
    check("recover_registrations", columns, expected, flight_reports=reports)
