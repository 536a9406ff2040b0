"""Tests for message, snapshot and CSV ingestion and for enrichment. Malformed inputs are synthetic."""

import csv
import io
import json
import random

import pytest
from pyspark.errors import PySparkException

from skyledger.ingest import csv_lines
from skyledger.ingest.airports import parse_airport_lines, dedupe_airports
from skyledger.ingest.enrich import (
    clean_hex,
    enrich_flights,
    lookup_airports,
    to_serving_schema,
)
from skyledger.ingest.flight_csv import FlightFiles, cast_columns
from skyledger.ingest.messages import decode_messages, encode_messages, reshape_flights
from skyledger.ingest.snapshots import snapshot_messages
from skyledger.plans.feeds import steps
from skyledger.schemas import (
    CSV_RECORD_SCHEMA,
    MESSAGE_SCHEMA,
    RECORD_SCHEMA,
    SERVED_SCHEMA,
    only,
)
from skyledger.sources import quoted_lines
from skyledger.sources.files import read_airports, read_csv_lines
from tests.compare import physical_plan, run_sql
from tests.tables import (
    AIRPORT_FILE,
    make_csv_line,
    create_df,
    lines,
    make_message,
    make_message_json,
    record,
    values,
)

HEADER = ",".join(CSV_RECORD_SCHEMA.names)


def decode(spark, payloads):
    rows = [{"seq": seq, "value": value} for seq, value in enumerate(payloads)]
    return (
        decode_messages(create_df(spark, "flight_messages", rows))
        .orderBy("seq")
        .collect()
    )


def test_type_mismatch_nulls_only_the_affected_field(spark):
    cases = [
        ("v_speed", 7, 7),
        ("v_speed", 0.0, None),
        ("v_speed", "7", None),
        ("v_speed", 3_000_000_000, None),
        ("alt", 5, 5.0),
        ("alt", "1.5", None),
        ("alt", "NaN", None),
        ("hex", 123456, "123456"),
        ("position", {"lat": "a", "lon": 2}, (None, 2.0)),
        ("position", [1, 2], None),
    ]
    decoded = decode(
        spark, [make_message_json(**{name: raw_value}) for name, raw_value, _ in cases]
    )
    assert [row[name] for row, (name, _, _) in zip(decoded, cases)] == [
        expected for _, _, expected in cases
    ]
    assert {(row.reg_number, row.status) for row in decoded} == {("N1", "en-route")}


def test_payload_that_is_not_a_single_json_object_decodes_to_nulls(spark):
    valid = make_message_json()
    payloads = [
        None,
        "",
        "ping",
        "null",
        valid[:-1],
        f"[{valid}]",
        valid + "}",
        valid + valid,
    ]
    payloads += [
        valid.replace('"', "'"),
        valid.replace("3.0}", "3.0,}"),
        b'{"hex": "\xff"}',
    ]
    decoded = decode(spark, payloads)
    assert len(decoded) == len(payloads)
    assert {row[name] for row in decoded for name in MESSAGE_SCHEMA.names} == {None}


def test_keys_are_case_sensitive(spark):
    (row,) = decode(spark, ['{"HEX": "4CA123", "lat": 1, "lon": 2, "flag": "FR"}'])
    assert (row.hex, row.position, row.flag) == (None, None, "FR")


def test_enrichment_filters_do_not_repeat_json_parsing(spark, sample_dir, airports):
    decoded = decode_messages(
        spark.read.parquet(f"{sample_dir}/flight_messages.parquet")
    )
    enriched = enrich_flights(decoded, airports)
    assert physical_plan(enriched).count("from_json") == physical_plan(decoded).count(
        "from_json"
    )


def test_encoded_messages_match_source_reports(spark, awkward_dir):
    reports = {
        row["seq"]: row
        for row in run_sql("FROM flight_reports", awkward_dir).to_pylist()
    }
    encoded = steps.encode_messages(spark, awkward_dir).collect()
    assert len(encoded) == len(reports)
    for seq, value in encoded:
        fields = {name: reports[seq][name] for name in RECORD_SCHEMA.names}
        position = {"lat": fields.pop("lat"), "lon": fields.pop("lng")}
        assert json.loads(value) == {"position": position} | fields


def test_reshape_fills_missing_fields_with_null_and_drops_unknown_fields(spark):
    partial_flight = spark.sql("SELECT 'N1' AS reg_number, 7700 AS squawk")
    payload = json.loads(encode_messages(reshape_flights(partial_flight)).first().value)
    assert payload["position"] == {"lat": None, "lon": None}
    assert payload["hex"] is None and "squawk" not in payload


def test_producer_preserves_source_numeric_types(spark):
    body = json.dumps(
        {"response": [record(v_speed=value) for value in (3, 3.0, 0.3, None)]}
    )
    snapshots = [
        {"snapshot_id": n, "http_status": status, "body": body}
        for n, status in enumerate([200, 503])
    ]
    published = (
        snapshot_messages(create_df(spark, "api_snapshots", snapshots))
        .orderBy("record_no")
        .collect()
    )
    assert [repr(json.loads(row.value)["v_speed"]) for row in published] == [
        "3",
        "3.0",
        "0.3",
        "None",
    ]


@pytest.mark.parametrize("stray", [7, "text", [record()], None])
def test_non_object_element_is_skipped_without_affecting_other_records(spark, stray):
    body = json.dumps({"response": [record(alt=1), stray, record(alt="high", speed=2)]})
    published = snapshot_messages(
        create_df(spark, "api_snapshots", [{"http_status": 200, "body": body}])
    )
    assert values(decode_messages(published), "record_no", "alt", "speed") == [
        (0, 1, 800),
        (2, None, 2),
    ]


def test_each_csv_file_is_parsed_with_its_own_header(spark, monkeypatch):
    monkeypatch.setattr(csv_lines, "LINES_PER_BLOCK", 2)
    first_file = lines('a,b\n1,"x, ""y"""\n\n2\n3,"",surplus', file_id=1)
    second_file = lines('"b",c,b\nearlier,ignored, later ', file_id=2)
    files = csv_lines.CsvLines(
        create_df(spark, "flight_csv_lines", first_file + second_file), ["a", "b"]
    )
    assert values(files.cells(), "file_id", "line_no", "a", "b") == [
        (1, 2, "1", 'x, "y"'),
        (1, 4, "2", None),
        (1, 5, "3", None),
        (2, 2, None, " later "),
    ]
    assert values(files.headers(), "file_id", "missing") == [(1, []), (2, ["a"])]


def test_invalid_file_is_reported_without_affecting_other_files(spark):
    valid_line = make_csv_line(hex="012345", flight_number="0042", speed=" 12 ")
    contents = [
        [HEADER, valid_line],
        [
            HEADER,
            valid_line,
            make_csv_line(alt="n/a", speed="412.0"),
            valid_line,
            make_csv_line(lat="north"),
        ],
        [HEADER.replace("flag", "Flag"), make_csv_line(lat="north")],
    ]
    rows = [
        row
        for file_id, file_lines in enumerate(contents)
        for row in lines("\n".join(file_lines), file_id)
    ]
    files = FlightFiles(create_df(spark, "flight_csv_lines", rows))
    assert values(files.faults, *files.faults.columns) == [
        (1, 3, "stopped", ["alt", "speed"]),
        (2, 1, "refused", ["flag"]),
    ]
    published = values(
        files.publishable(), "file_id", "line_no", "hex", "flight_number", "speed"
    )
    assert published == [(0, 2, "012345", "0042", 12), (1, 2, "012345", "0042", 12)]


def test_casting_invalid_number_raises_unless_on_error_is_null(spark):
    cells = spark.sql("SELECT '12.0' AS speed, '' AS alt")
    schema = only(CSV_RECORD_SCHEMA, "speed", "alt")
    assert tuple(cast_columns(cells, schema, on_error="null").first()) == (
        None,
        None,
        ["speed"],
    )
    with pytest.raises(PySparkException, match="bad number in column speed: 12.0"):
        cast_columns(cells, schema).collect()


def test_line_numbers_are_preserved_across_input_splits(spark, settings, tmp_path):
    settings("spark.sql.files.maxPartitionBytes", "500")
    settings("spark.sql.files.openCostInBytes", "1")
    line_counts = {"a.csv": 1000, "b.csv": 3, "c.csv": 300}
    for name, line_count in line_counts.items():
        (tmp_path / name).write_text(
            "".join(f"{name} {n}\r\n" for n in range(1, line_count + 1))
        )
    rows = read_csv_lines(spark, str(tmp_path)).collect()
    assert len(rows) == sum(line_counts.values())
    assert all(row.line == f"{row.file_id[-5:]} {row.line_no}" for row in rows)


def test_record_boundaries_match_sequential_csv_reader(
    spark, settings, monkeypatch, tmp_path
):
    settings("spark.sql.files.maxPartitionBytes", "500")
    monkeypatch.setattr(quoted_lines, "LINES_PER_CHUNK", 7)
    rng, expected = random.Random(6), []
    for name in "abc":
        text = (
            "".join(rng.choices(['"', '""', ",", "x", "\n", "\r\n"], k=1000)) + 'x"x\n'
        )
        (tmp_path / name).write_bytes(text.encode())
        reader = csv.reader(io.StringIO(text, newline=""))
        while (line_no := reader.line_num + 1) <= text.count("\n"):
            expected.append((name, line_no, next(reader)))
    rows = values(read_csv_lines(spark, str(tmp_path)), "file_id", "line_no", "line")
    assert [
        (path[-1], line_no, next(csv.reader([line]))) for path, line_no, line in rows
    ] == expected


def test_multiline_record_is_parsed_and_unclosed_quote_is_reported(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "\n".join([HEADER, make_csv_line(flight_number='"12\n34"'), make_csv_line()])
    )
    (tmp_path / "b.csv").write_text(
        "\n".join(
            [
                HEADER,
                make_csv_line(),
                make_csv_line(flight_number='"12\n34'),
                make_csv_line(),
            ]
        )
    )
    files = FlightFiles(read_csv_lines(spark, str(tmp_path)))
    published = values(
        files.publishable(), "file_id", "line_no", "reg_number", "flight_number"
    )
    assert [row[1:] for row in published] == [
        (2, "N1", "12\n34"),
        (4, "N1", None),
        (2, "N1", None),
    ]
    assert values(files.faults, "line_no", "verdict", "columns") == [(3, "stopped", [])]


def test_dedupe_airports_keeps_last_line_per_code(spark, tmp_path):
    (tmp_path / "airports.csv").write_text(AIRPORT_FILE)
    lookup = dedupe_airports(read_airports(spark, str(tmp_path / "airports.csv")))
    assert values(lookup, *lookup.columns)[0] == ("AAA", "Alpha", "FR", 49.0, 2.5, 7)
    assert lookup.count() == 6


@pytest.mark.parametrize(
    ("route", "expected"),
    [
        (("AAA", "BBB"), ("Domestic", (49.0, 2.5), "Alpha")),
        (("CCC", "BBB"), ("International", (40.5, -73.75), "Charlie, Intl")),
        (("BBB", "BBB"), ("Domestic", (43.5, 7.25), "Bravo")),
        (("ZZZ", "BBB"), ("Unknown", (0.0, 0.0), None)),
        (("DDD", "DDD"), ("Unknown", (10.0, 20.0), "Delta")),
        (("EEE", "BBB"), ("International", (-22.5, 17.5), None)),
        (("aaa", "BBB"), ("Unknown", (0.0, 0.0), None)),
        ((None, "CCC"), ("Unknown", (0.0, 0.0), None)),
        (("FFF", "CCC"), ("Domestic", (None, 30.0), "Foxtrot")),
    ],
)
def test_airport_lookup(spark, airports, route, expected):
    flight = create_df(
        spark, "flight_reports", [record(dep_iata=route[0], arr_iata=route[1])]
    )
    assert values(
        lookup_airports(flight, airports), "type", "dep_pos", "Departure"
    ) == [expected]


def test_airport_lookup_can_match_null_join_keys(spark):
    cells = parse_airport_lines(
        create_df(spark, "airport_csv_lines", lines(AIRPORT_FILE))
    )
    flight = create_df(spark, "flight_reports", [record(dep_iata=None, arr_iata="CCC")])
    enriched = lookup_airports(
        flight, dedupe_airports(cells, keep_null_code=True), match_null=True
    )
    assert values(enriched, "type", "dep_pos", "Departure") == [
        ("Domestic", (5.0, 6.0), "Strip")
    ]


def test_clean_hex_validates_length_only(spark):
    addresses = ["4CA123", "ZZZZZZ", " ABC12", "ABC12", "ABC1234", "", None]
    flights = create_df(
        spark,
        "flight_reports",
        [{"seq": n, "hex": text} for n, text in enumerate(addresses)],
    )
    assert [text for _, text in values(clean_hex(flights), "seq", "hex")] == addresses[
        :3
    ] + [None] * 4


def test_enrichment_drops_only_flights_with_missing_coordinates(spark, airports):
    valid = [
        make_message(1, lat=999.0),
        make_message(2, dep_iata="ZZZ"),
        make_message(3, reg_number=None),
    ]
    invalid = [make_message(4, lng=None), make_message(5, arr_iata="FFF")]
    enriched = enrich_flights(
        decode_messages(create_df(spark, "flight_messages", valid + invalid)), airports
    )
    assert values(enriched, "seq") == [(1,), (2,), (3,)]
    assert (
        to_serving_schema(enriched).schema.simpleString()
        == SERVED_SCHEMA.simpleString()
    )
