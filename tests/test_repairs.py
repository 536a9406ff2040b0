"""Tests for repairing rejected messages. The malformed messages are synthetic."""

import json

from skyledger.ingest.messages import decode_messages
from skyledger.plans.quality.repairs import repair_rejected_messages, repair_messages
from skyledger.schemas import MESSAGE_SCHEMA, ROUTE_KEY
from skyledger.sqlfiles import load_sql
from tests.compare import to_tuples, run_sql
from tests.tables import create_df, make_message, make_message_json, record, values


def test_repair_restores_only_repairable_messages(spark, airports):
    valid = make_message_json()
    repairable = [
        f" [{valid}]\n",
        json.dumps(record()),
        valid.replace("reg_number", "REG_NUMBER"),
    ]
    unrepairable = [
        None,
        valid[:-9],
        f"[{valid},{valid}]",
        make_message_json(lat=None),
        make_message_json(arr_iata="FFF"),
    ]
    unrepairable += [f"[{valid}]".encode().replace(b"N1", b"\xff")]
    rejected = [
        make_message(seq) | {"value": value}
        for seq, value in enumerate(repairable + unrepairable)
    ]

    repaired_df = decode_messages(
        repair_rejected_messages(
            create_df(spark, "flight_messages", rejected), airports
        )
    )
    (expected,) = values(
        decode_messages(create_df(spark, "flight_messages", [make_message(0)])),
        *MESSAGE_SCHEMA.names,
    )
    assert values(repaired_df, "seq", *MESSAGE_SCHEMA.names) == [
        (seq, *expected) for seq in range(len(repairable))
    ]


def test_repair_matches_row_by_row_reference(spark, sample_dir):
    def fetch_rows(sql):
        return to_tuples(run_sql(sql, sample_dir))

    airports_without_coords = {
        row[0] for row in fetch_rows(load_sql("dedupe_airports")) if None in row[3:5]
    }
    rejected_seqs = {row[0] for row in fetch_rows(load_sql("quarantine_messages"))}
    expected = set()
    for seq, value in fetch_rows("SELECT seq, value FROM flight_messages"):
        try:
            payload = json.loads(value if seq in rejected_seqs and value else "")
        except ValueError:
            continue
        payload = payload[0] if isinstance(payload, list) else payload
        fields = {
            key.lower(): field_value
            for key, field_value in sorted(payload.items())
            if field_value is not None
        }
        position = fields.get(
            "position", {"lat": fields.get("lat"), "lon": fields.get("lng")}
        )
        has_coords = all(
            isinstance(degrees, int | float) for degrees in position.values()
        )
        if (
            has_coords
            and "reg_number" in fields
            and airports_without_coords.isdisjoint(map(fields.get, ROUTE_KEY))
        ):
            expected.add((seq, fields["reg_number"], position["lat"], position["lon"]))

    assert expected
    assert values(
        repair_messages(spark, sample_dir), "seq", "reg_number", "lat", "lon"
    ) == sorted(expected)
