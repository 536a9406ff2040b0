"""Random test tables with low-cardinality values, so ties, duplicates and boundary values are common.

All data is synthetic, including the deliberately corrupted text. The reports are skewed and out of
order: one flight accounts for a third of the rows, and arrival times do not follow ``seq``.
"""

import csv
import io
import json
import random

from skyledger.schemas import CSV_RECORD_SCHEMA
from tests.tables import START_S, at, lines

POSITIONS = [
    *[
        (0.0, 0.0),
        (0.01, -0.02),
        (90.0, 0.0),
        (89.99, 120.0),
        (-90.0, 45.0),
        (85.0, 180.0),
        (-85.0, -180.0),
    ],
    *[
        (10.0, 179.99),
        (10.01, -179.98),
        (10.3, 179.9),
        (48.0, 2.0),
        (48.02, 2.03),
        (48.3, 2.3),
        (43.5, 7.25),
    ],
    *[(999.0, 5.0), (5.0, -181.0)],
]
AIRPORT_CODES = [
    "AAA",
    "BBB",
    "CCC",
    "DDD",
    "EEE",
    "FFF",
    "GGG",
    "HHH",
    "TWN",
    "ZZZ",
    "aaa",
    " BBB",
    "",
    "ÅÅÅ",
]
REGISTRATIONS = ["N1", "N2", "N3", "N4", "n1", " N1", "", "Ñ5", "\U0001f6e9", "～"]
STEPS_S = [
    0,
    0,
    1,
    30,
    31,
    59,
    60,
    60,
    60,
    120,
    121,
    600,
    601,
    900,
    901,
    1200,
    1201,
    1800,
    1801,
    3600,
    3601,
]
DELAYS_S = [0] * 12 + [-300, -301, 3600, 3601, 86400, 86401]
V_SPEEDS = [0, 0.0, 3, 0.3, 2**31, None]
BAD_CELLS = [
    {"speed": "412.0"},
    {"speed": 2**31},
    {"lat": "n/a", "dir": "NaN"},
    {"lng": " "},
]
AIRPORT_LINES = [
    ("AAA", "Alpha Old", "DE", "1", "2"),
    ("BBB", 'Bravo, "Intl"', "FR", " 43.5 ", "7.25"),
    ("CCC", None, "NA", "10.0", "-179.99"),
    ("DDD", "Delta", "", "89.98", "-60"),
    ("EEE", "", None, "0", "0"),
    ("FFF", "Foxtrot", "US", "NaN", "30.0"),
    ("GGG", "Golf", "US", "95.5", "12d"),
    ("HHH", "Hotel", "US", "-91", "10"),
    ("TWN", "Twin of Alpha", "FR", "48.0", "2.0"),
    ("AAA", "Alpha", "FR", "48.", "+2.0"),
    ("ÅÅÅ", "Ångström", "SE", "-.5", "180"),
    ("", "No code", "US", "5", "6"),
    (None, "Strip", "US", "5", "6"),
    (None, None, None, None, "1,5"),
]


def generate_edge_case_tables(
    seed: int = 7, num_reports: int = 2500
) -> dict[str, list[dict]]:
    """Generate rows for all six tables, keyed by table name."""
    rng = random.Random(seed)
    header = ("iata", "name", "country_code", "lat", "lon")
    updated_airports = [
        (lon, iata, "x", lat, name, "FR")
        for iata, name, _, lat, lon in AIRPORT_LINES[1:-3]
    ]
    updated_airports = [
        ("lon", "iata", "name", "lat", "Name", "country_code"),
        *updated_airports,
        (),
        ("3", "ZZZ"),
    ]
    return {
        "flight_reports": _reports(rng, num_reports),
        "flight_messages": _random_messages(rng),
        "api_snapshots": _random_snapshots(rng),
        "flight_csv_lines": [
            line for file_id in range(12) for line in _random_csv_file(rng, file_id)
        ],
        "airports": [
            dict(zip(header, line), line_no=3 * n)
            for n, line in enumerate(AIRPORT_LINES)
        ],
        "airport_csv_lines": lines(_as_csv(updated_airports)),
    }


def _random_record(rng: random.Random, offset_s: int = 0) -> dict:
    lat, lng = rng.choice(POSITIONS)
    fields = {
        "hex": rng.choice(
            ["4CA123", "4ca123", "012345", "ZZZZZZ", "ABC12", "ABC1234", "", "ÄBC123"]
        ),
        "reg_number": rng.choice(REGISTRATIONS),
        "flag": rng.choice(["FR", "NA", "", "  "]),
        "lat": lat,
        "lng": lng,
        "alt": rng.choice(
            [
                -1000.0,
                -0.5,
                0.0,
                2999.9,
                3000.0,
                3299.9,
                3300.0,
                11000.1,
                30000.0,
                99999.0,
            ]
        ),
        "dir": rng.choice([0.0, 0.9, 90.5, 179.9, 180.0, 270.0, 360.0, 361.0]),
        "speed": rng.choice([-1, 0, 250, 480, 800, 801, 2**31 - 1]),
        "v_speed": rng.choice([-9, 0, 1, 12, -(2**31)]),
        "flight_number": rng.choice(["0042", "42"]),
        "flight_icao": rng.choice(["XXA1", "XXA2", ""]),
        "flight_iata": "XA1",
        "dep_icao": "KAAA",
        "dep_iata": rng.choice(AIRPORT_CODES),
        "arr_icao": "KBBB",
        "arr_iata": rng.choice(AIRPORT_CODES),
        "airline_icao": rng.choice(["XXA", "xxa", ""]),
        "airline_iata": rng.choice(["XA", "XB", "", *(f"Y{n}" for n in range(200))]),
        "aircraft_icao": rng.choice(
            ["T10", "t10", 'T10, "cargo"', "É1", "é1", "back\\slash"]
        ),
        "updated": START_S + offset_s,
        "status": rng.choice(
            ["en-route"] * 5 + ["scheduled", "landed"] * 2 + ["LANDED", ""]
        ),
    }
    return {
        name: None if rng.random() < 0.03 else value for name, value in fields.items()
    }


def _reports(rng: random.Random, min_rows: int) -> list[dict]:
    rows, aircraft_state = [], {}
    while len(rows) < min_rows:
        is_hot_key = rng.random() < 0.35
        leg = {
            name: _random_record(rng)[name]
            for name in ("reg_number", "flight_icao", "dep_iata", "arr_iata")
        }
        leg |= {"reg_number": "ZZ-ANON", "flight_icao": "HOT1"} if is_hot_key else {}
        offset_s, origin = aircraft_state.get(
            leg["reg_number"], (rng.randrange(0, 600, 30), "AAA")
        )
        leg["dep_iata"] = rng.choice([origin, origin, leg["dep_iata"]])
        leg["dep_icao"] = "K" + (leg["dep_iata"] or "AAA").strip().upper()
        is_circling = rng.random() < 0.2
        for step in range(rng.randrange(1, 16)):
            offset_s += rng.choice([60, 120] if is_circling else STEPS_S)
            fields = _random_record(rng, offset_s) | leg
            if is_circling:
                fields |= {"status": "en-route", "dir": step * 95.5 % 360}
            if rng.random() < 0.02:
                fields["updated"] = rng.choice([0, -61, START_S + 10**9])
            for _ in range(rng.choice([1] * 9 + [3])):
                received_s = (
                    offset_s
                    + rng.choice(DELAYS_S)
                    + rng.choice([0, 0, 0, 0.000001, 0.999])
                )
                rows.append(fields | {"received_at": at(received_s)})
        aircraft_state[leg["reg_number"]] = offset_s, leg["arr_iata"]
    rows.sort(
        key=lambda row: row["received_at"].timestamp()
        + rng.choice([0] * 8 + [-90000, 90000])
    )
    sequenced_rows = [row | {"seq": 7 * n - 100} for n, row in enumerate(rows)]
    sequenced_rows[-1]["seq"] = 2**62
    return rng.sample(sequenced_rows, len(sequenced_rows))


def _random_messages(rng: random.Random) -> list[dict]:
    edge_case_overrides = [
        *(
            {"position": value}
            for value in (None, "here", [1, 2], {"lat": "1", "lon": 2}, {"lat": 1})
        ),
        *({"v_speed": value} for value in (0.0, 0.3, "7", 3_000_000_000, 1e30)),
        *({"updated": value} for value in (1.5, "now")),
        *[
            {"hex": 123456},
            {"alt": 5},
            {"alt": "1.5"},
            {"HEX": "x"},
            {"s": True},
            {'a"b.c': [{}]},
            {"": "1"},
        ],
    ]
    rows = []
    for n in range(700):
        offset_s = rng.randrange(0, 2 * 86400, 300)
        record = _random_record(rng, offset_s - rng.choice(DELAYS_S))
        fields = {
            "position": {"lat": record.pop("lat"), "lon": record.pop("lng")}
        } | record
        fields |= {
            "reg_number": rng.choice([fields["reg_number"], "ZZ-ANON", f"M{n % 90}"])
        }
        fields |= rng.choice(edge_case_overrides) if rng.random() < 0.4 else {}
        body = json.dumps(
            fields, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
        ).encode()
        malformed = [
            None,
            b"",
            b" ",
            b"{}",
            b"null",
            b"7",
            b"ping",
            b'{"hex": "\xff"}',
            b"[" + body + b"]",
        ]
        malformed += [
            body[: rng.randrange(len(body))],
            body + b"}",
            body + body,
            body.replace(b'"', b"'"),
        ]
        value = (
            rng.choice(malformed)
            if rng.random() < 0.15
            else rng.choice([body, b"\n " + body + b" "])
        )
        rows += [{"seq": 5 * n, "sent_at": at(offset_s), "value": value}] * rng.choice(
            [1] * 9 + [2]
        )
    rows += rows[:1] * 300
    return rng.sample(rows, len(rows))


def _random_snapshots(rng: random.Random) -> list[dict]:
    rows = []
    fleet = [_random_record(rng) | {"reg_number": f"M{n}"} for n in range(30)]
    for n in range(150):
        records = rng.choices(fleet, k=rng.randrange(12)) + [
            _random_record(rng) for _ in range(rng.randrange(3))
        ]
        records = [
            record | {"v_speed": rng.choice(V_SPEEDS), "x": [1]} for record in records
        ]
        records = [
            {name: v for name, v in record.items() if rng.random() > 0.03}
            for record in records
        ]
        body = json.dumps(
            {"request": {}, "response": records}, indent=rng.choice([None, 1])
        )
        malformed = [
            None,
            "",
            "<html>",
            "{}",
            '{"response": {}}',
            '{"response": null}',
            body[:-1],
            f"[{body}]",
        ]
        rows.append(
            {
                "snapshot_id": 11 * n,
                "poller_id": rng.choice([1, 1, 1, 2, 3, 100 + n]),
                "polled_at": at(rng.randrange(6000)),
                "http_status": rng.choice([200] * 8 + [503, None]),
                "body": rng.choice(malformed) if rng.random() < 0.2 else body,
            }
        )
    return rng.sample(rows, len(rows))


def _random_csv_file(rng: random.Random, file_id: int) -> list[dict]:
    header = rng.sample(
        [*CSV_RECORD_SCHEMA.names, "remarks", "HEX"], len(CSV_RECORD_SCHEMA) + 2
    )
    if file_id % 5 == 1:
        header = [name for name in header if name not in ("status", "alt")]
    rows = [header]
    for n in range(0 if file_id == 0 else 300 if file_id == 2 else 25):
        fields = _random_record(rng) | {"remarks": 'via "x", y'}
        fields |= rng.choice(
            [{}, {"reg_number": f"M{2 * n}"}, {"speed": " +12 "}, {"alt": " 1.5E3"}]
        )
        if file_id % 3 != 2 and rng.random() < 0.06:
            fields |= rng.choice(BAD_CELLS)
        cells = [fields.get(name) for name in header]
        rows.append(rng.choice([cells] * 8 + [[], cells[:7], [*cells, "surplus"]]))
    return lines(
        _as_csv(rows, rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])), file_id
    )[::-1]


def _as_csv(rows: list, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(rows)
    return buffer.getvalue()
