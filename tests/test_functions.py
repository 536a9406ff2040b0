"""Fuzz tests of the text parsers against Python's standard library, and tests of the geo functions."""

import csv
import io
import json
import random

import pytest
from pyspark.sql import functions as F

from skyledger.functions.geo import (
    Point,
    along_and_cross_track_km,
    bearing_deg,
    distance_km,
    interpolate,
)
from skyledger.functions.text import (
    is_json_object,
    parse_decimal,
    parse_integer,
    parse_json_object,
    split_cells,
)
from skyledger.schemas import MESSAGE_SCHEMA, only
from tests.tables import create_df_from_tuples


@pytest.fixture
def rng():
    return random.Random(2)


def evaluate_expressions(spark, texts, *expressions):
    return (
        create_df_from_tuples(spark, "text", [(text,) for text in texts])
        .select("text", *expressions)
        .collect()
    )


def parse_or_none(parser, text):
    try:
        return parser(text)
    except ValueError:
        return None


def corrupt_text(rng, text, alphabet):
    for _ in range(rng.randrange(1, 3)):
        index = rng.randrange(len(text) + 1)
        text = (
            text[:index]
            + rng.choice(["", *alphabet])
            + text[index + rng.randrange(3) :]
        )
    return text


def test_json_parsing_matches_python(spark, rng):
    valid_json = '{"position": {"lat": 1.5, "lon": -2}, "x": [{"y": null}, true], "speed": 10, "hex": "a\\n"}'
    texts = {corrupt_text(rng, valid_json, "{}[]\",:'\\ \t0e.-") for _ in range(20_000)}
    texts |= {
        valid_json + suffix
        for suffix in (', "alt": 5', ', "x": {}', ", {}", ', "end": {}}}')
    } | {"null", "[]"}
    parse_expr = parse_json_object(
        "text", only(MESSAGE_SCHEMA, "position", "speed", "hex")
    )
    for text, is_object, parsed in evaluate_expressions(
        spark, texts, is_json_object("text"), parse_expr
    ):
        expected = parse_or_none(json.loads, text)
        assert is_object == (parsed is not None) == isinstance(expected, dict), text
        if is_object:
            speed = expected.get("speed")
            assert parsed.speed == (speed if type(speed) is int else None), text
            assert parsed.hex == expected.get("hex"), text


def test_number_parsing_matches_python(spark, rng):
    texts = {
        corrupt_text(rng, rng.choice(["12", "-1.5e3", " +.5 "]), "0 .e+-,dfx")
        for _ in range(5000)
    }
    for text, decimal, integer in evaluate_expressions(
        spark, texts, parse_decimal("text"), parse_integer("text")
    ):
        assert (decimal, integer) == (
            parse_or_none(float, text),
            parse_or_none(int, text),
        ), text


def test_split_cells_round_trips_csv_writer_output(spark, rng):
    cells_by_line = {}
    for _ in range(2000):
        cells = [
            "".join(rng.choices('a,"\\ é', k=rng.randrange(4)))
            for _ in range(rng.randrange(1, 6))
        ]
        cells += ['"' * 100_000] if not cells_by_line else []
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(cells)
        cells_by_line[buffer.getvalue()] = cells
    assert (
        dict(evaluate_expressions(spark, cells_by_line, split_cells("text")))
        == cells_by_line
    )


def test_geo_functions_across_antimeridian(spark):
    def make_point(lat, lon):
        return Point(F.lit(lat).cast("double"), F.lit(lon))

    west = make_point(0, 179.0)
    east = make_point(0, -179.0)
    north = make_point(1, 180.0)
    results = spark.range(1).select(
        distance_km(west, east),
        bearing_deg(west, east),
        *along_and_cross_track_km(west, east, north),
        interpolate(west, east, F.lit(0.75)).lon,
        interpolate(make_point(0, 90.0), make_point(0, -90.0), F.lit(0.25)).lon,
        distance_km(west, make_point(None, 0.0)),
    )
    *actual, null_lat_distance = results.first()
    assert actual == pytest.approx(
        [222.39, 90, 111.195, -111.195, -179.5, 135], rel=1e-5
    )
    assert null_lat_distance is None
