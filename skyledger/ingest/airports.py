"""Parse the airport file into a lookup table with one typed row per IATA code."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import evaluate_once
from skyledger.functions.geo import Point, is_valid_position
from skyledger.functions.text import parse_decimal
from skyledger.ingest.csv_lines import CsvLines
from skyledger.operators.broadcast import broadcast_if_small
from skyledger.operators.latest import latest_per_key
from skyledger.storage.workspace import materialize

# Header names of the columns to read from the airport file.
AIRPORT_HEADER = ("iata", "Name", "country_code", "lat", "lon")


def parse_airport_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line of a single airport CSV file into ``line_no`` and five string columns."""
    # A plain literal would be constant-folded, and Spark would warn about an unpartitioned window.
    raw_airports = CsvLines(
        lines.withColumn("file_id", evaluate_once(F.lit(0))), AIRPORT_HEADER
    ).cells()
    return raw_airports.select(
        "line_no", *(F.col(name).alias(name.lower()) for name in AIRPORT_HEADER)
    )


def cast_airport_coordinates(raw_airports: DataFrame) -> DataFrame:
    """Cast coordinates to doubles. Non-numeric values become null, and ranges are not validated."""
    coordinates = (parse_decimal(axis).alias(axis) for axis in ("lat", "lon"))
    return raw_airports.select("iata", "name", "country_code", *coordinates, "line_no")


def dedupe_airports(raw_airports: DataFrame, keep_null_code: bool = False) -> DataFrame:
    """Keep the last row per IATA code, even if an earlier one is more complete, and cast its coordinates."""
    return cast_airport_coordinates(
        latest_per_key(raw_airports, ["iata"], ["line_no"], keep_null_code)
    )


def build_airport_lookup(raw_airports: DataFrame) -> DataFrame:
    """Build a lookup table with one row per IATA code, broadcast if its measured size is small enough."""
    return broadcast_if_small(dedupe_airports(raw_airports))


def build_static_airport_lookup(raw_airports: DataFrame) -> DataFrame:
    """Like ``build_airport_lookup``, but materialized for streaming, so later file changes have no effect."""
    return broadcast_if_small(materialize(dedupe_airports(raw_airports)))


def filter_geolocated_airports(airports: DataFrame) -> DataFrame:
    """Keep airports whose coordinates are in range."""
    return airports.filter(is_valid_position(Point("lat", "lon")))


def join_airport(
    df: DataFrame,
    airports: DataFrame,
    code_col: str,
    alias: str,
    how: str = "left",
    match_null: bool = False,
) -> DataFrame:
    """Join the airport lookup on ``code_col``, adding the struct ``alias``, which is null if unmatched.

    Codes must match exactly. A null code matches nothing, unless ``match_null`` is set and the
    lookup includes a row with a null code.
    """
    details = F.struct("name", "country_code", "lat", "lon").alias(alias)
    lookup = airports.select(F.col("iata").alias("_code"), details)
    join_condition = (
        F.col(code_col).eqNullSafe(F.col("_code"))
        if match_null
        else F.col(code_col) == F.col("_code")
    )
    return df.join(lookup, join_condition, how).drop("_code")
