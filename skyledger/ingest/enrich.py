"""Validation and airport enrichment of flights in the message schema.

Every step is a projection, a filter or a lookup join, so the same code works for batch and streaming.
With a broadcast lookup, the flights are never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import ColumnOrName
from skyledger.functions.text import empty_to_null
from skyledger.ingest.airports import join_airport
from skyledger.schemas import SERVED_SCHEMA

# Number of characters in a transponder address.
HEX_LENGTH = 6

# Flight type values.
DOMESTIC = "Domestic"
INTERNATIONAL = "International"
UNKNOWN = "Unknown"

# Default (latitude, longitude) for airports missing from the lookup.
UNKNOWN_AIRPORT_POSITION = (0.0, 0.0)

_COUNTRIES = ("dep_country", "arr_country")
_POSITIONS = ("dep_pos", "arr_pos")
_NAMES = ("Departure", "Arrival")
_FLAT_PREFIX = {"position": "", "dep_pos": "dep_", "arr_pos": "arr_"}


def clean_hex(flights: DataFrame) -> DataFrame:
    """Set transponder addresses that are not exactly six characters to null, without dropping rows."""
    return flights.withColumn(
        "hex", F.when(F.length("hex") == HEX_LENGTH, F.col("hex"))
    )


def has_coordinates(point_col: str) -> Column:
    """Check whether the struct ``point_col`` has both coordinates; never null."""
    return F.col(f"{point_col}.lat").isNotNull() & F.col(f"{point_col}.lon").isNotNull()


def filter_position(flights: DataFrame) -> DataFrame:
    """Keep flights with non-null latitude and longitude. Ranges are not validated."""
    return flights.filter(has_coordinates("position"))


def filter_endpoints(flights: DataFrame) -> DataFrame:
    """Keep flights whose departure and arrival airports both have non-null coordinates."""
    return flights.filter(has_coordinates("dep_pos") & has_coordinates("arr_pos"))


def classify_flight(dep_country: ColumnOrName, arr_country: ColumnOrName) -> Column:
    """Classify a flight as Domestic or International, or Unknown if either country is null or empty."""
    same_country = empty_to_null(dep_country) == empty_to_null(arr_country)
    return (
        F.when(same_country, DOMESTIC)
        .when(~same_country, INTERNATIONAL)
        .otherwise(UNKNOWN)
    )


def join_endpoints(
    flights: DataFrame, airports: DataFrame, how: str = "left", match_null: bool = False
) -> DataFrame:
    """Add the filed origin and destination as the structs ``dep_airport`` and ``arr_airport``."""
    for endpoint in ("dep", "arr"):
        flights = join_airport(
            flights,
            airports,
            f"{endpoint}_iata",
            f"{endpoint}_airport",
            how,
            match_null,
        )
    return flights


def lookup_airports(
    flights: DataFrame,
    airports: DataFrame,
    default_position: tuple[float, float] | None = UNKNOWN_AIRPORT_POSITION,
    match_null: bool = False,
) -> DataFrame:
    """Add both airports' countries, positions and names, and the flight's ``type``.

    No rows are dropped or duplicated. Unmatched airports get a null country and name and
    ``default_position``; matched airports keep their own coordinates, even if null.
    """

    def resolve_position(airport_col: str) -> Column:
        matched_position = F.when(
            F.col(airport_col).isNotNull(),
            F.struct(f"{airport_col}.lat", f"{airport_col}.lon"),
        )
        if default_position is None:
            return matched_position
        lat, lon = (F.lit(float(degrees)) for degrees in default_position)
        return matched_position.otherwise(F.struct(lat.alias("lat"), lon.alias("lon")))

    return join_endpoints(flights, airports, match_null=match_null).select(
        *flights.columns,
        F.col("dep_airport.country_code").alias("dep_country"),
        F.col("arr_airport.country_code").alias("arr_country"),
        classify_flight("dep_airport.country_code", "arr_airport.country_code").alias(
            "type"
        ),
        resolve_position("dep_airport").alias("dep_pos"),
        resolve_position("arr_airport").alias("arr_pos"),
        F.col("dep_airport.name").alias("Departure"),
        F.col("arr_airport.name").alias("Arrival"),
    )


def lookup_countries(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Add only ``dep_country`` and ``arr_country``."""
    return lookup_airports(flights, airports).select(*flights.columns, *_COUNTRIES)


def lookup_positions(
    flights: DataFrame,
    airports: DataFrame,
    default_position: tuple[float, float] | None = UNKNOWN_AIRPORT_POSITION,
) -> DataFrame:
    """Add only ``dep_pos`` and ``arr_pos``."""
    return lookup_airports(flights, airports, default_position).select(
        *flights.columns, *_POSITIONS
    )


def lookup_names(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Add only ``Departure`` and ``Arrival``."""
    return lookup_airports(flights, airports).select(*flights.columns, *_NAMES)


def enrich_flights(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Clean flights, add airport details and flight type, and drop rows with missing coordinates."""
    enriched = lookup_airports(clean_hex(filter_position(flights)), airports)
    return filter_endpoints(enriched).drop(*_COUNTRIES)


def to_serving_schema(flights: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns, then the 24 serving schema fields cast to their declared types."""
    cast_exprs = (
        f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
        for f in SERVED_SCHEMA
    )
    return flights.selectExpr(*(f"`{name}`" for name in keep), *cast_exprs)


def flatten_points(flights: DataFrame) -> DataFrame:
    """Flatten each point struct into latitude and longitude columns, and lowercase all column names."""
    columns = []
    for name in flights.columns:
        if name in _FLAT_PREFIX:
            columns += [
                f"{name}.{axis} AS {_FLAT_PREFIX[name]}{axis}"
                for axis in ("lat", "lon")
            ]
        else:
            columns.append(f"`{name}` AS `{name.lower()}`")
    return flights.selectExpr(*columns)
