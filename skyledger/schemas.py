"""Schemas for each representation of the flight record, all derived from one definition."""

from collections.abc import Mapping

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Status values used by the feed.
SCHEDULED = "scheduled"
EN_ROUTE = "en-route"
LANDED = "landed"

# Key columns for a route and for one aircraft's flight.
ROUTE_KEY = ["dep_iata", "arr_iata"]
FLIGHT_KEY = ["reg_number", "flight_icao"]


def struct_of(types: Mapping[str, DataType]) -> StructType:
    """Build a struct of nullable fields from a mapping of names to types."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def with_types(schema: StructType, **types: DataType) -> StructType:
    """Return ``schema`` with the given field types, preserving field order and appending new fields."""
    return struct_of({field.name: field.dataType for field in schema} | types)


def only(schema: StructType, *names: str) -> StructType:
    """Project ``schema`` to the named fields, for jobs that do not need to parse the rest."""
    return StructType([schema[name] for name in names])


def drop_fields(schema: StructType, *names: str) -> StructType:
    """Return ``schema`` without the named fields."""
    return StructType([field for field in schema if field.name not in names])


POINT_SCHEMA = struct_of({"lat": DoubleType(), "lon": DoubleType()})

# The flat record returned by the polled feed and stored in the archive.
RECORD_SCHEMA = struct_of(
    {
        "hex": StringType(),
        "reg_number": StringType(),
        "flag": StringType(),
        "lat": DoubleType(),
        "lng": DoubleType(),
        "alt": DoubleType(),
        "dir": DoubleType(),
        "speed": IntegerType(),
        "v_speed": IntegerType(),
        "flight_number": StringType(),
        "flight_icao": StringType(),
        "flight_iata": StringType(),
        "dep_icao": StringType(),
        "dep_iata": StringType(),
        "arr_icao": StringType(),
        "arr_iata": StringType(),
        "airline_icao": StringType(),
        "airline_iata": StringType(),
        "aircraft_icao": StringType(),
        "updated": LongType(),
        "status": StringType(),
    }
)

# A row of the archive.
REPORT_SCHEMA = StructType(
    [*struct_of({"seq": LongType(), "received_at": TimestampType()}), *RECORD_SCHEMA]
)

# The columns of a flight CSV file.
CSV_RECORD_SCHEMA = drop_fields(RECORD_SCHEMA, "v_speed", "updated")

# The message fields that consumers read.
MESSAGE_SCHEMA = StructType(
    [
        StructField("position", POINT_SCHEMA),
        *drop_fields(RECORD_SCHEMA, "lat", "lng", "updated"),
    ]
)

# The message fields that the CSV file producer writes.
CSV_MESSAGE_SCHEMA = drop_fields(MESSAGE_SCHEMA, "v_speed")

# All message fields that a producer may write.
FULL_MESSAGE_SCHEMA = with_types(
    MESSAGE_SCHEMA, v_speed=DoubleType(), updated=LongType()
)

# A row of the serving table of current aircraft.
SERVED_SCHEMA = with_types(
    MESSAGE_SCHEMA,
    alt=FloatType(),
    dir=FloatType(),
    type=StringType(),
    dep_pos=POINT_SCHEMA,
    arr_pos=POINT_SCHEMA,
    Departure=StringType(),
    Arrival=StringType(),
)

# A raw message as consumed from the topic.
ENVELOPE_SCHEMA = struct_of(
    {"seq": LongType(), "sent_at": TimestampType(), "value": BinaryType()}
)
