"""Serialize and deserialize flight records as JSON messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions.columns import nulls_for_missing_fields
from skyledger.functions.text import parse_json_object, to_json_with_nulls
from skyledger.schemas import MESSAGE_SCHEMA, RECORD_SCHEMA


def reshape_flights(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Reshape flat records into the message layout, preceded by the ``keep`` columns.

    ``lat`` and ``lng`` become the ``position`` struct, which is never null itself. Missing fields
    become null and unknown fields are dropped.
    """
    position = F.struct("lat", F.col("lng").alias("lon")).alias("position")
    fields = [
        position if name == "lat" else name
        for name in RECORD_SCHEMA.names
        if name != "lng"
    ]
    return records.withColumns(
        nulls_for_missing_fields(RECORD_SCHEMA, records.columns)
    ).select(*keep, *fields)


def encode_messages(flights: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Pass through the ``keep`` columns and serialize the rest, including nulls, into a UTF-8 JSON ``value``."""
    fields = [name for name in flights.columns if name not in keep]
    return flights.select(
        *keep, to_json_with_nulls(*fields).cast("binary").alias("value")
    )


def decode_messages(
    messages: DataFrame, schema: StructType = MESSAGE_SCHEMA, keep_value: bool = False
) -> DataFrame:
    """Parse ``value`` into the fields of ``schema``, without dropping rows.

    If the value is not a well-formed JSON object, every field is null. A missing field or type
    mismatch nulls only that field. Types are strict: ``0.0`` is not a valid integer, and a quoted
    number is not a valid number.
    """
    parsed = parse_json_object(F.col("value").cast("string"), schema)
    # Expand through a generator so that downstream filters do not re-evaluate the parse.
    decoded = messages.select("*", F.inline(F.array(parsed)))
    return decoded if keep_value else decoded.drop("value")
