"""Parse polled snapshots: JSON documents whose ``response`` array contains flat flight records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructType

from skyledger.functions.text import STRICT_JSON, parse_json_object
from skyledger.ingest.messages import encode_messages, reshape_flights
from skyledger.schemas import RECORD_SCHEMA, struct_of, with_types

HTTP_OK = 200
SNAPSHOT_ORDER = ("snapshot_id", "record_no")
POLLED_RECORD = with_types(RECORD_SCHEMA, v_speed=DoubleType())


def extract_valid_response() -> Column:
    """Extract the elements of a snapshot's ``response`` array as JSON strings.

    The result is null unless the HTTP status is 200 and the body is well-formed and contains the array.
    """
    document = parse_json_object(
        "body", struct_of({"response": ArrayType(StringType())})
    )
    return F.when(F.col("http_status") == HTTP_OK, document["response"])


def parse_record(element: Column, schema: StructType = POLLED_RECORD) -> Column:
    """Parse one element of ``extract_valid_response``; null if not an object. Other elements are unaffected."""
    return F.when(element.startswith("{"), F.from_json(element, schema, STRICT_JSON))


def explode_snapshot_records(
    snapshots: DataFrame, schema: StructType = POLLED_RECORD
) -> DataFrame:
    """Explode valid snapshots into one row per record; ``record_no`` is its zero-based index in ``response``."""
    return _records(snapshots, schema).drop("element")


def snapshot_messages(snapshots: DataFrame) -> DataFrame:
    """Encode each record of a valid snapshot as a message, preserving its values.

    Consumers accept a ``v_speed`` of ``3`` but not ``3.0``, so the message must preserve the feed's
    numeric type. The field is parsed again as an integer, which takes precedence if it succeeds.
    """
    v_speed_int = parse_record(F.col("element"), struct_of({"v_speed": LongType()}))[
        "v_speed"
    ]
    v_speed = F.coalesce(v_speed_int.cast("variant"), F.col("v_speed").cast("variant"))
    records = _records(snapshots, POLLED_RECORD).withColumn("v_speed", v_speed)
    return encode_messages(reshape_flights(records, SNAPSHOT_ORDER), SNAPSHOT_ORDER)


def record_number_bounds(snapshots: DataFrame) -> DataFrame:
    """Return lower (``first``) and upper (``last``) bounds on ``record_no`` for each ``snapshot_id``.

    The body is not parsed: the upper bound relies on each element and its comma taking at least two bytes.
    """
    upper_bound = F.max(F.expr("octet_length(body) DIV 2")).alias("last")
    return (
        snapshots.dropna(subset="body")
        .groupBy("snapshot_id")
        .agg(F.lit(0).alias("first"), upper_bound)
    )


def _records(snapshots: DataFrame, schema: StructType) -> DataFrame:
    elements = snapshots.select(
        "snapshot_id",
        F.posexplode(extract_valid_response()).alias("record_no", "element"),
    )
    objects = elements.filter(F.col("element").startswith("{"))
    return objects.select(
        "*", F.inline(F.array(parse_record(F.col("element"), schema)))
    )
