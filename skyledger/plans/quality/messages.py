"""Validation, ingest funnel metrics and schema drift detection for topic messages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.text import STRICT_JSON, is_json_object
from skyledger.functions.times import utc_hour_start
from skyledger.ingest.airports import build_airport_lookup
from skyledger.ingest.enrich import HEX_LENGTH, has_coordinates, join_endpoints
from skyledger.ingest.messages import decode_messages
from skyledger.schemas import MESSAGE_SCHEMA, only
from skyledger.sources.dataset import Dataset

_VALIDATION_SCHEMA = only(
    MESSAGE_SCHEMA, "position", "hex", "reg_number", "dep_iata", "arr_iata"
)
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'


def validate_messages(messages: DataFrame, airports: DataFrame) -> DataFrame:
    """Add ``reason``: the first of the main job's checks that a message fails, or null if it is valid.

    The result also includes the decoded fields and joined airports used for validation.
    """
    flights = join_endpoints(
        decode_messages(messages, _VALIDATION_SCHEMA, keep_value=True), airports
    )
    dep_invalid, arr_invalid = (
        F.col(c).isNotNull() & ~has_coordinates(c)
        for c in ("dep_airport", "arr_airport")
    )
    is_parseable = is_json_object(F.col("value").cast("string"))
    reason = (
        F.when(F.zeroifnull(F.octet_length("value")) == 0, "empty")
        .when(
            ~has_coordinates("position"),
            F.when(is_parseable, "no_position").otherwise("malformed"),
        )
        .when(dep_invalid | arr_invalid, "bad_airport")
        .when(F.col("reg_number").isNull(), "no_reg_number")
    )
    return flights.withColumn("reason", reason)


def compute_hourly_funnel(messages: DataFrame, airports: DataFrame) -> DataFrame:
    """Count deliveries and the distinct messages that pass each stage, per hour.

    Messages are projected to a few boolean flags before they are deduplicated.
    """
    is_keyed = F.col("reason").isNull()
    is_enriched = is_keyed | (F.col("reason") == "no_reg_number")
    stages = {
        "positioned": has_coordinates("position"),
        "enriched": is_enriched,
        "keyed": is_keyed,
        "hex_nulled": is_enriched & (F.length("hex") != HEX_LENGTH),
        "airport_missed": is_enriched
        & (F.col("dep_airport").isNull() | F.col("arr_airport").isNull()),
    }
    return (
        validate_messages(messages, airports)
        .withColumns(stages | {"hour_start": utc_hour_start("sent_at")})
        .groupBy("seq", "hour_start", *stages)
        .agg(F.count("*").alias("copies"))
        .groupBy("hour_start")
        .agg(
            F.sum("copies").alias("delivered"),
            F.count("*").alias("messages"),
            *(F.count_if(stage).alias(stage) for stage in stages),
        )
    )


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """List each top-level key and JSON type in parseable messages, and whether the key is in the schema.

    Nearly all messages share a few schemas, so they are aggregated by schema before keys are exploded.
    """
    payload = F.col("value").cast("string")
    # Prefix every JSON string with "s" so that "1" and 1 stay distinguishable when parsed as strings.
    prefixed_payload = F.regexp_replace(payload, _JSON_STRING_PATTERN, '"s$1"')
    entries = F.map_entries(
        F.from_json(prefixed_payload, "map<string, string>", STRICT_JSON)
    )
    schema_counts = (
        messages.filter(is_json_object(payload))
        .select("seq", F.transform(entries, _describe_json_entry).alias("shape"))
        .distinct()
        .groupBy("shape")
        .agg(
            F.count("*").alias("messages"),
            F.min("seq").alias("first"),
            F.max("seq").alias("last"),
        )
    )
    return (
        schema_counts.select(
            F.inline(F.array_distinct("shape")), "messages", "first", "last"
        )
        .groupBy(
            "json_key",
            "json_type",
            F.col("json_key").isin(MESSAGE_SCHEMA.names).alias("declared"),
        )
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first").alias("first_seq"),
            F.max("last").alias("last_seq"),
        )
    )


def ingest_funnel_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that pass each stage of the main job, per hour."""
    dataset = Dataset(spark, data_dir)
    return compute_hourly_funnel(
        dataset.messages(), build_airport_lookup(dataset.airports())
    )


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and JSON types observed in the producers' messages."""
    return detect_schema_drift(Dataset(spark, data_dir).messages())


def _describe_json_entry(entry: Column) -> Column:
    value = entry["value"]
    json_type = (
        F.when(value.isNull(), "null")
        .when(value.startswith("s"), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"\A-?\d+\z"), "integer")
        .otherwise("decimal")
    )
    return F.struct(
        F.substr(entry["key"], F.lit(2)).alias("json_key"), json_type.alias("json_type")
    )
