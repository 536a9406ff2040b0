"""Recover data the main job loses by repairing malformed messages and inferring missing airport codes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from skyledger.functions.columns import evaluate_once
from skyledger.functions.text import parse_json_object
from skyledger.ingest.airports import build_airport_lookup, build_static_airport_lookup
from skyledger.ingest.enrich import flatten_points
from skyledger.ingest.messages import decode_messages, encode_messages
from skyledger.operators.broadcast import broadcast_if_small
from skyledger.operators.latest import deduplicate
from skyledger.plans.quality.messages import validate_messages
from skyledger.schemas import ENVELOPE_SCHEMA, MESSAGE_SCHEMA, struct_of, with_types
from skyledger.sources.dataset import Dataset
from skyledger.sources.topic import FolderTopic
from skyledger.storage.workspace import materialize, new_run_path

_REPAIRED_SCHEMA = with_types(MESSAGE_SCHEMA, updated=LongType())
_RAW_SCHEMA = with_types(_REPAIRED_SCHEMA, lat=DoubleType(), lng=DoubleType())
_UPPERCASE_SCHEMA = struct_of(
    {field.name.upper(): field.dataType for field in _REPAIRED_SCHEMA}
)
_JSON_ARRAY_PATTERN = r"(?s)\A\s*\[(.*)\]\s*\z"


def repair_rejected_messages(rejected: DataFrame, airports: DataFrame) -> DataFrame:
    """Normalize rejected messages to the declared schema and return those that now pass validation.

    Single-object arrays are unwrapped, uppercase keys are accepted, and a missing position falls back
    to top-level ``lat`` and ``lng``. No values are imputed. Each message keeps its ``seq``, so
    republishing it cannot overwrite a later one.
    """
    payload = F.regexp_replace(F.col("value").cast("string"), _JSON_ARRAY_PATTERN, "$1")
    source_cols = {
        name: [f"sent.{name}", f"capitals.{name.upper()}"]
        for name in _REPAIRED_SCHEMA.names
    }
    source_cols["position"].append(F.struct("sent.lat", F.col("sent.lng").alias("lon")))
    normalized = (
        rejected.filter(F.is_valid_utf8(F.col("value").cast("string")))
        .withColumn("sent", evaluate_once(parse_json_object(payload, _RAW_SCHEMA)))
        .withColumn(
            "capitals", evaluate_once(parse_json_object(payload, _UPPERCASE_SCHEMA))
        )
        .select(
            "seq",
            "sent_at",
            *(F.coalesce(*cols).alias(name) for name, cols in source_cols.items()),
        )
    )
    encoded = encode_messages(normalized, keep=["seq", "sent_at"])
    return (
        validate_messages(encoded, airports)
        .filter(F.col("reason").isNull())
        .select(*ENVELOPE_SCHEMA.names)
    )


def infer_iata_codes(reports: DataFrame, airports: DataFrame) -> DataFrame:
    """Return one row per report endpoint whose null or unknown IATA code can be inferred from its ICAO code.

    The ICAO-to-IATA mapping is derived from reports with a known IATA code. A mapping requires a
    strict majority of those reports, and ``agreement`` is that majority's share.
    """
    endpoints = reports.selectExpr(
        "seq",
        "stack(2, 'dep', dep_icao, dep_iata, 'arr', arr_icao, arr_iata) AS (side, icao, filed_iata)",
    ).filter(F.col("icao") != "")
    known_codes = airports.select(F.col("iata").alias("filed_iata"))
    icao_to_iata = (
        endpoints.groupBy("icao", "filed_iata")
        .count()
        .join(known_codes, "filed_iata")
        .groupBy("icao")
        .agg(
            F.max_by("filed_iata", "count").alias("iata"),
            F.expr("max(count) / sum(count) AS agreement"),
        )
        .filter(F.col("agreement") > 0.5)
    )
    unmatched = endpoints.join(known_codes, "filed_iata", "left_anti")
    recovered = unmatched.join(broadcast_if_small(materialize(icao_to_iata)), "icao")
    return recovered.select(*endpoints.columns, "iata", "agreement")


def repair_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair rejected messages where possible, publish them to a topic and read them back."""
    dataset = Dataset(spark, data_dir)
    airports = build_static_airport_lookup(dataset.airports())
    rejected = (
        validate_messages(dataset.messages(), airports)
        .dropna(subset="reason")
        .select(*ENVELOPE_SCHEMA.names)
    )
    repaired = repair_rejected_messages(deduplicate(rejected, "seq"), airports)
    topic = FolderTopic(new_run_path(spark, "repaired-messages"), ENVELOPE_SCHEMA)
    topic.write(repaired)
    return flatten_points(decode_messages(topic.read(spark).drop("sent_at")))


def recover_airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover missing or invalid IATA airport codes from the reports' ICAO codes."""
    dataset = Dataset(spark, data_dir)
    return infer_iata_codes(dataset.reports(), build_airport_lookup(dataset.airports()))
