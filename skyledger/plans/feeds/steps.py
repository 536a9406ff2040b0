"""Standalone queries that run each ingest step over a full table, to inspect its effect on the data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.ingest import airports, enrich, flight_csv, messages, snapshots
from skyledger.ingest.enrich import flatten_points
from skyledger.operators import latest
from skyledger.schemas import CSV_RECORD_SCHEMA, FULL_MESSAGE_SCHEMA
from skyledger.sources.dataset import Dataset
from skyledger.sources.topic import FolderTopic
from skyledger.storage.workspace import new_run_path, write_and_read


def read_api_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode all valid polls into flat records, each with its snapshot ID and record number."""
    return snapshots.explode_snapshot_records(Dataset(spark, data_dir).snapshots())


def read_flight_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all flight CSV files into string columns, using each file's own header."""
    return flight_csv.FlightFiles(Dataset(spark, data_dir).flight_csv_lines()).cells()


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed CSV records that pass strict validation, stopping at each file's first error."""
    return flight_csv.FlightFiles(
        Dataset(spark, data_dir).flight_csv_lines()
    ).publishable()


def cast_flight_csv_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every CSV record leniently: invalid numbers become null and are counted in ``bad_cells``."""
    records = flight_csv.FlightFiles(
        Dataset(spark, data_dir).flight_csv_lines()
    ).records()
    bad_cells = F.size("bad_columns").alias("bad_cells")
    return records.select(*flight_csv.CSV_ORDER, *CSV_RECORD_SCHEMA.names, bad_cells)


def read_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every data line of the raw airport file and cast its coordinates to numbers."""
    return airports.cast_airport_coordinates(
        airports.parse_airport_lines(Dataset(spark, data_dir).airport_csv_lines())
    )


def dedupe_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate airports, keeping the last line for each code."""
    return airports.dedupe_airports(Dataset(spark, data_dir).airports())


def load_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw airport file into a lookup table with one typed row per code."""
    parsed_df = airports.parse_airport_lines(
        Dataset(spark, data_dir).airport_csv_lines()
    )
    return write_and_read(
        airports.dedupe_airports(parsed_df), new_run_path(spark, "airports")
    )


def reshape_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshape every archived report to the message schema."""
    return flatten_points(_read_flights(Dataset(spark, data_dir)))


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize every archived report as a JSON message string."""
    encoded = messages.encode_messages(
        _read_flights(Dataset(spark, data_dir)), keep=["seq"]
    )
    return encoded.withColumn("value", F.col("value").cast("string"))


def write_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive to a new topic and read it back as a consumer would."""
    reports = (
        Dataset(spark, data_dir).reports().withColumnRenamed("received_at", "sent_at")
    )
    envelope_columns = ["seq", "sent_at"]
    encoded = messages.encode_messages(
        messages.reshape_flights(reports, envelope_columns), envelope_columns
    )
    topic = FolderTopic(new_run_path(spark, "topic"), encoded.schema)
    topic.write(encoded)
    return flatten_points(
        messages.decode_messages(topic.read(spark), FULL_MESSAGE_SCHEMA)
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every message with the declared schema; unparseable values become null."""
    return flatten_points(
        messages.decode_messages(Dataset(spark, data_dir).messages().drop("sent_at"))
    )


def clean_hex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's transponder address, or null if it is not six characters long."""
    return enrich.clean_hex(
        Dataset(spark, data_dir).reports().select("seq", "reg_number", "hex")
    )


def filter_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports that have both coordinates."""
    with_position = enrich.filter_position(_read_flights(Dataset(spark, data_dir)))
    return flatten_points(with_position.select("seq", "reg_number", "position"))


def lookup_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the departure and arrival countries for each report."""
    return enrich.lookup_countries(*_routes_and_airports(Dataset(spark, data_dir)))


def lookup_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each report's departure and arrival airport positions; unknown airports default to (0, 0)."""
    return flatten_points(
        enrich.lookup_positions(*_routes_and_airports(Dataset(spark, data_dir)))
    )


def lookup_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the departure and arrival airport names for each report."""
    return flatten_points(
        enrich.lookup_names(*_routes_and_airports(Dataset(spark, data_dir)))
    )


def lookup_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up countries, positions, names and flight type for each report, using one join per airport."""
    enriched = enrich.lookup_airports(*_routes_and_airports(Dataset(spark, data_dir)))
    return flatten_points(enriched.drop("dep_iata", "arr_iata"))


def classify_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each report's flight as domestic, international or unknown."""
    flight_type = enrich.classify_flight("dep_country", "arr_country")
    return lookup_countries(spark, data_dir).select("seq", flight_type.alias("type"))


def filter_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the main job's endpoint filter, which drops a report only if a known airport lacks coordinates."""
    return _flights_with_endpoints(
        Dataset(spark, data_dir), enrich.UNKNOWN_AIRPORT_POSITION
    )


def filter_endpoints_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep reports that can be mapped with real coordinates for both airports, dropping unknown airports too."""
    return _flights_with_endpoints(Dataset(spark, data_dir), default=None)


def to_serving_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every valid report and cast it to the serving table's schema."""
    dataset = Dataset(spark, data_dir)
    enriched = enrich.enrich_flights(
        _read_flights(dataset), airports.build_airport_lookup(dataset.airports())
    )
    return flatten_points(enrich.to_serving_schema(enriched, keep=["seq"]))


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw report for each registration."""
    return latest.latest_per_key(
        Dataset(spark, data_dir).reports(), ["reg_number"], ["seq"]
    )


def _read_flights(dataset: Dataset) -> DataFrame:
    return messages.reshape_flights(dataset.reports(), keep=["seq"])


def _routes_and_airports(dataset: Dataset) -> tuple[DataFrame, DataFrame]:
    routes = dataset.reports().select("seq", "dep_iata", "arr_iata")
    return routes, airports.build_airport_lookup(dataset.airports())


def _flights_with_endpoints(
    dataset: Dataset, default: tuple[float, float] | None
) -> DataFrame:
    flights = _read_flights(dataset).select(
        "seq", "reg_number", "dep_iata", "arr_iata", "position"
    )
    lookup = airports.build_airport_lookup(dataset.airports())
    with_endpoints = enrich.lookup_positions(
        enrich.filter_position(flights), lookup, default
    )
    return flatten_points(enrich.filter_endpoints(with_endpoints))
