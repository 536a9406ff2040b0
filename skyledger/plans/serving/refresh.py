"""Full refresh of the current aircraft table, and re-enrichment after an airport file update."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.ingest.airports import (
    parse_airport_lines,
    build_airport_lookup,
    build_static_airport_lookup,
)
from skyledger.ingest.enrich import (
    enrich_flights,
    flatten_points,
    lookup_airports,
    to_serving_schema,
)
from skyledger.ingest.messages import reshape_flights
from skyledger.operators.latest import latest_per_key
from skyledger.schemas import ENVELOPE_SCHEMA, SERVED_SCHEMA
from skyledger.sources.dataset import Dataset
from skyledger.storage.table import VersionedTable
from skyledger.storage.workspace import materialize, new_run_path

AIRPORT_FIELDS = ("type", "dep_pos", "arr_pos", "Departure", "Arrival")


def build_served_rows(reports: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the latest valid report per aircraft, enriched, as ``seq`` plus the serving columns."""
    flights = enrich_flights(reshape_flights(reports, keep=["seq"]), airports)
    return latest_per_key(
        to_serving_schema(flights, keep=["seq"]), ["reg_number"], ["seq"]
    )


def overwrite_table(table: VersionedTable, rows: DataFrame | None = None) -> None:
    """Overwrite the table with ``rows``, or reset it to an empty table with the serving schema.

    The overwrite is atomic for readers. A stream writing to the table keeps its checkpoint, so a
    full rebuild from the topic also needs a new checkpoint directory.
    """
    schema = StructType([ENVELOPE_SCHEMA["seq"], *SERVED_SCHEMA])
    if rows is None:
        table.reset(schema)
    else:
        table.replace(rows.to(schema))


def reenrich(table: VersionedTable, airports: DataFrame) -> DataFrame:
    """Re-enrich the stored flights from ``airports`` and return the changed rows.

    Only changed rows are upserted. No row is inserted or deleted, even if its airport no longer has
    coordinates. The returned rows include their previous flight type as ``old_type``.
    """
    stored = table.read()
    before = stored.withColumn("old", F.struct(*AIRPORT_FIELDS)).drop(*AIRPORT_FIELDS)
    after = lookup_airports(before, airports)
    changed = materialize(
        after.filter(~F.col("old").eqNullSafe(F.struct(*AIRPORT_FIELDS))).select(
            *stored.columns, F.col("old.type").alias("old_type")
        )
    )
    if not changed.isEmpty():
        properties = table.properties()
        order_by = properties.get("ordered_by", ["seq"])
        table.upsert(
            changed.drop("old_type"),
            ["reg_number"],
            order_by,
            revision=table.version(),
            **properties
        )
    return changed


def refresh_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current aircraft table after a full refresh from the archive."""
    return flatten_points(_build_refreshed_table(Dataset(spark, data_dir)).read())


def reenrich_after_airport_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aircraft whose airport details or flight type change with the updated airport file."""
    dataset = Dataset(spark, data_dir)
    changed = reenrich(
        _build_refreshed_table(dataset),
        build_static_airport_lookup(parse_airport_lines(dataset.airport_csv_lines())),
    )
    return flatten_points(
        changed.select(
            "reg_number", "seq", "dep_iata", "arr_iata", "old_type", *AIRPORT_FIELDS
        )
    )


def _build_refreshed_table(dataset: Dataset) -> VersionedTable:
    table = VersionedTable(dataset.spark, new_run_path(dataset.spark, "served"))
    overwrite_table(
        table,
        build_served_rows(dataset.reports(), build_airport_lookup(dataset.airports())),
    )
    return table
