"""Aggregations for the current aircraft dashboard."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.ingest.airports import build_airport_lookup
from skyledger.ingest.enrich import flatten_points
from skyledger.plans.serving.refresh import build_served_rows
from skyledger.sources.dataset import Dataset
from skyledger.storage.workspace import materialize


class Panel(NamedTuple):
    """A dashboard chart defined by SQL expressions over the flattened serving table.

    ``bucket`` is the grouping expression that assigns an aircraft to a bar, slice or marker. Map
    panels also define ``lat`` and ``lon``, which are averaged to position the marker.
    """

    name: str
    chart: str
    bucket: str
    lat: str = "NULL"
    lon: str = "NULL"


# Saved dashboard panels: a map for each geo point in the serving schema, and charts for its other fields.
PANELS = (
    Panel("aircraft_tracked", "metric", "'all'"),
    Panel("aircraft_map", "map", "reg_number", "lat", "lon"),
    Panel(
        "density_map",
        "map",
        "concat(5D * floor(lat / 5), ',', 5D * floor(lon / 5))",
        "lat",
        "lon",
    ),
    Panel("departure_map", "map", "dep_iata", "dep_lat", "dep_lon"),
    Panel("arrival_map", "map", "arr_iata", "arr_lat", "arr_lon"),
    Panel("flight_types", "pie", "type"),
    Panel("statuses", "pie", "status"),
    Panel("flags", "bar", "flag"),
    Panel("airlines", "bar", "airline_iata"),
    Panel("aircraft_types", "bar", "aircraft_icao"),
    Panel("departure_airports", "bar", "departure"),
    Panel("arrival_airports", "bar", "arrival"),
    Panel("routes", "table", "concat(dep_iata, ' > ', arr_iata)"),
    Panel("altitudes", "histogram", "try_multiply(1000, floor(alt / 1000))"),
    Panel("speeds", "histogram", "100 * floor(speed / 100)"),
    Panel("vertical_speeds", "histogram", "5 * floor(v_speed / 5)"),
    Panel("headings", "histogram", "45 * floor(pmod(dir, 360) / 45)"),
)

COUNTED_FIELDS = (
    "type",
    "status",
    "flag",
    "airline_iata",
    "aircraft_icao",
    "departure",
    "arrival",
)


def aggregate_panels(
    aircraft: DataFrame, panels: Sequence[Panel] = PANELS
) -> DataFrame:
    """Compute one row per panel and bucket in a single aggregation. Nulls form their own bucket."""
    panel_structs = [
        F.struct(
            F.lit(panel.name).alias("panel"),
            F.lit(panel.chart).alias("chart"),
            F.expr(f"CAST({panel.bucket} AS string) AS bucket"),
            F.expr(f"CAST({panel.lat} AS double) AS lat"),
            F.expr(f"CAST({panel.lon} AS double) AS lon"),
        )
        for panel in panels
    ]
    return (
        aircraft.select(F.inline(F.array(*panel_structs)), "speed", "alt")
        .groupBy("panel", "chart", "bucket")
        .agg(
            F.count("*").alias("aircraft"),
            (F.count("*") / aircraft.count()).alias("share"),
            F.avg("speed").alias("avg_speed"),
            F.avg("alt").alias("avg_alt"),
            F.avg("lat").alias("lat"),
            F.avg("lon").alias("lon"),
        )
    )


def live_field_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current aircraft by flight type, status, flag, airline, aircraft type and airport."""
    dataset = Dataset(spark, data_dir)
    served_rows = flatten_points(
        build_served_rows(dataset.reports(), build_airport_lookup(dataset.airports()))
    )
    aircraft = materialize(served_rows.select(*COUNTED_FIELDS, "speed", "alt"))
    counts = aggregate_panels(
        aircraft, [Panel(field, "bar", field) for field in COUNTED_FIELDS]
    )
    return counts.selectExpr(
        "panel AS field",
        "bucket AS field_value",
        "aircraft",
        "share",
        "avg_speed",
        "avg_alt",
    )
