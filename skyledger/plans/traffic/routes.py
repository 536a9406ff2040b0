"""Traffic between airports and between countries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.text import empty_to_null
from skyledger.functions.times import utc_day
from skyledger.ingest.airports import build_airport_lookup
from skyledger.ingest.enrich import (
    DOMESTIC,
    INTERNATIONAL,
    UNKNOWN,
    classify_flight,
    flatten_points,
    lookup_countries,
    lookup_names,
)
from skyledger.operators.latest import top_n_per_key
from skyledger.schemas import ROUTE_KEY
from skyledger.sources.dataset import Dataset

# Aggregation levels of the country matrix, indexed by grouping ID.
GROUPING_LEVELS = ["pair", "origin", "destination", "total"]


def count_flights_per_route(reports: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``flights`` per route, counting each flight code once per UTC day."""
    flight_count = F.count_distinct("flight_icao", utc_day("received_at")).alias(
        "flights"
    )
    return (
        reports.dropna(subset=[*by, *ROUTE_KEY, "flight_icao"])
        .groupBy(*by, *ROUTE_KEY)
        .agg(flight_count)
    )


def get_busiest_routes(
    reports: DataFrame, airports: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each airline's ``top_n`` routes by flight count, with their share of its total flights."""
    routes = count_flights_per_route(reports, by=["airline_iata"])
    airline_totals = routes.groupBy("airline_iata").agg(
        F.sum("flights").alias("all_flights")
    )
    top_routes = top_n_per_key(
        routes, ["airline_iata"], [F.desc("flights"), *ROUTE_KEY], top_n
    )
    enriched_routes = flatten_points(
        lookup_names(top_routes.join(airline_totals, "airline_iata"), airports)
    )
    share = (F.col("flights") / F.col("all_flights")).alias("share")
    return enriched_routes.select(
        "airline_iata", "place", *ROUTE_KEY, "departure", "arrival", "flights", share
    )


def build_country_matrix(reports: DataFrame, airports: DataFrame) -> DataFrame:
    """Count reports and aircraft per country pair, per origin, per destination and overall.

    Reports are pre-aggregated per aircraft and country pair, so the cube expands only those counts.
    """
    country_columns = ["dep_country", "arr_country"]
    counts_per_aircraft = (
        lookup_countries(reports, airports)
        .groupBy(
            *(empty_to_null(name).alias(name) for name in country_columns), "reg_number"
        )
        .count()
    )
    # A cube over empty input returns no rows; a zero-count row guarantees a grand total.
    zero_count_row = reports.sparkSession.range(1, numPartitions=1).toDF("count")
    flight_type_aggs = (
        F.sum(F.when(F.col("type") == flight_type, F.col("count")).otherwise(0)).alias(
            f"{flight_type.lower()}_reports"
        )
        for flight_type in (DOMESTIC, INTERNATIONAL, UNKNOWN)
    )
    matrix = (
        counts_per_aircraft.unionByName(zero_count_row, allowMissingColumns=True)
        .withColumn("type", classify_flight(*country_columns))
        .cube(*country_columns)
        .agg(
            F.get(F.lit(GROUPING_LEVELS), F.grouping_id().cast("int")).alias("level"),
            F.sum("count").alias("reports"),
            *flight_type_aggs,
            F.count_distinct("reg_number").alias("aircraft"),
        )
        .filter((F.col("reports") > 0) | (F.col("level") == "total"))
    )
    return matrix.select("level", *(name for name in matrix.columns if name != "level"))


def top_routes_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airline's five busiest routes, with airport names."""
    dataset = Dataset(spark, data_dir)
    return get_busiest_routes(
        dataset.reports(), build_airport_lookup(dataset.airports())
    )


def country_traffic_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return domestic, international and unknown traffic between countries, with all subtotals."""
    dataset = Dataset(spark, data_dir)
    return build_country_matrix(
        dataset.reports(), build_airport_lookup(dataset.airports())
    )
