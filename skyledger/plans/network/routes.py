"""Graph analysis of the airport network formed by observed routes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.geo import Point, distance_km
from skyledger.ingest.airports import build_airport_lookup, filter_geolocated_airports
from skyledger.ingest.enrich import join_endpoints
from skyledger.operators.graphs import (
    symmetrize_edges,
    connected_components,
    pagerank,
    shortest_paths,
)
from skyledger.plans.traffic.routes import count_flights_per_route
from skyledger.schemas import ROUTE_KEY
from skyledger.sources.dataset import Dataset
from skyledger.storage.workspace import materialize


def rank_airports(reports: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute PageRank over the routes between known airports, weighted by flight count."""
    routes = join_endpoints(
        count_flights_per_route(reports.filter("dep_iata <> arr_iata")),
        airports,
        "inner",
    )
    edges = materialize(
        routes.selectExpr(
            "dep_iata AS source", "arr_iata AS target", "flights AS weight"
        )
    )
    flight_counts = (
        edges.selectExpr(
            "stack(2, source, weight, 0L, target, 0L, weight) AS (node, leaving, entering)"
        )
        .groupBy("node")
        .agg(
            F.sum("leaving").alias("flights_out"), F.sum("entering").alias("flights_in")
        )
    )
    return flight_counts.join(pagerank(edges), "node").withColumnRenamed("node", "iata")


def find_shortest_routes(
    reports: DataFrame, airports: DataFrame, num_hubs: int = 10
) -> DataFrame:
    """Find the minimum distance and hop count from the airports with the most departure reports."""
    route_counts = reports.filter("dep_iata <> arr_iata").groupBy(ROUTE_KEY).count()
    distance = distance_km(Point.inside("dep_airport"), Point.inside("arr_airport"))
    routes = join_endpoints(
        route_counts, filter_geolocated_airports(airports), "inner"
    ).select(*ROUTE_KEY, distance, "count")
    edges = materialize(routes.toDF("source", "target", "length", "reports"))
    departures = edges.groupBy(F.col("source").alias("origin")).agg(
        F.sum("reports").alias("reports")
    )
    origins = departures.orderBy(F.desc("reports"), "origin").limit(num_hubs)
    return (
        shortest_paths(edges, origins)
        .filter("origin <> node")
        .selectExpr(
            "origin AS hub", "node AS iata", "length AS min_km", "hops AS min_hops"
        )
    )


def find_airline_components(reports: DataFrame) -> DataFrame:
    """Assign each airport to its connected component in each airline's route network."""
    valid_reports = reports.filter(
        "'' NOT IN (airline_iata, dep_iata, arr_iata) AND dep_iata <> arr_iata"
    )
    endpoints = (
        F.struct("airline_iata", F.col(code_col).alias("iata"))
        for code_col in ROUTE_KEY
    )
    edges = materialize(
        symmetrize_edges(valid_reports.select(*endpoints).toDF("source", "target"))
    )
    degrees = edges.groupBy(F.col("source").alias("node")).agg(
        F.count("*").alias("neighbours")
    )
    node_components = connected_components(edges)
    component_stats = node_components.groupBy("component").agg(
        F.min("node.iata").alias("smallest"), F.count("*").alias("component_size")
    )
    return (
        node_components.join(degrees, "node")
        .join(materialize(component_stats), "component")
        .select(
            "node.*",
            F.col("smallest").alias("component"),
            "component_size",
            "neighbours",
        )
    )


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score airports by PageRank in the network of observed flights."""
    dataset = Dataset(spark, data_dir)
    return rank_airports(dataset.reports(), build_airport_lookup(dataset.airports()))


def shortest_routes_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest paths from each of the ten busiest airports to every reachable airport."""
    dataset = Dataset(spark, data_dir)
    return find_shortest_routes(
        dataset.reports(), build_airport_lookup(dataset.airports())
    )


def airline_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each airline's route network."""
    return find_airline_components(Dataset(spark, data_dir).reports())
