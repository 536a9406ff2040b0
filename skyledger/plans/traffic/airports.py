"""Airport traffic: arrivals boards, vicinity traffic, nearest airports and diversions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.geo import Point, distance_km
from skyledger.functions.times import utc_day, utc_hour_start
from skyledger.ingest.airports import (
    build_airport_lookup,
    dedupe_airports,
    join_airport,
    filter_geolocated_airports,
)
from skyledger.operators.latest import latest_per_key, top_n_per_key
from skyledger.operators.nearest import join_nearest
from skyledger.operators.proximity import join_within_radius
from skyledger.plans.positions import POSITION, positioned
from skyledger.schemas import EN_ROUTE, FLIGHT_KEY, LANDED
from skyledger.sources.dataset import Dataset

VICINITY_KM = 50
AT_AIRPORT_KM = 5
_AIRPORT_POSITION = Point("airport_lat", "airport_lon")


def build_arrivals_board(
    reports: DataFrame, airports: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the next ``top_n`` arrivals per airport and hour, from each aircraft's latest report that hour."""
    hourly_reports = positioned(reports).withColumn(
        "hour_start", utc_hour_start("received_at")
    )
    inbound = latest_per_key(
        hourly_reports, ["hour_start", "reg_number"], ["seq"]
    ).filter((F.col("status") == EN_ROUTE) & (F.col("speed") > 0))
    arrival_estimates = (
        join_airport(
            inbound,
            filter_geolocated_airports(airports),
            "arr_iata",
            "airport",
            "inner",
        )
        .withColumn("km_to_go", distance_km(POSITION, Point.inside("airport")))
        .withColumn("minutes_to_go", 60 * F.col("km_to_go") / F.col("speed"))
    )
    return top_n_per_key(
        arrival_estimates, ["hour_start", "arr_iata"], ["minutes_to_go", "seq"], top_n
    ).select(
        "hour_start",
        "arr_iata",
        "place",
        F.col("airport.name").alias("arrival"),
        "reg_number",
        "flight_iata",
        "seq",
        "km_to_go",
        "minutes_to_go",
    )


def tag_nearest_airport(reports: DataFrame, airports: DataFrame) -> DataFrame:
    """Tag each position with its nearest airport, the distance to it, and whether it is a route endpoint."""
    airport_locations = filter_geolocated_airports(airports).select(
        "iata", "country_code", "lat", "lon"
    )
    tagged = join_nearest(positioned(reports), POSITION, airport_locations)
    is_on_plan = _is_route_endpoint("nearest.iata").alias("on_plan")
    return tagged.select(
        "seq", "nearest.iata", "nearest.country_code", "nearest.km", is_on_plan
    )


def compute_vicinity_traffic(
    reports: DataFrame, airports: DataFrame, radius_km: float = VICINITY_KM
) -> DataFrame:
    """Aggregate traffic within ``radius_km`` per airport and hour, with a count of transiting aircraft."""
    has_registration = F.col("reg_number").isNotNull()
    return (
        _join_nearby_airports(positioned(reports), airports, radius_km)
        .groupBy(
            "iata", utc_hour_start("received_at").alias("hour_start"), "reg_number"
        )
        .agg(
            F.count("*").alias("reports"),
            F.max(_is_route_endpoint("iata")).alias("filed"),
            F.min("alt").alias("alt"),
        )
        .groupBy("iata", "hour_start")
        .agg(
            F.sum("reports").alias("reports"),
            F.count_if(has_registration).alias("aircraft"),
            F.count_if(has_registration & ~F.col("filed")).alias("passing_aircraft"),
            F.min("alt").alias("min_alt"),
        )
    )


def find_diversions(reports: DataFrame, airports: DataFrame) -> DataFrame:
    """Find landings at an airport outside the filed destination's vicinity, deduplicated per flight and day."""
    landed_reports = (
        positioned(reports).filter(F.col("status") == LANDED).dropna(subset=FLIGHT_KEY)
    )
    filed_position = Point.inside("filed")
    diversion_candidates = join_airport(
        landed_reports,
        filter_geolocated_airports(airports),
        "arr_iata",
        "filed",
        "inner",
    ).filter(distance_km(POSITION, filed_position) > VICINITY_KM)
    return (
        top_n_per_key(
            _join_nearby_airports(diversion_candidates, airports, AT_AIRPORT_KM),
            ["seq"],
            ["km", "iata"],
            1,
        )
        .withColumns(
            {"landed_iata": F.col("iata"), "landed_day": utc_day("received_at")}
        )
        .groupBy(*FLIGHT_KEY, "arr_iata", "landed_iata", "landed_day")
        .agg(
            F.min("seq").alias("first_seq"),
            F.min(distance_km(filed_position, _AIRPORT_POSITION)).alias("off_km"),
        )
    )


def airport_arrivals_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next ten arrivals per airport and hour, with remaining distance and time."""
    dataset = Dataset(spark, data_dir)
    return build_arrivals_board(
        dataset.reports(), build_airport_lookup(dataset.airports())
    )


def nearest_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest airport for every position, with no distance limit."""
    dataset = Dataset(spark, data_dir)
    return tag_nearest_airport(dataset.reports(), dedupe_airports(dataset.airports()))


def airport_vicinity_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly traffic within 50 km of each airport."""
    dataset = Dataset(spark, data_dir)
    return compute_vicinity_traffic(
        dataset.reports(), build_airport_lookup(dataset.airports())
    )


def diverted_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flights that landed at an airport other than their filed destination."""
    dataset = Dataset(spark, data_dir)
    return find_diversions(dataset.reports(), build_airport_lookup(dataset.airports()))


def _join_nearby_airports(
    reports: DataFrame, airports: DataFrame, radius_km: float
) -> DataFrame:
    airport_locations = (
        filter_geolocated_airports(airports)
        .select("iata", "lat", "lon")
        .toDF("iata", *_AIRPORT_POSITION)
    )
    return join_within_radius(
        reports, POSITION, airport_locations, _AIRPORT_POSITION, radius_km
    )


def _is_route_endpoint(iata_column: str) -> Column:
    return F.col(iata_column).eqNullSafe(F.col("dep_iata")) | F.col(
        iata_column
    ).eqNullSafe(F.col("arr_iata"))
