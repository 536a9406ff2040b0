"""Flight legs and the route and airport metrics derived from them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.geo import Point, distance_km
from skyledger.functions.times import DAY_S, HOUR_S
from skyledger.ingest.airports import build_airport_lookup, filter_geolocated_airports
from skyledger.ingest.enrich import join_endpoints
from skyledger.operators.quantiles import cumulative_counts, mean, quantile
from skyledger.operators.runs import CHUNK_S, summarize_runs
from skyledger.operators.sequences import Sequences
from skyledger.plans.positions import positioned
from skyledger.plans.tracks.points import (
    MAX_SPEED_KMH,
    TrackStep,
    deduplicate_per_second,
)
from skyledger.schemas import EN_ROUTE, FLIGHT_KEY, LANDED, ROUTE_KEY
from skyledger.sources.dataset import Dataset
from skyledger.storage.workspace import materialize, new_run_path, write_and_read

MAX_GAP_S = HOUR_S
MAX_TURNAROUND_S = DAY_S
MIN_ROUTE_KM = 1


def build_legs(reports: DataFrame) -> DataFrame:
    """Sessionize reports by flight and route into one row per leg, splitting on gaps over an hour.

    Legs use event time, so a late-arriving report is still assigned to the correct leg.
    ``track_km`` excludes steps that imply an impossible speed.
    """

    def plausible_step_km(start: Column, end: Column) -> Column:
        step = TrackStep(start, end)
        return F.when(step.kmh <= MAX_SPEED_KMH, step.km).otherwise(0.0)

    keys = [*FLIGHT_KEY, *ROUTE_KEY]
    measures = {
        "start_s": (F.min, "updated"),
        "end_s": (F.max, "updated"),
        "points": (F.sum, F.lit(1)),
        "airborne_s": (F.min, F.when(F.col("status") == EN_ROUTE, F.col("updated"))),
        "landed_s": (F.min, F.when(F.col("status") == LANDED, F.col("updated"))),
        "max_alt": (F.max, "alt"),
    }
    legs = summarize_runs(
        deduplicate_per_second(positioned(reports), keys),
        keys,
        "updated",
        MAX_GAP_S,
        carry=["lat", "lng"],
        measures=measures,
        step_sums={"track_km": plausible_step_km},
    )
    return legs.drop("first", "last")


def turnarounds(legs: DataFrame) -> DataFrame:
    """Aggregate turnaround times (an aircraft's landing to its next take-off) per airport."""
    airborne_legs = legs.dropna(subset="airborne_s")
    ground_s = F.try_subtract("airborne_s", "previous.landed_s")
    ground_times = (
        Sequences.by_quantile(
            airborne_legs, ["reg_number"], ["start_s", "flight_icao", *ROUTE_KEY]
        )
        .with_neighbours(previous=["arr_iata", "landed_s"])
        .rows.filter(
            (F.col("previous.arr_iata") == F.col("dep_iata"))
            & ground_s.between(1, MAX_TURNAROUND_S)
        )
        .select(F.col("dep_iata").alias("iata"), ground_s.alias("ground_s"))
    )
    return (
        cumulative_counts(ground_times, ["iata"], "ground_s")
        .groupBy("iata")
        .agg(
            F.sum("rows_at").alias("turnarounds"),
            F.min("ground_s").alias("min_s"),
            quantile("ground_s", 50).alias("median_s"),
            F.max("ground_s").alias("max_s"),
            mean("ground_s").alias("avg_s"),
        )
    )


def compute_route_efficiency(legs: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute flight time percentiles and the ratio of flown to direct distance per route."""
    timed_legs = legs.withColumn(
        "flight_s", F.col("landed_s") - F.col("airborne_s")
    ).filter("flight_s > 0")
    distance_aggs = (
        F.sum("track_km").alias("sum_km"),
        F.max("track_km").alias("max_km"),
    )
    routes = (
        cumulative_counts(timed_legs, ROUTE_KEY, "flight_s", *distance_aggs)
        .groupBy(ROUTE_KEY)
        .agg(
            F.sum("rows_at").alias("legs"),
            quantile("flight_s", 50).alias("p50_s"),
            quantile("flight_s", 90).alias("p90_s"),
            F.sum("sum_km").alias("sum_km"),
            F.max("max_km").alias("max_km"),
        )
    )
    return (
        join_endpoints(routes, filter_geolocated_airports(airports), "inner")
        .withColumn(
            "direct_km",
            distance_km(Point.inside("dep_airport"), Point.inside("arr_airport")),
        )
        .filter(F.col("direct_km") > MIN_ROUTE_KM)
        .selectExpr(
            *ROUTE_KEY,
            "direct_km",
            "legs",
            "p50_s",
            "p90_s",
            "sum_km / legs / direct_km AS avg_stretch",
            "max_km / direct_km AS max_stretch",
        )
    )


def compute_peak_concurrency(legs: DataFrame, by: str) -> DataFrame:
    """Compute peak concurrent airborne legs and busy time (at least one airborne) per ``by`` value.

    Uses a sweep line over the net change per second to avoid a self-join of overlapping legs.
    """
    intervals = legs.withColumn("until_s", F.coalesce("landed_s", "end_s")).filter(
        "until_s > airborne_s"
    )
    deltas = (
        intervals.selectExpr(
            by, "stack(2, airborne_s, 1, until_s, -1) AS (second, change)"
        )
        .groupBy(by, "second")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("begun"),
        )
    )
    airborne_count = F.col("aloft")
    second = F.col("second")
    # Busy time is the sum of the busy intervals' end times minus the sum of their start times.
    boundary_sign = (airborne_count == 0).cast("int") - (
        airborne_count == F.col("change")
    ).cast("int")
    return (
        Sequences.by_width(deltas, [by], ["second"], CHUNK_S)
        .with_totals(running={"aloft": (F.sum, "change")})
        .rows.groupBy(by)
        .agg(
            F.sum("begun").alias("legs"),
            F.max(airborne_count).alias("peak"),
            F.min_by(second, F.struct(-airborne_count, second)).alias("peak_s"),
            F.sum(boundary_sign * second.cast("decimal(19, 0)"))
            .try_cast("long")
            .alias("busy_s"),
        )
    )


def flight_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the flight legs table, with times, maximum altitude and distance."""
    return write_and_read(
        build_legs(Dataset(spark, data_dir).reports()), new_run_path(spark, "legs")
    )


def airport_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return turnaround time statistics for each airport."""
    return turnarounds(_materialize_leg_times(Dataset(spark, data_dir)))


def route_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flight times and the ratio of flown to direct distance for each route."""
    dataset = Dataset(spark, data_dir)
    return compute_route_efficiency(
        materialize(build_legs(dataset.reports())),
        build_airport_lookup(dataset.airports()),
    )


def peak_inbound_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent inbound flights for each airport."""
    return compute_peak_concurrency(
        _materialize_leg_times(Dataset(spark, data_dir)), by="arr_iata"
    )


def shared_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registrations with overlapping legs; the serving table shows only one of those legs."""
    peaks = compute_peak_concurrency(
        _materialize_leg_times(Dataset(spark, data_dir)), by="reg_number"
    )
    return peaks.filter(F.col("peak") > 1).drop("busy_s")


def _materialize_leg_times(dataset: Dataset) -> DataFrame:
    return materialize(build_legs(dataset.reports()).drop("track_km"))
