"""Utilization, position outliers and coverage gaps derived from consecutive track points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.columns import floor_to_multiple
from skyledger.functions.times import DAY_S, HOUR_S
from skyledger.plans.tracks.points import (
    FIX_COLUMNS,
    MAX_SPEED_KMH,
    TrackStep,
    build_tracks,
)
from skyledger.schemas import EN_ROUTE, FLIGHT_KEY
from skyledger.sources.dataset import Dataset

MAX_FLOWN_STEP_S = 1800
MAX_REGULAR_STEP_S = 600
MAX_SILENCE_S = 2 * HOUR_S


def compute_daily_utilization(reports: DataFrame) -> DataFrame:
    """Compute flight count, airborne time and distance per aircraft and event-time day.

    Only plausible steps between two airborne points count. Each is attributed to the day it starts.
    """
    step = TrackStep(F.struct(*FIX_COLUMNS), "following")
    is_airborne = (F.col("status") == EN_ROUTE) & (
        F.col("following.status") == EN_ROUTE
    )
    return (
        build_tracks(reports, "status")
        .with_neighbours(following=[*FIX_COLUMNS, "status"])
        .rows.filter(
            is_airborne
            & (step.seconds <= MAX_FLOWN_STEP_S)
            & (step.kmh <= MAX_SPEED_KMH)
        )
        .groupBy("reg_number", floor_to_multiple("updated", DAY_S).alias("day_s"))
        .agg(
            F.count_distinct("flight_icao").alias("flights"),
            F.sum(step.seconds).alias("airborne_s"),
            F.sum(step.km).alias("flown_km"),
        )
    )


def find_position_outliers(reports: DataFrame) -> DataFrame:
    """Find track points whose implied incoming and outgoing speeds both exceed ``MAX_SPEED_KMH``."""
    current_fix = F.struct(*FIX_COLUMNS)
    speeds = (
        TrackStep("previous", current_fix).kmh.alias("in_kmh"),
        TrackStep(current_fix, "following").kmh.alias("out_kmh"),
    )
    return (
        build_tracks(reports, "seq")
        .with_neighbours(previous=FIX_COLUMNS, following=FIX_COLUMNS)
        .rows.select("seq", *FLIGHT_KEY, *FIX_COLUMNS, *speeds)
        .filter((F.col("in_kmh") > MAX_SPEED_KMH) & (F.col("out_kmh") > MAX_SPEED_KMH))
    )


def find_coverage_gaps(reports: DataFrame) -> DataFrame:
    """Aggregate reporting gaps in airborne tracks by the one-degree grid cell where they start.

    A gap longer than ``MAX_SILENCE_S`` is treated as a break between flights and is excluded.
    """
    step_s = F.try_subtract("following.updated", "updated")
    is_gap = step_s > MAX_REGULAR_STEP_S
    return (
        build_tracks(reports, "status")
        .with_neighbours(following=["updated"])
        .rows.filter((F.col("status") == EN_ROUTE) & (step_s <= MAX_SILENCE_S))
        .groupBy(
            F.floor("lat").cast("int").alias("cell_lat"),
            F.floor("lng").cast("int").alias("cell_lon"),
        )
        .agg(
            F.count("*").alias("steps"),
            F.count_if(is_gap).alias("gaps"),
            (F.count_if(is_gap) / F.count("*")).alias("gap_share"),
            F.sum(F.when(is_gap, step_s)).alias("silent_s"),
        )
        .filter(F.col("gaps") > 0)
    )


def aircraft_daily_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airborne time and distance flown per aircraft and day."""
    return compute_daily_utilization(Dataset(spark, data_dir).reports())


def position_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return isolated position outliers that pass validation."""
    return find_position_outliers(Dataset(spark, data_dir).reports())


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grid cells where airborne aircraft drop out of the feed."""
    return find_coverage_gaps(Dataset(spark, data_dir).reports())
