"""Predict a flight's destination from its origin, airline, position and heading.

The model is a naive Bayes ranker. Candidates are the airports with flights to or from the origin,
weighted by frequency and by whether the same airline flew the route. Each candidate is then scored
on features such as whether the aircraft is heading towards it. Feature weights are learned by
counting how often each feature occurs for true and false candidates.

Samples are first reduced to flight states: origin, grid cell, heading and flight phase. Flights on
the same route repeat the same states, so states are deduplicated before the join with candidates.
Origins gain candidates as traffic grows, so state-candidate pairs grow faster than reports and are never
sorted, shuffled or stored: training aggregates them map-side, and prediction ranks them within one row.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.columns import evaluate_once
from skyledger.functions.geo import Point, bearing_deg, distance_km, turn_deg
from skyledger.ingest.airports import (
    build_airport_lookup,
    join_airport,
    filter_geolocated_airports,
)
from skyledger.operators.broadcast import broadcast_if_small
from skyledger.operators.latest import on_last_day
from skyledger.plans.models.plausible import plausible_or_null
from skyledger.plans.positions import POSITION, positioned
from skyledger.schemas import EN_ROUTE, ROUTE_KEY
from skyledger.sources.dataset import Dataset
from skyledger.storage.workspace import materialize, new_run_path, write_and_read

# Weight of a flight in the reverse route's prior, relative to a flight on that route itself.
RETURN_WEIGHT = 0.5

# Log-odds weights for a feature not seen in training, and for the airline having flown the route.
UNSEEN_FEATURE_WEIGHT = -3.0
SAME_AIRLINE_WEIGHT = 1.0

# Each feature crosses two bin indices, both below this number. The last bin means "unknown".
FEATURE_BINS = 16

# Rounding steps, in degrees, for the position and heading of a flight state.
POSITION_STEP, HEADING_STEP = 0.125, 2

_FLIGHT_STATE_COLUMNS = ["dep_iata", "lat", "lng", "heading", "phase"]


def destination_samples(reports: DataFrame) -> DataFrame:
    """Return the airborne reports that have an origin and a valid position."""
    return (
        positioned(reports)
        .filter(F.col("status") == EN_ROUTE)
        .dropna(subset="dep_iata")
    )


def train(samples: DataFrame, airports: DataFrame, path: str) -> None:
    """Train on the samples with a known destination and save the model tables to ``path``."""
    labelled = _with_flight_state(samples.dropna(subset="arr_iata"))
    route_counts = materialize(labelled.groupBy(*ROUTE_KEY, "airline_iata").count())
    destinations = route_counts.groupBy(F.col("arr_iata").alias("candidate")).agg(
        F.sum("count").alias("cases")
    )
    destinations = write_and_read(destinations, f"{path}/destinations")

    edges = route_counts.selectExpr(
        f"stack(2, dep_iata, arr_iata, 1D * count, arr_iata, dep_iata, {RETURN_WEIGHT}D * count)"
        " AS (dep_iata, candidate, weight)",
        "airline_iata",
    ).join(destinations, "candidate", "left_semi")
    routes = edges.groupBy("dep_iata", "candidate").agg(
        F.log(F.sum("weight")).alias("prior")
    )
    routes = join_airport(
        routes, filter_geolocated_airports(airports), "dep_iata", "origin"
    )
    routes = join_airport(
        routes, filter_geolocated_airports(airports), "candidate", "target"
    )
    course = bearing_deg(Point.inside("origin"), Point.inside("target"))
    routes = write_and_read(routes.withColumn("course", course), f"{path}/routes")
    edges.select("dep_iata", "candidate", "airline_iata").distinct().write.parquet(
        f"{path}/airlines"
    )

    positive_count = F.sum(F.expr("if(candidate = arr_iata, cases, 0)"))
    odds = (positive_count + math.exp(UNSEEN_FEATURE_WEIGHT)) / (
        F.sum("cases") - positive_count + 1
    )
    state_counts = labelled.groupBy(*_FLIGHT_STATE_COLUMNS, "arr_iata").agg(
        F.count("*").alias("cases")
    )
    features = F.array(
        *_candidate_features(Point.inside("target"), F.col("course"), _course_flown())
    )
    exploded = state_counts.join(
        broadcast_if_small(routes), "dep_iata", "left"
    ).withColumn("clue", F.explode(features))
    exploded.groupBy("clue").agg(F.log(odds).alias("worth")).write.parquet(
        f"{path}/clues"
    )


def predict(samples: DataFrame, path: str, keep: Sequence[str] = ("seq",)) -> DataFrame:
    """Return the ``keep`` columns and ``predicted_iata`` for each sample, using the model at ``path``.

    Origins not seen in training fall back to the most common destination.
    """
    spark = samples.sparkSession
    weights = _load_feature_weights(spark, path)
    fallback_destination = (
        spark.read.parquet(f"{path}/destinations")
        .agg(_best_candidate("cases"))
        .scalar()
    )

    def score_candidate(route: Column) -> Column:
        features = _candidate_features(
            Point.inside(route), route["course"], F.col("course_flown")
        )
        log_odds = sum(
            F.coalesce(
                F.get(weights, feature.cast("int")), F.lit(UNSEEN_FEATURE_WEIGHT)
            )
            for feature in features
        )
        airline_weight = F.when(
            F.array_contains(route["airlines"], F.col("airline_iata")),
            SAME_AIRLINE_WEIGHT,
        )
        score = route["prior"] + log_odds + airline_weight.otherwise(0)
        return F.struct(-score, route["candidate"].alias("candidate"))

    top_candidate = F.array_min(F.transform("routes", score_candidate))["candidate"]
    states = _with_flight_state(samples).select(
        *keep, F.struct(*_FLIGHT_STATE_COLUMNS, "airline_iata").alias("situation")
    )
    predictions = materialize(
        states.select("situation")
        .distinct()
        .select("situation", "situation.*")
        .join(broadcast_if_small(_routes_by_origin(spark, path)), "dep_iata", "left")
        .withColumn("course_flown", evaluate_once(_course_flown()))
        .select(
            "situation",
            F.coalesce(top_candidate, fallback_destination).alias("predicted_iata"),
        )
    )
    return states.join(predictions, "situation").drop("situation")


def predict_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and filed destinations for the last day, training on the preceding days."""
    dataset = Dataset(spark, data_dir)
    path = new_run_path(spark, "destination-model")
    reports = dataset.reports()
    samples = destination_samples(reports)
    held_out = on_last_day(reports, "received_at")
    train(samples.filter(~held_out), build_airport_lookup(dataset.airports()), path)
    return predict(samples.filter(held_out), path, keep=["seq", "arr_iata"])


def _with_flight_state(samples: DataFrame) -> DataFrame:
    def round_to_step(name: str, step: float) -> Column:
        return F.floor(F.col(name) / step + 0.5) * step

    v_speed = plausible_or_null("v_speed")
    altitude_bin = F.floor(F.zeroifnull(plausible_or_null("alt")) / 2000)
    return samples.withColumns(
        {
            "lat": round_to_step("lat", POSITION_STEP),
            "lng": round_to_step("lng", POSITION_STEP),
            "heading": F.when(
                F.col("dir").between(0, 360), round_to_step("dir", HEADING_STEP)
            ),
            "phase": F.when(v_speed < -1, 2 + altitude_bin)
            .when(v_speed > 1, 1)
            .otherwise(0),
        }
    )


def _routes_by_origin(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per origin, with a ``routes`` array of its candidates and the airlines serving each."""
    airlines = spark.read.parquet(f"{path}/airlines")
    airlines = airlines.groupBy("dep_iata", "candidate").agg(
        F.collect_list("airline_iata").alias("airlines")
    )
    routes = spark.read.parquet(f"{path}/routes").join(
        airlines, ["dep_iata", "candidate"], "left"
    )
    route = F.struct(
        "candidate", "prior", "course", "target.lat", "target.lon", "airlines"
    )
    origin = F.any_value("origin").alias("origin")
    return materialize(
        routes.groupBy("dep_iata").agg(origin, F.collect_list(route).alias("routes"))
    )


def _load_feature_weights(spark: SparkSession, path: str) -> Column:
    """Load the weights as a fixed-size array indexed by feature ID, with nulls for unseen features."""
    weights = dict(
        spark.read.parquet(f"{path}/clues").select("clue", "worth").collect()
    )
    return F.lit(
        [weights.get(feature_id) for feature_id in range(2 * FEATURE_BINS**2)]
    ).cast("array<double>")


def _best_candidate(score: str) -> Column:
    return F.min(F.struct(-F.col(score), "candidate"))["candidate"]


def _course_flown() -> Column:
    return bearing_deg(Point.inside("origin"), POSITION)


def _candidate_features(
    target: Point, course: Column, course_flown: Column
) -> list[Column]:
    """Return the direction and distance feature IDs for a candidate."""

    def log2_bin(value: Column) -> Column:
        return F.coalesce(F.floor(F.log2(1 + value)), F.lit(FEATURE_BINS - 1))

    heading_error = F.abs(turn_deg("heading", bearing_deg(POSITION, target)))
    course_error = F.abs(turn_deg(course_flown, course))
    direction_feature = FEATURE_BINS * log2_bin(heading_error) + log2_bin(course_error)
    distance_feature = FEATURE_BINS * F.col("phase") + log2_bin(
        distance_km(POSITION, target)
    )
    return [direction_feature, FEATURE_BINS**2 + distance_feature]
