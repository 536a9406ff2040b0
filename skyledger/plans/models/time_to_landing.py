"""Predict the time to landing for airborne aircraft.

Dead reckoning gives a baseline: the remaining distance at the current cruising speed. A linear model
fits the residual, which covers effects such as the slow approach and indirect routing. Features come
only from the report itself, so later data cannot leak into a prediction.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.geo import Point, distance_km
from skyledger.functions.times import HOUR_S
from skyledger.ingest.airports import (
    build_airport_lookup,
    join_airport,
    filter_geolocated_airports,
)
from skyledger.operators.asof import join_next_event
from skyledger.operators.latest import on_last_day
from skyledger.operators.runs import CHUNK_S
from skyledger.plans.models.plausible import plausible_or_null
from skyledger.plans.positions import POSITION, positioned
from skyledger.schemas import EN_ROUTE, FLIGHT_KEY, LANDED
from skyledger.sources.dataset import Dataset
from skyledger.storage.workspace import materialize, new_run_path

MAX_FLIGHT_DURATION_S = 18 * HOUR_S
DEFAULT_CRUISE_KMH = 750
MIN_CRUISE_KMH = 250

# Residuals above this threshold, such as those from bad positions or missed landings, are down-weighted.
HUBER_DELTA_S = 120


def landing_samples(reports: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the airborne reports with a geolocated destination, adding the remaining distance ``km_to_go``."""
    airborne = (
        positioned(reports)
        .filter(F.col("status") == EN_ROUTE)
        .dropna(subset=[*FLIGHT_KEY, "updated"])
    )
    with_destination = join_airport(
        airborne, filter_geolocated_airports(airports), "arr_iata", "airport", "inner"
    )
    km_to_go = distance_km(POSITION, Point.inside("airport")).alias("km_to_go")
    return with_destination.select(
        "seq", *FLIGHT_KEY, "updated", "alt", "speed", "v_speed", km_to_go
    )


def with_actual_time_to_landing(samples: DataFrame, reports: DataFrame) -> DataFrame:
    """Add ``actual_s``: the time until the flight's next landing in ``reports``, if it has one."""
    landings = (
        reports.filter(F.col("status") == LANDED)
        .select(*FLIGHT_KEY, "updated")
        .dropna()
    )
    with_landing = join_next_event(
        samples, landings, FLIGHT_KEY, "updated", MAX_FLIGHT_DURATION_S, CHUNK_S
    )
    return with_landing.withColumn(
        "actual_s", F.col("event.updated") - F.col("updated")
    ).drop("event")


def train(reports: DataFrame, airports: DataFrame, path: str) -> None:
    """Fit the residual model on the samples with a landing in ``reports`` and save it to ``path``."""
    labelled = with_actual_time_to_landing(
        landing_samples(reports, airports), reports
    ).dropna(subset="actual_s")
    features = _features()
    training_data = labelled.select(
        F.array(*features), F.col("actual_s") - _dead_reckoning_s()
    )
    # An aircraft at its destination has zero residual. This row also lets training succeed on an empty archive.
    zero_row = reports.sparkSession.range(1, numPartitions=1).select(
        F.lit([0.0] * len(features)), F.lit(0.0)
    )
    training_data = materialize(training_data.union(zero_row).toDF("features", "label"))
    training_data = training_data.withColumn(
        "features", array_to_vector(F.col("features"))
    )

    regression = LinearRegression(solver="normal", regParam=1.0, weightCol="weight")
    initial_fit = regression.fit(
        training_data.withColumn("weight", _huber_weight(F.col("label")))
    )
    reweighted = initial_fit.transform(training_data).withColumn(
        "weight", _huber_weight(F.expr("label - prediction"))
    )
    regression.fit(reweighted.drop("prediction")).save(path)


def predict(samples: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_s`` using the model saved at ``path``."""
    with_features = samples.withColumn(
        "features", array_to_vector(F.array(*_features()))
    )
    estimate = _dead_reckoning_s() + F.col("prediction")
    clamped = F.least(F.greatest(estimate, F.lit(0)), F.lit(MAX_FLIGHT_DURATION_S))
    scored = LinearRegressionModel.load(path).transform(with_features)
    return scored.select(*samples.columns, clamped.alias("predicted_s"))


def predict_time_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual times to landing for the last day, training on the preceding days."""
    dataset = Dataset(spark, data_dir)
    path = new_run_path(spark, "landing-model")
    reports = dataset.reports()
    airports = build_airport_lookup(dataset.airports())
    held_out = on_last_day(reports, "received_at")
    train(reports.filter(~held_out), airports, path)
    predictions = predict(landing_samples(reports.filter(held_out), airports), path)
    return with_actual_time_to_landing(predictions, reports).select(
        "seq", "actual_s", "predicted_s"
    )


def _huber_weight(residual_s: Column) -> Column:
    return HUBER_DELTA_S / F.greatest(F.abs(residual_s), F.lit(HUBER_DELTA_S))


def _is_cruising() -> Column:
    is_level = F.abs(F.zeroifnull(plausible_or_null("v_speed"))) <= 1
    return is_level & (F.zeroifnull(plausible_or_null("speed")) >= MIN_CRUISE_KMH)


def _dead_reckoning_s() -> Column:
    return (
        HOUR_S
        * F.col("km_to_go")
        / F.when(_is_cruising(), F.col("speed")).otherwise(DEFAULT_CRUISE_KMH)
    )


def _features() -> list[Column]:
    """Return interaction features that give cruise, climb and descent their own intercept and slopes."""
    alt, speed, v_speed = (
        F.zeroifnull(plausible_or_null(name)) for name in ("alt", "speed", "v_speed")
    )
    km_to_go = F.col("km_to_go")
    terms = [
        F.lit(1),
        _dead_reckoning_s(),
        alt,
        speed,
        km_to_go * speed,
        km_to_go * v_speed,
    ]
    phase_indicators = [_is_cruising(), v_speed > 1, v_speed < -1]
    return [
        indicator.cast("double") * term
        for indicator in phase_indicators
        for term in terms
    ]
