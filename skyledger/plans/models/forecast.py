"""Forecast each airport's hourly departures for the next day.

The mean of the same hour on past days is unbiased, but noisy at low-traffic airports. It is blended
with the mean of the two adjacent hours and the airport's mean over all hours. The blend weights
minimise the error when forecasting the most recent day from the days before it.
"""

import itertools

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import utc_day, utc_hour_of_day
from skyledger.operators.latest import on_last_day
from skyledger.schemas import SCHEDULED
from skyledger.sources.dataset import Dataset
from skyledger.storage.workspace import materialize

HOURS = 24
PREDICTORS = ("same_hour", "adjacent_hours", "all_hours")
BLEND_STEPS = 20

# Used when there is only one day of history.
DEFAULT_BLEND = (0.3, 0.3, 0.4)


def hourly_departures(reports: DataFrame) -> DataFrame:
    """Count distinct scheduled flights per departure airport and UTC hour."""
    time_keys = (
        utc_day("received_at").alias("day"),
        utc_hour_of_day("received_at").alias("hour_of_day"),
    )
    return (
        reports.filter(F.col("status") == SCHEDULED)
        .dropna(subset=["dep_iata", "flight_icao"])
        .groupBy("dep_iata", *time_keys)
        .agg(F.count_distinct("flight_icao").alias("departures"))
    )


def forecast_next_day(history: DataFrame) -> DataFrame:
    """Return a ``forecast`` for all 24 hours for each airport in the ``hourly_departures`` output."""
    history = materialize(history)
    num_days, last_day = history.agg(F.count_distinct("day"), F.max("day")).first()
    weights = DEFAULT_BLEND
    if num_days > 1:
        weights = _fit_blend_weights(
            _build_predictors(history, num_days - 1, held_out=F.col("day") == last_day)
        )
    forecast = sum(weight * F.col(name) for weight, name in zip(weights, PREDICTORS))
    predictors = _build_predictors(history, num_days, held_out=F.lit(False))
    return predictors.select("dep_iata", "hour_of_day", forecast.alias("forecast"))


def forecast_airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual departures for the last day, training only on the preceding days."""
    reports = Dataset(spark, data_dir).reports()
    held_out = on_last_day(reports, "received_at")
    return (
        forecast_next_day(hourly_departures(reports.filter(~held_out)))
        .join(
            hourly_departures(reports.filter(held_out)),
            ["dep_iata", "hour_of_day"],
            "left",
        )
        .select(
            "dep_iata",
            "hour_of_day",
            F.zeroifnull("departures").alias("actual"),
            "forecast",
        )
    )


def _build_predictors(history: DataFrame, num_days: int, held_out: Column) -> DataFrame:
    """Return the predictors, averaged over ``num_days``, and the held-out ``target`` per airport and hour."""

    def sum_by_hour(condition: Column) -> Column:
        departures = F.when(condition, F.col("departures"))
        sums = (
            F.sum(F.when(F.col("hour_of_day") == hour, departures))
            for hour in range(HOURS)
        )
        return F.array(*map(F.zeroifnull, sums))

    def mean_at(hour_offset: int) -> Column:
        return (
            F.get("past", F.pmod(F.col("hour_of_day") + hour_offset, F.lit(HOURS)))
            / num_days
        )

    total = F.aggregate("past", F.lit(0.0), lambda acc, departures: acc + departures)
    return (
        history.groupBy("dep_iata")
        .agg(
            sum_by_hour(~held_out).alias("past"), sum_by_hour(held_out).alias("targets")
        )
        .select(
            "dep_iata", "past", F.posexplode("targets").alias("hour_of_day", "target")
        )
        .withColumns(
            dict(
                zip(
                    PREDICTORS,
                    (
                        mean_at(0),
                        (mean_at(-1) + mean_at(1)) / 2,
                        total / (HOURS * num_days),
                    ),
                )
            )
        )
    )


def _fit_blend_weights(predictors: DataFrame) -> list[float]:
    """Grid-search for the non-negative weights that sum to 1 and minimise the squared error.

    The squared error of any blend can be computed from the Gram matrix of the predictors' errors.
    """
    errors = [F.col(name) - F.col("target") for name in PREDICTORS]
    product_sums = predictors.agg(
        *(F.sum(a * b) for a in errors for b in errors)
    ).first()
    gram_matrix = np.reshape(product_sums, (len(errors), len(errors)))
    grid = itertools.product(range(BLEND_STEPS + 1), repeat=len(errors))
    candidate_weights = (
        np.array(steps) / BLEND_STEPS for steps in grid if sum(steps) == BLEND_STEPS
    )
    return min(
        candidate_weights, key=lambda weights: weights @ gram_matrix @ weights
    ).tolist()
