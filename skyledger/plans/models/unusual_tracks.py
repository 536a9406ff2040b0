"""Detect flights whose path, length, altitude or speed is anomalous for their route."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.ingest.airports import build_airport_lookup
from skyledger.operators.broadcast import broadcast_if_small
from skyledger.operators.quantiles import cumulative_counts
from skyledger.plans.models.corridors import assign_corridors
from skyledger.plans.models.paths import (
    LEG,
    direct_line_deviation,
    median,
    path_points,
    path_sections,
)
from skyledger.plans.models.plausible import plausible_or_null
from skyledger.schemas import ROUTE_KEY
from skyledger.sources.dataset import Dataset
from skyledger.storage.workspace import materialize, new_run_path, write_and_read

# Minimum spread assumed on a route for each leg feature. Altitude is in metres and speed in km/h.
# Path deviation and extra length are unbounded, so to keep them comparable with the other features
# they are log-transformed fractions of route length, with a small epsilon added before the log.
MIN_SPREAD = {"path": 0.4, "length": 0.5, "altitude": 500.0, "speed": 40.0}
NEGLIGIBLE = 0.02

# Range of route progress over which cruise altitude and speed are measured.
CRUISE_PROGRESS_RANGE = (0.2, 0.8)

# A corridor with less than this share of its route's legs is itself anomalous.
MIN_USUAL_SHARE = 0.1

# Number of other legs at which a route's own baseline and that of similar-length routes have equal weight.
EQUAL_WEIGHT_LEGS = 8

# Z-score of the 90th percentile of a normal distribution.
_P90_Z_SCORE = 1.2816
# Coverage of a central interval of a normal distribution, and the matching two-sided z-score.
_BULK_SHARE, _BULK_DEVIATIONS = 0.975, 2.2414


def build_leg_features(reports: DataFrame, airports: DataFrame) -> DataFrame:
    """Return one row per leg and observed feature (``trait``), with its ``value`` and sample count ``points``.

    ``path`` is the distance of the whole path from the route's nearest corridor. If the leg's corridor
    is rare, or there is none to compare with, it is the distance from the direct line instead.
    """
    points = materialize(path_points(reports, airports))
    is_cruising = F.col("progress").between(*CRUISE_PROGRESS_RANGE)
    altitude, speed = (
        F.when(is_cruising, plausible_or_null(name)) for name in ("alt", "speed")
    )

    def build_feature(value: Column, observations: Column) -> Column:
        return F.struct(
            value.cast("double").alias("value"), F.count(observations).alias("points")
        )

    # Clamp at zero: a partially observed leg is short, but not anomalous.
    extra_length = F.greatest(F.max("track_km") / F.col("direct_km") - 1, F.lit(0.0))
    legs = points.groupBy(*LEG, "end_s", "direct_km").agg(
        build_feature(F.log(NEGLIGIBLE + extra_length), F.col("progress")).alias(
            "length"
        ),
        build_feature(median(altitude), altitude).alias("altitude"),
        build_feature(median(speed), speed).alias("speed"),
    )
    path_feature = F.col("length").withField(
        "value", F.log(NEGLIGIBLE + F.col("astray"))
    )
    legs = legs.join(
        _off_corridor_deviation(materialize(path_sections(points))), LEG
    ).withColumn("path", path_feature)
    features = legs.unpivot(
        [*LEG, "end_s", "direct_km"], list(MIN_SPREAD), "trait", "measured"
    )
    return features.select("*", "measured.*").drop("measured").dropna(subset="value")


def _off_corridor_deviation(sections: DataFrame) -> DataFrame:
    legs = materialize(assign_corridors(sections))
    sizes = legs.groupBy(*ROUTE_KEY, "track").count()
    share = F.col("count") / F.sum("count").over(Window.partitionBy(ROUTE_KEY))
    rare_flags = sizes.select(
        *ROUTE_KEY,
        "track",
        ((F.col("count") < 2) | (share < MIN_USUAL_SHARE)).alias("rare"),
    )
    use_direct_line = F.col("rare") | F.col("apart").isNull()
    deviation = F.when(
        use_direct_line, direct_line_deviation(F.col("profile"))
    ).otherwise(F.col("apart"))
    return legs.join(
        broadcast_if_small(rare_flags), [*ROUTE_KEY, "track"], "left"
    ).select(*LEG, deviation.alias("astray"))


def route_norms(features: DataFrame) -> DataFrame:
    """Return the baseline (``usual``) per route and feature, with the spread ``below`` and ``above`` it.

    Medians and percentiles keep outliers from skewing their own baseline, and a separate spread per
    side avoids flagging a route's second corridor or aircraft type. Estimates for routes with few legs
    are shrunk towards those of all routes of similar length.
    """

    def compute_stats(keys: Sequence[str], alias: str) -> DataFrame:
        p10, p50, p90 = (
            F.percentile_approx("value", [0.1, 0.5, 0.9], 1000)[i] for i in range(3)
        )
        stats = F.struct(
            F.count("*").alias("legs"),
            p50.alias("usual"),
            ((p50 - p10) / _P90_Z_SCORE).alias("below"),
            ((p90 - p50) / _P90_Z_SCORE).alias("above"),
        )
        return binned.groupBy(*keys, "length_class", "trait").agg(stats.alias(alias))

    def blend_stat(stat: str) -> Column:
        # With ten legs or fewer, the most extreme leg is itself a decile.
        effective_legs = F.greatest(
            F.col("route.legs") - (1 if stat == "usual" else 10), F.lit(0)
        )
        route_weight = effective_legs / (effective_legs + EQUAL_WEIGHT_LEGS)
        return (
            route_weight * F.col("route")[stat]
            + (1 - route_weight) * F.col("similar")[stat]
        )

    binned = features.withColumn("length_class", F.floor(2 * F.log2("direct_km")))
    min_spread = F.map_from_arrays(
        F.lit(list(MIN_SPREAD)), F.lit(list(MIN_SPREAD.values()))
    )[F.col("trait")]
    joined_stats = compute_stats(ROUTE_KEY, "route").join(
        compute_stats([], "similar"), ["length_class", "trait"]
    )
    return joined_stats.select(
        *ROUTE_KEY,
        "trait",
        F.col("route.legs").alias("route_legs"),
        blend_stat("usual").alias("usual"),
        *(
            F.greatest(blend_stat(side), min_spread).alias(side)
            for side in ("below", "above")
        ),
    )


def rank_legs(features: DataFrame, baselines: DataFrame) -> DataFrame:
    """Rank legs for review by ``score``, the largest absolute z-score among their features.

    ``reason`` names that feature, and the ``_z`` columns hold each feature's signed z-score. Z-scores
    backed by few reports are shrunk, down to zero for a single report. Heavy-tailed features are
    scaled down so that they do not dominate the ranking. Legs with equal scores share the same
    rank (``place``).
    """
    deviation = F.expr(
        "(value - usual) / if(value < usual, below, above) * (points - 1) / (points + 1)"
    )
    with_baselines = features.join(baselines, [*ROUTE_KEY, "trait"])
    quantile = F.percentile_approx(F.abs(deviation), _BULK_SHARE)
    scales = with_baselines.groupBy("trait").agg(
        F.greatest(quantile / _BULK_DEVIATIONS, F.lit(1.0)).alias("scale")
    )
    z_score = deviation / F.col("scale")
    scored = materialize(
        with_baselines.join(broadcast_if_small(materialize(scales)), "trait")
        .groupBy(*LEG, "end_s")
        .agg(
            F.max(F.abs(z_score)).alias("score"),
            F.max_by("trait", F.struct(F.abs(z_score), "trait")).alias("reason"),
            *(
                F.max(F.when(F.col("trait") == feature, z_score)).alias(f"{feature}_z")
                for feature in MIN_SPREAD
            ),
            F.max("route_legs").alias("route_legs"),
        )
    )
    ranks = cumulative_counts(scored, keys=[], value="score")
    ranks = ranks.selectExpr("score", "rows_in_all - rows_up_to + 1 AS place")
    return scored.join(ranks, "score").select("place", *scored.columns)


def score_unusual_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the legs between geolocated airports by their deviation from the route baselines."""
    dataset = Dataset(spark, data_dir)
    features = materialize(
        build_leg_features(dataset.reports(), build_airport_lookup(dataset.airports()))
    )
    return rank_legs(
        features,
        write_and_read(route_norms(features), new_run_path(spark, "route-norms")),
    )
