"""Phases of flight, learned by k-means on standardised altitude, speed and vertical speed."""

import json
import math
import operator
from functools import reduce

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.columns import evaluate_once
from skyledger.plans.models.plausible import PLAUSIBLE_RANGES
from skyledger.sources.dataset import Dataset
from skyledger.storage.filesystem import Folder
from skyledger.storage.workspace import materialize, new_run_path

READINGS = list(PLAUSIBLE_RANGES)
PHASES = 5

# Stop early if a fit has no empty clusters and leaves at most this fraction of the variance unexplained.
GOOD_FIT = 0.2
MAX_ATTEMPTS = 8
_MODEL_FILE = "phases.json"


def phase_readings(reports: DataFrame) -> DataFrame:
    """Return ``seq`` and the three readings for reports where all three are in their plausible range."""
    range_checks = (
        F.col(name).between(*bounds) for name, bounds in PLAUSIBLE_RANGES.items()
    )
    return reports.filter(reduce(operator.and_, range_checks)).select("seq", *READINGS)


def train(readings: DataFrame, path: str, num_phases: int = PHASES) -> None:
    """Cluster the readings into phases and save the cluster centres, numbered by ascending altitude.

    Duplicate readings are collapsed into one weighted point, so k-means iterates over a table that
    stops growing long before the archive does.
    """
    points = materialize(readings.groupBy(READINGS).count())
    # Rounding error can give a constant column a tiny standard deviation, so detect constants by min and max.
    stddev_exprs = (
        F.when(F.min(name) < F.max(name), F.stddev_pop(name)) for name in READINGS
    )
    report_count, *stddevs = readings.agg(F.count("*"), *stddev_exprs).first()
    scales = [1 / stddev if stddev else 0.0 for stddev in stddevs]
    scaled = points.select(F.array(*_scale_readings(scales)).alias("point"), "count")

    centres = [row.point for row in scaled.take(num_phases + 1)]
    if len(centres) > num_phases:
        total_ss = report_count * sum(scale > 0 for scale in scales)
        model = _fit_best_kmeans(
            scaled.withColumn("features", array_to_vector(F.col("point"))),
            num_phases,
            total_ss,
        )
        centres = [centre.tolist() for centre in model.clusterCenters()]
    model_json = json.dumps({"scales": scales, "centres": sorted(centres)})
    Folder(readings.sparkSession, path).write_text(_MODEL_FILE, model_json)


def label(readings: DataFrame, path: str) -> DataFrame:
    """Add ``phase``: the index of the nearest cluster centre in the model saved at ``path``."""
    model = json.loads(Folder(readings.sparkSession, path).read_text(_MODEL_FILE))
    point = _scale_readings(model["scales"])

    def measure_distance(phase: int, centre: list[float]) -> Column:
        squared_distance = sum((x - c) * (x - c) for x, c in zip(point, centre))
        return F.struct(squared_distance.alias("squared"), F.lit(phase).alias("phase"))

    distances = F.array(
        *(
            measure_distance(*indexed_centre)
            for indexed_centre in enumerate(model["centres"])
        )
    )
    nearest = F.array_min(distances.cast("array<struct<squared: double, phase: int>>"))
    return readings.withColumn("phase", evaluate_once(nearest["phase"]))


def cluster_flight_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plausible report with its flight phase and that phase's mean readings."""
    readings = phase_readings(Dataset(spark, data_dir).reports())
    path = new_run_path(spark, "phase-model")
    train(readings, path)
    labelled = label(readings, path)
    phase_means = labelled.groupBy("phase").agg(
        *(F.avg(name).alias(f"phase_{name}") for name in READINGS)
    )
    return labelled.join(F.broadcast(phase_means), "phase").select(
        "seq", *phase_means.columns
    )


def _scale_readings(scales: list[float]) -> list[Column]:
    return [F.col(name) * scale for name, scale in zip(READINGS, scales)]


def _fit_best_kmeans(
    points: DataFrame, num_phases: int, total_ss: float
) -> KMeansModel:
    """Return the best of several restarts, since k-means can hit a local minimum or leave a cluster empty.

    Fits are scored by training cost as a fraction of ``total_ss``, the total sum of squares.
    """

    def unexplained_variance_ratio(model: KMeansModel) -> float:
        non_empty_clusters = sum(size > 0 for size in model.summary.clusterSizes)
        return (
            model.summary.trainingCost / total_ss
            if non_empty_clusters == num_phases
            else math.inf
        )

    models = []
    for seed in range(MAX_ATTEMPTS):
        kmeans = KMeans(
            k=num_phases,
            weightCol="count",
            seed=seed,
            initSteps=2 + seed,
            maxIter=100,
            tol=0.003,
        )
        models.append(kmeans.fit(points))
        if unexplained_variance_ratio(models[-1]) <= GOOD_FIT:
            break
    return min(models, key=unexplained_variance_ratio)
