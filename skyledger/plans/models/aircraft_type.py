"""Aircraft type classification from altitude, speed, and climb and descent rate features."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import utc_day
from skyledger.operators.latest import last_day, top_n_per_key
from skyledger.plans.models.plausible import plausible_or_null
from skyledger.schemas import EN_ROUTE
from skyledger.sources.dataset import Dataset
from skyledger.storage.workspace import materialize, new_run_path

# Sentinel for a feature with no observations; all real values are non-negative.
MISSING_FEATURE_VALUE = -1.0


def build_aircraft_features(reports: DataFrame) -> DataFrame:
    """Return one row per aircraft seen en route, with its features (``habits``), ``first_heard`` and ``label``.

    The label is its most frequently reported type, or null if it reported none.
    """
    en_route = reports.filter(F.col("status") == EN_ROUTE).dropna(subset="reg_number")
    alt, speed, v_speed = (
        plausible_or_null(name) for name in ("alt", "speed", "v_speed")
    )
    is_level_flight = F.abs(v_speed) <= 1
    feature_aggs = [
        F.max(alt),
        F.avg(F.when(is_level_flight, alt)),
        F.percentile_approx(speed, 0.8, 200),
        F.percentile_approx(F.when(is_level_flight, speed), 0.5, 200),
        F.avg(F.when(v_speed > 2, v_speed)),
        F.avg(F.when(v_speed < -2, -v_speed)),
    ]
    features_df = en_route.groupBy("reg_number").agg(
        F.array(
            *(
                F.coalesce(feature, F.lit(MISSING_FEATURE_VALUE))
                for feature in feature_aggs
            )
        ).alias("habits"),
        F.min("received_at").alias("first_heard"),
    )
    label_counts = (
        en_route.groupBy("reg_number", F.col("aircraft_icao").alias("label"))
        .count()
        .dropna()
    )
    labels = top_n_per_key(label_counts, ["reg_number"], [F.desc("count"), "label"], 1)
    return features_df.join(labels.select("reg_number", "label"), "reg_number", "left")


def train(training_df: DataFrame, model_path: str) -> None:
    """Fit a random forest to labelled rows from ``build_aircraft_features`` and save the model."""
    indexer = StringIndexer(
        inputCol="label", outputCol="label_no", handleInvalid="keep"
    )
    forest = RandomForestClassifier(
        labelCol="label_no", numTrees=20, maxDepth=8, maxBins=64, seed=0
    )
    Pipeline(stages=[indexer, forest]).fit(_with_feature_vector(training_df)).save(
        model_path
    )


def predict(aircraft: DataFrame, model_path: str) -> DataFrame:
    """Add the ``predicted`` type to rows from ``build_aircraft_features``, using the model at ``model_path``."""
    indexer, forest = PipelineModel.load(model_path).stages
    predicted = F.get(F.lit(indexer.labels), F.col("prediction").cast("int"))
    return forest.transform(_with_feature_vector(aircraft)).select(
        *aircraft.columns, predicted.alias("predicted")
    )


def predict_aircraft_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the type of unlabelled aircraft and of those first seen on the last day.

    The prediction is null only if there are no earlier labelled aircraft to train on.
    """
    reports = Dataset(spark, data_dir).reports()
    aircraft = materialize(build_aircraft_features(reports))
    is_training_row = F.col("label").isNotNull() & (
        utc_day("first_heard") < last_day(reports, "received_at")
    )
    training_df = aircraft.filter(is_training_row)
    scoring_df = aircraft.filter(~is_training_row)
    if training_df.isEmpty():
        return scoring_df.select(
            "reg_number", "label", F.lit(None).cast("string").alias("predicted")
        )
    model_path = new_run_path(spark, "type-model")
    train(training_df, model_path)
    return predict(scoring_df, model_path).select("reg_number", "label", "predicted")


def _with_feature_vector(aircraft: DataFrame) -> DataFrame:
    return aircraft.withColumn("features", array_to_vector(F.col("habits")))
