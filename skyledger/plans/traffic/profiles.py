"""Speed profiles by aircraft type and altitude."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.quantiles import cumulative_counts, mean, quantile
from skyledger.schemas import EN_ROUTE
from skyledger.sources.dataset import Dataset

ALTITUDE_BAND_M = 1000
PLAUSIBLE_ALTITUDE_M = (-1000, 30000)


def compute_speed_profile(reports: DataFrame) -> DataFrame:
    """Compute the mean and exact percentiles of speed per aircraft type and altitude band."""
    group_keys = ["aircraft_icao", "alt_band"]
    airborne_reports = (
        reports.filter(
            (F.col("status") == EN_ROUTE) & F.col("alt").between(*PLAUSIBLE_ALTITUDE_M)
        )
        .dropna(subset="speed")
        .withColumn(
            "alt_band",
            (F.floor(F.col("alt") / ALTITUDE_BAND_M) * ALTITUDE_BAND_M).cast("int"),
        )
    )
    v_speed_aggs = (
        F.sum("v_speed").alias("v_speed_sum"),
        F.count("v_speed").alias("v_speeds"),
    )
    return (
        cumulative_counts(airborne_reports, group_keys, "speed", *v_speed_aggs)
        .groupBy(group_keys)
        .agg(
            F.sum("rows_at").alias("reports"),
            mean("speed").alias("avg_speed"),
            *(
                quantile("speed", percentile).alias(f"p{percentile:02d}_speed")
                for percentile in (5, 50, 95)
            ),
            F.try_divide(F.sum("v_speed_sum"), F.sum("v_speeds")).alias("avg_v_speed"),
        )
    )


def altitude_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return speed statistics per aircraft type and 1000-metre altitude band."""
    return compute_speed_profile(Dataset(spark, data_dir).reports())
