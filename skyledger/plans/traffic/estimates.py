"""Approximate daily metrics from sketches whose size is bounded regardless of traffic volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import utc_day
from skyledger.sources.dataset import Dataset
from skyledger.storage.daily import VersionedDailyTable
from skyledger.storage.workspace import new_run_path

# 2**15 HyperLogLog registers: at most 32 KB per sketch, for a standard error of 0.6%.
LOG2_REGISTERS = 15

# The rank error of a quantile is at most 1 / QUANTILE_ACCURACY of the group's row count.
QUANTILE_ACCURACY = 2000
DELAY_PERCENTILES = (50, 90, 99)


def build_daily_sketches(reports: DataFrame) -> DataFrame:
    """Build a report count and a HyperLogLog sketch of registrations per origin and UTC day."""
    # Hash the registration because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("reg_number"), LOG2_REGISTERS)
    return (
        reports.dropna(subset=["dep_iata", "reg_number"])
        .groupBy("dep_iata", utc_day("received_at").alias("report_day"))
        .agg(F.count("*").alias("reports"), sketch.alias("sketch"))
    )


def estimate_distinct_aircraft(sketches: DataFrame) -> DataFrame:
    """Estimate distinct aircraft per airport and day, per airport and per day; rolled-up columns are null."""
    grouping_sets = [["dep_iata", "report_day"], ["dep_iata"], ["report_day"]]
    return sketches.groupingSets(grouping_sets, "dep_iata", "report_day").agg(
        F.sum("reports").alias("reports"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("aircraft"),
    )


def estimate_delay_quantiles(reports: DataFrame) -> DataFrame:
    """Estimate quantiles of feed delay (seconds from event time to receipt) per airline and UTC day."""
    delay_s = F.unix_seconds("received_at") - F.col("updated")
    probabilities = [percentile / 100 for percentile in DELAY_PERCENTILES]
    quantiles = F.percentile_approx(delay_s, probabilities, QUANTILE_ACCURACY)
    return (
        reports.filter(F.col("updated") > 0)
        .groupBy("airline_icao", utc_day("received_at").alias("report_day"))
        .agg(
            F.count("*").alias("reports"),
            *(
                quantiles[i].alias(f"p{percentile}_s")
                for i, percentile in enumerate(DELAY_PERCENTILES)
            ),
        )
    )


def approx_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct aircraft departing each airport from stored daily sketches."""
    sketch_table = VersionedDailyTable(
        spark, new_run_path(spark, "aircraft-sketches"), "report_day"
    )
    sketch_table.replace_days(build_daily_sketches(Dataset(spark, data_dir).reports()))
    return estimate_distinct_aircraft(sketch_table.read())


def approx_feed_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate feed delay quantiles per airline to monitor the freshness of the map."""
    return estimate_delay_quantiles(Dataset(spark, data_dir).reports())
