"""Detection of holding patterns and close encounters between aircraft."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.geo import Point, turn_deg
from skyledger.operators.proximity import Band, join_within_radius
from skyledger.operators.runs import summarize_runs
from skyledger.plans.positions import positioned
from skyledger.plans.tracks.points import FIX_COLUMNS, deduplicate_per_second
from skyledger.schemas import EN_ROUTE, FLIGHT_KEY
from skyledger.sources.dataset import Dataset
from skyledger.storage.workspace import materialize

# Over a longer interval, the turn direction cannot be inferred from two headings.
MAX_TURN_STEP_S = 120

MIN_ENCOUNTER_ALTITUDE_M = 3000
ENCOUNTER_S = 30
ENCOUNTER_M = 300
ENCOUNTER_KM = 9


def detect_circling(reports: DataFrame) -> DataFrame:
    """Find runs of closely spaced airborne reports with a net turn of at least 360 degrees."""
    airborne_reports = reports.filter(
        (F.col("status") == EN_ROUTE) & F.col("dir").between(0, 360)
    )
    runs = summarize_runs(
        deduplicate_per_second(airborne_reports).withColumn("heading", F.floor("dir")),
        FLIGHT_KEY,
        "updated",
        MAX_TURN_STEP_S,
        carry=["heading", "arr_iata"],
        measures={
            "points": (F.sum, F.lit(1)),
            "alt_sum": (F.sum, "alt"),
            "alts": (F.sum, F.col("alt").isNotNull().cast("int")),
        },
        step_sums={
            "turn_deg": lambda start, end: turn_deg(start["heading"], end["heading"])
        },
    )
    return runs.filter(F.abs("turn_deg") >= 360).select(
        *FLIGHT_KEY,
        F.col("first.updated").alias("start_s"),
        F.col("last.updated").alias("end_s"),
        "points",
        "turn_deg",
        "first.arr_iata",
        F.try_divide("alt_sum", "alts").alias("avg_alt"),
    )


def find_encounters(reports: DataFrame) -> DataFrame:
    """Return one row per aircraft pair with reports close in position, altitude and time.

    Reports are self-joined on a grid over all three, and only in cells with at least two
    registrations. Reports with the same registration are never compared, however dense the cell.
    """
    airborne_reports = positioned(reports).filter(
        (F.col("updated") > 0) & (F.col("alt") >= MIN_ENCOUNTER_ALTITUDE_M)
    )
    airborne_reports = materialize(
        airborne_reports.dropna(subset="reg_number")
        .select("reg_number", *FIX_COLUMNS, "alt")
        .distinct()
    )
    left, right = (
        airborne_reports.toDF(*(f"{side}_{name}" for name in airborne_reports.columns))
        for side in "ab"
    )
    pairs = join_within_radius(
        left,
        Point("a_lat", "a_lng"),
        right,
        Point("b_lat", "b_lng"),
        ENCOUNTER_KM,
        bands=[
            Band("a_updated", "b_updated", ENCOUNTER_S),
            Band("a_alt", "b_alt", ENCOUNTER_M),
        ],
        cell_reaches=10,
        ascending=("a_reg_number", "b_reg_number"),
    )
    is_encounter = (F.col("km") < ENCOUNTER_KM) & (
        F.abs(F.col("a_alt") - F.col("b_alt")) < ENCOUNTER_M
    )
    return (
        pairs.filter(is_encounter)
        .groupBy(
            F.col("a_reg_number").alias("reg_a"), F.col("b_reg_number").alias("reg_b")
        )
        .agg(
            F.count("*").alias("report_pairs"),
            F.min(F.least("a_updated", "b_updated")).alias("first_s"),
            F.max(F.greatest("a_updated", "b_updated")).alias("last_s"),
            F.min("km").alias("min_km"),
        )
    )


def holding_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flights that circled while airborne, with start and end times."""
    return detect_circling(Dataset(spark, data_dir).reports())


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of airborne aircraft that reported nearby positions at nearly the same time."""
    return find_encounters(Dataset(spark, data_dir).reports())
