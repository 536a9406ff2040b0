"""Track resampling and simplification for playback."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.geo import Point, interpolate
from skyledger.operators.simplify import simplify
from skyledger.plans.positions import POSITION
from skyledger.plans.tracks.points import FIX_COLUMNS, get_track_points, build_tracks
from skyledger.schemas import FLIGHT_KEY
from skyledger.sources.dataset import Dataset


def resample(
    reports: DataFrame, interval_s: int = 60, max_gap_s: int = 900
) -> DataFrame:
    """Interpolate each track at every multiple of ``interval_s``, skipping gaps over ``max_gap_s``.

    Each point generates the ticks from its own timestamp (inclusive) to the next point's (exclusive).
    """
    gap_s = F.try_subtract("following.updated", "updated")
    offset_s = F.col("offset_s")
    first_offset = F.pmod(-F.pmod("updated", F.lit(interval_s)), F.lit(interval_s))
    last_offset = F.when(gap_s <= max_gap_s, gap_s - 1).otherwise(0)
    is_observed = offset_s == 0
    fraction = offset_s / gap_s
    lat, lng = interpolate(POSITION, Point.inside("following", "lng"), fraction)
    interpolated = {
        "lat": lat,
        "lng": lng,
        "alt": F.col("alt") + (F.col("following.alt") - F.col("alt")) * fraction,
    }
    return (
        build_tracks(reports, "alt")
        .with_neighbours(following=[*FIX_COLUMNS, "alt"])
        .rows.filter(first_offset <= last_offset)
        .withColumn(
            "offset_s",
            F.explode(F.sequence(first_offset, last_offset, F.lit(interval_s))),
        )
        .select(
            *FLIGHT_KEY,
            (F.col("updated") + offset_s).alias("tick_s"),
            is_observed.alias("observed"),
            *(
                F.when(is_observed, F.col(name)).otherwise(value).alias(name)
                for name, value in interpolated.items()
            ),
        )
    )


def simplify_track_points(reports: DataFrame, tolerance_km: float = 5) -> DataFrame:
    """Simplify each track so that playback stays within ``tolerance_km`` of every dropped point."""
    points = get_track_points(reports).select("seq", *FLIGHT_KEY, *FIX_COLUMNS)
    return simplify(points, FLIGHT_KEY, "updated", POSITION, tolerance_km)


def resample_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's position resampled to whole minutes."""
    return resample(Dataset(spark, data_dir).reports())


def simplify_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's track simplified to a 5 km tolerance for map playback."""
    return simplify_track_points(Dataset(spark, data_dir).reports())
