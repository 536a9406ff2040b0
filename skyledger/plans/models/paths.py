"""Flight paths expressed relative to the direct line between origin and destination."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import floor_to_multiple
from skyledger.functions.geo import Point, along_and_cross_track_km, distance_km
from skyledger.ingest.airports import filter_geolocated_airports
from skyledger.ingest.enrich import join_endpoints
from skyledger.plans.positions import POSITION, positioned
from skyledger.plans.tracks.legs import MAX_GAP_S, MIN_ROUTE_KM, build_legs
from skyledger.schemas import EN_ROUTE, FLIGHT_KEY, ROUTE_KEY

LEG = [*FLIGHT_KEY, *ROUTE_KEY, "start_s"]

# Number of equal-length sections per route. A path is represented by its offset in each.
SECTIONS = 10


def path_points(reports: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the airborne reports for legs between two geolocated airports.

    ``progress`` runs from 0 at the origin to 1 at the destination. ``offset`` is the cross-track
    distance to the right of the direct line, as a fraction of that line's length, ``direct_km``.
    """
    join_keys = [*FLIGHT_KEY, *ROUTE_KEY, "slot"]
    # The time bucket size equals the gap that splits legs, so two legs of a flight never share a bucket.
    buckets = F.sequence(
        floor_to_multiple("start_s", MAX_GAP_S),
        floor_to_multiple("end_s", MAX_GAP_S),
        F.lit(MAX_GAP_S),
    )
    legs = build_legs(reports).select(
        *LEG, "end_s", "track_km", F.explode(buckets).alias("slot")
    )
    airborne = positioned(reports).filter(F.col("status") == EN_ROUTE)
    leg_reports = airborne.withColumn(
        "slot", floor_to_multiple("updated", MAX_GAP_S)
    ).join(legs, join_keys)

    origin = Point.inside("dep_airport")
    destination = Point.inside("arr_airport")
    along_track_km, cross_track_km = along_and_cross_track_km(
        origin, destination, POSITION
    )
    return (
        join_endpoints(leg_reports, filter_geolocated_airports(airports), "inner")
        .withColumn("direct_km", distance_km(origin, destination))
        .filter(F.col("direct_km") > MIN_ROUTE_KM)
        .withColumns(
            {
                "progress": along_track_km / F.col("direct_km"),
                "offset": cross_track_km / F.col("direct_km"),
            }
        )
        .select(
            *LEG,
            "end_s",
            "track_km",
            "direct_km",
            "progress",
            "offset",
            "lat",
            "lng",
            "alt",
            "speed"
        )
    )


def median(value: Column | str) -> Column:
    """Return the approximate median of a group, which is robust to a single bad report."""
    return F.percentile_approx(value, 0.5, 1000)


def path_sections(points: DataFrame) -> DataFrame:
    """Return each leg's median ``progress`` and ``offset`` per observed route ``section``.

    No points are dropped: those beyond either airport are clamped to the first or last section.
    """
    section = F.least(
        F.greatest(F.floor(F.col("progress") * SECTIONS), F.lit(0)), F.lit(SECTIONS - 1)
    )
    return section_medians(points.withColumn("section", section.cast("int")), LEG)


def section_medians(sections: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the median ``progress`` and ``offset``, grouped by ``keys`` and ``section``."""
    medians = (median(name).alias(name) for name in ("progress", "offset"))
    return sections.groupBy(*keys, "direct_km", "section").agg(*medians)


def build_profiles(sections: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a ``profile`` array per ``keys`` group: one offset per section, or null if unobserved."""
    offsets = F.array(
        *(
            F.max(F.when(F.col("section") == n, F.col("offset")))
            for n in range(SECTIONS)
        )
    )
    return sections.groupBy(*keys, "direct_km").agg(offsets.alias("profile"))


def profile_distance(profile: Column, other: Column) -> Column:
    """Return the mean absolute difference over sections observed in both profiles, or null if there are none.

    With three or more shared sections the largest difference is dropped, since one bad position can skew the mean.
    """

    def trimmed_mean(diffs: Column) -> Column:
        trimmed_count = F.size(diffs) - (F.size(diffs) >= 3).cast("int")
        return F.try_divide(
            F.aggregate(
                F.slice(diffs, 1, trimmed_count), F.lit(0.0), lambda acc, x: acc + x
            ),
            trimmed_count,
        )

    diffs = F.sort_array(
        F.array_compact(F.zip_with(profile, other, lambda a, b: F.abs(a - b)))
    )
    return F.transform(F.array(diffs), trimmed_mean)[0]


def direct_line_deviation(profile: Column) -> Column:
    """Return the ``profile_distance`` between a profile and the direct line."""
    return profile_distance(profile, F.array_repeat(F.lit(0.0), SECTIONS))
