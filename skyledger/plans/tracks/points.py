"""Tracks: the positions of one aircraft under one flight code, ordered by event time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import ColumnOrName, as_column
from skyledger.functions.geo import Point, distance_km
from skyledger.functions.times import HOUR_S
from skyledger.operators.latest import latest_per_key
from skyledger.operators.runs import CHUNK_S
from skyledger.operators.sequences import Sequences
from skyledger.plans.positions import positioned
from skyledger.schemas import FLIGHT_KEY

# No aircraft in the feed flies faster; a higher implied speed indicates an erroneous position.
MAX_SPEED_KMH = 1500

# The columns of a position fix: event time and coordinates.
FIX_COLUMNS = ("updated", "lat", "lng")


def deduplicate_per_second(
    reports: DataFrame, keys: Sequence[str] = FLIGHT_KEY
) -> DataFrame:
    """Keep the last received report per key and event time, dropping rows with a null in either."""
    return latest_per_key(reports, [*keys, "updated"], ["seq"])


def get_track_points(reports: DataFrame) -> DataFrame:
    """Return reports with valid coordinates, deduplicated to one per flight and second."""
    return deduplicate_per_second(positioned(reports))


def build_tracks(reports: DataFrame, *columns: str) -> Sequences:
    """Build ordered sequences of track points with the flight key, ``FIX_COLUMNS`` and ``columns``."""
    points = get_track_points(reports).select(*FLIGHT_KEY, *FIX_COLUMNS, *columns)
    return Sequences.by_width(points, FLIGHT_KEY, ["updated"], CHUNK_S)


class TrackStep:
    """Elapsed time, distance and implied speed between two structs containing ``FIX_COLUMNS``."""

    def __init__(self, start: ColumnOrName, end: ColumnOrName):
        self.seconds: Column = F.try_subtract(
            as_column(end)["updated"], as_column(start)["updated"]
        )
        self.km: Column = distance_km(
            Point.inside(start, "lng"), Point.inside(end, "lng")
        )
        self.kmh: Column = F.try_divide(self.km, self.seconds / HOUR_S)
