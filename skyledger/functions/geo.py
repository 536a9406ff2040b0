"""Geometry on a spherical Earth. Angles are in degrees and distances in kilometres."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0


class Point(NamedTuple):
    """A pair of latitude and longitude columns."""

    lat: ColumnOrName
    lon: ColumnOrName

    @classmethod
    def inside(cls, struct: ColumnOrName, lon_field: str = "lon") -> "Point":
        """Create a point from the fields of a struct column."""
        return cls(as_column(struct)["lat"], as_column(struct)[lon_field])

    def columns(self) -> tuple[Column, Column]:
        """Return latitude and longitude as column expressions."""
        return as_column(self.lat), as_column(self.lon)


def is_valid_position(point: Point) -> Column:
    """Check whether both coordinates are in range."""
    lat, lon = point.columns()
    return lat.between(-90, 90) & lon.between(-180, 180)


def distance_km(start: Point, end: Point) -> Column:
    """Compute the great-circle distance with the haversine formula; null if any coordinate is null."""
    (lat1, lon1), (lat2, lon2) = start.columns(), end.columns()
    lat_term = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    haversine = lat_term + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * lon_term
    # For antipodal points, rounding error can push the haversine above 1, where asin returns NaN.
    return 2 * EARTH_RADIUS_KM * F.nanvl(F.asin(F.sqrt(haversine)), F.pi() / 2)


def bearing_deg(start: Point, end: Point) -> Column:
    """Compute the initial great-circle bearing from ``start`` to ``end``, in [-180, 180]."""
    (lat1, lon1), (lat2, lon2) = start.columns(), end.columns()
    lat1 = F.radians(lat1)
    lat2 = F.radians(lat2)
    delta_lon = F.radians(lon2 - lon1)
    north = F.cos(lat1) * F.sin(lat2) - F.sin(lat1) * F.cos(lat2) * F.cos(delta_lon)
    return F.degrees(F.atan2(F.sin(delta_lon) * F.cos(lat2), north))


def along_and_cross_track_km(
    start: Point, end: Point, point: Point
) -> tuple[Column, Column]:
    """Compute the along-track and cross-track distances of ``point``.

    The track is the great circle from ``start`` to ``end``. Cross-track distance is positive to its right.
    """
    arc = distance_km(start, point) / EARTH_RADIUS_KM
    angle = F.radians(bearing_deg(start, point) - bearing_deg(start, end))
    along_arc = F.atan2(F.sin(arc) * F.cos(angle), F.cos(arc))
    return EARTH_RADIUS_KM * along_arc, EARTH_RADIUS_KM * F.asin(
        F.sin(arc) * F.sin(angle)
    )


def point_from_track_offsets(
    start: Point, end: Point, along_track_km: Column, cross_track_km: Column
) -> Point:
    """Return the position at the given track offsets; the inverse of ``along_and_cross_track_km``."""
    along_arc = along_track_km / EARTH_RADIUS_KM
    cross_arc = cross_track_km / EARTH_RADIUS_KM
    course = F.radians(bearing_deg(start, end))
    lat = F.radians(start.lat)
    up = F.cos(cross_arc) * F.cos(along_arc)
    forward = F.cos(cross_arc) * F.sin(along_arc)
    right = F.sin(cross_arc)
    north = forward * F.cos(course) - right * F.sin(course)
    east = forward * F.sin(course) + right * F.cos(course)
    radial = up * F.cos(lat) - north * F.sin(lat)
    lon = as_column(start.lon) + F.degrees(F.atan2(east, radial))
    z = up * F.sin(lat) + north * F.cos(lat)
    return Point(
        F.degrees(F.atan2(z, F.hypot(east, radial))),
        F.pmod(lon + 180, F.lit(360)) - 180,
    )


def turn_deg(heading: ColumnOrName, new_heading: ColumnOrName) -> Column:
    """Compute the signed heading change, in [-180, 180); right turns are positive."""
    return F.pmod(as_column(new_heading) - as_column(heading) + 180, F.lit(360)) - 180


def unit_vector(point: Point) -> tuple[Column, Column, Column]:
    """Convert a point to a 3D unit vector, avoiding special cases at the poles and the antimeridian."""
    lat = F.radians(point.lat)
    lon = F.radians(point.lon)
    return F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)


def interpolate(start: Point, end: Point, fraction: Column) -> Point:
    """Linearly interpolate both coordinates at ``fraction`` of the way from ``start`` to ``end``.

    Longitude follows the shorter direction around the globe, with ties going east.
    """
    (lat1, lon1), (lat2, lon2) = start.columns(), end.columns()
    delta_lon = lon2 - lon1
    delta_lon = (
        F.when(delta_lon > 180, delta_lon - 360)
        .when(delta_lon <= -180, delta_lon + 360)
        .otherwise(delta_lon)
    )
    lon = lon1 + delta_lon * fraction
    wrapped_lon = (
        F.when(lon > 180, lon - 360).when(lon < -180, lon + 360).otherwise(lon)
    )
    return Point(lat1 + (lat2 - lat1) * fraction, wrapped_lon)
