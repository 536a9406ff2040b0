"""Position columns and position filtering for archived reports."""

from pyspark.sql import DataFrame

from skyledger.functions.geo import Point, is_valid_position

POSITION = Point("lat", "lng")


def positioned(reports: DataFrame) -> DataFrame:
    """Return the reports with a valid latitude and longitude."""
    return reports.filter(is_valid_position(POSITION))
