"""UTC date and time functions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.columns import ColumnOrName, floor_to_multiple

HOUR_S = 3600
DAY_S = 86400
MICROS_PER_S = 1_000_000


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / DAY_S).cast("int"))


def utc_hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(floor_to_multiple(F.unix_seconds(timestamp), HOUR_S))


def utc_hour_of_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return (F.pmod(F.unix_seconds(timestamp), F.lit(DAY_S)) / HOUR_S).cast("int")


def micros_to_seconds(micros: Column) -> Column:
    """Convert a duration from microseconds to seconds, rounding down."""
    return F.unix_seconds(F.timestamp_micros(micros))
