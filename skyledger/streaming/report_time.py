"""Event-time validation for flight reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# How far an aircraft's clock may run ahead of ours.
MAX_CLOCK_SKEW_S = 300


def is_timely(max_delay_s: int) -> Column:
    """Return whether a report arrived within ``max_delay_s``, allowing for clock skew. Never null."""
    received_s = F.unix_seconds("received_at")
    in_range = F.col("updated").between(
        received_s - max_delay_s, received_s + MAX_CLOCK_SKEW_S
    )
    return F.coalesce(in_range, F.lit(False))
