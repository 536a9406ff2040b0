"""Plausible ranges for readings. Out-of-range values are feed errors and would skew the models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# In metres, kilometres per hour and metres per second.
PLAUSIBLE_RANGES = {"alt": (0, 20000), "speed": (0, 1500), "v_speed": (-100, 100)}


def plausible_or_null(name: str) -> Column:
    """Return the named reading if it is in range, otherwise null."""
    return F.when(F.col(name).between(*PLAUSIBLE_RANGES[name]), F.col(name))
